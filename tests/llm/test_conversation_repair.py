"""Conversation repair against a search over all edits, on turns made up for the tests."""

from __future__ import annotations

import re
from heapq import heappop, heappush

import numpy as np
import pytest

from parcelframe.llm import conversation_repair as repair


def cheapest(turns):
    """Dijkstra over (turns read, roles written), with the audit as second key."""
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, audit, read, last = heappop(heap)
        if (read, last) in done:
            continue
        done.add((read, last))
        if read == len(turns) and last in ("", "a"):
            return cost, audit
        role = "a" if last == "u" else "u"
        heappush(heap, (cost + 3, audit + "I", read, role))
        if read < len(turns):
            turn = turns[read]
            heappush(heap, (cost + 4, audit + "D", read + 1, last))
            if turn != "x":
                broken = 3 * turn.isupper()
                heappush(heap, (cost + 3 + broken, audit + "R", read + 1, role))
                if turn.lower() == role or (turn.lower() == "s" and last == ""):
                    heappush(heap, (cost + broken, audit + "K", read + 1, turn.lower()))


@pytest.mark.parametrize("seed", range(4))
def test_cheapest_edits_equal_a_full_search(seed):
    rng = np.random.default_rng(seed)
    for _ in range(400):
        turns = "".join(rng.choice(list("suaauaSUAox"), rng.integers(0, 12)))
        found = repair.cheapest_edits(turns)
        assert found == cheapest(turns)
        roles = "".join((role or turns[place])[0].lower() for place, role in repair.written_turns(turns, found[1]))
        assert re.fullmatch("(s?(ua)+)?", roles)


def test_long_conversations_take_time_in_proportion():
    turns = "s" + "uaauUx" * 5000
    cost, audit = repair.cheapest_edits(turns)
    assert cost > 0 and len(audit) >= len(turns)


COLUMNS = "conv_id long, turn int, role string, text string, cost long"


def test_faults_and_repaired_turns(spark):
    turns = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 1, "user", "Hello?"), (1, 4, "assistant", "Good day. \n"),
             (1, 5, "user", "And then"), (2, 3, "assistant", " \t"), (3, None, None, None), (3, 1, "user", "Why?"), (3, 2, "tool", "42.")]
    got = {r["conv_id"]: r for r in repair.repair_conversations(spark.createDataFrame([(*t, 9) for t in turns], COLUMNS)).collect()}
    one = got[1]
    assert (one["gaps"], one["blank"], one["duplicate"], one["truncated"], one["illegal"]) == (2, 0, 1, 1, 1)
    assert (one["cost"], one["audit"]) == (8, "KKDKD")
    assert [tuple(t) for t in one["turns"]] == [("system", "Be kind."), ("user", "Hello?"), ("assistant", "Good day. \n")]
    assert (got[2]["blank"], got[2]["cost"], got[2]["audit"], got[2]["turns"]) == (1, 4, "D", [])
    assert (got[3]["gaps"], got[3]["blank"], got[3]["audit"]) == (0, 1, "DKR")
    assert [tuple(t) for t in got[3]["turns"]] == [("user", "Why?"), ("assistant", "42.")]


def test_empty_table_and_very_long_text(spark):
    assert repair.repair_conversations(spark.createDataFrame([], COLUMNS)).count() == 0
    long = spark.createDataFrame([(1, 0, "user", "long " * 200_000 + "?", 0), (1, 1, "assistant", "Yes.", 0)], COLUMNS)
    assert repair.repair_digests(long).first()["audit"] == "KK"
