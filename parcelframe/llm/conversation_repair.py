"""Repair the structure of conversations with the cheapest edits.

A sound conversation is an optional system turn and then pairs of a user and
an assistant turn.  Turns can be kept, given another role, deleted or
inserted, at whole-numbered costs.  All ways to do so form a lattice: a node is
a number of turns read and the role written last, an edit is an arc.

The cheapest way is found by the auction algorithm for shortest paths
(Bertsekas, 1991).  Every node has a price, a lower bound of the cost from
there to the end.  A path grows along the arc whose cost and next price are
least as long as the last node's price covers them; otherwise that price rises
and the path takes a step back.  Origins are taken from the end of the
conversation to its start and keep the prices found before, so the work grows
with the number of turns.  Prices are then exact, and the arcs they leave no
slack on are just those of the cheapest ways; the first of these in
alphabetical order is read off from the start.

Only one letter a turn goes through Python; texts stay in Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import window as W

SPACE = " \t\n\x0b\x0c\r"
KEEP, REROLE, DELETE, INSERT = 0, 3, 4, 3
#: What leaving a turn in whose text breaks off costs.
BROKEN = 3
#: What the last turn written can be, and which turn may follow: nothing, system, user, assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Letters of turns: their role's first letter or ``o`` for others, upper case if the text breaks off; ``x`` must go.
MUST_GO = "x"


def edits(turns: str, read: int, last: int) -> list[tuple[str, int, int, int]]:
    """(letter, cost, turns read, role written last) of every edit that is possible at a node, by letter."""
    follow = NEXT[last]
    out = [("I", INSERT, read, follow)]
    if read < len(turns):
        turn, extra = turns[read].lower(), BROKEN * turns[read].isupper()
        out.insert(0, ("D", DELETE, read + 1, last))
        if turn == ROLES[follow][0] or (turn == "s" and last == START):
            out.append(("K", KEEP + extra, read + 1, SYSTEM if turn == "s" else follow))
        if turn != MUST_GO:
            out.append(("R", REROLE + extra, read + 1, follow))
    return out


def cheapest_edits(turns: str) -> tuple[int, str]:
    """The least cost to repair ``turns`` (a letter each) and, of the cheapest ways, the alphabetically first."""
    end = (len(turns), None)
    price: dict[tuple, int] = {end: 0}
    arcs: dict[tuple, list] = {}
    exact = {end}
    for read in range(len(turns), -1, -1):
        # no edit is free of what follows it, so the least price ahead bounds all new ones from below
        floor = min(price[read + 1, last] for last in range(4)) if read < len(turns) else 0
        price.update({(read, last): floor for last in range(4)})
        for last in range(4):
            path = [(read, last)]
            while path[-1] not in exact:
                node = path[-1]
                if node not in arcs:
                    arcs[node] = [(letter, cost, (r, to)) for letter, cost, r, to in edits(turns, *node)]
                    if node[0] == len(turns) and node[1] in (START, ASSISTANT):
                        arcs[node].append(("", 0, end))
                least, ahead = min(((cost + price[to], to) for _, cost, to in arcs[node]), key=lambda x: x[0])
                if price[node] < least:
                    price[node] = least
                    if len(path) > 1:
                        path.pop()
                else:
                    path.append(ahead)
            exact.update(path)  # every arc of the path is tight and leads to an exact price
    node, audit = (0, START), []
    while node != end:
        letter, _, node = next(arc for arc in arcs[node] if price[node] == arc[1] + price[arc[2]])
        audit.append(letter)
    return price[0, START], "".join(audit)


def written_turns(turns: str, audit: str) -> list[tuple[int | None, str | None]]:
    """(place of the turn or null if inserted, new role or null if kept) of every turn after the edits."""
    out, read, last = [], 0, START
    for letter in audit:
        if letter == "K" and turns[read].lower() == "s":
            last = SYSTEM
        elif letter != "D":
            last = NEXT[last]
        if letter != "D":
            out.append((None if letter == "I" else read, None if letter == "K" else ROLES[last]))
        read += letter != "I"
    return out


def plans(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """Cost, edits and turns after them of each conversation; many share their letters and so their plan."""
    @lru_cache(100_000)
    def plan(turns: str) -> tuple[int, str, list[dict]]:
        cost, audit = cheapest_edits(turns)
        return cost, audit, [{"place": place, "role": role} for place, role in written_turns(turns, audit)]

    for batch in batches:
        yield pd.DataFrame([plan(turns) for turns in batch], columns=["cost", "audit", "written"])


def initial(role: Column) -> Column:
    """The first letter of a role."""
    return F.substring(role, 1, 1)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id``: its faults, the cheapest edits and the repaired ``turns`` (``role``, ``text``).

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are left out.  Turns without a number come first, those with equal numbers
    by role and text.  Null roles and texts count as empty.  A turn is
    ``blank`` without a visible character, else ``duplicate`` if its role and
    text came before, else ``truncated`` if no sentence mark ends it.  ``gaps``
    are missing turn numbers and ``illegal`` neighbours whose roles do not
    follow each other.  ``audit`` has a letter for each edit: Keep, Rerole,
    Delete, Insert.  A conversation's turns end up in one row, whatever its
    length.  An empty table gives no rows.
    """
    clean = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))
    order = W.Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    same = W.Window.partitionBy("conv_id", "role", "text").orderBy("place")
    seen = F.rtrim("text", F.lit(SPACE))
    fault = (F.when(seen == "", "blank").when(F.row_number().over(same) > 1, "duplicate")
             .when(~F.substring(seen, -1, 1).isin(".", "!", "?"), "truncated"))
    pair = F.concat(F.lag(initial(F.col("role"))).over(order), initial(F.col("role")))
    judged = (clean.withColumn("place", F.row_number().over(order)).withColumn("illegal", ~pair.isin("su", "ua", "au"))
              .withColumn("fault", fault))
    letter = F.when(initial(F.col("role")).isin("s", "u", "a"), initial(F.col("role"))).otherwise("o")
    code = (F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO).when(F.col("fault") == "truncated", F.upper(letter))
            .otherwise(letter))
    gaps = F.max("turn") - F.min("turn") + 1 - F.size(F.collect_set("turn"))
    each = judged.withColumn("code", code).groupBy("conv_id").agg(
        F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")],
        F.count_if("illegal").alias("illegal"),
        F.array_sort(F.collect_list(F.struct("place", "role", "text", "code"))).alias("rows"))
    repair_plan = F.pandas_udf(plans, "cost long, audit string, written array<struct<place:int,role:string>>")
    planned = each.withColumn("plan", repair_plan(F.array_join("rows.code", "")))
    old = lambda at: F.get("rows", at["place"])
    repaired = F.transform("plan.written", lambda t: F.struct(
        F.coalesce(t["role"], old(t)["role"]).alias("role"), F.coalesce(old(t)["text"], F.lit("")).alias("text")))
    return planned.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "plan.cost", "plan.audit",
                          repaired.alias("turns"))


def repair_digests(turns: DataFrame) -> DataFrame:
    """As :func:`repair_conversations`, with a digest of the repaired turns in their place."""
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    return repair_conversations(turns).withColumn("repaired_sha256", F.sha2(lines, 256)).drop("turns")
