"""Pack tokenized documents into few fixed-length sequences.

Bins are completed one after another around the largest piece left.  The
search for the fullest filling of the remaining room is a reduced one: it tries
the best-fit filling, then parts of it or one of the largest pieces, each with
the best pair beside it, and stops at a filling without waste.  Not all
fillings are enumerated and no finished bin is revisited, so the number of
sequences can be above the least possible one.
Pieces of equal length are interchangeable, so the search runs over the
number of pieces per length, a table of at most one row per length whatever
the number of documents, and a filling is used as often as its pieces last.
Spark then deals every piece its place by its rank among pieces of its length.
"""

from __future__ import annotations

import math
import os
import zlib
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import window as W
from tokenizers import Tokenizer

from parcelframe.llm.common import hash_order, read_table, staged

SEQUENCE_TOKENS = 2048
#: Words whose ids a worker remembers; it starts anew beyond that.
REMEMBERED_WORDS = 2_000_000


#: Words that are encoded in bulk: printable ASCII and Latin letters, whose lower case and composition depend on nothing else.
PLAIN = regex.compile(r"[!-~\u00c0-\u012f\u0131-\u024f]+")
#: How the tokenizer cuts a text; everything between these pieces is dropped.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for."""
    shown = [b for b in range(256) if chr(b).isprintable() and b > 32 and b != 0xAD]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}


class WordEncoder:
    """Token ids of whole texts, as little-endian 32-bit bytes.

    For byte-level tokenizers that read lower case, mark the ends of words and
    never join text across white space: each word is then encoded once and
    remembered.  Words in plain Latin script are encoded together by a fast
    library that needs only the vocabulary; it merges in the order of the ids
    and has a space for the end of a word.  Other words, and those that may
    hold a control token, go through the tokenizer itself.
    """

    def __init__(self, path: str):
        self.path, self.known = path, {"": b""}

    @cached_property
    def tokenizer(self) -> Tokenizer:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # the Spark task has one core
        return Tokenizer.from_file(self.path)

    @cached_property
    def bulk(self) -> tiktoken.Encoding:
        letters, ranks = byte_letters(), {}
        for token, rank in self.tokenizer.get_vocab(with_added_tokens=False).items():
            stem = token.removesuffix("</w>")
            ranks[bytes(map(letters.__getitem__, stem)) + b" " * (stem != token)] = rank
        return tiktoken.Encoding("words", pat_str=r"[^ \n]+ |\n", mergeable_ranks=ranks, special_tokens={})

    def learn(self, words: list[str]) -> None:
        plain = [w for w in words if PLAIN.fullmatch(w) and "<|" not in w]
        text = "".join(f"{w}\n" for w in plain).lower()
        ids = self.bulk.encode_to_numpy(PIECE.sub(r"\g<0> ", text)).astype("<u4")
        ends = np.flatnonzero(ids == self.bulk.encode_single_token(b"\n"))
        data = ids.tobytes()
        self.known.update((w, data[4 * a:4 * b]) for w, a, b in zip(plain, [0, *(ends + 1).tolist()], ends.tolist()))
        for word in set(words).difference(plain):
            self.known[word] = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        words = text.replace("\n", " ").split(" ")
        try:
            return b"".join(map(self.known.__getitem__, words))
        except KeyError:
            if len(self.known) > REMEMBERED_WORDS:
                self.known = {"": b""}
            self.learn([w for w in dict.fromkeys(words) if w not in self.known])
            return b"".join(map(self.known.__getitem__, words))


def tokenized_pieces(docs: DataFrame, tokenizer: str, limit: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Each document's ids, then id 0, cut into pieces of ``limit`` tokens; only the last may be shorter.

    A null text counts as empty and gives the single id 0.  ``with_ids`` adds
    the ids themselves as little-endian 32-bit integers.
    """
    # a worker keeps its copy between tasks, and with it the words it knows
    encoder = docs.sparkSession.sparkContext.broadcast(WordEncoder(tokenizer))

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder.value.encode
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = encode(text or "") + bytes(4)
                for piece, at in enumerate(range(0, len(ids), 4 * limit)):
                    part = ids[at:at + 4 * limit]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part), part)[:5 + with_ids])
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "ids"][:5 + with_ids])

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    return docs.select("doc_id", "text").mapInPandas(pieces, schema)


class BinCompletion:
    """Fills bins of ``capacity`` from ``counts[length]`` pieces of each length."""

    def __init__(self, counts: np.ndarray, capacity: int):
        self.counts, self.capacity = counts.astype(np.int64), capacity
        self._refresh()

    def _refresh(self) -> None:
        """``fits[r]``: the largest length left that fits room ``r``, or 0."""
        self.fits = np.maximum.accumulate(np.where(self.counts > 0, np.arange(self.capacity + 1), 0))

    def _best_fit(self, room: int) -> list[int]:
        """The largest piece that fits, again and again."""
        out, left = [], self.counts.copy()
        while room > 0 and (length := int(self.fits[room])):
            while length and left[length] == 0:
                length = int(self.fits[length - 1])
            if not length:
                break
            n = int(min(left[length], room // length))
            out += [length] * n
            left[length] -= n
            room -= n * length
        return out

    def _pair(self, room: int) -> list[int]:
        """The fullest filling of one or two pieces; no piece in it could be swapped for a larger one."""
        first = np.flatnonzero(self.counts[:room + 1] > 0)
        if not len(first):
            return []
        rest = room - first
        second = self.fits[rest]
        single = (second == first) & (self.counts[first] < 2)
        second = np.where(single, self.fits[np.minimum(rest, first - 1)], second)
        best = len(first) - 1 - int(np.argmax((first + second)[::-1]))
        return [int(x) for x in (first[best], second[best]) if x]

    def _complete(self, fixed: list[int], room: int) -> list[int]:
        """``fixed`` and the fullest one or two pieces beside it."""
        np.subtract.at(self.counts, fixed, 1)
        self._refresh()
        out = [*fixed, *self._pair(room - sum(fixed))]
        np.add.at(self.counts, fixed, 1)
        self._refresh()
        return out

    def _fill(self, room: int, large: int = 24) -> list[int]:
        """The fullest filling found for ``room``.

        Branches fix the head of the best-fit filling or one of the ``large``
        largest pieces that fit.  None can beat an incumbent without waste.
        """
        best = self._best_fit(room)
        branches = [[], *(best[:-n] for n in (2, 3, 4) if len(best) > n)]
        at = room
        for _ in range(large):
            if at <= 0 or not (at := int(self.fits[at])):
                break
            branches.append([at])
            at -= 1
        for fixed in branches:
            if sum(best) == room:
                break
            best = max(best, self._complete(fixed, room), key=sum)
        return best

    def solve(self) -> list[tuple[int, dict[int, int]]]:
        """(number of bins, pieces of each length in one of them), until no piece is left."""
        out = []
        while largest := int(self.fits[self.capacity]):
            self.counts[largest] -= 1
            self._refresh()
            lengths = [largest, *self._fill(self.capacity - largest)]
            self.counts[largest] += 1
            use = {x: lengths.count(x) for x in lengths}
            times = int(min(self.counts[x] // n for x, n in use.items()))
            for x, n in use.items():
                self.counts[x] -= n * times
            self._refresh()
            out.append((times, use))
        return out


def places(bins: list[tuple[int, dict[int, int]]]) -> np.ndarray:
    """Rows of (length, first rank, first sequence, pieces of that length in a sequence, offset), in order."""
    used: dict[int, int] = {}
    rows, sequence = [], 0
    for times, use in bins:
        offset = 0
        for length, n in use.items():
            rank = used.get(length, 0)
            rows.append((length, rank, sequence, n, offset))
            used[length] = rank + n * times
            offset += n * length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, rows_per_task: int = 50_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored ``pieces`` with ``doc_id``, ``piece`` and ``length``.

    Sequences hold at most ``capacity`` tokens, without gaps.  An empty table
    stays empty, and repeated rows are packed as often as they occur.
    """
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():
        counts[length] = n
    where = pieces.sparkSession.sparkContext.broadcast(places(BinCompletion(counts, capacity).solve()))

    # ranks within a length, which may be very common: each length is dealt to several groups
    groups = max(1, math.ceil(int(counts.sum()) / rows_per_task))
    dealt = pieces.withColumn("_group", F.pmod(hash_order(F.struct("doc_id", "piece")), F.lit(groups)))
    before = W.Window.partitionBy("length").orderBy("_group").rowsBetween(W.Window.unboundedPreceding, -1)
    starts = (dealt.groupBy("length", "_group").count()
              .select("length", "_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before")))
    within = W.Window.partitionBy("length", "_group").orderBy("doc_id", "piece")
    ranked = (dealt.withColumn("_row", F.row_number().over(within)).join(starts, ["length", "_group"])
              .withColumn("_rank", F.col("_before") + F.col("_row") - 1))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        table, width = where.value, np.int64(1) << 50
        row = table[np.searchsorted(table[:, 0] * width + table[:, 1], length * width + rank, side="right") - 1]
        at = rank.to_numpy() - row[:, 1]
        # neighbours in rank share a sequence
        return pd.DataFrame({"sequence_id": row[:, 2] + at // row[:, 3], "offset": row[:, 4] + at % row[:, 3] * length})

    return ranked.withColumn("_place", place("length", "_rank")).select(*pieces.columns, "_place.sequence_id", "_place.offset")


def _tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every piece of every document with its sequence and its place there."""
    docs = read_table(spark, base, "documents")
    return pack(staged(tokenized_pieces(docs, _tokenizer_file()), "pack_pieces"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """As :func:`packed_documents` for the given documents, with the token ids of each piece."""
    return pack(staged(tokenized_pieces(docs, _tokenizer_file(), with_ids=True), "pack_pieces"))
