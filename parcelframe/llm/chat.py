"""Format conversations as training windows of bounded length.

Running sums of turn tokens cut a conversation into turn-aligned windows, each
filled as far as the next turn allows.  Every window after the first repeats
the system turn and the last turns of the window before it, up to a limit, as
context.  Only assistant turns that are new in a window are under its loss
mask, so each is learned once.

Only Spark SQL functions are used.  A window's text looks like this::

    <|turn|>user
    the text
    <|end|>

Marks that occur inside a text are broken up by a backslash after their first
character, which reading takes out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import window as W

from parcelframe.llm.common import staged

#: What follows the first character of strings with a meaning to the template or to common chat tokenizers.
CONTROL_REST = r"\|[A-Za-z_]+\|>|/?s>|/?INST\]|</?SYS>>"
TURN = r"(?s)<\|turn\|>([^\n]*)\n(.*?)\n<\|end\|>\n"
FOOT = "\n<|end|>\n"


def escape(text: Column) -> Column:
    """Put one more backslash after the first character of every control string."""
    return F.regexp_replace(text, rf"([<\[])(\\*(?:{CONTROL_REST}))", r"$1\\$2")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*(?:{CONTROL_REST}))", "$1$2")


def windows_of(sizes: Column, fixed: Column, max_tokens: int, history_tokens: int) -> Column:
    """The window (``no`` from 1, ``alone``) of each turn, given their ``sizes`` in order.

    A window takes turns as long as they fit beside ``fixed`` tokens for the
    system turn and ``history_tokens`` for repeated ones; the first has no need
    for the latter.  A turn that does not fit in that way is ``alone``.
    """
    room = F.lit(max_tokens - history_tokens) - fixed
    start = F.struct(F.lit(1).alias("no"), F.lit(0).cast("long").alias("used"), F.array().cast("array<struct<no:int,alone:boolean>>").alias("out"))

    def step(acc: Column, size: Column) -> Column:
        here = F.when(acc["no"] == 1, room + history_tokens).otherwise(room)
        begun = (acc["used"] > 0) | ((acc["no"] == 1) & (fixed > 0))
        fits = ~begun | (acc["used"] + size <= here)
        no = F.when(fits, acc["no"]).otherwise(acc["no"] + 1)
        place = F.struct(no.alias("no"), ((no > 1) & (size > room)).alias("alone"))
        return F.struct(no.alias("no"), F.when(fits, acc["used"] + size).otherwise(size).alias("used"),
                        F.concat(acc["out"], F.array(place)).alias("out"))

    return F.aggregate(sizes, start, step, lambda acc: acc["out"])


def format_windows(turns: DataFrame, max_tokens: int = 2048, history_tokens: int = 256) -> DataFrame:
    """One row per window: ``conv_id``, ``window``, ``n_context``, ``text``, ``tokens`` and ``loss_spans``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  The first
    ``n_context`` turns of a window are repeated ones.  ``loss_spans`` are
    (start, end) in code points of ``text``, end exclusive.  Tokens are
    counted as a quarter of the characters of a turn with its marks, rounded up.

    No window holds more than ``max_tokens`` unless a single turn does, which
    is never cut.  A turn too long for the room beside context has a window of
    its own without any, and a system turn longer than a quarter of a window is
    not repeated.  Null roles and texts count as empty, and a line break in a
    role becomes a space.  Turns without a number come last, those with equal
    numbers by role and text, and repeated rows stay repeated.
    """
    role = escape(F.translate(F.coalesce("role", F.lit("")), "\n", " "))
    head, body = F.concat(F.lit("<|turn|>"), role, F.lit("\n")), escape(F.coalesce("text", F.lit("")))
    size = F.ceil((F.length("head") + F.length("body") + len(FOOT)) / 4)
    row = F.struct(F.col("turn").isNull(), "turn", "head", "body", "size", (F.col("role") == "assistant").alias("learned"))
    each = (turns.select("conv_id", "turn", "role", head.alias("head"), body.alias("body")).withColumn("size", size)
            .groupBy("conv_id").agg(F.array_sort(F.collect_list(row)).alias("turns")))
    first = F.col("turns")[0]
    fixed = F.when((first["head"] == "<|turn|>system\n") & (first["size"] <= max_tokens // 4), first["size"]).otherwise(F.lit(0).cast("long"))
    cut = (each.withColumn("fixed", fixed)
           .withColumn("sizes", F.transform("turns", lambda t, i: F.when((i == 0) & (F.col("fixed") > 0), 0).otherwise(t["size"])))
           .withColumn("windows", windows_of(F.col("sizes"), F.col("fixed"), max_tokens, history_tokens)))
    alone = F.transform(F.filter("windows", lambda w: w["alone"]), lambda w: w["no"])
    placed = (cut.select("conv_id", "fixed", F.element_at("windows", -1)["no"].alias("last"), F.array_distinct(alone).alias("alone"),
                         F.posexplode(F.arrays_zip("turns", "windows")).alias("place", "t"))
              .select("conv_id", "last", "alone", "place", "t.turns.*", F.col("t.windows.no").alias("window"),
                      ((F.col("place") == 0) & (F.col("fixed") > 0)).alias("is_system")))
    to_end = W.Window.partitionBy("conv_id", "window").orderBy("place").rowsBetween(0, W.Window.unboundedFollowing)
    following = F.when((F.sum("size").over(to_end) <= history_tokens) & ~F.col("is_system") & (F.col("window") < F.col("last")),
                       F.array(F.col("window") + 1)).otherwise(F.array().cast("array<int>"))
    later = F.when(F.col("is_system") & (F.col("last") > 1), F.sequence(F.lit(2), F.greatest("last", F.lit(2)))).otherwise(F.col("following"))
    copies = F.transform(F.array_except("later", "alone"), lambda w: F.struct(w.alias("window"), F.lit(False).alias("new")))
    own = F.array(F.struct(F.col("window").alias("window"), F.lit(True).alias("new")))
    shown = (placed.withColumn("following", following).withColumn("later", later)
             .select("conv_id", "place", "head", "body", "size", "learned", F.inline(F.concat(own, copies))))
    windows = shown.groupBy("conv_id", "window").agg(F.sum("size").alias("tokens"), F.array_sort(
        F.collect_list(F.struct("place", "head", "body", "learned", "new"))).alias("turns"))

    def mark(acc: Column, t: Column) -> Column:
        start = acc["at"] + F.length(t["head"])
        end = start + F.length(t["body"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct((end + len(FOOT)).alias("at"),
                        F.when(t["new"] & t["learned"], F.concat(acc["spans"], span)).otherwise(acc["spans"]).alias("spans"))

    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    return windows.select(
        "conv_id", "window", F.size(F.filter("turns", lambda t: ~t["new"])).alias("n_context"),
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(FOOT))), "").alias("text"),
        "tokens", F.aggregate("turns", begin, mark, lambda acc: acc["spans"]).alias("loss_spans"))


def read_back(windows: DataFrame) -> DataFrame:
    """Conversations as the windows hold them: ``turns`` once each and ``learned`` texts, both in order."""
    parsed = F.arrays_zip(F.regexp_extract_all("text", F.lit(TURN), F.lit(1)).alias("role"),
                          F.regexp_extract_all("text", F.lit(TURN), F.lit(2)).alias("text"))
    new = F.slice(parsed, F.col("n_context") + 1, F.greatest(F.size(parsed), F.lit(1)))
    masked = F.transform("loss_spans", lambda s: unescape(F.substr("text", s["start"] + 1, s["end"] - s["start"])))
    plain = F.transform(new, lambda t: F.struct(unescape(t["role"]).alias("role"), unescape(t["text"]).alias("text")))
    return (windows.select("conv_id", "window", plain.alias("turns"), masked.alias("learned"), F.length("text").alias("chars"))
            .groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("window", "turns", "learned", "chars"))).alias("w"))
            .select("conv_id", F.flatten("w.turns").alias("turns"), F.flatten("w.learned").alias("learned"),
                    F.aggregate("w.chars", F.lit(0).cast("long"), lambda a, x: a + x).alias("formatted_chars")))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format all conversations, read them back and digest their turns and learned texts."""
    back = read_back(staged(format_windows(conversations), "chat_windows"))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
                       F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
                       "formatted_chars")
