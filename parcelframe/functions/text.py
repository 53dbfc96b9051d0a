"""Text normalisation for accounts, subjects and ad bodies.

Trimming, case folding, white-space collapsing and pattern counts run as
built-in JVM expressions.  Unicode normalisation has no built-in Spark
function, so NFC is a small Arrow-batched pandas UDF.
"""

from __future__ import annotations

import re
import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelframe.functions.numeric import col_of

# Executors receive these UDFs by value, so they run without this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Unicode-aware white space, as ``str.strip``/``str.split`` see it.
_WS = r"(?U)\s"


def trim_ws(c: str | Column) -> Column:
    """Trim Unicode white space at both ends."""
    return F.regexp_replace(col_of(c), rf"^{_WS}+|{_WS}+$", "")


def collapse_ws(c: str | Column) -> Column:
    """Trim and collapse white-space runs to one space."""
    return F.regexp_replace(trim_ws(c), rf"{_WS}+", " ")


def normalized_account(c: str | Column = "account_id") -> Column:
    """Account id trimmed with a trailing ``.0`` removed; NULL for empty or ``nan``."""
    t = F.regexp_replace(trim_ws(c), r"\.0$", "")
    return F.when((t != "") & (F.lower(t) != "nan"), t)


@F.pandas_udf(T.StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC composition of each string (NULL stays NULL)."""
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else None)


def _fold_table() -> dict[int, object]:
    """Translation table: Latin letters with diacritics to their base letters, marks deleted.

    Built by rule over the Latin blocks (each letter's canonical decomposition
    without its combining marks), plus ``đ``/``Đ``, which have no decomposition.
    """
    table: dict[int, object] = {}
    for cp in list(range(0x00C0, 0x0250)) + list(range(0x1E00, 0x1F00)):
        base = "".join(ch for ch in unicodedata.normalize("NFD", chr(cp)) if not unicodedata.combining(ch))
        if len(base) == 1 and base != chr(cp):
            table[cp] = base
    for cp in range(0x0300, 0x0370):
        table[cp] = None
    table[ord("đ")], table[ord("Đ")] = "d", "D"
    return table


_FOLD = _fold_table()


def folded_text(c: str | Column) -> Column:
    """Text in lower case without diacritics, ``đ`` read as ``d``."""
    letters = {chr(cp): base for cp, base in _FOLD.items() if base is not None}
    marks = "".join(chr(cp) for cp, base in _FOLD.items() if base is None)
    # characters of the first list without a partner in the second are deleted
    return F.lower(F.translate(col_of(c), "".join(letters) + marks, "".join(letters.values())))


def normalized_subject(c: str | Column = "subject") -> Column:
    """Subject in NFC, lower case, trimmed, white-space runs as one space; NULL if empty or ``nan``."""
    t = collapse_ws(F.lower(nfc(col_of(c))))
    return F.when((t != "") & (t != "nan"), t)


def normalized_name(c: str | Column) -> Column:
    """A place name in NFC, trimmed, single-spaced, each word capitalised."""
    t = collapse_ws(nfc(col_of(c)))
    return F.initcap(F.lower(t))


def mentions_phrase_in_any(cols: list[str | Column], phrase: str) -> Column:
    """True when any of the texts, diacritics and case ignored, holds the words of ``phrase`` in a row."""
    words = r"\s+".join(re.escape(w) for w in phrase.split())
    found = [F.coalesce(folded_text(c).rlike(rf"(?U)(?<!\w){words}(?!\w)"), F.lit(False)) for c in cols]
    return F.greatest(*found, F.lit(False))


# A contact phone number: a 0 then nine more digits, single spaces or dots
# allowed between digits, with no digit right before or after.
PHONE_PATTERN = r"(?<![0-9])0(?:[ .]?[0-9]){9}(?![0-9])"


def phone_mentions(c: str | Column = "body") -> Column:
    """Number of non-overlapping phone mentions, read left to right."""
    return F.coalesce(F.regexp_count(col_of(c), F.lit(PHONE_PATTERN)), F.lit(0)).cast("int")
