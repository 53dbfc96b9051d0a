"""Missing values, lenient casts and exact half-up rounding.

All helpers return ``Column`` expressions built from Spark's own functions, so
they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelframe.schema import AD_FIELDS

def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; NULL and numbers pass through."""
    return F.nanvl(col_of(c), F.lit(None).cast("double"))


def is_missing(c: str | Column) -> Column:
    """True for NULL or NaN, never NULL itself."""
    x = col_of(c)
    return x.isNull() | F.isnan(x)


def lenient_long(text: str | Column) -> Column:
    """Integer from a JSON number or numeric text, truncated toward zero.

    ``'12.0'`` and ``12.7`` give 12, ``'1.7E12'`` its integer value; other
    text, NaN and out-of-range values give NULL instead of failing the job.
    """
    return F.trim(col_of(text)).try_cast("decimal(38,6)").try_cast("bigint")


def lenient_double(text: str | Column) -> Column:
    """Double from a JSON number or numeric text; NaN and bad text give NULL."""
    return nan_to_null(F.trim(col_of(text)).try_cast("double"))


def lenient_boolean(text: str | Column) -> Column:
    return F.lower(F.trim(col_of(text))).try_cast("boolean")


def typed_ad_columns(ad: Column) -> list[Column]:
    """Cast the text fields of a decoded ad struct to the raw table's types.

    ``list_time`` is kept as epoch milliseconds here; the caller turns it into
    a calendar day in its chosen zone.
    """
    out = []
    for name, dtype in AD_FIELDS:
        field = ad[name]
        simple = dtype.simpleString()
        if name == "list_time":
            out.append(lenient_long(field).alias("list_time_ms"))
        elif simple == "bigint":
            out.append(lenient_long(field).alias(name))
        elif simple == "double":
            out.append(lenient_double(field).alias(name))
        elif simple == "boolean":
            out.append(lenient_boolean(field).alias(name))
        else:
            out.append(field.alias(name))
    return out


def round_half_up(c: str | Column, places: int) -> Column:
    """Half-up rounding of a double on its decimal value (``1.005`` gives ``1.01``)."""
    return F.round(col_of(c), places)


def price_in_billions(price: str | Column) -> Column:
    """Integer price in currency units as billions, rounded half-up to 3 places, exactly."""
    exact = col_of(price).cast("decimal(20,0)") / F.lit(1_000_000_000).cast("decimal(10,0)")
    return F.round(exact, 3).cast("double")


def scaled_units(c: str | Column, places: int) -> Column:
    """A value already rounded to ``places`` decimals, as an exact integer count of units."""
    return F.round(col_of(c) * (10 ** places)).cast("bigint")


def mean_half_up(units: Column, in_places: int, out_places: int) -> Column:
    """Exact mean of integer ``units`` (values times 10**in_places), half-up to ``out_places``.

    Uses integer arithmetic only: ``floor((2|s| + k n) / (2 k n))`` with
    ``k = 10**(in_places - out_places)``, signed back, so no binary rounding of
    the mean can move a tie.  NULL when the group has no value.
    """
    k = 10 ** (in_places - out_places)
    s = F.sum(units)
    n = F.count(units)
    num = F.abs(s) * 2 + n * k
    den = n * (2 * k)
    q = ((num - F.pmod(num, den)) / den).cast("bigint")
    return F.when(n > 0, F.signum(s) * q / float(10 ** out_places))


def mean_or_null_if_any_missing(units: Column, in_places: int, out_places: int) -> Column:
    """Rounded exact mean that is NULL when any row of the group lacks the value."""
    return F.when(F.count(units) == F.count(F.lit(1)), mean_half_up(units, in_places, out_places))


def exact_sum(c: str | Column, places: int) -> Column:
    """Sum of values with at most ``places`` decimals, exact in any order (a decimal sum)."""
    return F.sum(col_of(c).cast(f"decimal(38,{places})"))


def exact_mean(c: str | Column, places: int) -> Column:
    """Mean of values with at most ``places`` decimals: an exact sum divided once.

    Unlike a floating-point average, the result does not depend on how rows
    are partitioned or in which order partial sums merge.
    """
    return F.when(F.count(col_of(c)) > 0, exact_sum(c, places).cast("double") / F.count(col_of(c)))
