"""Order stored rows along a space-filling curve, so that filters on several columns open few files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _band(column: str, cuts: list) -> Column:
    """How many of the ascending ``cuts`` lie below the value; missing values count as the lowest."""
    half = len(cuts) // 2
    if not cuts:
        return F.lit(0)
    above = F.col(column) > F.lit(cuts[half])
    return F.when(above, _band(column, cuts[half + 1:]) + half + 1).otherwise(_band(column, cuts[:half]))


def curve_position(df: DataFrame, columns: list[str], bits: int = 5) -> Column:
    """Place of a row on a Z-order curve through ``columns``, each cut into up to ``2**bits`` bands.

    The cuts are approximate quantiles over all rows, so bands hold about as
    many rows each however the values are spread.  Only the cuts reach the
    driver.
    """
    shares = [i / 2 ** bits for i in range(1, 2 ** bits)]
    cuts = df.agg(*[F.percentile_approx(c, shares).alias(c) for c in columns]).first()
    bands = [_band(c, sorted(set(cuts[c] or []))) for c in columns]
    spread = [F.shiftleft(F.getbit(band.cast("long"), F.lit(bit)).cast("long"), bit * len(columns) + place)
              for place, band in enumerate(bands) for bit in range(bits)]
    return reduce(lambda a, b: a + b, spread)


def write_along_curve(df: DataFrame, path: str, columns: list[str], rows_per_file: int = 1_000_000, bits: int = 5) -> None:
    """Write ``df`` to a new folder of Parquet files, each a stretch of the curve through ``columns``.

    Rows at one place of the curve can fill many files: they are told apart by
    a hash of the whole row.
    """
    rows = df.count()
    placed = df.withColumns({"_curve": curve_position(df, columns, bits), "_row": F.xxhash64(*df.columns)})
    (placed.repartitionByRange(max(1, -(-rows // rows_per_file)), "_curve", "_row")
     .sortWithinPartitions("_curve", *columns).drop("_curve", "_row").write.parquet(path))
