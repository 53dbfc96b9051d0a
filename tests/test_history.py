"""Reports over the whole history: hand-worked cases, brute force and SQL."""

from __future__ import annotations

import datetime
import itertools
import math

import numpy as np
import pytest

from parcelframe.plans import archive

DAY = lambda n: datetime.date(2026, 1, 1) + datetime.timedelta(n)


def test_old_days_move_once_even_after_a_halted_run(spark, tmp_path):
    raw_path, archive_path = f"{tmp_path}/raw", f"{tmp_path}/archive"
    nan = float("nan")
    rows = [(1, DAY(0), 1.0, "a"), (1, DAY(0), 1.0, "b"), (2, DAY(1), nan, "c"), (3, DAY(1), None, "d"), (4, DAY(5), 2.0, "e"), (5, DAY(31), 3.0, "f")]
    spark.createDataFrame(rows, "ad_id long, list_time date, size double, subject string").write.partitionBy("list_time").parquet(raw_path)
    # the archive holds one copy from a run that stopped before it emptied the raw days, and an older row
    spark.createDataFrame([(1, DAY(0), 1.0), (2, DAY(1), nan), (9, DAY(-90), 1.0)], "ad_id long, list_time date, size double").write.parquet(archive_path)
    assert archive.run_archive(spark, raw_path, archive_path) == 1
    stored = lambda path: sorted((r["ad_id"], r["list_time"], str(r["size"])) for r in spark.read.parquet(path).collect())
    assert stored(archive_path) == [(1, DAY(0), "1.0"), (1, DAY(0), "1.0"), (2, DAY(1), "nan"), (9, DAY(-90), "1.0")]
    left = stored(raw_path)
    assert [r[0] for r in left] == [2, 3, 4, 5] and set(spark.read.parquet(raw_path).columns) == {"ad_id", "list_time", "size", "subject"}
    assert archive.run_archive(spark, raw_path, archive_path) == 0 and stored(raw_path) == left
