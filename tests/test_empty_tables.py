"""Jobs over empty tables: no marks, nothing landed, nothing served."""

from __future__ import annotations

import pytest

from parcelframe.plans import  places, refresh
from tests.conftest import TABLES, data_dir


@pytest.fixture(scope="module")
def empty_base(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for t in TABLES:
        spark.read.parquet(f"{data_dir('sf0.001')}/{t}.parquet").limit(0).write.parquet(f"{folder}/{t}.parquet")
    return folder


def test_marks_of_empty_tables(spark, empty_base):
    row = refresh.refresh_if_new_data(spark, empty_base).first()
    assert (row.source_mark, row.target_mark, row.has_new_data, row.source_text) == (None, None, False, None)
    assert {r.table_name: r.mark for r in refresh.high_water_mark(spark, empty_base).collect()} == {
        "raw_ads": None, "house_served": None, "summary_log": None}


def test_no_serving_mark_refreshes_everything(spark, empty_base, tmp_path):
    base = data_dir("sf0.001")
    empty_log = spark.read.parquet(f"{empty_base}/summary_log.parquet")
    raw = spark.read.parquet(f"{base}/raw_ads.parquet")
    all_days = refresh.house_rows(raw, refresh.mark_column(empty_log))
    assert all_days.count() == refresh.house_rows(raw, None).count() > 0
