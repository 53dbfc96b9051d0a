"""Plan properties: pruning, no Python in the core jobs, and stable results under any layout."""

from __future__ import annotations

import json
import re

from pyspark.sql import functions as F

from parcelframe.plans import ingest, refresh
from parcelframe.schema import AD_COLUMNS, RAW_SCHEMA
from parcelframe.sources.tables import ListingTables
from tests.conftest import TABLES, data_dir, rows_of
from tests.pages_fixture import districts_df, pages_df, runs_df


def _plan(df, capsys) -> str:
    """The formatted physical plan after running the query (the final adaptive plan)."""
    df.collect()
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_mark_prunes_day_partitions(spark, tmp_path, capsys):
    base = str(tmp_path)
    src = data_dir("sf0.01")
    spark.read.parquet(f"{src}/raw_ads.parquet").write.partitionBy("list_time").parquet(f"{base}/raw_ads.parquet")
    for t in TABLES:
        if t != "raw_ads":
            spark.read.parquet(f"{src}/{t}.parquet").write.parquet(f"{base}/{t}.parquet")
    plan = _plan(refresh.refresh_house(spark, base), capsys)
    scan = next(block for block in plan.split("\n\n") if "Scan parquet" in block and "raw_ads.parquet" in block)
    assert "PartitionFilters: [coalesce((list_time" in scan
    assert "ReadSchema: struct<ad_id:bigint,category:bigint,price:bigint,rooms:double,size:double" in scan
    assert rows_of(refresh.refresh_house(spark, base)) == rows_of(refresh.refresh_house(spark, src))


def test_core_jobs_stay_in_the_jvm(spark, capsys):
    base = data_dir("sf0.001")
    for df in (refresh.refresh_house(spark, base), refresh.refresh_house_analysis(spark, base),
               ingest.ingest_pages_to_raw(spark, base)):
        plan = _plan(df, capsys)
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
        assert re.search(r"\* (HashAggregate|Project|Filter)", plan)  # whole-stage generated code


def test_results_do_not_depend_on_partitioning_or_zone(spark):
    base = data_dir("odd")
    expected = rows_of(refresh.refresh_house_analysis(spark, base))
    before = (spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.session.timeZone"))
    try:
        for parts, zone in (("1", "America/New_York"), ("37", "Asia/Ho_Chi_Minh")):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert rows_of(refresh.refresh_house_analysis(spark, base)) == expected
            assert rows_of(ingest.ingest_pages_to_raw(spark, base)) == rows_of(ingest.ingest_pages_to_raw(spark, base))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before[0])
        spark.conf.set("spark.sql.session.timeZone", before[1])


def test_typed_ads_round_trip_through_pages(spark):
    """Raw rows written into page bodies come back unchanged through decoding and typing."""
    raw = ListingTables(spark, data_dir("sf0.001")).raw_ads().where(
        "ad_id IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)").limit(40)
    rows = raw.collect()
    ads = []
    for r in rows:
        d = r.asDict()
        d["list_time"] = int(d["list_time"].toordinal() - 719163) * 86_400_000
        ads.append({k: v for k, v in d.items() if v is not None and not (isinstance(v, float) and v != v)})
    body = json.dumps({"total": len(ads), "ads": ads}, default=str)
    pages = pages_df(spark, [(1, 13096, 1, 0, 200, body)])
    districts = districts_df(spark, areas=sorted({r.area_v2 for r in rows}))
    back = ingest.typed_ads(pages, runs_df(spark, quota=1000), districts).select(*AD_COLUMNS)
    expected = spark.createDataFrame(rows, RAW_SCHEMA).select(*AD_COLUMNS)
    exp = expected.select([F.nanvl(c, F.lit(None)).alias(c) if t.simpleString() == "double" else F.col(c)
                           for c, t in ((f.name, f.dataType) for f in RAW_SCHEMA.fields)])
    assert back.exceptAll(exp).count() == 0 and exp.exceptAll(back).count() == 0


def test_tables_in_json_read_with_declared_schemas(spark, tmp_path):
    from parcelframe.schema import TABLE_SCHEMAS
    src = data_dir("sf0.001")
    for t in TABLE_SCHEMAS:
        spark.read.parquet(f"{src}/{t}.parquet").write.json(f"{tmp_path}/{t}.json")
    as_json = ListingTables(spark, str(tmp_path), fmt="json")
    for t, schema in TABLE_SCHEMAS.items():
        assert as_json.table(t).schema == schema
    from parcelframe.operators.marks import mark_column
    got = refresh.house_analysis_rows(as_json.raw_ads(), mark_column(as_json.summary_log()))
    assert rows_of(got) == rows_of(refresh.refresh_house_analysis(spark, src))
