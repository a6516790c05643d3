"""Sources and sinks on small inputs built by the tests."""

import bz2
import gzip
import io
import os
import zlib

import pyarrow.parquet as pq
import pytest

from tessera.sources import  tables


def test_work_dir_is_fresh_and_shared(spark):
    from tessera.session import work_dir

    base = spark.sparkContext.getCheckpointDir()
    a, b = work_dir(spark, "job"), work_dir(spark, "job")
    assert a != b and a.startswith(base) and b.startswith(base)


def test_lookup_join_fails_on_a_code_with_two_names(spark, tmp_path):
    import pytest

    from tessera.plans import news

    events = spark.createDataFrame(
        [(1, 20240101, "A", "XX", "https://h.example/20240101/a.html"), (2, 20240102, None, None, "http://h.example/x")],
        "global_event_id long, sqldate long, actor1_name string, action_geo_country_code string, source_url string",
    )
    events.write.parquet(str(tmp_path / "news_events.parquet"))
    good = spark.createDataFrame([("XX", "Exland")], "fips_cc string, human_name string")
    good.write.parquet(str(tmp_path / "country_codes.parquet"))
    rows = {r.global_event_id: r.country_name for r in news.lookup_join(spark, str(tmp_path)).collect()}
    assert rows == {1: "Exland", 2: "none"}
    bad_dir = tmp_path / "dup"
    events.write.parquet(str(bad_dir / "news_events.parquet"))
    good.unionByName(spark.createDataFrame([("XX", "Other")], good.schema)).write.parquet(str(bad_dir / "country_codes.parquet"))
    with pytest.raises(Exception):
        news.lookup_join(spark, str(bad_dir)).collect()


def test_copied_table_keeps_required_columns(spark, tmp_path):
    schema = "station bigint not null, name string, at struct<day: int not null, hour: int> not null"
    source = spark.createDataFrame([(1, None, (3, None)), (2, "north", (4, 5))], schema)
    copy = tables.copy_table(spark, source, str(tmp_path / "copy"))
    assert sorted(copy.collect()) == sorted(source.collect())
    (file, *_) = (tmp_path / "copy").glob("part-*.parquet")
    fields = pq.read_schema(file)
    assert [(f.name, f.nullable) for f in fields] == [("station", False), ("name", True), ("at", False)]
    assert [f.nullable for f in fields.field("at").type] == [False, True]
