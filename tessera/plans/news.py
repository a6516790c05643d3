"""Batch jobs over news event records (``news_events``) and the country code list (``country_codes``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import regex as rx
from tessera.operators import joins
from tessera.session import table_path, work_dir
from tessera.sources.formats import read_xml, write_xml

URL_PATTERN = r"https://([^/]+)/([0-9]{8})/([^/]+)\.html"  # article URL: host, date, slug


def read_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, "news_events"))


def read_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, "country_codes"))


def lookup_join(spark: SparkSession, source_dir: str, max_side_rows: int = 1_000_000) -> DataFrame:
    """Each event with the name of its country code ('none' when null, empty or unknown).

    The code list is a map side input: a code with two names fails the job. It is broadcast only
    after its row count has been checked against ``max_side_rows``.
    """
    names = joins.unique_map_side(read_countries(spark, source_dir), "fips_cc", "human_name")
    names = joins.broadcast_if_small(names, max_side_rows)
    ev = read_events(spark, source_dir)
    j = ev.join(names, ev["action_geo_country_code"] == names["fips_cc"], "left")
    return j.select(
        "global_event_id",
        "sqldate",
        "actor1_name",
        F.col("action_geo_country_code").alias("country_code"),
        F.coalesce("human_name", F.lit("none")).alias("country_name"),
        "source_url",
    )


def country_event_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Event counts per country code, full-outer-joined with the country list, missing sides filled."""
    counts = (
        read_events(spark, source_dir)
        .where(F.col("action_geo_country_code").isNotNull())
        .groupBy(F.col("action_geo_country_code").alias("code"))
        .agg(F.count(F.lit(1)).alias("events"))
    )
    countries = read_countries(spark, source_dir).select(F.col("fips_cc").alias("code"), "human_name")
    out = joins.keyed_join(countries, counts, ["code"], "full", left_fill={"human_name": ""}, right_fill={"events": 0})
    return out.select("code", "human_name", F.col("events").cast("bigint").alias("events"))


def url_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Host, date and slug of article URLs that fully match :data:`URL_PATTERN`; others are dropped."""
    ev = read_events(spark, source_dir)
    m = rx.matches(ev, "source_url", URL_PATTERN, {"host": 1, "url_date": 2, "slug": 3})
    return m.select("global_event_id", "host", "url_date", "slug")


def news_xml_export(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    """Write events as XML (root ``events``, one ``event`` element per row) and read them back."""
    ev = read_events(spark, source_dir)
    output = output or work_dir(spark, "news_xml")
    write_xml(ev, output, root="events", record="event")
    return read_xml(spark, output, "event", schema=ev.schema).select(*ev.columns)
