"""Address books (``contact_entries``), football results (``match_records``) and word corpora
(``corpus_words``): co-grouping, masking, JSON parsing and keyed concatenation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import regex as rx
from tessera.operators import aggregates as agg
from tessera.session import table_path, work_dir
from tessera.sources.files import write_text

BOOKS = {"emails": "email", "phones": "phone", "addresses": "snailmail"}  # output list -> book name


def read_contacts(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, "contact_entries"))


def merge_contacts(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    """One record per name with its e-mails, phones and addresses (sorted, repeats kept).

    A co-group of the three books: one grouping by name with one conditional list per book. The
    merged records are written as JSON text lines and read back.
    """
    merged = merged_contacts_of(read_contacts(spark, source_dir))
    output = output or work_dir(spark, "merged_contacts")
    write_text(merged.select(F.to_json(F.struct(*merged.columns)).alias("value")), output)
    schema = "name string, emails array<string>, phones array<string>, addresses array<string>"
    back = spark.read.text(output).select(F.from_json("value", schema).alias("r"))
    return back.select("r.name", "r.emails", "r.phones", "r.addresses")


def merged_contacts_of(entries: DataFrame) -> DataFrame:
    """Co-group of ``book, name, value`` rows: per name, the sorted values of each book."""
    return entries.groupBy("name").agg(
        *[F.array_sort(F.collect_list(F.when(F.col("book") == b, F.col("value")))).alias(out) for out, b in BOOKS.items()]
    )


def contact_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many distinct names lack an e-mail, a phone or an address."""
    per_name = read_contacts(spark, source_dir).groupBy("name").agg(
        *[F.max(F.col("book") == b).alias(b) for b in BOOKS.values()]
    )
    return per_name.agg(
        F.count_if(~F.col("email")).alias("no_email"),
        F.count_if(~F.col("phone")).alias("no_phone"),
        F.count_if(~F.col("snailmail")).alias("no_address"),
    )


def mask_contact_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mask phone digits with '#' and the first e-mail local part with '***'."""
    c = read_contacts(spark, source_dir)
    masked = (
        F.when(F.col("book") == "phone", F.regexp_replace("value", "[0-9]", "#"))
        .when(F.col("book") == "email", rx.replace_first("value", r"[^@\s]+@", "***@"))
        .otherwise(F.col("value"))
    )
    return c.select("book", "name", masked.alias("masked"))


# ---------------------------------------------------------------------------------------------------
# Match results

MATCH_SCHEMA = "host array<string>, guest array<string>"  # [club, goals] pairs, read as text


def parse_matches(records: DataFrame) -> DataFrame:
    """Typed ``host_team, host_goals, guest_team, guest_goals`` from JSON lines; a bad line fails the job."""
    m = F.from_json("record", MATCH_SCHEMA, {"mode": "FAILFAST"})
    parsed = records.select(m.alias("m"))

    def pair_ok(p):
        return p.isNotNull() & (F.size(p) == 2) & F.get(p, 1).try_cast("int").isNotNull() & F.get(p, 0).isNotNull()

    ok = F.col("m").isNotNull() & pair_ok(F.col("m.host")) & pair_ok(F.col("m.guest"))
    checked = parsed.withColumn("m", F.when(ok, F.col("m")).otherwise(F.raise_error(F.lit("not a match record with host and guest pairs"))))
    return checked.select(
        F.get("m.host", 0).alias("host_team"),
        F.get("m.host", 1).cast("int").alias("host_goals"),
        F.get("m.guest", 0).alias("guest_team"),
        F.get("m.guest", 1).cast("int").alias("guest_goals"),
    )


def parse_match_records(spark: SparkSession, source_dir: str) -> DataFrame:
    return parse_matches(spark.read.parquet(table_path(source_dir, "match_records")))


def league_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """League points per club: 3 for a win, 1 for a draw, 0 for a loss, summed over all matches."""
    m = parse_match_records(spark, source_dir)
    hg, gg = F.col("host_goals"), F.col("guest_goals")
    sides = m.select(
        F.inline(
            F.array(
                F.struct(F.col("host_team").alias("team"), F.when(hg > gg, 3).when(hg == gg, 1).otherwise(0).alias("points")),
                F.struct(F.col("guest_team").alias("team"), F.when(gg > hg, 3).when(hg == gg, 1).otherwise(0).alias("points")),
            )
        )
    )
    return sides.groupBy("team").agg(F.sum("points").cast("bigint").alias("points"))


# ---------------------------------------------------------------------------------------------------
# Corpus words


def read_corpus(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, "corpus_words"))


def concat_per_key(spark: SparkSession, source_dir: str, min_length: int = 9) -> DataFrame:
    """For each word of at least ``min_length`` code points, its works sorted and joined by commas."""
    w = read_corpus(spark, source_dir).where(F.char_length("word") >= min_length)
    return w.groupBy("word").agg(F.array_join(F.array_sort(F.collect_set("corpus")), ",").alias("all_plays"))


def random_attach(
    spark: SparkSession, source_dir: str, exclude: str | None = None, seed: int = 7, groups: DataFrame | None = None
) -> DataFrame:
    """Attach to each numbered group a pseudo-random work (never ``exclude``) and a random word.

    Without a name in ``exclude``, the work whose name sorts first is the one left out.
    Groups default to the distinct ``corpus_date`` values of the corpus, numbered densely. Candidates
    are numbered with a distributed index (:func:`tessera.operators.aggregates.dense_index`), and each
    group draws an index from a seeded hash of its number; the pick is an equi-join on that index, so
    no candidate list is ever collected.
    """
    corpus = read_corpus(spark, source_dir)
    left_out = corpus.select(F.min("corpus")).scalar() if exclude is None else F.lit(exclude)
    works = agg.reuse(agg.dense_index(corpus.where(F.col("corpus") != left_out).select("corpus").distinct(), ["corpus"]))
    words = agg.reuse(agg.dense_index(corpus.select("word").distinct(), ["word"]))
    n_works = works.select(F.count(F.lit(1))).scalar()
    n_words = words.select(F.count(F.lit(1))).scalar()
    if groups is None:
        dates = agg.dense_index(corpus.select("corpus_date").distinct(), ["corpus_date"])
        groups = dates.select(F.col("idx").alias("group_id"))
    picks = groups.select(
        "group_id",
        F.pmod(F.xxhash64(F.lit(seed), F.lit("work"), "group_id"), n_works).alias("_wi"),
        F.pmod(F.xxhash64(F.lit(seed), F.lit("word"), "group_id"), n_words).alias("_di"),
    )
    out = picks.join(works.withColumnRenamed("idx", "_wi"), "_wi").join(words.withColumnRenamed("idx", "_di"), "_di")
    return out.select("group_id", "corpus", "word")
