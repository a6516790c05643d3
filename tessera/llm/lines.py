"""Removal of lines that repeat across documents, exactly or with small changes, in DataFrame functions only.

Each line is cut into lower-cased words, and some of its runs of three words are its keys, chosen by their hashes.
Lines that share a key, and have about the same words, are candidates; the edit distance of their word sequences
decides. All but the shortest lines must share two keys to be alike, so those that share one by chance go first. Where
many lines share a key, they must also share another one, or a word that is rare among them. Of each connected group of
lines, the first occurrence stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.steps import join_stored, linked_groups, read, stored

#: Keys per line, at most on average. An edit touches at most three runs of three words, so lines of six words or more
#: with a fifth of them changed still share a run, and half of all their runs on average. Lines of up to KEYS + 2 words
#: have all their runs as keys, so none is missed; longer ones choose runs by hash alone, and so choose the same ones.
KEYS = 18
#: Letters of a run up to which longer lines choose it only a fifth as often: runs of short words stand in many lines.
SHORT_RUN = 11
#: Letters and gaps per word from which on so few of a longer line's runs are short that it chooses enough of them.
LONG_WORDS = 5.5
#: Lines per key from which on the key counts only together with a second key or word.
LARGE = 300
#: Longs that note which words a line has an odd number of times, by hash. An edit changes two of their bits at most,
#: so lines that differ in more bits than that need no comparison.
ODDS = 4
#: Word codes are characters below those that UTF-16 sets aside.
CODES = 55000


def words_of(line: Column) -> Column:
    """Lower-cased runs of letters, marks and digits."""
    return F.array_remove(F.split(F.lower(line), r"[^a-z\p{L}\p{M}\p{N}]+"), "")


def runs_of(n: Column, least_words: int) -> tuple[Column, Column]:
    """How many runs of three words, and how many of two, a line of ``n`` words has.

    A changed word can leave no run of a five-word line whole, so these also have runs of two, as have lines of four
    words, which may lack one of five. Of shorter lines, only equal ones are alike, and they have none.
    """
    return F.when(n >= max(5, least_words), n - 2).otherwise(0), F.when(n.between(max(4, least_words), 5), n - 1).otherwise(0)


def sharing_two(similar: int) -> int:
    """Number of words from which on a line shares two runs of three, or one twice, with every line like it."""
    return max(n for n in range(1, 10_000) if n - 2 - 3 * (n * (100 - similar) // 100) < 2) + 1


def spelled(words: Column) -> Column:
    """A string with one character per word, so that edits of characters are edits of words."""
    code = F.transform(words, lambda w: F.lpad(F.hex(F.pmod(F.xxhash64(w), F.lit(CODES))), 4, "0"))
    return F.decode(F.unhex(F.array_join(code, "")), "UTF-16BE")


def remove_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = 1, similar: int = 80
) -> DataFrame:
    """Drop from each text the lines that an earlier document, or an earlier line of its own, already has.

    Lines are linked if they have the same words, or if the edit distance of their words is at most
    ``100 - similar`` percent of the longer line's words. The first line of a group, by document id and place,
    stays. Nearly all links are found if ``similar`` is 80 or more, and fewer below. Lines without a
    word, and those of fewer than ``least_words``, always stay. Adds ``n_lines`` and ``n_removed`` to the
    columns of ``docs``, which replace columns of those names. A null text stays null, and a text that loses
    all its lines becomes empty. Rows that repeat an id lose the same lines; rows with a null id are left as
    they are.
    """
    own = docs.select(F.col(id_col).alias("id"), F.col(f"`{text_col}`").alias("text")).where("id is not null")

    cut = own.select("id", F.posexplode(F.split("text", "\n")).alias("place", "line"))
    words = cut.select("id", "place", F.length("line").alias("length"), words_of(F.col("line")).alias("words"))
    named = F.when(F.size("words") >= max(1, least_words), F.xxhash64("words")).alias("node")
    # one row per line, and one per chosen run; a filter on words would cut every line again, so none stands here
    threes, twos = runs_of(F.size("words"), least_words)
    # runs are numbered, and their words looked up, as copying the words into each run takes longer
    rows = words.select("id", "place", "length", "words", named, F.size("words").alias("n"), F.posexplode_outer(F.array_repeat(F.lit(0), threes + twos)).alias("at", "_"))
    threes, _ = runs_of(F.col("n"), least_words)
    begin = F.when(F.col("at") < threes, F.col("at")).otherwise(F.col("at") - threes)
    run = [F.get("words", begin), F.get("words", begin + 1), F.when(F.col("at") < threes, F.get("words", begin + 2)).otherwise("")]
    key = F.xxhash64(*run)
    short = (F.col("n") > KEYS + 2) & (F.length(run[0]) + F.length(run[1]) + F.length(run[2]) <= SHORT_RUN)
    chosen = F.pmod(key, F.lit(1 << 20)) * (F.col("n") - 2) * F.when(short, 5).otherwise(1) < KEYS << 20
    two = (F.col("n") >= sharing_two(similar)) & ((F.col("n") <= KEYS + 2) | (F.col("length") >= F.col("n") * LONG_WORDS))
    rows = rows.select("id", "place", "node", "n", two.alias("two"), F.coalesce("at", F.lit(0)).alias("at"), F.when(F.col("at") >= 0, F.when(chosen, key)).alias("key"))
    rows = stored(rows.where("at = 0 or key is not null"), "lines").where("node is not null")
    lines = rows.where("at = 0").select("id", "place", "node")
    nodes = stored(lines.groupBy("node").agg(F.min(F.struct("id", "place")).alias("first")), "distinct-lines")
    # dealt by key first, so that the largest table of all is shuffled once for both steps
    keyed = rows.where("key is not null").select("key", "node", "n", "two", "at").repartition("key")
    # most keys stand in one line only, and go before anything else is done with them
    same, by_size, own = Window.partitionBy("key"), Window.partitionBy("key").orderBy("n"), Window.partitionBy("node")
    keyed = keyed.select("*", F.min("node").over(same).alias("low"), F.max("node").over(same).alias("high")).where("low < high")
    once = F.min("two") & (F.min("at") == F.max("at"))
    keyed = keyed.groupBy("key", "node").agg(F.min("n").alias("n"), once.alias("two"))
    # only lines with as many words, but for a fifth, can be alike
    keyed = keyed.withColumn("less", F.lag("n").over(by_size)).withColumn("more", F.lead("n").over(by_size))
    keyed = keyed.where(f"less * 100 >= n * {similar} or n * 100 >= more * {similar}").select("key", "node", "two")
    keyed = stored(keyed, "shared-runs")  # frees the disk of the largest shuffle
    # lines that share one key by chance go, and then keys that are left with one line
    for _ in range(2):
        keyed = keyed.withColumn("keys", F.count(F.lit(1)).over(own)).where("keys > 1 or not two")
        keyed = keyed.withColumn("lines", F.count(F.lit(1)).over(same)).where("lines > 1")
    keyed = stored(keyed.select("key", "node", F.min("two").over(own).alias("two"), "lines"), "likely-runs")

    wanted = nodes.join(keyed.select("node").distinct(), "node").select("first.id", "first.place")
    known = join_stored(cut, stored(wanted, "near-lines"), ["id", "place"], "left_semi").select(words_of(F.col("line")).alias("words"))
    known = known.select(F.xxhash64("words").alias("node"), spelled(F.col("words")).alias("spelled"))
    known = stored(known.dropDuplicates(["node"]), "spelled-lines")  # repeated ids can give a line twice
    codes = known.select("node", F.explode(F.split("spelled", "")).alias("word"))
    bit = F.pmod(F.ascii("word"), F.lit(64 * ODDS))
    odd = [F.bit_xor(F.expr(f"if(bit div 64 = {i}, shiftleft(1L, bit % 64), 0L)")).alias(f"o{i}") for i in range(ODDS)]
    facts = codes.select("node", bit.alias("bit")).groupBy("node").agg(F.count(F.lit(1)).alias("n"), *odd)
    facts = stored(facts.select("node", F.struct("n", *(f"o{i}" for i in range(ODDS))).alias("facts")), "line-facts")

    # alike lines that share only crowded keys share two of them
    large = keyed.where(F.col("lines") > LARGE)
    other = large.select("node", F.col("key").alias("other"))
    both = large.join(other, "node").where("key < other").select(F.xxhash64("key", "other").alias("key"), "node")
    # or they need not share two. Each has the other's words but for a fifth: one of its rarest fifth, and one more, is shared
    crowded = large.where("not two").select("key", "node").join(known, "node")
    crowded = crowded.select("key", "node", F.explode(F.array_distinct(F.split("spelled", ""))).alias("word"), F.length("spelled").alias("n"))
    crowded = stored(crowded, "crowded-runs")
    common = crowded.groupBy("key", "word").agg(F.count(F.lit(1)).alias("common"))
    rarest = Window.partitionBy("key", "node").orderBy("common", "word")
    split = crowded.join(common, ["key", "word"]).withColumn("rank", F.row_number().over(rarest))
    split = split.where("rank <= n div 4 + 1 and common > 1").select(F.xxhash64("key", "word").alias("key"), "node")
    keyed = stored(keyed.where(F.col("lines") <= LARGE).select("key", "node").union(both).union(split), "line-keys")

    def near(a: str, b: str) -> str:
        apart = " + ".join(f"bit_count({a}.o{i} ^ {b}.o{i})" for i in range(ODDS))
        longer = f"greatest({a}.n, {b}.n)"
        return f"least({a}.n, {b}.n) * 100 >= {longer} * {similar} and ({apart}) * 50 <= {longer} * {100 - similar}"

    def confirm(pairs: DataFrame) -> DataFrame:
        both = pairs.join(known.select(F.col("node").alias("a"), F.col("spelled").alias("x")), "a")
        both = both.join(known.select(F.col("node").alias("b"), F.col("spelled").alias("y")), "b")
        most = F.expr(f"cast(greatest(length(x), length(y)) * {100 - similar} div 100 as int)")
        return both.withColumn("most", most).where("levenshtein(x, y, most) >= 0").select("a", "b")

    groups = linked_groups(keyed, facts, near, confirm)
    grouped = nodes.join(groups, "node", "left").select("node", "first", F.coalesce("component", "node").alias("group"))
    kept = grouped.join(grouped.groupBy("group").agg(F.min("first").alias("kept")), "group").select("node", "kept")
    dropped = lines.join(kept, "node").where("id <> kept.id or place <> kept.place")
    dropped = stored(dropped.groupBy("id").agg(F.collect_set("place").alias("places")), "dropped-lines")

    columns = [F.col(f"row.`{c}`") for c in docs.columns if c.lower() not in ("n_lines", "n_removed", text_col.lower())]
    whole = join_stored(docs.select(F.col(id_col).alias("id"), F.struct("*").alias("row")), dropped, "id", "left")
    text = F.col(f"row.`{text_col}`")
    places = F.coalesce("places", F.array().cast("array<int>"))
    parts = F.split(text, "\n")
    left = F.filter(parts, lambda line, i: ~F.array_contains(places, i))
    return whole.select(
        *columns,
        F.when(F.size(places) == 0, text).otherwise(F.array_join(left, "\n")).alias(text_col),
        F.greatest(F.size(parts), F.lit(0)).alias("n_lines"),
        F.size(places).alias("n_removed"),
    )


def distinct_line_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that an earlier one has."""
    return remove_repeated_lines(read(spark, folder, "documents"))
