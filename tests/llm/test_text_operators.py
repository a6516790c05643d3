"""Operators for training text on small rows made up here, checked by brute force or by hand."""

import os
import random
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm import jaccard, languages, leaks, lines, packing, pages, passages, shards, steps, suffixes, urls, vectors

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed, n, letters="abcdefgh"):
    draw = random.Random(seed)
    return ["".join(draw.choices(letters, k=draw.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, a shared passage, odd texts and an extra column named like an output."""
    base, other = words(1, 120), words(2, 150)
    texts = [
        " ".join(base), " ".join(base), " ".join([*base[:60], "new", *base[61:]]), " ".join(other),
        " ".join([*words(3, 30), *base[:90], *words(4, 30)]), None, "", "   ", "one two", "ONE two", "é ü", "x " * 900,
    ]
    rows = [(i, t, None, "s", 0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).withColumn("component_id", F.lit("clash"))


def test_jaccard_groups_equal_brute_force(docs):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.near_duplicate_sets(docs, words=4, similar=85).collect()}
    sets = {}
    for r in docs.collect():
        w = (r.text or "").lower().split()
        sets[r.doc_id] = {tuple(w[i : i + 4]) for i in range(len(w) - 3)} if len(w) >= 4 else {tuple(w)} if w else set()
    group = {d: d for d in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and len(sets[a] & sets[b]) * 100 >= 85 * len(sets[a] | sets[b]):
                old = group[b]
                group = {d: group[a] if g == old else g for d, g in group.items()}
    assert got == {d: (len(s), group[d]) for d, s in sets.items()}


def test_passages_equal_brute_force(docs):
    length = 100
    data = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    seen = {}
    for d in data.values():
        for i in range(len(d) - length + 1):
            seen[d[i : i + length]] = seen.get(d[i : i + length], 0) + 1
    for r in passages.remove_repeated_passages(docs, length=length).collect():
        d, gone = data[r.doc_id], set()
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone.update(range(i, i + length))
        assert bytes(r.left) == bytes(b for i, b in enumerate(d) if i not in gone)
        assert sum(s.end - s.begin for s in r.spans) == len(gone) and r.n_bytes == len(d)


def test_suffix_array_orders_all_suffixes():
    draw = np.random.default_rng(5)
    for _ in range(100):
        text = draw.integers(97, 97 + int(draw.integers(1, 4)), int(draw.integers(1, 60))).astype(np.uint8)
        whole = text.tobytes()
        assert suffixes.suffix_array(text, 100).tolist() == sorted(range(len(whole)), key=lambda i: whole[i:])


def test_repeated_lines_keep_their_first_occurrence(spark):
    line = " ".join(words(8, 60))
    changed = line.replace(line.split()[30], "other", 1)
    rows = [(1, f"{line}\nshort one"), (2, f"Short one\n{line.upper()}!"), (3, None), (4, ""), (None, line), (5, f"{changed}\nkept words that stand only here")]
    got = {r.doc_id: (r.text, r.n_removed) for r in lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1] == (rows[0][1], 0) and got[2] == ("", 2) and got[3] == (None, 0) and got[4] == ("", 0)
    assert got[None] == (line, 0) and got[5][0].endswith("kept words that stand only here")


def test_short_lines_are_removed_if_they_repeat(spark):
    texts = ["all rights reserved\n\n---\n這是一個很長的句子沒有空格", "All rights reserved.\n\n---\nall rights", "這是一個很長的句子沒有空格\none two three four", "one two three four five"]
    got = lines.remove_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [r.text for r in got.orderBy("doc_id").collect()] == [texts[0], "\n---\nall rights", "one two three four", ""]


def test_lines_with_a_fifth_of_their_words_changed_are_removed(spark):
    draw, rows = random.Random(40), []
    for size in (5, 6, 9, 10, 14, 15, 20, 55, 120):
        for i in range(20):
            line = words(size * 100 + i, size, "abcdefghijklmnop")
            changed = list(line)
            for at in draw.sample(range(size), size // 5):
                changed[at] = "changed"
            rows += [(len(rows), " ".join(line)), (len(rows) + 1, " ".join(changed))]
    got = lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).where("n_removed = 1")
    assert {r.doc_id for r in got.collect()} == set(range(1, len(rows), 2))


def test_lines_with_one_common_phrase_are_not_compared(spark, monkeypatch):
    """Lines that share only a phrase need no comparison, and long or repetitive lines like each other are still found."""
    steps_rows = {}

    def noted(df, name):
        steps_rows.setdefault(name, out := steps.stored(df, name))
        return out

    phrase = "under these conditions".split()
    rows = [(i, " ".join([*words(i, 7, "abcdefghijklmnop"), *phrase, *words(i + 5000, 7, "abcdefghijklmnop")])) for i in range(400)]
    rows += [(400, "again " * 12), (401, "again " * 11 + "twice")]
    monkeypatch.setattr(lines, "stored", noted)
    got = lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).where("n_removed > 0")
    assert [r.doc_id for r in got.collect()] == [401]
    assert steps_rows["near-lines"].count() < 100


def test_pipeline_hands_texts_to_workers_in_small_batches(spark, tmp_path, monkeypatch):
    def sizes(spark, docs, sf_dir):
        return docs.mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"bytes": [b.nbytes]}) for b in batches), "bytes long")

    spark.range(400).selectExpr("id as doc_id", "repeat('some text ', 10000) as text").coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("sizes", sizes)])
    assert corpus_pipeline.run(spark, str(tmp_path)).agg(F.max("bytes")).first()[0] < 2 * corpus_pipeline.BATCH_BYTES


def test_packing_fills_sequences_with_the_tokenizers_ids(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, texts = Tokenizer.from_file(path), {r.doc_id: r.text or "" for r in docs.collect()}
    rows = packing.pack_documents(docs, path, capacity=256, with_ids=True).collect()
    ids = {d: [] for d in texts}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(ids[r.doc_id]) and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        ids[r.doc_id] += r.ids
    assert ids == {d: [*tokenizer.encode(t, add_special_tokens=False).ids, 1] for d, t in texts.items()}
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 256


def test_leaks_are_found_whole_and_changed(spark):
    item, other = words(11, 40), words(12, 30)
    changed = [*item[:10], "x", *item[11:25], "y", *item[26:]]
    texts = [" ".join([*words(20, 50), *item, *words(21, 9)]), " ".join(changed), " ".join(item[:20]), None, "", " ".join(words(22, 300))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(item)), (8, " ".join(other)), (9, None), (10, "too short")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): round(r.similarity, 3) for r in leaks.find_items(docs, items).collect()}
    assert got == {(0, 7): 1.0, (1, 7): 0.95}
    assert leaks.find_items(docs, items.limit(0)).count() == 0


def test_leaks_with_the_same_words_are_all_found(spark):
    item = " ".join(words(13, 40))
    docs = spark.createDataFrame([(i, " ".join([*words(i, 30), item])) for i in range(3)], "doc_id long, text string")
    items = spark.createDataFrame([(1, item), (2, item.upper())], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in leaks.find_items(docs, items).collect()} == {(d, i) for d in range(3) for i in (1, 2)}


def test_leaks_leave_a_task_as_plain_numbers():
    """Windows of words are compared where they are read, since they take far more room than the matches."""
    item, changed = words(13, 40), words(13, 40)
    changed[5:13] = words(14, 8)
    texts_of = [" ".join([*words(1, 30), *some, *words(2, 30)]) for some in (item, changed)]
    hashes = leaks.words_by_size([(1, " ".join(item))], 5)[40][0][1]
    index = leaks.Items({40: np.stack([hashes])}, 0.2)
    found = list(leaks.matching_windows(iter([pa.record_batch({"doc_id": [0, 1], "text": texts_of})]), index))
    assert {d for batch in found for d in batch.column(0).to_pylist()} >= {0}
    assert all(pa.types.is_integer(field.type) for batch in found for field in batch.schema)


def test_leaks_with_a_fifth_of_their_words_changed(spark):
    """Items of every size are found nearly always, also the short ones that may not change at all."""
    draw, items, rows = random.Random(6), [], []
    for size in (2, 4, 5, 12, 40, 120, 300):
        for i in range(40 if size > 4 else 5):
            item = words(size * 1000 + i, size, "abcdefghijklmnop")
            items.append((len(items), " ".join(item)))
            for at in draw.sample(range(size), size // 5):
                item[at] = "changed"
            rows.append((len(rows), " ".join([*words(i, 20, "qrst"), *item, *words(i + 1, 20, "qrst")])))
    docs, items = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id for r in leaks.find_items(docs, items, least_words=2).collect() if r.doc_id == r.item_id}
    assert found >= set(range(10))
    for first in range(10, len(rows), 40):
        assert len(found & set(range(first, first + 40))) >= 36


def test_vectors_link_as_by_brute_force(spark):
    draw = np.random.default_rng(3)
    base = draw.standard_normal((60, 64))
    rows = [*base, base[0], base[1] + 0.05 * draw.standard_normal(64), base[1] * 3]
    odd = [None, [0.0] * 64, [float("nan")] * 64, [1.0, 2.0]]
    table = [(i, r if r is None or isinstance(r, list) else r.tolist()) for i, r in enumerate([*rows, *odd])]
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vectors.near_duplicate_vectors(spark.createDataFrame(table, "vec_id long, embedding array<double>")).collect()}
    assert got[0] == (1, 0, True) and got[60] == (1, 0, False)
    assert got[1] == (2, 1, True) and got[61] == (2, 1, False) and got[62] == (2, 1, False)
    assert all(got[i] == (0, i, True) for i in [*range(2, 60), *range(63, 67)])


def test_pages_without_their_surroundings(spark):
    html = (
        "<html><head><title>T</title></head><body><nav><a href=/>Home</a></nav><div class='ad'>Buy this now, it is cheap</div>"
        "<article><h1>A &amp; B</h1><p>One <b>bo</b>ld\n word.<p>Ti.<script>var p = '</p>';</script><section class=comments><p>Nice post</p></section>"
        "</article><footer>&copy; all</footer>"
    )
    table = spark.createDataFrame([(1, html), (2, None), (3, "")], "page_id long, html string")
    assert {r.page_id: r.text for r in pages.extract_main_text(table).collect()} == {1: "A & B\nOne bold word.\nTi.", 2: "", 3: ""}


def test_article_text_stays_beside_links_and_odd_names(spark):
    menu = "<nav><a href=/>Home</a></nav>"
    cases = {
        f"{menu}<article><h1>Storm hits coast</h1><p>Roofs came off.</p></article>": "Storm hits coast\nRoofs came off.",
        "<article><p><a href=/x>See the map</a></p><p>It was cold.</p></article>": "See the map\nIt was cold.",
        "<article><section id='social-history'><p>People met in halls.</p></section><p class='share-price'>Up 5 %.</p></article>": "People met in halls.\nUp 5 %.",
        "<article><p>Some text here.</p><button>Click me</button><div class='share-buttons'>Tell friends</div></article>": "Some text here.",
        "<article><p>Words.</p><div class='related-posts'>More to read</div><div class='site-nav'>All pages</div></article>": "Words.",
        "<p>" + "long " * 200_000 + "</p>": ("long " * 200_000).strip(),
    }
    table = spark.createDataFrame([(i, html, "clash") for i, html in enumerate(cases)], "page_id long, html string, text string")
    got = {r.page_id: r.text for r in pages.extract_main_text(table).collect()}
    assert got == dict(enumerate(cases.values()))
    assert pages.extract_main_text(table.limit(0)).count() == 0


def test_one_vector_alone_and_none(spark):
    table = spark.createDataFrame([(5, [0.5, 1.0]), (6, [0.5, 1.0])], "vec_id long, embedding array<double>")
    one = vectors.near_duplicate_vectors(table.where("vec_id = 5")).collect()
    assert [(r.vec_id, r.n_links, r.component_id, r.kept) for r in one] == [(5, 0, 5, True)]
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in vectors.near_duplicate_vectors(table).collect()) == [(5, 1, 5), (6, 1, 5)]
    assert vectors.near_duplicate_vectors(table.limit(0)).count() == 0


def test_url_rules(spark):
    cases = {
        "http://a.Example.ORG/es/x": "block", "http://example.org/en/12?q": "block", "https://example.org/en/2": "allow",
        "http://badexample.org/es/": "allow", "http://x.com/de/": "block", "http://x.com": "allow", "x.com/de/": "allow", "": "allow", None: "allow",
    }
    rules = spark.createDataFrame(urls.RULES, "host string, path string, verdict string")
    table = spark.createDataFrame([(u,) for u in cases], "url string")
    got = urls.filter_urls(table, rules).collect()
    assert {r.url: r.verdict for r in got} == cases
    assert {r.url: r.rule for r in got}["http://badexample.org/es/"] == "org/"
    assert {r.verdict for r in urls.filter_urls(table, rules.limit(0)).collect()} == {"allow"}


def test_shards_move_only_into_the_new_one(docs):
    rows = shards.assign_shards(docs, shards.shard_tree(8), shards.shard_tree(9)).collect()
    assert all(r.grown_shard in (r.shard, 8) for r in rows)
    for s in range(8):
        assert sorted(r.slot for r in rows if r.shard == s) == list(range(sum(r.shard == s for r in rows)))


def test_languages_of_texts_not_learned_from(spark):
    # made-up languages: one writes with the first letters of the alphabet, the other with the last
    rows = [(i, " ".join(words(i, 40, ("abcdefg", "stuvwxyz")[i % 2])), ("first", "last")[i % 2]) for i in range(60)]
    docs = spark.createDataFrame([*rows, (97, None, "last"), (98, "12 !", None), (99, "", "first")], "doc_id long, text string, lang string")
    profiles = languages.learn_profiles(docs.where("doc_id < 40"))
    got = {r.doc_id: r.lang_pred for r in languages.identify_languages(docs, profiles).collect()}
    assert all(got[i] == lang for i, _, lang in rows) and [got[i] for i in (97, 98, 99)] == ["und"] * 3


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    item = " ".join(words(30, 40))
    base = words(31, 90)
    texts = [" ".join(base), " ".join([*base[:40], "zz", *base[41:]]), f"clean text here\n{item}", " ".join(words(32, 80)), None, "123"]
    docs = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in enumerate(texts)], DOCS)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == {0, 3}


def test_empty_tables(docs):
    none = docs.limit(0)
    assert jaccard.near_duplicate_sets(none).count() == 0
    assert lines.remove_repeated_lines(none).count() == 0
    assert passages.remove_repeated_passages(none).count() == 0
    assert languages.identify_languages(none, languages.learn_profiles(none)).count() == 0
    assert packing.pack_documents(none, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).count() == 0


def test_stored_steps_leave_no_shuffle_files(spark):
    def shuffle_files():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {files.apply(i).getName() for i in range(files.size()) if files.apply(i).getName().startswith("shuffle_")}

    before = shuffle_files()
    frame = spark.range(1000).repartition(4).groupBy((F.col("id") % 10).alias("k")).count()
    counts = steps.stored(frame, "counts")
    for _ in range(50):  # files are removed in the background
        if not (left := shuffle_files() - before):
            break
        time.sleep(0.1)
    assert not left and counts.count() == 10
