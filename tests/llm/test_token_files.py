"""Token files read back and compared with the tokenizer itself, on texts made up here."""

import os
import zlib

import numpy as np
import pytest

from tessera.llm import token_files, token_ids
from tessera.session import work_dir

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = [
    None, "", " \t\n", "Plain words, and more words.", "a<|endoftext|>b <|EndOfText|> ends.", "it's 'quoted' DON'T #2 ## #",
    "é é ́x １２ 你好,世界 a b c", "İstanbul ΑΣ. Straße 😀😀!", "x" * 5000, " ".join(f"word{i}." for i in range(300_000)),
]


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(PATH)


def test_files_hold_the_tokenizers_ids_in_order(spark, tokenizer):
    texts = {3 * i - 9: t for i, t in enumerate(TEXTS)}
    rows = [*texts.items(), (None, "no key"), (0, "repeated key"), (0, "repeated key")]
    docs = spark.createDataFrame([(t, i, "clash") for i, t in rows], "text string, doc_id long, ids string")
    folder = work_dir(spark, "token-files")
    token_files.write_token_files(docs, folder, PATH, file_bytes=2000)
    ids = [(i, [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2]) for i, t in rows]
    got = token_files.read_token_files(spark, folder, with_ids=True).collect()
    assert sorted(((r.doc_id, r.ids) for r in got), key=repr) == sorted(ids, key=repr)
    assert all(r.n_tokens == len(r.ids) and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in got)
    got.sort(key=lambda r: (r.file, r.start))
    keys, ends = [r.doc_id for r in got], {}
    assert keys[0] is None and keys[1:] == sorted(keys[1:]) and got[-1].file > 0
    for r in got:
        assert r.start == ends.get(r.file, 0)
        ends[r.file] = r.start + r.n_tokens
    some = token_files.read_token_files(spark, folder, [0, 3, 4, -(2**60)]).collect()
    assert sorted(r.doc_id for r in some) == [0, 0, 0, 3]


def test_an_empty_table_gives_no_documents(spark):
    folder = work_dir(spark, "token-files")
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), folder, PATH)
    assert token_files.read_token_files(spark, folder).count() == 0


def test_index_places_keys_without_gaps():
    draw = np.random.default_rng(1)
    keys = np.sort(draw.choice(10**12, 5000, replace=False)) - 10**11
    lengths = draw.integers(1, 9, 5000)
    tokens = np.arange(lengths.sum(), dtype="<u2")
    data = tokens.tobytes() + token_files.TokenFile.index_of(keys, lengths, 0, 2 * len(tokens)) + b"\2\0"
    file = token_files.TokenFile(data)
    assert sorted(file.places(token_files.fingerprints(keys)).tolist()) == list(range(5000))
    assert (np.sort(token_files.keys_of(file.prints.view("<u8"))) == keys).all()
    rows, copies = file.rows(keys)
    assert rows.tolist() == list(range(5000)) and (copies == 1).all() and file.ids(17).tolist() == tokens[lengths[:17].sum() :][: lengths[17]].tolist()
    assert not file.rows(keys[:100] + 10**13)[1].any()


def test_words_are_kept_within_bounds(tokenizer, monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(token_ids, "KEPT_WORDS", 50)
    found = token_ids.TextTokenizer(tokenizer.to_str(), 1)
    for text in (" ".join(f"n{i}" for i in range(200)), "n1 n2 new"):
        ((_, _, ids, _),) = found.encode(pa.array([text]))
        assert ids.tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
