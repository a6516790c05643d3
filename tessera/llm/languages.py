"""Language identification by rank-order profiles of letter n-grams.

A language's profile is the list of its most frequent letter n-grams of one to three characters, from a
bounded sample of labelled documents. A document's own most frequent n-grams are ranked the same way, and
the language whose profile has them least out of place wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.steps import read
from tessera.operators.aggregates import top_per_key
from tessera.session import ship_package

UNKNOWN = "und"
_GAP = 0x1FFFFF  # stands for a run of characters that aren't letters


def _letters() -> np.ndarray:
    """Which code points of the first 0x30000 are letters; later ones hold none but rare ideographs."""
    return np.array([chr(c).isalpha() for c in range(0x30000)], dtype=bool)


class Ranker:
    """Ranks the n-grams of texts; made once per task, as it holds a table of letters."""

    def __init__(self, size: int):
        self.size, self.letter = size, _letters()

    def grams(self, text: str) -> np.ndarray:
        """Codes of all n-grams of one to three letters; the edge of a word counts as a character."""
        points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.int64)
        known = self.letter[np.minimum(points, len(self.letter) - 1)]
        if not known.any():
            return points[:0]
        points = np.concatenate([[_GAP], np.where(known, points, _GAP), [_GAP]])
        inside = points != _GAP
        points = points[np.concatenate([[True], inside[1:] | inside[:-1]])]
        inside = points != _GAP
        pairs = (points[:-1] << 21) | points[1:]
        triples = (pairs[:-1] << 21) | points[2:]
        return np.concatenate([points[inside], pairs, triples[inside[1:-1]]])

    def profile(self, text: str) -> np.ndarray:
        """Codes of the most frequent n-grams, the most frequent first, equal counts by code."""
        codes, counts = np.unique(self.grams(text), return_counts=True)
        return self.top(codes, counts)

    def top(self, codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        if len(codes) > self.size:
            least = np.partition(counts, -self.size)[-self.size]
            codes, counts = codes[counts >= least], counts[counts >= least]
        return codes[np.argsort(-counts, kind="stable")][: self.size]


def learn_profiles(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", size: int = 400, per_language: int = 500
) -> dict[str, np.ndarray]:
    """One profile per value of ``lang_col``: codes of its ``size`` most frequent n-grams.

    Learns from at most ``per_language`` documents of each language, drawn by a hash of their id; the drawn
    documents are read whole. Rows without a text or language are left out.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    rows = rows.where("lang is not null and text is not null and id is not null")
    drawn = top_per_key(rows.select("id", "lang"), ["lang"], [F.xxhash64("id"), F.col("id")], per_language).select("id")
    sample = rows.join(F.broadcast(drawn.distinct()), "id", "left_semi")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranker, found = Ranker(size), {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                codes, counts = np.unique(ranker.grams(text), return_counts=True)
                own = found.setdefault(lang, {})
                for c, n in zip(codes.tolist(), counts.tolist(), strict=True):
                    own[c] = own.get(c, 0) + n
        for lang, own in found.items():
            codes = pa.array(list(own), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(own), pa.string()), codes, pa.array(list(own.values()), pa.int64())], ["lang", "gram", "n"]
            )

    counted = sample.select("lang", "text").mapInArrow(count, "lang string, gram long, n long")
    totals = counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    profiles: dict[str, list[int]] = {}
    for r in top_per_key(totals, ["lang"], [F.desc("n"), F.col("gram")], size).orderBy("lang", F.desc("n"), "gram").collect():
        profiles.setdefault(r["lang"], []).append(r["gram"])
    return {lang: np.array(grams, dtype=np.int64) for lang, grams in profiles.items()}


def identify_languages(docs: DataFrame, profiles: dict[str, np.ndarray], text_col: str = "text", size: int = 400) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``docs``, whose columns of those names are replaced.

    The score is 1 for a text whose ranks equal the profile's and 0 for one that shares no n-gram with any.
    A null text, or one without a letter, is ``und`` with score 0, as is every text if no profile was
    learned. Equal distances go to the first language by name.
    """
    ship_package(docs.sparkSession)
    names = sorted(profiles)
    grams = np.unique(np.concatenate([profiles[n] for n in names])) if names else np.zeros(0, np.int64)
    places = np.full((len(names), len(grams) + 1), size, dtype=np.int64)  # the last column: not in any profile
    for i, n in enumerate(names):
        places[i, np.searchsorted(grams, profiles[n])] = np.arange(len(profiles[n]))

    def judge(series: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        ranker = Ranker(size)
        for texts in series:
            best, scores = [], []
            for text in texts:
                own = ranker.profile(text) if text and names else grams[:0]
                if not len(own):
                    best.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                at = np.minimum(np.searchsorted(grams, own), len(grams) - 1)
                own_places = places[:, np.where(grams[at] == own, at, len(grams))]
                ranks = np.arange(len(own))
                away = np.where(own_places == size, size, np.abs(own_places - ranks)).sum(axis=1)
                best.append(names[int(away.argmin())])
                scores.append(1 - float(away.min()) / (size * len(own)))
            yield pd.DataFrame({"lang_pred": best, "score": scores})

    judged = F.pandas_udf(judge, "lang_pred string, score double")
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    return docs.select(*kept, judged(F.col(text_col)).alias("_judged")).select(*kept, "_judged.lang_pred", "_judged.score")


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept out of training: a fifth of all, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from four fifths of the labelled ones."""
    docs = read(spark, folder, "documents")
    profiles = learn_profiles(docs.where(~held_out()))
    return identify_languages(docs.select("doc_id", held_out().alias("held_out"), "text"), profiles).drop("text")
