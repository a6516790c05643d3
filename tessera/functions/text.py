"""Word tokenizers as JVM-side column expressions (no Python per row).

Each tokenizer returns an ``array<string>`` column of the non-empty tokens of a text column, in order.
``explode`` it to get one row per word occurrence.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token patterns used by the jobs.
LETTER_RUN = r"\p{L}+"          # maximal runs of Unicode letters (general category L)
ASCII_WORD = r"[A-Za-z']+"      # ASCII letters and apostrophes
ID_WORD = r"[A-Za-z0-9_]+"      # ASCII word characters; used by TF-IDF, then lower-cased
HASHTAG = r"#\S+"               # a '#' followed by non-white-space


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text, pattern: str) -> Column:
    """All non-overlapping matches of ``pattern`` in ``text`` (empty array for null or empty text)."""
    return F.coalesce(F.regexp_extract_all(_col(text), F.lit(pattern), 0), F.array().cast("array<string>"))


def letter_words(text) -> Column:
    """Maximal runs of Unicode letters; digits, apostrophes, '#', '_' and punctuation separate words."""
    return tokens(text, LETTER_RUN)


def ascii_words(text) -> Column:
    """Maximal runs of ASCII letters and apostrophes."""
    return tokens(text, ASCII_WORD)


def id_words_lower(text) -> Column:
    """Runs of ASCII letters, digits and '_', lower-cased."""
    return F.transform(tokens(text, ID_WORD), lambda w: F.lower(w))


def code_point_length(text) -> Column:
    """Length in Unicode code points (Spark's ``char_length`` counts code points)."""
    return F.char_length(_col(text))

