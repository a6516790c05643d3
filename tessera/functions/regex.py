"""Regular-expression operators with whole-match, first-match and Java ``split`` semantics.

Spark and Java share the ``java.util.regex`` dialect, so patterns carry over unchanged. The match and
find operators *drop* rows that do not match; the helpers below return the condition and the extracted
columns so callers can ``where`` and ``select`` in one projection.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def anchored(pattern: str) -> str:
    """Turn a pattern into one that must match the whole input."""
    return rf"\A(?:{pattern})\z"


def full_match(text, pattern: str) -> Column:
    """True when the whole text matches ``pattern`` (not just a substring)."""
    return _col(text).rlike(anchored(pattern))


def matches(df: DataFrame, text, pattern: str, groups: dict[str, int] | None = None) -> DataFrame:
    """Keep rows whose whole ``text`` matches; add a column for each group, by default those that the pattern names."""
    pat, groups = anchored(pattern), named_groups(pattern) if groups is None else groups
    return df.where(_col(text).rlike(pat)).withColumns(
        {name: F.regexp_extract(_col(text), pat, idx) for name, idx in groups.items()}
    )


def find(df: DataFrame, text, pattern: str, groups: dict[str, int] | None = None) -> DataFrame:
    """Keep rows where ``pattern`` occurs anywhere; add columns from the first (leftmost) occurrence.

    Without ``groups``, each group that the pattern names gives a column.
    """
    groups = named_groups(pattern) if groups is None else groups
    return df.where(_col(text).rlike(pattern)).withColumns(
        {name: F.regexp_extract(_col(text), pattern, idx) for name, idx in groups.items()}
    )


def find_kv(df: DataFrame, text, pattern: str, key_group: int, value_group: int) -> DataFrame:
    """Keep rows with an occurrence; add ``key`` and ``value`` from two groups of the first occurrence."""
    return find(df, text, pattern, {"key": key_group, "value": value_group})


def all_matches(df: DataFrame, text, pattern: str, out: str = "groups") -> DataFrame:
    """Keep rows whose whole ``text`` matches; ``out`` lists the whole match and then every group."""
    pat = anchored(pattern)
    n = _count_groups(pattern)
    return df.where(_col(text).rlike(pat)).withColumn(out, F.array(*[F.regexp_extract(_col(text), pat, i) for i in range(n + 1)]))


def find_all(df: DataFrame, text, pattern: str, out: str = "groups") -> DataFrame:
    """Keep rows where ``pattern`` occurs; ``out`` lists the groups of the first occurrence (group 0 first)."""
    n = _count_groups(pattern)
    return df.where(_col(text).rlike(pattern)).withColumn(out, F.array(*[F.regexp_extract(_col(text), pattern, i) for i in range(n + 1)]))


def matches_kv(df: DataFrame, text, pattern: str, key_group: int, value_group: int) -> DataFrame:
    """Key/value from two groups of the first occurrence of ``pattern`` (a search, not a whole match)."""
    return find_kv(df, text, pattern, key_group, value_group)


def replace_all(text, pattern: str, replacement: str) -> Column:
    return F.regexp_replace(_col(text), pattern, replacement)


def replace_first(text, pattern: str, replacement: str) -> Column:
    """Replace only the first occurrence of ``pattern``; ``$1`` in ``replacement`` is its first group.

    The whole input is matched as ``(text before)(pattern)(text after)``, with the text before taken as short
    as possible, so the one ``regexp_replace`` rewrites exactly the leftmost occurrence. The text before is a
    group of its own, as is the occurrence, so the numbers of the pattern's groups move up by two.
    """
    # the occurrence itself is group 2, so that "$0" can name it; the groups inside it follow
    wrapped = rf"(?s)\A(.*?)({_shifted(pattern, chr(92), 2)})(.*)\z"
    tail = _count_groups(pattern) + 3
    return F.when(
        _col(text).rlike(pattern), F.regexp_replace(_col(text), wrapped, "$1" + _shifted(replacement, "$", 2) + f"${tail}")
    ).otherwise(_col(text))


def _shifted(s: str, mark: str, by: int) -> str:
    """Raise the group numbers that follow ``mark`` (a backslash or ``$``), leaving escaped characters alone."""

    def raised(m: re.Match) -> str:
        if m[0][0] != mark or not m[0][1].isdigit() or (mark == "\\" and m[0][1] == "0"):
            return m[0]
        return mark + str(int(m[0][1]) + by)

    return re.sub(r"\\.|\$\d", raised, s, flags=re.S)


def _groups(pattern: str) -> list[str | None]:
    """The capturing groups of a Java pattern in order, each with its name or None (skips escapes, classes and other groups)."""
    groups, i, in_class = [], 0, False
    while i < len(pattern):
        c = pattern[i]
        if c == "\\":
            i += 2
            continue
        if in_class:
            in_class = c != "]"
        elif c == "[":
            in_class = True
        elif c == "(":
            name = re.match(r"\(\?<([A-Za-z][A-Za-z0-9]*)>", pattern[i:])
            if name or not pattern.startswith("?", i + 1):
                groups.append(name and name[1])
        i += 1
    return groups


def _count_groups(pattern: str) -> int:
    return len(_groups(pattern))


def named_groups(pattern: str) -> dict[str, int]:
    """The number of each group that the pattern names, as ``(?<name>...)``."""
    return {name: i for i, name in enumerate(_groups(pattern), 1) if name}


def java_split(text, delimiter: str) -> Column:
    """Split like Java's ``String.split``: trailing empty pieces are removed.

    Empty pieces before the last non-empty one are kept. The empty string gives one empty piece; a
    non-empty input made only of delimiters gives no pieces.
    """
    t = _col(text)
    empty = F.array().cast("array<string>")
    if len(delimiter) == 1 and delimiter not in r".$|()[]{}^?*+\\":
        # A literal one-character delimiter: trailing empty pieces are exactly trailing delimiters.
        trimmed = F.rtrim(t, F.lit(delimiter))
        return F.when((t != "") & (trimmed == ""), empty).otherwise(F.split(trimmed, delimiter, -1))
    parts = F.split(t, delimiter, -1)
    # 1-based position, from the end, of the last non-empty piece; 0 when all pieces are empty.
    last = F.array_position(F.reverse(F.transform(parts, lambda p: p != F.lit(""))), F.lit(True))
    n = F.size(parts)
    return F.when(last > 0, F.slice(parts, 1, n - last + 1)).when(t == "", F.array(F.lit(""))).otherwise(empty)


def split_rows(df: DataFrame, text, delimiter: str, output_empty: bool = False, out: str = "piece") -> DataFrame:
    """One row per piece of ``text`` split on a pattern; empty pieces dropped unless ``output_empty``."""
    exploded = df.withColumn(out, F.explode(java_split(text, delimiter)))
    return exploded if output_empty else exploded.where(F.col(out) != "")
