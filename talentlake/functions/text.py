"""String expressions with Python-like Unicode semantics, built from Spark built-ins.

Rule patterns are searched with Java regular expressions. Three flags make Java
behave like Python's ``re`` on text: ``U`` (Unicode classes for ``\\w``, ``\\b``,
``\\s`` and Unicode case folding), ``d`` (``.`` stops only at ``\\n``) and, where the
rule ignores case, ``i``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UNICODE = "(?Ud)"
_UNICODE_NOCASE = "(?iUd)"
# All Unicode white space.
_WHITE_SPACE = "\t\n\x0b\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


def computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where ``value`` is computed once for a row, however often ``use`` reads it."""
    return F.get(F.transform(F.array(value), use), 0)


def with_computed(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` with more columns, each computed once for a row.

    Later filters and columns read the results. After ``withColumn`` Spark may write the whole
    expression into each place that reads the column, and compute it again there.
    """
    return df.select("*", F.inline(F.array(F.struct(*[value.alias(name) for name, value in columns.items()]))))


def alternation(patterns: Iterable[str]) -> str:
    """One regular expression matching when any pattern matches."""
    return "|".join(f"(?:{p})" for p in patterns)


def matches_any(col: Column, patterns: Iterable[str], ignore_case: bool = True) -> Column:
    """True when any pattern is found in ``col``; null input gives false, and so does an empty list."""
    patterns = list(patterns)
    if not patterns:
        return F.lit(False)
    flags = _UNICODE_NOCASE if ignore_case else _UNICODE
    return F.coalesce(col.rlike(flags + alternation(patterns)), F.lit(False))


def first_matching(col: Column, rules: list[tuple[str, list[str]]], default: Column | str | None,
                   ignore_case: bool = True) -> Column:
    """Label of the first rule whose patterns match ``col``, else ``default``."""
    expr = None
    for label, patterns in rules:
        cond = matches_any(col, patterns, ignore_case)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    other = default if isinstance(default, Column) else F.lit(default)
    return expr.otherwise(other)


def strip(col: Column) -> Column:
    """Remove Unicode white space at both ends (``trim`` removes only spaces)."""
    return F.btrim(col, F.lit(_WHITE_SPACE))


def is_blank(col: Column) -> Column:
    """Null, empty, or white space only."""
    return col.isNull() | (strip(col) == "")


def nonempty(col: Column) -> Column:
    """``col`` unless it is null or the empty string."""
    return F.when(col.isNotNull() & (col != ""), col)


def norm_name(col: Column) -> Column:
    """Trimmed (Unicode white space), lower-cased name used as a company identity."""
    return F.lower(strip(col))


def title_case(col: Column) -> Column:
    """Python ``str.title``: each run of letters starts upper-case, the rest lower-case."""
    runs = F.regexp_extract_all(col, F.lit(r"(\p{L}+|\P{L}+)"), 1)
    return F.when(col.isNull(), F.lit(None)).otherwise(
        F.array_join(F.transform(runs, lambda r: F.initcap(r)), "")
    )
