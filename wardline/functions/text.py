"""Column expressions for strings and the pipe-delimited lists used in extracts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode property White_Space. Spark's `trim` removes only U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
_ENTRY_CHAR_PATTERN = r"[^|\p{IsWhite_Space}]"
_ENTRY_PATTERN = f"{_ENTRY_CHAR_PATTERN}(?:[^|]*{_ENTRY_CHAR_PATTERN})?"


def trim_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace from `text`."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def empty_to_null(text: Column | str) -> Column:
    return F.nullif(text, F.lit(""))


def blank_to_null(text: Column) -> Column:
    """Replace empty or whitespace-only strings with null, leaving other values untrimmed."""
    return F.when(trim_whitespace(text) != "", text)


def normalize_spelling(text: Column, variants: Mapping[str, Sequence[str]]) -> Column:
    """Map `text` to its canonical spelling in `variants`, or to null if it is not listed."""
    pairs = (
        f"{variant!r}, {canonical!r}"
        for canonical in variants
        for variant in (canonical, *variants[canonical])
    )
    return F.try_element_at(F.expr(f"map({', '.join(pairs)})"), text)


def pieces(pipe_list: Column | str) -> Column:
    """Split on pipes, preserving positions, whitespace and blanks. Null yields an empty array."""
    return F.coalesce(F.split(pipe_list, r"\|"), F.array())


def entries(pipe_list: Column | str) -> Column:
    """Split on pipes into trimmed, non-blank values, preserving order and duplicates.

    Null yields an empty array.
    """
    return F.coalesce(
        F.regexp_extract_all(pipe_list, F.lit(_ENTRY_PATTERN), 0), F.array()
    )


def join_with_pipes(items: Column | str) -> Column:
    return F.array_join(items, "|")
