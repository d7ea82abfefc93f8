"""Column expressions to clean, normalise, concatenate and tokenise names. All of them run in the JVM."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    btrim,
    concat_ws,
    expr,
    initcap,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    trim,
)

ColumnOrName = Column | str

ASCII_WHITESPACE = " \t\n\x0b\f\r"
SPACES_AND_QUOTES = " \"'"
# Matches everything except word characters and whitespace. In Java regexes, \w and \s are ASCII-only.
PUNCTUATION_PATTERN = r"[^\w\s]"
UNICODE_PUNCTUATION_PATTERN = r"[^\p{L}\p{M}\p{N}_\s]"


def strip_punctuation(name: ColumnOrName, keep_all_scripts: bool = False) -> Column:
    """Remove punctuation and, unless ``keep_all_scripts`` is set, all non-ASCII characters. Does not trim."""
    return regexp_replace(
        name,
        UNICODE_PUNCTUATION_PATTERN if keep_all_scripts else PUNCTUATION_PATTERN,
        "",
    )


def trim_whitespace(name: ColumnOrName) -> Column:
    """Trim leading and trailing ASCII whitespace. Unlike ``trim``, this includes tabs and line breaks."""
    return btrim(name, lit(ASCII_WHITESPACE))


def trim_quotes(name: ColumnOrName) -> Column:
    """Trim leading and trailing spaces and straight quotes."""
    return btrim(name, lit(SPACES_AND_QUOTES))


def trim_and_lower(name: ColumnOrName) -> Column:
    """Trim and lowercase a name, for comparisons that ignore case and surrounding spaces."""
    return lower(trim(name))


def isin_ignore_case(text: ColumnOrName, values: Iterable[str]) -> Column:
    """Check whether ``text`` is in ``values``, ignoring case."""
    return array_contains(lowercase_array_literal(values), lower(text))


def lowercase_array_literal(values: Iterable[str]) -> Column:
    """Build a lowercased array literal in a single JVM call. ``lit`` and ``isin`` make several calls per element."""
    escaped = (
        value.lower().replace("\\", "\\\\").replace("'", "\\'") for value in values
    )
    return expr(
        "CAST(array({}) AS array<string>)".format(
            ", ".join(f"'{value}'" for value in escaped)
        )
    )


def words(name: ColumnOrName) -> Column:
    """Split a name into words on ASCII whitespace, preserving their order."""
    return regexp_extract_all(name, lit(r"\S+"), 0)


def sorted_words(name: ColumnOrName) -> Column:
    """Sort the words of a name by code point and join them with single spaces."""
    return array_join(sort_array(words(name)), " ")


def tokens(name: ColumnOrName) -> Column:
    """Extract the search tokens of a name: its distinct lowercased sequences of two or more letters."""
    return array_distinct(regexp_extract_all(lower(name), lit(r"\p{L}{2,}"), 0))


def char_ngrams(name: ColumnOrName, length: int) -> Column:
    """Extract the distinct character n-grams of size ``length``, including whitespace."""
    return array_distinct(regexp_extract_all(name, lit(f"(?s)(?=(.{{{length}}}))."), 1))


def format_name(name: ColumnOrName) -> Column:
    """Trim surrounding quotes, collapse whitespace to single spaces and convert to title case."""
    return initcap(trim(regexp_replace(trim_quotes(name), r"\p{IsWhite_Space}+", " ")))


def build_search_name(
    first_name: ColumnOrName, middle_name: ColumnOrName, last_name: ColumnOrName
) -> Column:
    """Concatenate the parts as ``first middle last`` and trim the result. A null or empty middle name is skipped."""
    return trim_whitespace(
        concat_ws(" ", first_name, nullif(middle_name, lit("")), last_name)
    )
