"""Column expressions that normalise and validate registry identifiers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    lit,
    regexp_extract_all,
    substring,
    substring_index,
    trim,
    upper,
    when,
)

from namesake.functions.text import ColumnOrName

IDENTIFIER_PATTERN = r"\A[0-9]{4}-[0-9]{4}-[0-9]{4}-[0-9]{3}[0-9X]\z"


def normalise_identifier(raw_identifier: ColumnOrName) -> Column:
    """Extract the upper-case identifier from a value that may be a URL or padded with spaces."""
    return upper(trim(substring_index(raw_identifier, "/", -1)))


def identifier_error(identifier: Column) -> Column:
    """Return ``bad_form`` for a malformed identifier, ``bad_check`` for a wrong check digit, or null if valid."""
    return when(~identifier.rlike(IDENTIFIER_PATTERN), "bad_form").when(
        ~identifier.endswith(_compute_check_digit(identifier)), "bad_check"
    )


def _compute_check_digit(identifier: Column) -> Column:
    """Compute the ISO 7064 MOD 11-2 check character from the first 15 digits of a well-formed identifier."""
    digits = F.slice(regexp_extract_all(identifier, lit("[0-9]"), 0), 1, 15).cast(
        "array<int>"
    )
    total = aggregate(digits, lit(0), lambda acc, digit: (acc + digit) * 2)
    return substring(lit("0123456789X"), (12 - total % 11) % 11 + 1, 1)
