"""Expressions over the name columns of a profile: given_names, family_names, credit_name and other_names."""

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, concat, concat_ws, expr, lit

from namesake.functions.text import tokens

PROFILE_NAME_COLUMNS = ("given_names", "family_names", "credit_name", "other_names")
PROFILE_COLUMNS = (*PROFILE_NAME_COLUMNS, "email")


def candidate_name(missing_part: str | None = None) -> Column:
    """Build the full name as ``given family``. Null parts are skipped, or replaced with ``missing_part`` if set."""
    parts = ["given_names", "family_names"]
    if missing_part is not None:
        parts = [coalesce(part, lit(missing_part)) for part in parts]
    return concat_ws(" ", *parts)


def variant_slots(full_name: Column | None = None) -> Column:
    """Build an array of a profile's name variants in tie-break order: full name, credit name, then aliases.

    A missing credit name or an empty alias becomes a null element, so the index always identifies the source field.
    """
    aliases = expr(
        "transform(coalesce(other_names, array()), alias -> nullif(alias, ''))"
    )
    return concat(
        array(candidate_name() if full_name is None else full_name, "credit_name"),
        aliases,
    )


def variant_label(index_expr: str) -> Column:
    """Map an index in ``variant_slots`` to its source field. ``index_expr`` is a column name or an SQL expression."""
    alias_label = f"'other_names_' || ({index_expr} - 2)"
    return expr(
        f"CASE {index_expr} WHEN 0 THEN 'full_name' WHEN 1 THEN 'credit_names' ELSE {alias_label} END"
    )


def profile_tokens() -> Column:
    """Extract the distinct search tokens across all name columns of a profile."""
    return tokens(concat_ws(" ", *PROFILE_NAME_COLUMNS))
