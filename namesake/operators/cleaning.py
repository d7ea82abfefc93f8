"""Filter agents to those with a usable personal name, and build their search names. No step shuffles agents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    arrays_overlap,
    coalesce,
    col,
    contains,
    exists,
    expr,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    rtrim,
    size,
    split,
    transform,
    trim,
    when,
)

from namesake.functions import text
from namesake.operators.relational import with_columns_evaluated_once
from namesake.settings import DEFAULT_RULES, CleaningRules

NAME_COLUMNS = ("first_name", "middle_name", "last_name")
AGENT_TEXT_COLUMNS = (*NAME_COLUMNS, "title")
# Columns that preserve the raw names before punctuation is stripped, mapped to their source columns.
ENTERED_COLUMNS = {f"entered_{name}": name for name in NAME_COLUMNS}


def is_eligible(rules: CleaningRules = DEFAULT_RULES) -> Column:
    """Check that a row has first and last names without digits, and the first name is neither blank nor a title."""
    has_valid_names = expr(
        "first_name IS NOT NULL AND last_name IS NOT NULL AND first_name || last_name NOT RLIKE '[0-9]'"
    )
    return has_valid_names & ~text.isin_ignore_case(
        rtrim("first_name"), ["", *rules.titles]
    )


def filter_eligible_agents(
    agents: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    return agents.filter(is_eligible(rules))


def strip_punctuation(
    agents: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Strip punctuation from the three name columns, preserving the raw values in ``ENTERED_COLUMNS``."""
    stripped_columns = {
        name: text.strip_punctuation(name, rules.keep_all_scripts)
        for name in NAME_COLUMNS
    }
    return with_columns_evaluated_once(_with_entered_names(agents), **stripped_columns)


def is_title(rules: CleaningRules) -> Column:
    return text.isin_ignore_case("first_name", rules.titles)


def is_team(rules: CleaningRules) -> Column:
    if not rules.look_inside_names:
        return text.isin_ignore_case("first_name", rules.team_separators)
    separators = text.lowercase_array_literal(rules.team_separators)
    return exists(
        separators, lambda separator: contains(lower("entered_first_name"), separator)
    )


def is_institution(rules: CleaningRules) -> Column:
    if not rules.look_inside_names:
        return text.isin_ignore_case("first_name", rules.institution_words)
    return arrays_overlap(
        text.words(lower("first_name")),
        text.lowercase_array_literal(rules.institution_words),
    )


def is_short_name(rules: CleaningRules) -> Column:
    return expr("length(first_name) = 1 OR length(last_name) = 1")


# Predicates on the output of ``strip_punctuation``. The first one that matches determines the reject reason.
REJECT_RULES = {
    "title": is_title,
    "team": is_team,
    "institution": is_institution,
    "short_name": is_short_name,
}


def classify_names(
    agents: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Strip punctuation from the names, and add ``reject_reason`` (null for valid rows) and ``searched_name``."""
    reject_reason = coalesce(
        *(when(predicate(rules), label) for label, predicate in REJECT_RULES.items())
    )
    new_columns = {
        "reject_reason": reject_reason,
        "searched_name": text.build_search_name(*NAME_COLUMNS),
    }
    return strip_punctuation(agents, rules).withColumns(new_columns)


def clean_names(agents: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Filter to eligible agents and classify their names."""
    return classify_names(filter_eligible_agents(agents, rules), rules)


def kept_agents(agents: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Return the agents that pass cleaning, with their stripped names, raw names and ``searched_name``."""
    return (
        clean_names(agents, rules).filter("reject_reason IS NULL").drop("reject_reason")
    )


def get_rejected_agents(
    agents: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the eligible agents that match a reject rule."""
    return clean_names(agents, rules).filter("reject_reason IS NOT NULL")


def get_searched_names(
    agents: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return ``agent_id`` and ``searched_name`` for agents that pass cleaning. This is the input to every search."""
    return kept_agents(agents, rules).select("agent_id", "searched_name")


def flag_by_rule(
    agents: DataFrame, reason: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Add ``is_rejected`` using a single rule from ``REJECT_RULES``. A null result counts as not rejected.

    Rules run on the raw names, except that titles are checked after stripping punctuation, so ``Capt.`` matches.
    """
    prepared = (
        strip_punctuation(agents, rules)
        if reason == "title"
        else _with_entered_names(agents)
    )
    is_rejected = coalesce(REJECT_RULES[reason](rules), lit(False))
    return prepared.select(*agents.columns, is_rejected.alias("is_rejected"))


def route_names(agents: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Add ``route`` (``ineligible``, a reject reason or ``lookup``) and ``searched_name`` (null if ineligible)."""
    classified = classify_names(
        agents.withColumn("eligible", is_eligible(rules)), rules
    )
    return classified.selectExpr(
        *agents.columns,
        "IF(eligible, coalesce(reject_reason, 'lookup'), 'ineligible') AS route",
        "IF(eligible, searched_name, NULL) AS searched_name",
    )


def format_names(agents: DataFrame) -> DataFrame:
    return agents.withColumns({name: text.format_name(name) for name in NAME_COLUMNS})


def with_cleaned_name(agents: DataFrame) -> DataFrame:
    """Add ``cleaned_name``: the formatted names concatenated, with ``&`` in the first name replaced by ``and``."""
    first, middle, last = (text.format_name(name) for name in NAME_COLUMNS)
    return agents.withColumn(
        "cleaned_name",
        text.build_search_name(replace(first, lit("&"), lit("and")), middle, last),
    )


def explode_team_members(agents: DataFrame) -> DataFrame:
    """Split first names that contain ``&`` or the word ``and`` into one row per team member."""
    separator = r"(?i)&|(?<![^\s&])and(?![^\s&])"
    parts = split(regexp_replace("first_name", r"\s+", " "), separator)
    members = array_remove(transform(parts, lambda part: trim(part)), "")
    teams = with_columns_evaluated_once(
        agents.filter(col("first_name").rlike(separator)), members=members
    )
    return teams.select(
        "agent_id",
        posexplode("members").alias("member_pos", "member_name"),
        size("members").alias("member_count"),
        "last_name",
    )


def parse_member_names(members: DataFrame) -> DataFrame:
    """Parse each row from ``explode_team_members`` into separate name columns.

    The last member and any single-word members inherit the agent's last name. For ``Ann Lee & Bo & Cy J.`` with
    the last name ``Fox``, this gives Ann Lee, Bo Fox and Cy J. Fox.
    """
    is_full_name = "member_pos < member_count - 1 AND contains(member_name, ' ')"
    return members.selectExpr(
        "agent_id",
        "member_pos",
        f"IF({is_full_name}, regexp_replace(member_name, ' [^ ]+$', ''), member_name) AS first_name",
        "string(NULL) AS middle_name",
        f"IF({is_full_name}, substring_index(member_name, ' ', -1), last_name) AS last_name",
    )


def _with_entered_names(agents: DataFrame) -> DataFrame:
    return agents.selectExpr(
        "*", *(f"{name} AS {alias}" for alias, name in ENTERED_COLUMNS.items())
    )
