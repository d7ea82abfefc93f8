import pytest

from namesake.operators import cleaning
from namesake.settings import (
    DEFAULT_RULES,
    STRICT_RULES,
    CleaningRules,
    HitWindow,
    Thresholds,
)
from tests.support import get_executed_plan, rows, table


def get_routes(spark, names, rules=DEFAULT_RULES):
    agents_df = table(
        spark,
        "agents",
        [(agent_id, first, None, last) for agent_id, (first, last) in enumerate(names)],
    )
    return [
        row[1:]
        for row in rows(
            cleaning.route_names(agents_df, rules), "agent_id", "route", "searched_name"
        )
    ]


def test_routes_names_with_default_rules(spark):
    cases = {
        (None, "Marden"): ("ineligible", None),
        ("Alice", None): ("ineligible", None),
        ("  ", "Marden"): ("ineligible", None),
        ("Alice", "Marden 3rd"): ("ineligible", None),
        ("PROF ", "Marden"): ("ineligible", None),
        ("Dr.", "M"): ("title", "Dr M"),
        (" AND ", "Marden"): ("team", "AND  Marden"),
        ("College", "Marden"): ("institution", "College Marden"),
        ("J.", "Marden"): ("short_name", "J Marden"),
        ("Lü", "Marden"): ("short_name", "L Marden"),
        ("Mr", "Marden"): ("lookup", "Mr Marden"),
        ("&", "Marden"): ("lookup", "Marden"),
        ("Ann and Bob", "University"): ("lookup", "Ann and Bob University"),
        ("Anne-Marie", "Belú\n"): ("lookup", "AnneMarie Bel"),
        ("李", ""): ("lookup", ""),
    }
    assert get_routes(spark, cases) == list(cases.values())


def test_strict_rules_preserve_non_ascii_letters_and_match_within_names(spark):
    cases = {
        ("Lü", "Belú"): ("lookup", "Lü Belú"),
        ("R.&N.", "Marden"): ("team", "RN Marden"),
        ("Ann And Bob", "Marden"): ("team", "Ann And Bob Marden"),
        ("Coastal Research,", "Unit"): ("institution", "Coastal Research Unit"),
        ("Sandra Researchers", "Marden"): ("lookup", "Sandra Researchers Marden"),
        ("𠃟", "Marden"): ("short_name", "𠃟 Marden"),
    }
    assert get_routes(spark, cases, STRICT_RULES) == list(cases.values())


def test_word_lists_are_matched_literally_and_may_be_empty(spark):
    rules = CleaningRules(
        titles=("Ma'am", "a\\"),
        team_separators=("+",),
        institution_words=(),
        look_inside_names=True,
    )
    names = [
        ("MA'AM", "Lee"),
        ("A\\", "Lee"),
        ("Ann+Bo", "Lee"),
        ("Dr", "Lee"),
        ("College", "Lee"),
    ]
    routes = [route for route, _ in get_routes(spark, names, rules)]
    assert routes == ["ineligible", "ineligible", "team", "lookup", "lookup"]


@pytest.mark.parametrize("reason", cleaning.REJECT_RULES)
def test_single_rule_does_not_reject_null_names(spark, reason):
    null_names_df = table(spark, "agents", [(1,)])
    assert rows(
        cleaning.flag_by_rule(null_names_df, reason), "agent_id", "is_rejected"
    ) == [(1, False)]


def test_formatting_follows_unicode_title_case(spark):
    raw_names = [
        " 'mcDONALD  o'neil' ",
        "anne-marie\u00a0élan\n",
        "''",
        "ǆon ßa ﬁn",
        "ΟΔΟΣ",
        "a\u200bB",
        "\t'ann'",
    ]
    agents_df = table(spark, "agents", list(enumerate(raw_names)))
    assert [
        name
        for _, name in rows(cleaning.format_names(agents_df), "agent_id", "first_name")
    ] == [
        "Mcdonald O'neil",
        "Anne-marie Élan",
        "",
        "ǅon Ssa Fin",
        "Οδος",
        "A\u200bb",
        "'ann",
    ]


def test_cleaning_avoids_shuffle_prunes_columns_and_pushes_down_filters(data):
    plan = get_executed_plan(cleaning.get_searched_names(data.read("agents")))
    assert "Exchange" not in plan
    assert "title#" not in plan
    assert "PushedFilters: [IsNotNull(first_name), IsNotNull(last_name)]" in plan


def test_rejects_out_of_range_settings():
    with pytest.raises(ValueError, match="between 0 and 100"):
        Thresholds(pass_mark=101)
    with pytest.raises(ValueError, match="at least one row"):
        HitWindow(rows=0)
