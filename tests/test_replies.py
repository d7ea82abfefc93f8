"""Test response parsing with synthetic bodies, most of which are deliberately malformed."""

import json

from namesake.operators import replies
from tests.support import at, body, hit, rows, table


def parse_statuses(spark, bodies, error_code=None):
    responses_df = table(
        spark,
        "responses",
        [
            (response_id, 1, at(), text, error_code)
            for response_id, text in enumerate(bodies)
        ],
    )
    parsed_rows = rows(replies.parse_responses(responses_df), "response_id", "status")
    return {bodies[response_id]: status for response_id, status in parsed_rows}


def test_body_must_be_single_complete_json_object(spark):
    valid_body = body(hit("id-1", "Ann", "Lee"))
    truncated_bodies = [valid_body[:length] for length in range(len(valid_body))]
    bodies = [
        None,
        " ",
        "null",
        "7",
        "[]",
        f"[{valid_body}]",
        "<html>",
        "{'a': 1}",
        '{"a": NaN}',
        *truncated_bodies,
    ]
    bodies += [
        valid_body + suffix
        for suffix in (" x", valid_body, f",{valid_body}", "}", "]}")
    ]
    bodies += [
        valid_body + suffix
        for suffix in (
            '],"more":[1',
            '],"complete":true} junk',
            ',{}],"more":[1',
            '],"bodies":[{}',
        )
    ]
    assert parse_statuses(spark, bodies) == dict.fromkeys(bodies, "unknown_error")


def test_type_mismatch_is_parse_error(spark):
    non_string_values = [7, -1.5, 1e30, True, False, [], ["Ann"], {}]
    bodies = [
        json.dumps({"expanded-result": value})
        for value in ("", 0, {}, [1], ["x"], [[]])
    ]
    bodies += [
        body(hit("id-1"), {key: value})
        for key in ("orcid-id", "credit-name")
        for value in non_string_values
    ]
    bodies += [
        body(None, {"email": ["a@x.example", None, value]})
        for value in non_string_values
    ]
    bodies += [
        body({"other-name": "Ann"}),
        '{"expanded-result": [{"orcid\\u002did"\n: 7}]}',
    ]
    assert parse_statuses(spark, bodies) == dict.fromkeys(bodies, "unknown_error")


def test_strings_resembling_other_types_are_valid(spark):
    bodies = [
        body(hit("7", "true", "[Lee]", "{}", ["-1.5", None])),
        body({"extra": {"orcid-id": 7}}),
        body(None),
    ]
    assert parse_statuses(spark, bodies) == dict.fromkeys(bodies, "ok")


def test_response_without_hits_is_not_an_error(spark):
    bodies = [
        "{}",
        ' {"expanded-result": null}\n',
        body(),
        '{"Expanded-Result": [{}], "corrupt": "x"}',
    ]
    assert parse_statuses(spark, bodies) == dict.fromkeys(bodies, "no_hits")


def test_error_code_takes_precedence_over_body(spark):
    valid_body = body(hit("id-1"))
    assert parse_statuses(spark, [valid_body], "429") == {valid_body: "http_error"}
    assert parse_statuses(spark, [valid_body], "") == {valid_body: "http_error"}
    assert parse_statuses(spark, [valid_body], "unknown_error") == {
        valid_body: "unknown_error"
    }


def test_hits_preserve_order_nulls_and_text(spark):
    hits = [None, hit("id-1", " Zoë\n", "", None, ["", None, "𠃟"]), {"email": []}]
    payload = json.dumps({"expanded-result": hits}, indent=2)
    candidates_df = replies.get_all_candidates(
        table(spark, "responses", [(1, 1, at(), payload)] * 2)
    )
    assert rows(
        candidates_df,
        "hit_pos",
        "orcid_id",
        "given_names",
        "family_names",
        "other_names",
        "email",
    ) == [
        (0, None, None, None, None, None),
        (1, "id-1", " Zoë\n", "", ["", None, "𠃟"], None),
        (2, None, None, None, None, []),
    ]


def test_author_replies_require_status_200_and_integer_works_count(spark):
    def build_body(works_count):
        return json.dumps({"results": [{"id": "a-1", "works_count": works_count}]})

    reply_rows = [
        (1, "", 200, build_body(3)),
        (2, "", 200, build_body("3")),
        (3, "", 200, build_body(3.5)),
        (4, "", None, build_body(3)),
    ]
    parsed_df = replies.parse_author_replies(table(spark, "author_replies", reply_rows))
    assert rows(parsed_df, "reply_id", "failure") == [
        (1, None),
        (2, "unreadable"),
        (3, "unreadable"),
        (4, "bad_status"),
    ]
