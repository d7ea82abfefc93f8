"""Synthetic edge-case rows appended to the sample tables. Some API responses are deliberately malformed."""

import json

from tests.support import at, body, hit

LOWEST_ID, HIGHEST_ID = -(2**63), 2**63 - 1
LONG_NAME = " ".join(["Wilhelmina Theodora Augusta"] * 10)
MISSPELLED_HIT = hit("odd-1", "Alice", "Mardin")

EDGE_CASE_ROWS = {
    "agents": [
        (LOWEST_ID, "Alice", None, "Marden"),
        (HIGHEST_ID, "Alice", "", "Marden", "Dr."),
        (1, "ALICE", "M.", " marden\n"),
        (2, "&", None, "?!"),
        (3, "\t", "\x0b", ""),
        (4, " Dr", None, "Marden"),
        (5, "dr\n", None, "Marden"),
        (6, "Capt.", '"x", y\\', "Mar\r\nden", ' a "b"\n'),
        (7, " AND ", None, "Marden"),
        (8, "and&Ann and  and\tBo b&", None, None),
        (9, "A.", None, "Mar-den "),
        (10, "_", None, "Marden"),
        (11, LONG_NAME, None, "Marden"),
        (12, "' \u00a0o'NEIL\u200b  e\u0301lan\"", "''", "𠃟㕕"),
        (13, " ali ", None, "Marden"),
        (14, "Marden", None, "Alice"),
        (15,),
    ],
    "collectors": [
        (1, LOWEST_ID, 1, at(microseconds=-1)),
        (2, LOWEST_ID, 1, None),
        (3, HIGHEST_ID, 2, None),
        (4, 12, None, at()),
        (5, 999, 1, at()),
    ],
    "registry": [
        (
            "odd-1",
            "Alice",
            "Marden",
            "",
            ["", None, "A. Marden"],
            [" AM@x.example", None, ""],
        ),
        (
            "odd-2",
            "Alice",
            " MARDEN",
            None,
            None,
            ["am@x.example", "b@x.example", "b@x.example"],
        ),
        ("odd-3", None, "Marden", "Alice Marden", [], ["b@x.example"]),
        ("odd-4", LONG_NAME[3:], "Mardin"),
        ("odd-5",),
        ("", "", "", "", [""], [""]),
    ],
    "responses": [
        (
            1,
            LOWEST_ID,
            at(),
            body(
                hit("odd-1", "Alice", "Marden"),
                hit("odd-3", None, "Marden", "Alice Marden"),
            ),
        ),
        (
            1,
            LOWEST_ID,
            at(),
            body(
                hit("odd-1", "Alice", "Marden"),
                hit("odd-3", None, "Marden", "Alice Marden"),
            ),
        ),
        (
            2,
            HIGHEST_ID,
            at(days=90, microseconds=-1),
            body(hit("odd-2", "Alice", "Marden")),
        ),
        (
            3,
            HIGHEST_ID,
            at(days=90),
            body(
                None, {}, hit(None, "Alice", "Marden"), MISSPELLED_HIT, MISSPELLED_HIT
            ),
        ),
        (4, 1, at(hours=1), body(hit("odd-1", "ALICE", "marden")), "429"),
        (5, 1, at(hours=1), '{"expanded-result": [{"orcid-id": "odd-1"}'),
        (6, 1, at(minutes=30), "{}"),
        (7, 1, at(microseconds=-1), "[]"),
        (8, 2, at(), body(hit("odd-5"), hit("", "", ""))),
        (9, 11, at(), body(hit("odd-4", LONG_NAME[3:], "Mardin"))),
        (10, 12, at(), body(hit("odd-5", '"Oneil Élan', "𠃟㕕'"))),
        (11, 13, at(), body(hit("odd-1", "Alice", "Marden"))),
        (12, 999, at(), "null"),
    ],
    "authors": [
        ("odd-a", "Marden, Alice", None, " https://ids.example/0000-0002-1694-233x "),
        ("odd-a", "Marden, Alice", None, " https://ids.example/0000-0002-1694-233x "),
        ("odd-b", "Alice Marden", 0, "0000-0002-1694-233X\n"),
        ("odd-c", "Alice Marden aa bb cc dd ee ff gg hh ii", 3, "/"),
        ("odd-d", None, 3, "  "),
    ],
    "author_replies": [
        (
            1,
            "",
            200,
            json.dumps({"results": [None, {"id": "odd-a", "extra": {"id": 1}}]}),
        ),
        (2, "Alice", None, json.dumps({"results": [{"id": "odd-a"}]})),
    ],
    "name_choices": [
        (1, None, ["Alice", None]),
        (2, "", ["", "?", None]),
        (
            3,
            "Al  Al Marden",
            ["marden al", "Al", "é", LONG_NAME, "Al  Al Marden", "Al  Al Marden"],
        ),
        (4, "Alice", None),
    ],
    "agent_edits": [
        (1, 1, at(), "upsert", "Alice", None, "Marden"),
        (2, 1, at(), "delete"),
        (3, 1, at(days=99), "UPSERT", "Ignored", None, "Edit"),
        (4, 999, at(hours=-1), "upsert"),
        (4, 999, at(hours=-1), "upsert"),
    ],
    "registry_updates": [
        (1, "odd-3", at(), "merge", "odd-2", "Stray", "Values"),
        (2, "odd-2", at(), "merge", "odd-1"),
        (3, "odd-4", at(), "merge", "odd-4"),
        (4, "odd-5", at(), "merge", None),
        (
            5,
            "odd-6",
            at(),
            "upsert",
            "odd-1",
            "MARDEN",
            "alice",
            "marden alice",
            ["Marden Alice", None],
        ),
        (6, "odd-1", at(), "rename"),
    ],
    "match_reviews": [
        (1, 13, "odd-1", at(), False),
        (2, 13, "odd-1", at(), True),
        (3, 13, "odd-1", at(days=1), None),
        (4, 2, "odd-5", at(), True),
        (5, 999, "odd-1", at(), True),
    ],
    "nicknames": [
        ("ALI ", "Alice"),
        ("ali", "Alice"),
        ("Ali", "Alison"),
        ("Ali", None),
        (None, "Alice"),
        ("", "Alice"),
    ],
}
