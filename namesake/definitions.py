"""Reference implementations of the jobs in DuckDB SQL, with the input tables as views.

Each ``sql/<name>.sql`` file next to the jobs defines one relation, favouring simplicity over scalability, and
may reference the others by name. ``plain_score(a, b)`` is a macro for the similarity score of two columns.
"""

import re
from functools import cache
from pathlib import Path

# Standard dynamic programming for LCS length, keeping one table row at a time per character of the left name.
LCS_LENGTH_SQL = """list_reduce(
    [[unicode(letter)] FOR letter IN string_split({left}, '')],
    lambda above, code: list_reduce(
        [[if(unicode(letter) = code[1], above[place] + 1, above[place + 1])]
            FOR letter, place IN string_split({right}, '')],
        lambda cells, cell: list_append(cells, greatest(cells[-1], cell[1])),
        [0]),
    [0 FOR place IN range(length({right}) + 1)])[-1]"""

TOTAL_LENGTH_SQL = "length({left} || {right})"

PLAIN_SCORE_SQL = f"""CASE
    WHEN {{left}} = {{right}} THEN 100
    WHEN coalesce({{left}}, '') = '' OR coalesce({{right}}, '') = '' THEN 0
    ELSE round_even(100 * (1 - ({TOTAL_LENGTH_SQL} - 2 * {LCS_LENGTH_SQL}) / {TOTAL_LENGTH_SQL}), 0)
    END::INTEGER"""


def get_relation_names() -> set[str]:
    return set(_load_definitions())


def build_query(name: str) -> str:
    """Build a self-contained query for the relation ``name``."""
    return complete(f"SELECT * FROM {name}")


def complete(query: str) -> str:
    """Prepend the relations that a ``SELECT`` depends on as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{sql})" for name, sql in resolve_dependencies(query).items()
    )
    return f"WITH {ctes}\n{query}" if ctes else query


def resolve_dependencies(query: str) -> dict[str, str]:
    """Return the SQL of every relation that a ``SELECT`` depends on, keyed by name in topological order."""
    dependencies = {}
    for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", query):
        if name in _load_definitions() and name not in dependencies:
            dependencies |= {
                **resolve_dependencies(_load_definitions()[name]),
                name: _load_definitions()[name],
            }
    return dependencies


@cache
def _load_definitions() -> dict[str, str]:
    sql_files = Path(__file__).parent.glob("*/sql/*.sql")
    return {
        path.stem: _expand_score_macros(path.read_text(encoding="utf-8"))
        for path in sql_files
    }


def _expand_score_macros(sql: str) -> str:
    macro_pattern = r"plain_score\((?P<left>\w+), (?P<right>\w+)\)"
    return re.sub(
        macro_pattern, lambda match: PLAIN_SCORE_SQL.format(**match.groupdict()), sql
    )
