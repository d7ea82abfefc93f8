"""Strict parsing of JSON responses against a declared schema.

A body is valid if it is exactly one complete JSON object whose known keys have the declared types. ``from_json``
alone is too permissive: it ignores trailing content after the first value, and coerces any value to a string.
"""

import uuid
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr

_STRICT_JSON_OPTIONS = "map('columnNameOfCorruptRecord', 'corrupt', 'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
# Key of the wrapper object. It is generated per process, so no recorded body can spoof it.
_SENTINEL = f"seal_{uuid.uuid4().hex}"
# Matches a line that could be a JSON array, object, boolean or number.
_JSON_LIKE_PATTERN = r"\n(?:[\[{]|(?:true|false|-?[0-9.]++(?:[eE].*)?)\n)"


@dataclass(frozen=True)
class ResponseSchema:
    """Schema of a response with an array of hits under ``list_key``.

    ``fields`` maps each JSON key of a hit to a column name and type. ``parse``, ``hits`` and ``well_typed`` take
    column names or SQL expressions, and each of these steps should be evaluated only once.
    """

    list_key: str
    fields: dict[str, tuple[str, str]]

    @property
    def hits_type(self) -> str:
        return "array<struct<{}>>".format(
            ", ".join(
                f"{column} {data_type}" for column, data_type in self.fields.values()
            )
        )

    def parse(self, body: str) -> Column:
        return expr(self._from_json(body, "string"))

    def hits(self, parsed: str) -> Column:
        """Extract the hits of a parsed body: null unless it is one complete object, empty if the array is missing."""
        response = f"get({parsed}.{_SENTINEL}, 0)"
        is_complete = f"get({parsed}.{_SENTINEL}, 1).{_SENTINEL} AND {parsed}.corrupt IS NULL AND {response} IS NOT NULL"
        return expr(
            f"IF({is_complete}, coalesce(CAST({response}.`{self.list_key}` AS {self.hits_type}), array()), NULL)"
        )

    def well_typed(self, hits: str, body: str) -> Column:
        """Return the hits, or null if the body has a non-string value where a string is expected.

        Only the rare bodies with a JSON-like string are reparsed as variants, which preserve the original types.
        """
        string_exprs, variant_exprs = [], []
        for key, (column, data_type) in self.fields.items():
            if data_type == "string":
                string_exprs.append(f"{hits}.{column}")
                variant_exprs.append(f"array(hit.`{key}`)")
            elif data_type == "array<string>":
                string_exprs.append(f"flatten(array_compact({hits}.{column}))")
                variant_exprs.append(f"coalesce(hit.`{key}`, array())")
        needs_type_check = rf"concat_ws('\n', '', {', '.join(string_exprs)}, '') RLIKE r'{_JSON_LIKE_PATTERN}'"
        has_type_mismatch = f"""exists(
            get({self._from_json(body, "variant")}.{_SENTINEL}, 0).`{self.list_key}`,
            hit -> exists(concat({", ".join(variant_exprs)}), value -> schema_of_variant(value) NOT IN ('STRING', 'VOID')))"""
        return expr(f"IF({needs_type_check} AND {has_type_mismatch}, NULL, {hits})")

    def _from_json(self, body: str, string_type: str) -> str:
        """Build a ``from_json`` expression that wraps the body in an array, followed by a sentinel.

        The sentinel is the second element only if the body is complete and has no trailing content.
        """
        hit_fields = ", ".join(
            f"`{key}` {data_type.replace('string', string_type)}"
            for key, (_, data_type) in self.fields.items()
        )
        schema = f"{_SENTINEL} array<struct<`{self.list_key}` array<struct<{hit_fields}>>, {_SENTINEL} boolean>>, corrupt string"
        return f"""from_json('{{"{_SENTINEL}":[' || {body} || ',{{"{_SENTINEL}":true}}]}}', '{schema}', {_STRICT_JSON_OPTIONS})"""
