"""Strict JSON handling on top of Spark's lenient parser."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from patronlens.functions.columns import ColumnOrName, as_column

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json(text: ColumnOrName, schema: str) -> Column:
    """Apply ``from_json`` with Spark's JSON extensions disabled. Fields with mismatched types are null."""
    return F.from_json(text, schema, _STRICT_JSON_OPTIONS)


def extract_raw_number(text: ColumnOrName, field: str) -> Column:
    """Return the original text of a top-level numeric field, or null if the field is not a JSON number.

    Spark's parser would normalize ``19.50`` to ``19.5``, so every number under that field name is first wrapped
    as a string. The parser is only used to distinguish the top-level field from nested ones.
    """
    number_pattern = rf'"{field}"\s*:\s*(-?[0-9][0-9.eE+-]*)'
    wrapped = F.regexp_replace(text, number_pattern, f'"{field}":{{"_digits":"$1"}}')
    top_level = parse_json(wrapped, f"{field} struct<_digits string>")[field]
    return F.when(as_column(text).rlike(number_pattern), top_level["_digits"])


def is_json_object(text: ColumnOrName) -> Column:
    """Check whether the text is exactly one well-formed JSON object."""
    return parse_numeric_fields(text, ()).isNotNull()


def parse_numeric_fields(text: ColumnOrName, fields: Sequence[str]) -> Column:
    """Parse the top-level numeric ``fields`` into a struct. Return null unless the text is exactly one JSON object.

    Spark ignores trailing content after the first value. To detect it, the text is parsed as the first element of
    an array whose second element is a sentinel containing the text's hash. The text cannot forge its own hash, so
    the sentinel appears in second position only if the text was a single complete value.
    """
    text = as_column(text)
    text_hash = F.xxhash64(text)
    wrapped = F.concat(
        F.lit("["), text, F.lit(',{"_seal":'), text_hash.cast("string"), F.lit("}]")
    )
    fields_ddl = ", ".join(["_seal bigint", *(f"{field} double" for field in fields)])

    def get_first_if_valid(elements: Column) -> Column:
        return F.when(F.get(elements, 1)["_seal"] == text_hash, F.get(elements, 0))

    # Bind the parsed array to a lambda variable so the JSON is parsed only once.
    return F.transform(
        F.array(parse_json(wrapped, f"array<struct<{fields_ddl}>>")), get_first_if_valid
    )[0]
