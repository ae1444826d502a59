"""Parsing of JSON objects with no fixed schema or consistent field types."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotelake.functions.casts import quoted

_SENTINEL = f"last_{uuid.uuid4().hex}"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Possessive quantifiers prevent regex stack overflows on long inputs.
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_NUMBER = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_NEXT_NUMBER = rf'\G((?:{_STRING}|[^"\d-]++)*+)({_NUMBER})(?!\s*+:)'
_NEXT_STRING_VALUE = rf'\G((?:{_STRING}(?=\s*+:)|[^"]++)*+){_STRING}'


def extract_fields(json_col: Column | str, names: Sequence[str]) -> Column:
    """Extract the named top-level fields as a struct of strings, or null if the input is not a single JSON object."""
    fields_ddl = ", ".join(f"{quoted(name)}: string" for name in (*names, _SENTINEL))
    return _parse_single_object(
        json_col, f"struct<{fields_ddl}>", lambda parsed: parsed.dropFields(_SENTINEL)
    )


def is_object(json_col: Column | str) -> Column:
    """Check whether the input is exactly one JSON object."""
    return extract_fields(json_col, ["_"]).isNotNull()


def quote_numbers(json_col: Column | str) -> Column:
    """Quote every JSON number so that it keeps its original text instead of being parsed as a double."""
    return F.regexp_replace(json_col, _NEXT_NUMBER, '$1"$2"')


def infer_field_types(json_col: Column | str) -> Column:
    """Return an array of (field_name, json_kind) per top-level field, or null if the input is not one JSON object.

    String values are emptied first so that each value's JSON type can be inferred from its first character.
    """
    blanked = F.regexp_replace(json_col, _NEXT_STRING_VALUE, '$1""')
    entries = _parse_single_object(blanked, "map<string, string>", F.map_entries)
    return F.transform(
        entries,
        lambda entry: F.struct(
            entry["key"].alias("field_name"),
            _infer_json_type(entry["value"]).alias("json_kind"),
        ),
    )


def is_json_number(text: Column) -> Column:
    """Check whether the entire string is a valid JSON number."""
    return text.rlike(rf"^{_NUMBER}\z")


def with_fields(json_col: Column | str, new_fields: Column) -> Column:
    """Append a struct's fields, including nulls, to a JSON object. Existing fields are preserved verbatim."""
    existing = F.regexp_extract(json_col, r"(?s)^\s*+\{\s*+(.*)\}\s*+\z", 1)
    appended = F.substr(F.to_json(new_fields, {"ignoreNullFields": "false"}), F.lit(2))
    return F.concat(
        F.lit("{"), F.concat_ws(",", F.nullif(existing, F.lit("")), appended)
    )


def without_fields(json_col: Column | str, names: Sequence[str]) -> Column:
    """Drop the named top-level fields from a JSON object, preserving all other values at any nesting depth."""
    fields = F.from_json(json_col, "map<string, variant>")
    return F.to_json(F.map_filter(fields, lambda name, _: ~name.isin(list(names))))


def _parse_single_object(
    json_col: Column | str, object_type: str, postprocess: Callable[[Column], Column]
) -> Column:
    # from_json ignores trailing content after the first value. To detect it, wrap the input in an array and accept it
    # only if the second element is a random sentinel object that the input cannot forge.
    values = F.from_json(
        F.concat(F.lit("["), json_col, F.lit(f',{{"{_SENTINEL}":""}}]')),
        f"array<{object_type}>",
        _STRICT_JSON_OPTIONS,
    )

    def extract_if_valid(parsed: Column) -> Column:
        return F.when(
            F.get(parsed, 1)[_SENTINEL].isNotNull(), postprocess(F.get(parsed, 0))
        )

    return F.get(
        F.flatten(
            F.transform(
                F.array(values), lambda parsed: F.array(extract_if_valid(parsed))
            )
        ),
        0,
    )


def _infer_json_type(text: Column) -> Column:
    return (
        F.when(text.isNull(), "null")
        .when(text == "", "string")
        .when(text.startswith("{"), "object")
        .when(text.startswith("["), "array")
        .when(text.isin("true", "false"), "boolean")
        .otherwise("number")
    )
