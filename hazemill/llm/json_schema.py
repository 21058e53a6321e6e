"""Compile JSON Schemas into column expressions that validate variant values."""

import json
from functools import reduce
from operator import and_, or_
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns matching the schema_of_variant output for each JSON type.
_TYPE_PATTERNS = {
    "object": "^OBJECT",
    "array": "^ARRAY",
    "string": "^STRING",
    "boolean": "^BOOLEAN",
    "null": "^VOID",
    "number": "^(BIGINT|DECIMAL|DOUBLE)",
    "integer": r"^(BIGINT|DECIMAL\(\d+,0\))",
}
_ANNOTATIONS = {"title", "description", "default", "examples", "format", "$schema"}


def matches_schema(value: Column, schema: dict[str, Any] | bool) -> Column:
    """Return a boolean column indicating whether a variant satisfies a JSON Schema.

    Supports type, enum, minimum, maximum, minLength, maxLength, pattern, items, minItems,
    maxItems, properties, required and additionalProperties. Annotations are ignored, and any other
    keyword raises ``ValueError``. Per the spec, a keyword accepts types it does not apply to.
    """
    if isinstance(schema, bool):
        return F.lit(schema)
    checks = (
        _check_keyword(value, keyword, schema)
        for keyword in schema
        if keyword not in _ANNOTATIONS
    )
    return reduce(
        and_, (F.coalesce(check, F.lit(True)) for check in checks), F.lit(True)
    )


def _has_type(value: Column, json_type: str) -> Column:
    return F.schema_of_variant(value).rlike(_TYPE_PATTERNS[json_type])


def _cast_if_type(value: Column, json_type: str, spark_type: str) -> Column:
    """Cast the value to ``spark_type`` if it is of ``json_type``, otherwise return null."""
    return F.when(
        _has_type(value, json_type), F.try_variant_get(value, "$", spark_type)
    )


def _check_keyword(value: Column, keyword: str, schema: dict[str, Any]) -> Column:
    """Validate a single schema keyword, returning null where it does not apply."""
    constraint = schema[keyword]
    match keyword:
        case "type":
            json_types = [constraint] if isinstance(constraint, str) else constraint
            return reduce(
                or_, (_has_type(value, json_type) for json_type in json_types)
            )
        case "enum":
            allowed = [
                F.to_json(F.parse_json(F.lit(json.dumps(option))))
                for option in constraint
            ]
            return F.to_json(value).isin(allowed)
        case "pattern":
            return _cast_if_type(value, "string", "string").rlike(constraint)
        case "items":
            return F.forall(
                _cast_if_type(value, "array", "array<variant>"),
                lambda v: matches_schema(v, constraint),
            )
        case "minimum" | "maximum":
            actual = _cast_if_type(value, "number", "double")
        case "minLength" | "maxLength":
            actual = F.length(_cast_if_type(value, "string", "string"))
        case "minItems" | "maxItems":
            actual = F.array_size(_cast_if_type(value, "array", "array<variant>"))
        case "required" | "properties" | "additionalProperties":
            return _check_fields(
                _cast_if_type(value, "object", "map<string, variant>"), keyword, schema
            )
        case _:
            raise ValueError(f"The schema keyword {keyword} is not supported")
    return actual >= constraint if keyword.startswith("min") else actual <= constraint


def _check_fields(fields: Column, keyword: str, schema: dict[str, Any]) -> Column:
    constraint = schema[keyword]
    if keyword == "required":
        return reduce(
            and_, (F.map_contains_key(fields, name) for name in constraint), F.lit(True)
        )

    def is_valid_field(field: Column) -> Column:
        name, value = field["key"], field["value"]
        if keyword == "additionalProperties":
            return name.isin(list(schema.get("properties", ()))) | matches_schema(
                value, constraint
            )
        checks = (
            (name != prop) | matches_schema(value, subschema)
            for prop, subschema in constraint.items()
        )
        return reduce(and_, checks, F.lit(True))

    return F.forall(F.map_entries(fields), is_valid_field)
