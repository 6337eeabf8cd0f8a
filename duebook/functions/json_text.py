"""Strict JSON parsing that requires no session configuration.

On its own, ``from_json`` ignores trailing content, returns partial results for truncated input, converts decimals
via double, and nulls an entire array if one element is malformed. This module works around each of those issues.

Input that matches the schema is parsed in a single pass. Other input falls back to level-by-level parsing.
"""

import operator
import re
from functools import reduce
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    exists,
    from_json,
    get,
    lit,
    regexp_replace,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from duebook.functions.arrays import bind

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_VALID_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_UNCHANGED = rf'(?:[^":0-9-]++|:\s*+(?:{_STRING})?+|{_STRING}(?=\s*+:))*+'
# Matches everything up to and including the next numeric value or string array element.
_NEXT_TOKEN = rf"\G({_UNCHANGED})(?:({_NUMBER})|{_VALID_STRING})(?=\s*+(?:[,\]}}]|\z))"
# Matches a member's numeric value without scanning earlier tokens: a quote after a word character must close a string.
_MEMBER_NUMBER = rf'"(?<=\w")(\s*+:\s*+)({_NUMBER})(?=\s*+[,}}])'


def parse_json_member(text: Column, member: str, schema: str) -> Column:
    """Parse one member of a JSON object, returning null unless the input is a single well-formed value.

    The schema may contain structs, arrays of structs and strings. Numbers are preserved verbatim. A type mismatch
    nulls only the affected value, including a JSON-encoded string in place of an object. For duplicate keys, the
    last value is used.
    """
    root_schema = StructType([StructField(member, DataType.fromDDL(schema))])

    def parse_by_level(json_col: Column) -> Column:
        return _read(_only_value(json_col), root_schema)

    if not _has_plain_names(root_schema):
        return parse_by_level(text)[member]
    quoted = regexp_replace(text, _MEMBER_NUMBER, '"$1"$2"')
    return bind(
        quoted,
        lambda col: coalesce(_parse_single_pass(col, root_schema), parse_by_level(col)),
    )[member]


def _has_plain_names(data_type: DataType) -> bool:
    """Check that all field names contain only ASCII word characters, so ``_MEMBER_NUMBER`` can match them."""
    if isinstance(data_type, StructType):
        return all(
            re.fullmatch(r"\w+", field.name, re.ASCII)
            and _has_plain_names(field.dataType)
            for field in data_type
        )
    return not isinstance(data_type, ArrayType) or _has_plain_names(
        data_type.elementType
    )


def _parse_single_pass(text: Column, schema: StructType) -> Column:
    """Parse an object in one pass, using a sentinel as in :func:`_only_value`. Return null if validation fails."""
    sentinel = f"seal_{uuid4().hex}"
    wrapped = concat(lit(f'{{"{sentinel}":['), text, lit(f',{{"{sentinel}":""}}]}}'))
    array_type = ArrayType(StructType([*schema, StructField(sentinel, StringType())]))
    envelope = StructType(
        [StructField(sentinel, array_type), StructField("corrupt", StringType())]
    )

    def unwrap_if_valid(parsed: Column) -> Column:
        value = get(parsed[sentinel], 0)
        has_sentinel = get(parsed[sentinel], 1)[sentinel].isNotNull()
        is_valid = (
            parsed["corrupt"].isNull()
            & has_sentinel
            & ~_may_contain_nested_json(value, schema).eqNullSafe(True)
        )
        return when(
            is_valid, struct(*(value[name].alias(name) for name in schema.names))
        )

    return bind(
        from_json(
            wrapped,
            envelope,
            _STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "corrupt"},
        ),
        unwrap_if_valid,
    )


def _may_contain_nested_json(value: Column, data_type: DataType) -> Column:
    """Detect string fields that may hold an array or object, which ``from_json`` silently returns as raw text."""
    if isinstance(data_type, StructType):
        return reduce(
            operator.or_,
            (
                _may_contain_nested_json(value[field.name], field.dataType)
                for field in data_type
            ),
        )
    if isinstance(data_type, ArrayType):
        return exists(
            value,
            lambda element: _may_contain_nested_json(element, data_type.elementType),
        )
    return value.startswith("{") | value.startswith("[")


def _only_value(text: Column) -> Column:
    """Return the JSON text if it is exactly one complete value, otherwise null.

    The input is wrapped in an array, followed by a random sentinel. The sentinel is the second element only if the
    input is a single complete value. Numbers are quoted first, and strings in arrays are emptied because elements
    are read as text and then parsed again.
    """
    sentinel = str(uuid4().int)
    wrapped = concat(
        lit("["), regexp_replace(text, _NEXT_TOKEN, '$1"$2"'), lit(f",{sentinel}]")
    )
    values = from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS)
    return bind(values, lambda parsed: when(get(parsed, 1) == sentinel, parsed[0]))


def _read(text: Column, data_type: DataType) -> Column:
    shallow_type = _with_string_elements(data_type)
    parsed = from_json(text, shallow_type)
    return (
        parsed
        if shallow_type == data_type
        else bind(parsed, lambda value: _parse_array_elements(value, data_type))
    )


def _with_string_elements(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _with_string_elements(field.dataType))
                for field in data_type
            ]
        )
    return ArrayType(StringType()) if isinstance(data_type, ArrayType) else data_type


def _parse_array_elements(value: Column, data_type: DataType) -> Column:
    if _with_string_elements(data_type) == data_type:
        return value
    if isinstance(data_type, ArrayType):
        return transform(value, lambda element: _read(element, data_type.elementType))
    fields = (
        _parse_array_elements(value[field.name], field.dataType).alias(field.name)
        for field in data_type
    )
    return when(value.isNotNull(), struct(*fields))
