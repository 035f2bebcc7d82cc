"""Strict JSON object parsing that preserves the source text of values.

Spark's ``from_json`` is unsuitable because it re-serializes numbers and nested values, and ignores trailing garbage.
"""

import json
import re
import sys
from collections.abc import Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Whitespace and delimiters between the keys and values of a valid JSON document.
_SEPARATORS = re.compile(r"[ \t\r\n,:]*")
_TO_NEXT_OBJECT = re.compile(r"[^{]*\{")


def parse_objects(array_text: Column, keys: Sequence[str]) -> Column:
    """Extract the values of ``keys`` from each object in a JSON array. Return null unless it is a valid array of objects.

    Strings are decoded, JSON nulls and missing keys become null, and other values keep their original JSON text.
    For duplicate keys, the last value is used.
    """

    @arrow_udf("array<array<string>>")
    def parse(texts: pa.Array) -> pa.Array:
        decoder = json.JSONDecoder(
            parse_float=str, parse_int=str, parse_constant=_reject_json_constant
        )
        return pa.array(
            [_decode_records(decoder, text.as_py(), keys) for text in texts],
            pa.list_(pa.list_(pa.string())),
        )

    # Mark the UDF nondeterministic so that filter pushdown does not cause it to be evaluated again.
    return parse.asNondeterministic()(array_text)


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _decode_records(
    decoder: json.JSONDecoder, text: str, keys: Sequence[str]
) -> list[list[bytes | None]] | None:
    try:
        objects = decoder.decode(text)
    except (RecursionError, ValueError):
        return None
    if not isinstance(objects, list) or not all(
        isinstance(obj, dict) for obj in objects
    ):
        return None
    records = [list(map(obj.get, keys)) for obj in objects]
    if any({list, dict}.intersection(map(type, record)) for record in records):
        records = [
            list(map(obj.get, keys))
            for obj in _decode_with_raw_nested_values(decoder, text)
        ]
    return [list(map(_as_utf8, record)) for record in records]


def _as_utf8(value: str | bool | None) -> bytes | None:
    if isinstance(value, str):
        return value.encode(errors="replace")
    return {True: b"true", False: b"false", None: None}[value]


def _decode_with_raw_nested_values(decoder: json.JSONDecoder, text: str) -> list[dict]:
    """Decode the objects in a valid JSON array, keeping nested arrays and objects as raw JSON text."""
    objects, position = [], 0
    while object_match := _TO_NEXT_OBJECT.match(text, position):
        objects.append({})
        position = _SEPARATORS.match(text, object_match.end()).end()
        while text[position] != "}":
            key, position = decoder.raw_decode(text, position)
            start = _SEPARATORS.match(text, position).end()
            value, end = decoder.raw_decode(text, start)
            objects[-1][key] = (
                text[start:end] if isinstance(value, list | dict) else value
            )
            position = _SEPARATORS.match(text, end).end()
    return objects
