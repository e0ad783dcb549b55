"""Strict JSON decoding and encoding on top of Spark's built-in JSON functions.

A valid payload is UTF-8 text containing exactly one JSON object; unquoted NaN and Infinity are treated as numbers.
`from_json` stops after the first value and ignores trailing content. To detect this, the payload is wrapped in an
array that ends with a sentinel, which is the second element only if the payload is a single complete object. The
array and sentinel keys are randomized so that a payload cannot close the array and inject its own.
"""

import secrets
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    concat,
    create_map,
    from_json,
    get,
    is_valid_utf8,
    lit,
    map_keys,
    map_values,
    regexp_replace,
    size,
    struct,
    substr,
    substring,
    to_json,
    transform,
    translate,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType

from rotorlens.functions.measurements import finite
from rotorlens.schemas import NUMBER, TEXT, columns

# JSON options for writing and reading feeds: null fields are kept, and timestamps are UTC with millisecond precision.
WIRE_FORMAT = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSS",
    "timeZone": "UTC",
}

_ITEMS, _MARKER, _BARE = (f"_{secrets.token_hex(8)}" for _ in range(3))
_READ_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "mismatch",
}
_JSON_NUMBER = r"\A-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?\z"
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'

# Spark would also accept variants such as +INF, and confuses non-finite numbers with strings containing quotes. So
# they are rewritten as strings between two `_BARE` tags before parsing, and the tags are stripped from text fields.
_NON_FINITE_PATTERN = (
    r'\G((?:[^"NI-]++|"(?:[^"\\]++|\\.)*+"|-(?!I))*+)(NaN|-?Infinity)(?=\s*[,\]}])'
)

_NUMBER_START_CHARS = "-123456789_"
_TYPE_BY_KIND = {
    "s": "string",
    "0": "number",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
    "[": "array",
    "{": "object",
}


def decode_payload_text(payload: Column) -> Column:
    """Decode the payload bytes to a string, returning null for invalid UTF-8."""
    return when(is_valid_utf8(payload.cast("string")), payload.cast("string"))


def parse_typed(text: Column, schema: StructType) -> Column:
    """Run the fast-path parse, which reads numeric fields as numbers. Pass the result to `decode_object`."""
    fields = [
        StructField(field.name, TEXT if field.dataType == TEXT else NUMBER)
        for field in schema
    ]
    return _parse(text, StructType(fields + columns(TEXT, _MARKER)))


def decode_object(text: Column, attempt: Column, schema: StructType) -> Column:
    """Decode the payload into a struct for `extract_fields`, returning null if it is malformed.

    If the typed parse in `attempt` hit a quoted or mistyped number, a slower fallback reads every value as a string.
    """

    def cast_fields(item: Column) -> Column:
        values = (
            item[field.name] if field.dataType == TEXT else _number(item[field.name])
            for field in schema
        )
        aliased = (value.alias(name) for name, value in zip(schema.names, values))
        return when(item.isNotNull(), struct(*aliased, item[_MARKER].alias(_MARKER)))

    parsed_as_text = _parse(text, StructType(columns(TEXT, *schema.names, _MARKER)))
    fallback = _bind_once(
        _bind_once(parsed_as_text, _extract_single_object), cast_fields
    )
    return when(attempt["mismatch"].isNotNull(), fallback).otherwise(
        _extract_single_object(attempt)
    )


def extract_fields(decoded: Column, schema: StructType) -> list[Column]:
    """Extract one column per schema field from the decoded struct.

    Numeric fields accept a finite JSON number, quoted or not, as a double. Text fields hold a string, or the
    compact JSON text of a non-string value. An invalid value or a missing key makes only that field null.
    """
    cleaners = {
        field.name: _strip_tags if field.dataType == TEXT else finite
        for field in schema
    }
    return [clean(decoded[name]).alias(name) for name, clean in cleaners.items()]


def payload_shape(text: Column) -> Column:
    """Return the payload's top-level `keys` and their one-character type codes (`kinds`), or null if it is malformed.

    Every string is prefixed with a tag before parsing, so that a value's first character identifies its JSON type.
    """

    def build_shape(entries: Column) -> Column:
        first_chars = array_join(
            transform(map_values(entries), lambda value: substring(value, 1, 1)),
            "",
            "n",
        )
        type_codes = translate(
            first_chars, _NUMBER_START_CHARS, "0" * len(_NUMBER_START_CHARS)
        )
        return when(
            entries.isNotNull(),
            struct(map_keys(entries).alias("keys"), type_codes.alias("kinds")),
        )

    parsed = _parse(regexp_replace(text, _JSON_STRING, '"s$1"'), MapType(TEXT, TEXT))
    return _bind_once(_bind_once(parsed, _extract_single_object), build_shape)


def entry_types(shape: Column) -> Column:
    """Convert a payload shape to an array of (`field_name`, `json_type`), keeping the last of any duplicate keys."""
    keys = shape["keys"]
    type_by_code = create_map(
        *(lit(item) for pair in _TYPE_BY_KIND.items() for item in pair)
    )
    entries = transform(
        keys,
        lambda key, index: struct(
            substr(key, lit(2)).alias("field_name"),
            type_by_code[substr(shape["kinds"], index + 1, lit(1))].alias("json_type"),
        ),
    )

    def is_last_occurrence(_entry: Column, index: Column) -> Column:
        return ~array_contains(F.slice(keys, index + 2, size(keys)), keys[index])

    deduplicated_entries = F.filter(entries, is_last_occurrence)
    return when(size(array_distinct(keys)) == size(keys), entries).otherwise(
        deduplicated_entries
    )


def top_level_keys(text: Column) -> Column:
    """Return the top-level keys of a valid payload. Spark's `json_object_keys` cannot handle an unquoted NaN."""
    return map_keys(from_json(text, MapType(TEXT, TEXT)))


def encode_json(*fields: Column | str) -> Column:
    """Serialize the columns as one JSON object in the feeds' wire format."""
    return to_json(struct(*fields), WIRE_FORMAT)


def _parse(text: Column, item_type: DataType) -> Column:
    may_be_non_finite = text.contains("NaN") | text.contains("Infinity")
    rewritten = regexp_replace(text, _NON_FINITE_PATTERN, f'$1"{_BARE}$2{_BARE}"')
    tagged = when(may_be_non_finite, rewritten).otherwise(text)
    envelope = concat(lit(f'{{"{_ITEMS}":['), tagged, lit(f',{{"{_MARKER}":""}}]}}'))
    envelope_schema = StructType(
        columns(ArrayType(item_type), _ITEMS) + columns(TEXT, "mismatch")
    )
    return from_json(envelope, envelope_schema, _READ_OPTIONS)


def _bind_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `expr`, evaluating `expr` only once even if `func` references it repeatedly."""
    return transform(array(expr), func)[0]


def _extract_single_object(attempt: Column) -> Column:
    items = attempt[_ITEMS]
    is_single_object = (
        attempt["mismatch"].isNull()
        & (size(items) == 2)
        & get(items, 1)[_MARKER].isNotNull()
    )
    return when(is_single_object, get(items, 0))


def _number(text: Column) -> Column:
    return when(text.rlike(_JSON_NUMBER), text.try_cast("double"))


def _strip_tags(text: Column) -> Column:
    return when(
        text.contains(_BARE), regexp_replace(text, f'"?{_BARE}"?', "")
    ).otherwise(text)
