"""Parse JSON strings into typed arrays without letting invalid input corrupt or drop valid values.

These rules apply at every nesting level:

* anything other than a well-formed JSON array parses as a null array;
* keys are case-sensitive, and the last occurrence of a duplicate key is used;
* missing keys, JSON nulls and all fields of a non-object element parse as null;
* numbers may be quoted, are parsed without precision loss, and are null if invalid for their type.

``from_json`` alone violates several of these: it accepts a single object as an array, ignores text after
the closing bracket, rejects a whole array because of one scalar element, converts fractions through a
double and parses ``"1,5"`` as 15. Each string therefore goes through a fast path that detects
irregular input, and only the few irregular strings use the slower fallback.
"""

from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    coalesce,
    concat,
    concat_ws,
    exists,
    from_json,
    get,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    parse_json,
    regexp_replace,
    reverse,
    schema_of_variant,
    size,
    struct,
    substr,
    substring,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, DecimalType, IntegerType, StructType

from spendmart.functions.columns import decode, evaluate_once
from spendmart.functions.numbers import parse_amount, parse_integer

# Categories returned by ``classify_json``. The first three are valid in an array column.
NO_TEXT = "nulo"
EMPTY_ARRAY = "vazio"
FILLED_ARRAY = "lista"
OTHER_JSON = "outro_json"
MALFORMED = "malformado"
JSON_FORMS = (NO_TEXT, EMPTY_ARRAY, FILLED_ARRAY, OTHER_JSON, MALFORMED)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_error",
}
# Randomized so that it cannot collide with a key in the input.
_SENTINEL_KEY = f"seal_{uuid4().hex}"

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_UP_TO_NEXT_NUMBER = rf'\G((?:"{_STRING_BODY}"|[^"0-9-]++)*+)({_NUMBER})(?=\s*[,\]}}])'
_STRING_PREFIX = "s"

# A fractional number parsed as a string is round-tripped through a double. This preserves eight decimal places
# unless the result has more than eight, or has an exponent, which Java prints from ten million upward.
_MAYBE_ROUNDED_PATTERN = r"E|\.[0-9]{9}"

# JSON type by variant schema prefix, and a placeholder of each type by the first character of the value's text.
_TYPE_BY_SCHEMA = {
    "STRI": "string",
    "BOOL": "boolean",
    "VOID": "null",
    "ARRA": "array",
    "OBJE": "object",
}
_PLACEHOLDER_VALUES = {
    _STRING_PREFIX: '""',
    "t": "true",
    "f": "false",
    "[": "[]",
    "{": "{}",
}


def parse_json_array(text: Column, element_schema: StructType) -> Column:
    """Parse ``text`` into an array of ``element_schema`` structs, or null if it is not a well-formed JSON array.

    Fields may be strings, integers, decimals (at the top level) and arrays of strings or structs.
    """
    return cast_fields(parse_json_array_as_text(text, element_schema), element_schema)


def parse_json_array_as_text(text: Column, element_schema: StructType) -> Column:
    """Like ``parse_json_array``, but leave numbers as strings to distinguish invalid values from missing ones."""
    return coalesce(
        _parse_elements_fast(text, element_schema),
        _parse_elements_fallback(text, element_schema),
    )


def cast_fields(elements: Column, element_schema: StructType) -> Column:
    """Cast the result of ``parse_json_array_as_text`` to the field types of ``element_schema``."""
    return transform(
        elements,
        lambda entry: struct(
            *[
                _cast_text(entry[field.name], field.dataType).alias(field.name)
                for field in element_schema
            ]
        ),
    )


def classify_json(text: Column) -> Column:
    """Classify the string as one of ``JSON_FORMS``."""
    # Requesting only an unused key makes the parser validate the syntax without materializing any values.
    well_formed = _is_single_json_value(
        text, "array<struct<_unused:string>>"
    ) | _is_single_json_value(text, "string")
    return (
        when(text.isNull(), NO_TEXT)
        .when(~well_formed, MALFORMED)
        .when(text.rlike(r"\A\s*\[\s*\]"), EMPTY_ARRAY)
        .when(text.rlike(r"\A\s*\["), FILLED_ARRAY)
        .otherwise(OTHER_JSON)
    )


def infer_object_field_types(text: Column) -> Column:
    """Convert each object in the JSON array to a map from key to a variant of the value's JSON type.

    Non-object elements yield a null map. The variants may hold placeholders, so use them only with ``json_type``.
    """

    def has_duplicate_keys(members: Column) -> Column:
        return size(array_distinct(map_keys(members))) < size(members)

    def deduplicate_by_key(pairs: Column) -> Column:
        return F.filter(
            pairs, lambda pair, i: array_position(pairs["key"], pair["key"]) == i + 1
        )

    def to_placeholder_pair(pair: Column) -> Column:
        value = when(
            pair["value"].isNotNull(),
            decode(substring(pair["value"], 1, 1), _PLACEHOLDER_VALUES, "0"),
        )
        return struct(_strip_string_prefix(pair["key"]), parse_json(value))

    def to_type_map(entry: Column) -> Column:
        pairs = map_entries(
            from_json(when(entry.startswith("{"), entry), "map<string,string>")
        )
        return map_from_entries(
            transform(
                evaluate_once(reverse(pairs), deduplicate_by_key), to_placeholder_pair
            )
        )

    fast_path_objects = _parse_single_value(text, "array<map<string,variant>>")
    return coalesce(
        evaluate_once(
            fast_path_objects,
            lambda objects: when(~exists(objects, has_duplicate_keys), objects),
        ),
        transform(_parse_prefixed_entries(text), to_type_map),
    )


def json_type(variant: Column) -> Column:
    """Return the variant's JSON type: ``string``, ``number``, ``boolean``, ``null``, ``array`` or ``object``."""
    schema = coalesce(schema_of_variant(variant), lit("VOID"))
    return decode(substring(schema, 1, 4), _TYPE_BY_SCHEMA, "number")


def _parse_with_sentinel(text: Column, value_type: str) -> Column:
    """Parse ``text`` as the first value of a map. The sentinel is the second key only if ``text`` is one complete value."""
    wrapped = concat(
        lit(f'{{"{_SENTINEL_KEY}":{{"value":'),
        text,
        lit(f',"{_SENTINEL_KEY}":null}}}}'),
    )
    return from_json(
        wrapped,
        f"{_SENTINEL_KEY} map<string,{value_type}>, _error string",
        _STRICT_JSON_OPTIONS,
    )


def _is_valid_parse(parsed: Column) -> Column:
    return parsed["_error"].isNull() & get(
        map_keys(parsed[_SENTINEL_KEY]), 1
    ).eqNullSafe(_SENTINEL_KEY)


def _is_single_json_value(text: Column, value_type: str) -> Column:
    return evaluate_once(_parse_with_sentinel(text, value_type), _is_valid_parse)


def _parse_single_value(text: Column, value_type: str) -> Column:
    """Parse ``text`` if it is exactly one well-formed JSON value of ``value_type``; otherwise return null."""
    return evaluate_once(
        _parse_with_sentinel(text, value_type),
        lambda parsed: when(_is_valid_parse(parsed), parsed[_SENTINEL_KEY]["value"]),
    )


def _text_type(data_type: DataType) -> str:
    if isinstance(data_type, ArrayType):
        return f"array<{_text_type(data_type.elementType)}>"
    if isinstance(data_type, StructType):
        return (
            "struct<"
            + ",".join(
                f"`{field.name}`:{_text_type(field.dataType)}" for field in data_type
            )
            + ">"
        )
    return "string"


def _parse_elements_fast(text: Column, element_schema: StructType) -> Column:
    """Parse the array, returning null if any element does not match the schema or may have lost decimal precision."""
    elements = _parse_single_value(text, _text_type(ArrayType(element_schema)))
    decimal_fields = [
        field.name
        for field in element_schema
        if isinstance(field.dataType, DecimalType)
    ]
    if not decimal_fields:
        return elements

    def may_be_rounded(entry: Column) -> Column:
        return concat_ws(" ", *[entry[name] for name in decimal_fields]).rlike(
            _MAYBE_ROUNDED_PATTERN
        )

    return evaluate_once(
        elements, lambda parsed: when(~exists(parsed, may_be_rounded), parsed)
    )


def _parse_elements_fallback(text: Column, element_schema: StructType) -> Column:
    """Parse any well-formed array one nesting level at a time, quoting numbers first to preserve their exact text."""
    quoted = regexp_replace(text, _UP_TO_NEXT_NUMBER, '$1"$2"')
    return transform(
        _parse_prefixed_entries(quoted),
        lambda entry: _parse_prefixed_value(entry, element_schema),
    )


def _parse_prefixed_entries(text: Column) -> Column:
    """Return the array's entries as text, prefixing every JSON string so it cannot be mistaken for an object or array."""
    return _parse_single_value(
        regexp_replace(text, f'"({_STRING_BODY})"', f'"{_STRING_PREFIX}$1"'),
        "array<string>",
    )


def _parse_prefixed_value(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, ArrayType):
        entries = from_json(when(value.startswith("["), value), "array<string>")
        return transform(
            entries, lambda entry: _parse_prefixed_value(entry, data_type.elementType)
        )
    if isinstance(data_type, StructType):
        prefixed_schema = ",".join(
            f"`{_STRING_PREFIX}{field.name}` string" for field in data_type
        )
        return evaluate_once(
            from_json(when(value.startswith("{"), value), prefixed_schema),
            lambda members: struct(
                *[
                    _parse_prefixed_value(
                        members[_STRING_PREFIX + f.name], f.dataType
                    ).alias(f.name)
                    for f in data_type
                ]
            ),
        )
    return _strip_string_prefix(value)


def _strip_string_prefix(value: Column) -> Column:
    """Remove the prefix from a string value, or from every string nested in any other JSON value."""
    prefixed_string_pattern = f'"{_STRING_PREFIX}({_STRING_BODY})"'
    return when(value.startswith(_STRING_PREFIX), substr(value, lit(2))).otherwise(
        regexp_replace(value, prefixed_string_pattern, '"$1"')
    )


def _cast_text(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, StructType
    ):
        return cast_fields(text, data_type.elementType)
    if isinstance(data_type, IntegerType):
        return parse_integer(text)
    if isinstance(data_type, DecimalType):
        return parse_amount(text, data_type)
    return text
