"""Compare the JSON array parser with Python's ``json`` module. The malformed inputs are synthetic."""

import json
import random
import re
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from pyspark.sql.functions import col, lit, transform, transform_values
from pyspark.sql.types import ArrayType, DecimalType, IntegerType, StructType

from spendmart.functions.json_arrays import (
    classify_json,
    json_type,
    infer_object_field_types,
    parse_json_array,
)
from tests.building import make_df

ELEMENT_SCHEMA = (
    "n int, t string, a decimal(28,8), list array<string>, inner array<struct<n:int>>"
)
MALFORMED = object()


class RawJsonNumber(str):
    """A JSON number stored as its original text."""


def parse_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(
            text,
            parse_int=RawJsonNumber,
            parse_float=RawJsonNumber,
            parse_constant=reject_constant,
        )
    except ValueError:
        return MALFORMED


def expected_value(value, data_type):
    if isinstance(data_type, ArrayType):
        return (
            [expected_value(element, data_type.elementType) for element in value]
            if isinstance(value, list)
            else None
        )
    if isinstance(data_type, StructType):
        members = value if isinstance(value, dict) else {}
        return {
            field.name: expected_value(members.get(field.name), field.dataType)
            for field in data_type
        }
    if isinstance(data_type, IntegerType):
        is_valid_int = (
            isinstance(value, str)
            and re.fullmatch("[+-]?[0-9]+", value)
            and -(2**31) <= int(value) < 2**31
        )
        return int(value) if is_valid_int else None
    if isinstance(data_type, DecimalType):
        if not isinstance(value, str) or not re.fullmatch(
            r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", value
        ):
            return None
        if abs(Decimal(value)) > 10**21:
            return None
        rounded = Decimal(value).quantize(
            Decimal("1e-8"), ROUND_HALF_UP, Context(prec=60)
        )
        return rounded if -(10**20) < rounded < 10**20 else None
    expects_exact_text = (
        value is None or type(value) is str or re.fullmatch("[0-9]+", str(value))
    )
    return value if expects_exact_text else AnyText()


class AnyText:
    """Match any string. Used for values other than strings and plain digits, whose serialization is unspecified."""

    def __eq__(self, other):
        return isinstance(other, str)


def generate_json_strings(count):
    rng = random.Random(3)
    scalars = [
        *[
            "33",
            "-7",
            "2147483648",
            "33.0",
            "1e2",
            "0.1",
            "12345678901234567.89",
            "0.123456784999999999999",
            "1E-9",
        ],
        *[
            "99999999999999999999.999999995",
            "10000000.000000005",
            "0.000000005",
            "2.82879384806159E17",
            "null",
            "true",
        ],
        *[
            '"33"',
            '"+033"',
            '" 33"',
            '"33A"',
            '"1,5"',
            '"12.50"',
            '""',
            '"s"',
            '"NULL"',
        ],
        *['"a\\"b\\\\"', '"\\u00e7\\n😀"'],
        *['"[1, 2]"', '"{\\"n\\": 1}"', '"1, 2]"'],
    ]

    def generate_value(depth):
        kind = rng.random() if depth else 1
        if kind < 0.15:
            return (
                "["
                + ", ".join(generate_value(depth - 1) for _ in range(rng.randint(0, 2)))
                + "]"
            )
        return generate_object(depth - 1) if kind < 0.25 else rng.choice(scalars)

    def generate_object(depth):
        members = [
            f'"{rng.choice(["n", "N", "t", "a", "list", "x", "\\u006e"])}":{generate_value(depth)}'
            for _ in range(3)
        ]
        inner = (
            [f'"inner" : [{generate_object(0)},{generate_value(1)}]']
            if depth and rng.random() < 0.2
            else []
        )
        return "{" + ", ".join(members[: rng.randint(0, 3)] + inner) + "}"

    def generate_document():
        elements = [
            generate_object(2) if rng.random() < 0.9 else generate_value(1)
            for _ in range(rng.randint(0, 3))
        ]
        valid_json = " [" + ",\n".join(elements) + "]"
        split_index = rng.randrange(len(valid_json) + 1)
        head = valid_json[:split_index]
        tail = valid_json[split_index:]
        corrupted = [head, tail, head + tail[1:], head + rng.choice(',]}"0\\x') + tail]
        return valid_json if rng.random() < 0.6 else rng.choice(corrupted)

    edge_cases = [
        "",
        " ",
        "NULL",
        "null",
        "{}",
        "[] []",
        "[],[]",
        "[]]",
        "[] x",
        "[]]}",
    ]
    edge_cases += ["[{'n': 1}]", "[NaN]", "[01]", "[1,]"]
    edge_cases += ['[]],"x":[[]', '[],"x":[]', '[]},"x":{"y":[]', "[]}}"]
    return edge_cases + [generate_document() for _ in range(count)]


@pytest.fixture(scope="module")
def texts(spark):
    return make_df(
        spark, [(text,) for text in generate_json_strings(6_000)], "text string"
    )


def test_parse_json_array_matches_strict_parser(texts):
    element_schema = StructType.fromDDL(ELEMENT_SCHEMA)
    for row in (
        texts.withColumn("read", parse_json_array(col("text"), element_schema))
        .toArrow()
        .to_pylist()
    ):
        assert row["read"] == expected_value(
            parse_json(row["text"]), ArrayType(element_schema)
        ), row["text"]


def test_classify_json_matches_strict_parser(texts):
    def expected_category(value):
        if isinstance(value, list):
            return "lista" if value else "vazio"
        return "malformado" if value is MALFORMED else "outro_json"

    for text, actual in texts.withColumn("form", classify_json(col("text"))).collect():
        assert actual == expected_category(parse_json(text)), text


def test_inferred_field_types_use_last_value_of_duplicate_key(texts):
    type_names = {
        str: "string",
        RawJsonNumber: "number",
        bool: "boolean",
        type(None): "null",
        list: "array",
        dict: "object",
    }
    field_maps = infer_object_field_types(col("text"))
    types = transform(
        field_maps,
        lambda field_map: transform_values(
            field_map, lambda _, value: json_type(value)
        ),
    )
    for text, actual in texts.withColumn("types", types).collect():
        value = parse_json(text)
        objects = (
            [element for element in value if isinstance(element, dict)]
            if isinstance(value, list)
            else []
        )
        expected = [
            {key: type_names[type(member)] for key, member in obj.items()}
            for obj in objects
        ]
        assert [
            field_types for field_types in actual or [] if field_types is not None
        ] == expected, text


def test_large_amounts_keep_precision_and_decimal_comma_parses_as_null(spark):
    text = '[{"a": 1234567890123456.78}, {"a": "12.50"}, {"a": "1,5"}, 7]'
    amounts = (
        spark.range(1)
        .select(parse_json_array(lit(text), StructType.fromDDL(ELEMENT_SCHEMA))["a"])
        .first()[0]
    )
    assert amounts == [Decimal("1234567890123456.78"), Decimal("12.5"), None, None]
