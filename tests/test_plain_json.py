"""Compare the fast-path parser for plain JSON arrays with the general parser. Malformed inputs are synthetic."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from spendmart.functions import plain_json
from spendmart.functions.json_arrays import parse_json_array
from spendmart.functions.plain_json import parse_plain_json_array
from tests.building import make_df
from tests.comparing import to_tuples

ELEMENT_SCHEMA = "id int, item string, list array<string>"


def generate_near_plain_json_strings(count):
    rng = random.Random(5)
    strings = [
        '"a"',
        '""',
        '"é😀"',
        '"\\u00e7\\n\\ud83d\\ude00\\u0000"',
        '"\\"id\\": 33\\\\"',
        '"], "',
        "null",
    ]
    typical_values = {
        "id": ["33", '"33"', "28", "330", "-33", "0", "1999999999", "null"],
        "item": strings,
        "list": ["[]", '["1", "2"]', '[null, "x"]', "[null]", "null"],
        **dict.fromkeys(
            ["i", "ids", "ID", ""], [*strings, "33", "-1.5e10", "true", '[1, "id"]']
        ),
    }
    edge_cases = [
        "2147483648",
        "-0",
        "33.0",
        "1e999",
        "033",
        '"+033"',
        '"33A"',
        '"\\ud83d"',
        '"\\udE00"',
        '"\\x"',
        '"\t"',
    ]
    edge_cases += ['"{"', '"}, {"', '{"id": 33}', "[[1]]", "[3]", "7", "NaN", "'a'"]

    def make_member(key):
        value = rng.choice(typical_values[key] if rng.random() < 0.95 else edge_cases)
        return f'"{key if rng.random() < 0.97 else rng.choice(["id", "item", "\\u0069d"])}"{make_whitespace()}:{make_whitespace()}{value}'

    def make_whitespace():
        return rng.choice(["", "", " ", "\r\n\t"])

    def join_entries(entries):
        return (
            make_whitespace()
            + f"{make_whitespace()},{make_whitespace()}".join(entries)
            + make_whitespace()
        )

    def make_json_string():
        objects = [
            map(make_member, rng.sample(list(typical_values), rng.randint(0, 5)))
            for _ in range(rng.randint(0, 3))
        ]
        json_str = f"{make_whitespace()}[{join_entries('{' + join_entries(members) + '}' for members in objects)}]{make_whitespace()}"
        pos = rng.randrange(len(json_str) + 1)
        head, tail = json_str[:pos], json_str[pos:]
        corrupted = [
            head,
            tail,
            head + tail[1:],
            head + rng.choice(',[]{}"0\\x') + tail,
        ]
        return json_str if rng.random() < 0.75 else rng.choice(corrupted)

    return [
        None,
        "",
        "null",
        "{}",
        "[null]",
        "[{},]",
        "[] []",
        *(make_json_string() for _ in range(count)),
    ]


@pytest.mark.parametrize("only", [None, {"id": (33, 28)}])
def test_fast_path_matches_general_parser_or_returns_null(spark, only):
    text_col = col("text")
    element_schema = StructType.fromDDL(ELEMENT_SCHEMA)
    expected_col = F.filter(
        parse_json_array(text_col, element_schema),
        lambda entry: entry["id"].isin(*only["id"]) if only else lit(True),
    )
    json_df = make_df(
        spark,
        [(json_str,) for json_str in generate_near_plain_json_strings(6_000)],
        "text string",
    )
    rows = to_tuples(
        json_df.select(
            text_col,
            parse_plain_json_array(text_col, element_schema, only),
            expected_col,
        )
    )
    for json_str, actual, expected in rows:
        assert actual is None or actual == expected, json_str
    assert sum(actual is not None for _, actual, _ in rows) > len(rows) / 2


@pytest.mark.parametrize("text, expected", [(None, None), ("[{", None), ("[]", [])])
def test_handles_batch_with_no_elements(spark, text, expected):
    parsed_col = parse_plain_json_array(col("text"), StructType.fromDDL(ELEMENT_SCHEMA))
    assert to_tuples(make_df(spark, [(text,)], "text string").select(parsed_col)) == [
        (expected,)
    ]


def test_element_repeated_across_rows_is_validated_once(monkeypatch):
    validated = []
    original_matches = plain_json._matches
    monkeypatch.setattr(
        plain_json,
        "_matches",
        lambda texts, pattern: validated.extend(texts)
        or original_matches(texts, pattern),
    )
    json_strings = pa.array([f'[{{"id": 7}}, {{"id": {i % 2}}}]' for i in range(1_000)])
    parsed = plain_json._read(json_strings[1:], pa.schema({"id": pa.int32()}), {})
    assert parsed.to_pylist() == [[{"id": 7}, {"id": i % 2}] for i in range(1, 1_000)]
    assert len(validated) < 20


def test_rejects_valid_fragments_in_invalid_order(spark):
    json_strings = ["{}]", "[{},", "[]{}]", "[{}]{}]", "[{},[{}]", "[", "[{}]"]
    parsed_col = parse_plain_json_array(col("text"), StructType.fromDDL(ELEMENT_SCHEMA))
    parsed_df = make_df(
        spark, [(text,) for text in json_strings], "text string"
    ).select("text", parsed_col)
    assert [
        text for text, elements in to_tuples(parsed_df) if elements is not None
    ] == ["[{}]"]
