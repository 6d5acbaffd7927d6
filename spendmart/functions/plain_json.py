"""Vectorized fast-path parser for simple, unambiguous JSON arrays. ``json_arrays`` handles all other input.

An array is *plain* if it is well-formed, contains only flat objects, has no braces inside strings, and each requested
field appears at most once and is null or of its declared type. Any whitespace, key order, escapes and extra keys are allowed.

``from_json`` materializes every element before any can be filtered out. This module instead splits a whole batch of
strings into fragments. Arrow validates each distinct fragment once against a single regex and parses only the selected ones.
"""

import sys
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import json
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SPACE = r"[ \t\n\r]*"
_COLON = f"{_SPACE}:{_SPACE}"
_SPECIAL = r'"\\{}\x00-\x1f'
_HEX = "[0-9a-fA-F]"
# Reject unpaired surrogates: they are not valid characters, and parsers handle them inconsistently.
_ESCAPE = rf'\\(?:["\\/bfnrt]|u(?:[0-9a-cefA-CEF]{_HEX}|[dD][0-7]|[dD][89abAB]{_HEX}{{2}}\\u[dD][c-fC-F]){_HEX}{{2}})'
_STRING = f'"(?:[^{_SPECIAL}]|{_ESCAPE})*"'
_SCALAR = rf"(?:{_STRING}|-?(?:0|[1-9][0-9]{{0,39}})(?:\.[0-9]+)?(?:[eE][+-]?[0-9]{{1,2}})?|true|false|null)"
# Magnitudes below two billion always fit in a 32-bit integer.
_INTEGER = "(?:0|-?(?:[1-9][0-9]{0,8}|1[0-9]{9}))"

# A dictionary-encoded batch: the distinct fragments, plus the dictionary index and row index of each occurrence.
_Fragments = tuple[pa.Array, np.ndarray, np.ndarray]


def parse_plain_json_array(
    text: Column, element: StructType, only: Mapping[str, Sequence[int]] | None = None
) -> Column:
    """Parse a plain array with the same result as ``parse_json_array``. Return null for any other input.

    Fields may be strings, integers and arrays of strings, and their names must be alphanumeric.
    ``only`` maps integer fields to their allowed values; only elements that match on every field are returned.
    """
    schema = to_arrow_schema(element)

    def plain_array(texts: pa.Array) -> pa.Array:
        return _read(texts, schema, only or {})

    return arrow_udf(plain_array, ArrayType(element))(text)


def _read(
    texts: pa.Array, schema: pa.Schema, only: Mapping[str, Sequence[int]]
) -> pa.Array:
    # In a plain array every brace starts or ends an element, and only the last fragment closes the array.
    fragments, codes, row_indices = _split_before_braces(texts.cast(pa.string()))
    keep_mask = _matches(fragments, _fragment_pattern(schema))
    closes_array = _matches(fragments, rf"\]{_SPACE}\z")
    is_last = np.diff(row_indices, append=len(texts)) > 0
    is_plain = texts.is_valid().to_numpy(zero_copy_only=False, writable=True)
    is_plain[row_indices[~keep_mask[codes] | (closes_array[codes] != is_last)]] = False

    filter_patterns = [
        rf'"{name}"{_COLON}"?(?:{"|".join(map(str, values))})\b'
        for name, values in only.items()
    ]
    for pattern in filter_patterns or ["}"]:
        keep_mask &= _matches(fragments, pattern)
    fragments, codes, row_indices = _filter_fragments(
        keep_mask, fragments, codes, row_indices
    )

    has_duplicate_field = _matches(
        fragments, "(?s)" + "|".join(f'"{name}".*"{name}"' for name in schema.names)
    )
    is_plain[row_indices[has_duplicate_field[codes]]] = False
    fragments, codes, row_indices = _filter_fragments(
        ~has_duplicate_field,
        fragments,
        codes[is_plain[row_indices]],
        row_indices[is_plain[row_indices]],
    )
    offsets = np.searchsorted(row_indices, np.arange(len(texts) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets,
        _parse_fragments(fragments, schema).take(codes),
        mask=pa.array(~is_plain),
    )


def _split_before_braces(texts: pa.Array) -> _Fragments:
    """Split each string before every opening brace. Its first fragment has no opening brace and may be empty."""
    _, offsets, data = texts.buffers()
    data = data or pa.py_buffer(b"")
    row_offsets = np.frombuffer(offsets, np.int32, texts.offset + len(texts) + 1)[
        texts.offset :
    ]
    brace_offsets = row_offsets[0] + np.flatnonzero(
        np.frombuffer(data, np.uint8)[row_offsets[0] : row_offsets[-1]] == ord("{")
    )
    # Build new offsets into the same buffer for a zero-copy split.
    split_offsets = np.sort(
        np.concatenate([row_offsets, brace_offsets]).astype(np.int32)
    )
    fragments = pa.StringArray.from_buffers(
        len(split_offsets) - 1, pa.py_buffer(split_offsets), data
    ).dictionary_encode()
    row_indices = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(brace_offsets, row_offsets)) + 1
    )
    return fragments.dictionary, fragments.indices.to_numpy(), row_indices


def _filter_fragments(
    keep_mask: np.ndarray,
    fragments: pa.Array,
    codes: np.ndarray,
    row_indices: np.ndarray,
) -> _Fragments:
    occurrence_mask = keep_mask[codes]
    return (
        fragments.filter(keep_mask),
        np.cumsum(keep_mask)[codes[occurrence_mask]] - 1,
        row_indices[occurrence_mask],
    )


def _parse_fragments(fragments: pa.Array, schema: pa.Schema) -> pa.Array:
    """Parse fragments into structs. Each fragment is a JSON object followed by a comma or closing bracket."""
    if not len(fragments):
        return pa.array([], pa.struct(schema))
    for field in schema:
        if field.type == pa.int32():
            fragments = pc.replace_substring_regex(
                fragments,
                f'"{field.name}"{_COLON}"({_INTEGER})"',
                rf'"{field.name}":\1',
            )
    json_lines = pc.binary_join_element_wise(
        pc.ascii_rtrim(fragments, " \t\n\r,]"), "\n", ""
    )
    json_buffer = pc.binary_join(
        pa.ListArray.from_arrays([0, len(json_lines)], json_lines), ""
    )[0].as_buffer()
    table = json.read_json(
        pa.BufferReader(json_buffer),
        json.ReadOptions(use_threads=False, block_size=json_buffer.size),
        json.ParseOptions(explicit_schema=schema, unexpected_field_behavior="ignore"),
    )
    return table.to_struct_array().combine_chunks()


def _matches(texts: pa.Array, pattern: str) -> np.ndarray:
    return (
        pc.match_substring_regex(texts, pattern)
        .fill_null(False)
        .to_numpy(zero_copy_only=False, writable=True)
    )


def _fragment_pattern(schema: pa.Schema) -> str:
    """Build a regex for the start of an array, an empty array, or an element followed by a comma or closing bracket."""
    value_patterns = {
        pa.int32(): f'{_INTEGER}|"{_INTEGER}"',
        pa.string(): _STRING,
        pa.list_(pa.field("element", pa.string())): _delimited_list_pattern(
            "[]", f"{_STRING}|null"
        ),
    }
    member_patterns = [
        f'"{field.name}"{_COLON}(?:{value_patterns[field.type]}|null)'
        for field in schema
    ]
    member_patterns.append(
        f'"{_key_pattern_excluding(schema.names)}"{_COLON}(?:{_SCALAR}|{_delimited_list_pattern("[]", _SCALAR)})'
    )
    return rf"\A(?:{_SPACE}\[{_SPACE}\]?|{_delimited_list_pattern('{}', '|'.join(member_patterns))}{_SPACE}[,\]]){_SPACE}\z"


def _delimited_list_pattern(brackets: str, entry_pattern: str) -> str:
    """Build a regex for zero or more comma-separated entries enclosed in ``brackets``."""
    return rf"\{brackets[0]}{_SPACE}(?:(?:{entry_pattern}){_SPACE}(?:,{_SPACE}(?:{entry_pattern}){_SPACE})*)?\{brackets[1]}"


def _key_pattern_excluding(names: Sequence[str]) -> str:
    """Build a regex for any escape-free key not in ``names``. Arrow regexes lack lookahead, so branch per character."""
    first_chars = sorted({name[0] for name in names if name})
    alternatives = [
        char
        + _key_pattern_excluding([name[1:] for name in names if name.startswith(char)])
        for char in first_chars
    ]
    alternatives.append(f"[^{_SPECIAL}{''.join(first_chars)}][^{_SPECIAL}]*")
    return f"(?:{'|'.join(alternatives)})" + ("" if "" in names else "?")
