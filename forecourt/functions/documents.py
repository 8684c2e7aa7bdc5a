"""JSON parsing for feed documents using Spark's variant type, which supports mixed-type arrays."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# A parsed variant is limited to 128 MiB. Input up to a quarter of that size always fits.
SAFE_PARSE_BYTES = 32 << 20
TOO_LARGE_MESSAGE = "the document is too large to parse: the limit is 128 MiB"

# Randomly generated per process so that it cannot collide with document content.
_END_SENTINEL = uuid.uuid4().hex

# Matches a key's closing quote and a numeric value that parsing could reformat (anything but a
# short integer). The lookbehind skips escaped quotes and opening quotes, which follow a separator
# or whitespace.
_LOSSY_NUMBER_PATTERN = (
    r'"(?<![\\{\[,:\s]")(\s*+:\s*+)(?!(?:0|-?[1-9]\d{0,17})[\s,}])'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?)(?=[\s,}])"
)


def strip_byte_order_mark(text: Column) -> Column:
    """Strip one leading byte-order mark (BOM), if present."""
    has_bom = text.startswith(BYTE_ORDER_MARK)
    return F.when(has_bom, F.substr(text, F.lit(2))).otherwise(text)


def extract_json_value(
    text: Column,
    path: Iterable[str | int],
    data_type: str,
    on_parse_error: Column | None = None,
) -> Column:
    """Extract the value at ``path``, or null if it is missing or cannot be cast to ``data_type``.

    Returns ``on_parse_error`` if the text cannot be parsed as JSON.
    """
    json_path = "".join(
        f"[{part}]" if isinstance(part, int) else f'["{part}"]' for part in path
    )

    def extract_value(wrapped: Column) -> Column:
        is_single_value = F.try_variant_get(wrapped, "$[1]", "string") == _END_SENTINEL
        value = F.try_variant_get(wrapped, f"$[0]{json_path}", data_type)
        return F.when(is_single_value, value).otherwise(on_parse_error)

    # The parser ignores trailing content after the first complete value. To detect it, wrap the
    # text in an array with a sentinel: the text is a single value only if the sentinel is the
    # second element. Using transform ensures the text is parsed only once.
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]'))
    )
    return F.transform(F.array(wrapped), extract_value)[0]


def extract_json_text(
    text: Column, path: Iterable[str | int], data_type: str = "string"
) -> Column:
    """Like :func:`extract_json_value` for string-based types, preserving numeric fields verbatim.

    Raises an error instead of returning null if the document is too large to parse.
    """
    quoted = F.regexp_replace(text, _LOSSY_NUMBER_PATTERN, '"$1"$2"')
    return extract_json_value(
        quoted,
        path,
        data_type,
        F.when(is_too_large(text), F.raise_error(TOO_LARGE_MESSAGE)),
    )


def is_json(text: Column) -> Column:
    """Check whether the text is a single valid JSON value."""
    return extract_json_value(text, [], "variant").isNotNull()


def is_too_large(text: Column) -> Column:
    """Check whether text that failed to parse is a valid but oversized JSON object."""
    exceeds_safe_size = F.octet_length(text) > SAFE_PARSE_BYTES
    return F.when(exceeds_safe_size, F.json_object_keys(text).isNotNull())


def json_list_length(text: Column, list_key: str) -> Column:
    """Return the length of the top-level array ``list_key``, or null if there is no such array."""
    # Non-boolean elements are cast to null, so they are counted without being copied.
    return F.array_size(extract_json_value(text, [list_key], "array<boolean>")).cast(
        "long"
    )


def string_struct_type(keys: Iterable[str]) -> str:
    """Build the DDL for a struct with one string field per JSON key."""
    fields = (f"`{key.replace('`', '``')}`: string" for key in keys)
    return f"struct<{', '.join(fields)}>"
