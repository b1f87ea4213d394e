"""JSON encoding and decoding of message payloads."""

from collections.abc import Iterable
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    get,
    lit,
    raise_error,
    struct,
    to_json,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from postpulse.schemas import POST_CORE

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flaw",
}

# The name is random so that a payload cannot spoof the end of its wrapper.
_SENTINEL = f"seal_{uuid4().hex[:12]}"


def encode_json(columns: Iterable[str]) -> Column:
    """Serialise the columns as a JSON object, preserving nesting, nulls and numeric precision."""
    return to_json(struct(*columns), {"ignoreNullFields": "false"})


def payload_text(payload: Column) -> Column:
    """Cast a binary or string payload to a string, or to null if it is not valid UTF-8."""
    return try_validate_utf8(payload.cast("string"))


def _parse_with_sentinel(text: Column, fields: str) -> Column:
    """Parse the text as the first element of an array whose second element is a sentinel.

    By itself, ``from_json`` stops at the end of the first object and ignores whatever follows. The
    wrapper forces it to read on to the sentinel, so trailing content is a syntax error.
    """
    wrapped = concat(
        lit(f'{{"{_SENTINEL}":['), text, lit(f',{{"{_SENTINEL}":true}}]}}')
    )
    item_schema = ", ".join(filter(None, [fields, f"{_SENTINEL} BOOLEAN"]))
    return from_json(
        wrapped,
        f"{_SENTINEL} ARRAY<STRUCT<{item_schema}>>, flaw STRING",
        _STRICT_JSON_OPTIONS,
    )


def decode_json(
    rows: DataFrame, fields: str = POST_CORE, strict: bool = False
) -> DataFrame:
    """Decode the ``payload`` column into a ``post`` struct with the schema ``fields``.

    ``post`` is null unless the payload is one complete UTF-8 JSON object; with ``strict``, an
    invalid payload fails the job. Missing fields and fields of an incompatible type are null. If
    ``fields`` is empty, only the syntax is validated.
    """
    text = payload_text(col("payload"))
    # Filters are not pushed below a generator, so each payload is parsed exactly once.
    parsed = rows.withColumn(
        "_parsed", explode(array(_parse_with_sentinel(text, fields)))
    )
    items = col(f"_parsed.{_SENTINEL}")
    corrupt_record = col("_parsed.flaw")
    # A type mismatch also marks a record corrupt. Reparse with no fields to detect syntax errors.
    is_well_formed = (
        corrupt_record.isNull() | _parse_with_sentinel(text, "")["flaw"].isNull()
    )
    record = get(items, 0).dropFields(_SENTINEL) if fields else get(items, 0)
    post = when(get(items, 1)[_SENTINEL] & is_well_formed, record)
    if strict:
        post = coalesce(post, raise_error("payload is not a JSON object"))
    return parsed.withColumn("post", post).drop("_parsed")


def field_or_null(posts: DataFrame, path: str, data_type: str) -> Column:
    """Return a nested field as ``data_type``, or null if it is missing or cannot be cast.

    An inferred schema omits any field that appears in none of the posts.
    """
    column, current_type = struct("*"), posts.schema
    for name in path.split("."):
        if not isinstance(current_type, StructType) or name not in current_type.names:
            return lit(None).cast(data_type)
        column = column[name]
        current_type = current_type[name].dataType
    if isinstance(current_type, ArrayType) != data_type.lower().startswith("array"):
        return lit(None).cast(data_type)
    return column.try_cast(data_type)
