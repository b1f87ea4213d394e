"""Infer the fields of the lake's JSON payloads without a predefined schema."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    first,
    lit,
    parse_json,
    schema_of_variant,
    substring_index,
    when,
)

from postpulse.functions.text import digest
from postpulse.operators.payloads import decode_json
from postpulse.session import with_session_options
from postpulse.sources.scratch import Scratch

# Maps Spark variant type names to JSON type names. All other variant types are numbers.
_JSON_TYPES = {
    "OBJECT": "object",
    "ARRAY": "array",
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
}


def _json_type(value: Column) -> Column:
    variant_type = substring_index(
        coalesce(schema_of_variant(value), lit("VOID")), "<", 1
    )
    cases = (
        when(variant_type == spark_type, json_type)
        for spark_type, json_type in _JSON_TYPES.items()
    )
    return coalesce(*cases, lit("number"))


def _explode_json_fields(objects: DataFrame) -> DataFrame:
    """Return one row per field of each object, keeping nested objects in the ``json`` column."""
    fields = col("json").cast("MAP<STRING, VARIANT>")
    json_type = _json_type(col("value"))
    return objects.select("*", explode(fields).alias("name", "value")).select(
        "local_date",
        "shape",
        "records",
        concat_ws(".", "path", "name").alias("path"),
        json_type.alias("json_type"),
        when(json_type == "object", col("value")).alias("json"),
    )


def infer_lake_schema(lake_writes: DataFrame) -> DataFrame:
    """Count the JSON objects containing each field path and JSON type, per lake day.

    A single scan groups payloads by schema hash, which has low cardinality. One sample per day
    and schema is then flattened level by level, to any depth. Arrays are not traversed.
    """
    # Variant parsing rejects duplicate keys by default. Keep the last value, as curation does.
    writes = with_session_options(
        lake_writes, {"spark.sql.variant.allowDuplicateKeys": "true"}
    )
    scratch = Scratch(writes.sparkSession)
    valid_writes = decode_json(writes, fields="").filter(col("post").isNotNull())
    schema_hash = digest(schema_of_variant(parse_json("payload"))).alias("shape")
    samples = scratch.store(
        valid_writes.groupBy(schema_hash, "local_date").agg(
            count("*").alias("records"), first("payload").alias("json")
        )
    )
    roots = samples.withColumns(
        {"path": lit(None).cast("string"), "json": parse_json("json")}
    )
    levels = [scratch.store(_explode_json_fields(roots))]
    while not (nested := levels[-1].filter(col("json_type") == "object")).isEmpty():
        levels.append(scratch.store(_explode_json_fields(nested)))

    daily_totals = samples.groupBy("local_date").agg(
        F.sum("records").alias("day_records")
    )
    # A dotted field name can collide with a nested path, so deduplicate to count the record once.
    fields = reduce(DataFrame.unionByName, levels).drop("json").distinct()
    by_path = fields.groupBy("local_date", "path", "json_type")
    return by_path.agg(F.sum("records").alias("records")).join(
        daily_totals, "local_date"
    )
