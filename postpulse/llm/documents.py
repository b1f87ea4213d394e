"""Word tokenization and document key definitions shared by the operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, regexp_count, struct, xxhash64

# Words are delimited by ASCII whitespace, matching Python's ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"

MAX_RANK = 2**63 - 1
DOC_KEY_COLS = ["rank", "text_hash"]


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def text_bytes() -> Column:
    return text_or_empty().cast("binary")


def count_words(text: Column) -> Column:
    return regexp_count(text, lit(WORD_PATTERN)).cast("long")


def rank() -> Column:
    """Return the document sort key: ``doc_id``, with nulls last."""
    return coalesce(col("doc_id").cast("long"), lit(MAX_RANK))


def doc_key_columns() -> list[Column]:
    """Return a compact, non-null composite key that works even with null or duplicate ids."""
    return [rank().alias("rank"), xxhash64(text_or_empty()).alias("text_hash")]


def join_on_doc_key(
    docs: DataFrame, results: DataFrame, how: str = "inner"
) -> DataFrame:
    """Wrap each row in a ``document`` struct and join its one ``results`` row on ``DOC_KEY_COLS``.

    For operators that work on a narrow projection, this is the only step that shuffles the text.
    """
    return docs.select(*doc_key_columns(), struct("*").alias("document")).join(
        results, DOC_KEY_COLS, how
    )


def with_struct_fields(
    docs: DataFrame, struct_col: Column, fields: list[str]
) -> DataFrame:
    """Add the fields of a struct as columns, evaluating the struct only once."""
    nested_df = docs.select(
        struct("*").dropFields(*fields).alias("document"), struct_col.alias("result")
    )
    return nested_df.select(
        "document.*", *(col("result")[name].alias(name) for name in fields)
    )
