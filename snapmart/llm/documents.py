"""Document keys and helpers for joining operator results back to documents.

A documents DataFrame has an integer ``doc_id``, a string ``text`` and any other columns.

* The document key is the id plus a hash of the text. Rows with a duplicate or null id are
  therefore distinguished by their text, and rows with the same id and text get the same result.
* Null ids sort last.
* Other columns pass through unchanged, regardless of name, unless they share a name with one of
  the operator's output columns, in which case they are overwritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapmart.operators.joins import lookup_join

KEY = ("id", "variant")
KEY_SCHEMA = "id long, variant long"
MISSING_ID = 2**63 - 1


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def key_columns() -> list[Column]:
    """Return expressions for the :data:`KEY` columns, which are never null."""
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(MISSING_ID))
    return [doc_id.alias("id"), F.xxhash64(text_or_empty()).alias("variant")]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the document key and ``text``, replacing null text with an empty string."""
    return docs.select(*key_columns(), text_or_empty().alias("text"))


def temp_column_name() -> str:
    """Generate a temporary column name that cannot collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as top-level columns.

    The struct goes through ``explode`` so that the optimiser does not recompute it for each filter.
    """
    struct_col = temp_column_name()
    return _flatten_struct(
        df.select("*", F.explode(F.array(struct_expr)).alias(struct_col)), struct_col
    )


def join_on_document_key(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``results``, which must have at most one row per :data:`KEY`, onto ``docs``."""
    left_key = temp_column_name()
    right_key = temp_column_name()
    struct_col = temp_column_name()
    values = F.struct(*(name for name in results.columns if name not in KEY))
    joined = docs.withColumn(left_key, F.struct(*key_columns())).join(
        results.select(F.struct(*KEY).alias(right_key), values.alias(struct_col)),
        [F.col(left_key)[field] == F.col(right_key)[field] for field in KEY],
        "left",
    )
    return _flatten_struct(joined.drop(left_key, right_key), struct_col)


def with_lookup_column(
    df: DataFrame, name: str, key: Column, lookup: DataFrame
) -> DataFrame:
    """Add column ``name`` from a ``key``/``value`` lookup table, with null for unmatched rows.

    Uses a broadcast join if the lookup table is small, and otherwise salts the hot keys.
    """
    keyed = df.select(F.struct("*").alias("row"), key.alias("key"))
    return lookup_join(keyed, lookup, ["key"]).select(
        "row.*", F.col("value").alias(name)
    )


def _flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    field_names = df.schema[struct_col].dataType.names
    return df.withColumns({name: F.col(struct_col)[name] for name in field_names}).drop(
        struct_col
    )
