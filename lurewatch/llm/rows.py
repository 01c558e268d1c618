"""Join results computed on a narrow table back to the documents.

The *row key* consists of a row's id and a hash of its text. It is stable across recomputation and distinguishes rows
with null or duplicate ids. Only rows with the same id and text share a key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, xxhash64

from lurewatch.operators.bounded import broadcast_if_small

ROW_KEY = ["key_id", "key_text"]


def row_key() -> list[Column]:
    text = col("text").cast("string")
    return [
        coalesce(col("doc_id").cast("long"), xxhash64(text)).alias("key_id"),
        F.hash(text).alias("key_text"),
    ]


def join_by_key(docs: DataFrame, other: DataFrame, how: str) -> DataFrame:
    """Join on the row key, wrapping the columns of ``docs`` in the struct ``row`` to avoid name collisions."""
    return docs.select(struct("*").alias("row"), *row_key()).join(other, ROW_KEY, how)


def anti_join_by_key(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop rows whose key is in ``excluded``. Texts are shuffled only if there are too many keys to broadcast."""
    return join_by_key(
        docs, broadcast_if_small(excluded.select(*ROW_KEY)), "left_anti"
    ).select("row.*")
