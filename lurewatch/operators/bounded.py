"""Size checks for data that is collected to the driver or broadcast to the executors.

Elsewhere, ``collect`` and ``broadcast`` are used only on tables that cannot grow with the input row count:
global aggregates, and tables with one row per feature, feature pair, fold, day or month.
"""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from lurewatch.functions.expressions import quoted
from lurewatch.sources.storage import checkpoint

MAX_SUMMARY_ROWS = 5_000_000
MAX_BROADCAST_BYTES = 32 * 2**20

# Per-row hash table overhead: slot, lengths, null bits and a copy of the key.
_HASHED_ROW_BYTES = 64


def collect_summary(df: DataFrame, max_rows: int = MAX_SUMMARY_ROWS) -> pa.Table:
    """Collect statistics or model parameters to the driver. Raise rather than truncate if ``max_rows`` is exceeded."""
    table = df.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise ValueError(f"Expected at most {max_rows} rows of {df.columns}")
    return table


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame of known size from local rows. Reading it does not start Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def _estimated_bytes_sql(value: str, kind: DataType) -> str:
    """Build a SQL expression that estimates a value's size within a row, in bytes."""
    if isinstance(kind, StringType | BinaryType):
        return f"16L + coalesce(octet_length({value}), 0)"
    if isinstance(kind, ArrayType):
        item_bytes = _estimated_bytes_sql("item", kind.elementType)
        return f"16L + coalesce(aggregate({value}, 0L, (size, item) -> size + {item_bytes}), 0)"
    if isinstance(kind, StructType):
        return " + ".join(
            [
                "16L",
                *(
                    _estimated_bytes_sql(
                        f"{value}.{quoted(field.name)}", field.dataType
                    )
                    for field in kind
                ),
            ]
        )
    return "8L"


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether a materialized table's estimated broadcast hash table size is within ``MAX_BROADCAST_BYTES``."""
    size_exprs = (
        _estimated_bytes_sql(quoted(field.name), field.dataType) for field in df.schema
    )
    [(total_bytes,)] = df.selectExpr(
        f"sum({_HASHED_ROW_BYTES}L + {' + '.join(size_exprs)})"
    ).collect()
    return (total_bytes or 0) <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint one side of a join and add a broadcast hint if it is small enough.

    Adaptive query execution would choose a broadcast join only after shuffling the large side.
    """
    checkpointed_df = checkpoint(df)
    return (
        broadcast(checkpointed_df)
        if fits_broadcast(checkpointed_df)
        else checkpointed_df
    )
