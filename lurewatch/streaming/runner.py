"""Run a streaming query with a ``foreachBatch`` handler."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Pace:
    """Maximum files per micro-batch and the trigger ``interval``. Without an interval, ``availableNow`` is used."""

    files_per_batch: int = 10_000
    interval: str | None = None


AVAILABLE_NOW = Pace()


def run_stream(
    df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    job_dir: str,
    config: Pace,
    mode: str = "append",
) -> None:
    """Call ``handler`` with each micro-batch and its batch ID until the query terminates.

    After a failure the batch is replayed with the same ID, so ``handler`` must be idempotent.
    """
    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    writer = df.writeStream.outputMode(mode).option(
        "checkpointLocation", f"{job_dir}/checkpoint"
    )
    writer.trigger(**trigger).foreachBatch(handler).start().awaitTermination()
