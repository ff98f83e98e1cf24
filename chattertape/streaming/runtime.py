"""Shared streaming helpers: file sources, triggers, stateful aggregation and idempotent appends."""

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from chattertape import schemas
from chattertape.session import session_defaults
from chattertape.sources.datasets import Dataset


def read_file_stream(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Read the Parquet or text files under ``path`` recursively as a stream."""
    reader = spark.readStream.format(file_format).schema(schema)
    return reader.options(recursiveFileLookup=True, lineSep="\n").load(path)


def for_each_delivery(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    root: str,
    job_name: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Call ``process_batch(df, batch_id)`` for each micro-batch, checkpointing under ``root``.

    With a ``trigger_interval``, such as ``"1 hour"``, the query runs until it is stopped. Otherwise
    it stops once all available data is processed. After a failure Spark replays the last
    micro-batch with the same rows and batch ID, so ``process_batch`` must be idempotent.
    """
    spark = stream.sparkSession
    # Results are updated as rows arrive, so an empty micro-batch has nothing to emit.
    defaults = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with session_defaults(spark, defaults):
        return writer.start(checkpointLocation=f"{root}/progress/{job_name}")


def partition_by_delivery(table: Dataset) -> Dataset:
    """Return the table with ``delivery`` (the batch ID) added as its innermost partition column."""
    schema = schemas.fields(table.schema, delivery=schemas.LONG)
    return replace(table, schema=schema, partition_by=[*table.partition_by, "delivery"])


def append_idempotently(
    table: Dataset, df: DataFrame, batch_id: int, *, arranged: bool = False
) -> None:
    """Write a micro-batch to its own partitions, which are overwritten if the batch is replayed."""
    batch_df = df.withColumn("delivery", F.lit(batch_id))
    partition_by_delivery(table).replace_partitions(
        batch_df, arranged=arranged or not table.partition_by
    )


def aggregate_with_new_key_flag(
    stream: DataFrame, keys: Sequence[Column | str], *aggregations: Column
) -> DataFrame:
    """Aggregate a stream by ``keys``; ``is_new`` is true in a key's first micro-batch.

    Streaming ``dropDuplicates`` would send every duplicate of a row to one task. An aggregation
    combines duplicates before the shuffle, and its state also expires with the watermark. In a
    stream, ``current_timestamp`` is the micro-batch timestamp, which is preserved on replay.
    """
    timestamped_df = stream.withColumn("_delivered", F.current_timestamp())
    is_new = F.min("_delivered") == F.max("_delivered")
    return timestamped_df.groupBy(*keys).agg(*aggregations, is_new.alias("is_new"))
