"""Incrementally maintain the ticker mart from a stream of raw rows.

A newer version of a post replaces the older one regardless of arrival time, and may move the post
to another day partition. Streaming aggregations do not support retractions, so the latest version
of each post is kept in a table, where each micro-batch looks up the versions to retract.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chattertape.plans.models.incremental import refresh_live_mart
from chattertape.schemas import MART
from chattertape.sources.folders import new_work_dir
from chattertape.sources.raw_table import raw_path
from chattertape.sources.tables import scan_table
from chattertape.sources.warehouse import Warehouse
from chattertape.streaming.replay import Replay
from chattertape.streaming.runtime import for_each_delivery


def start_mart(
    raw: DataFrame, root: str, target: str = "dev", every: str | None = None
) -> StreamingQuery:
    """Update the mart on each micro-batch to match a full rebuild from all rows received so far."""
    warehouse = Warehouse(root, raw_path(root), target)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        refresh_live_mart(batch_df, warehouse, f"mart-{batch_id}")

    return for_each_delivery(raw, process_batch, root, f"{target}-mart", every)


def read_current_mart(spark: SparkSession, root: str, target: str = "dev") -> DataFrame:
    return (
        Warehouse(root, raw_path(root), target)
        .table("live_mart")
        .read(spark)
        .select(MART.names)
    )


def stream_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw rows in ingest date order and return the resulting mart."""
    root = new_work_dir(spark, "stream_mart")
    replay = Replay(
        scan_table(spark, data_dir, "raw_posts"), root, F.unix_date("ingest_date")
    )
    replay.feed(lambda raw: start_mart(raw, root))
    return read_current_mart(spark, root)
