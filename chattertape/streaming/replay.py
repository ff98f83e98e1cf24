"""Replay a stored table through a streaming job for backfills or testing."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chattertape import schemas
from chattertape.functions.times import epoch_hour
from chattertape.sources import folders
from chattertape.sources.datasets import Dataset
from chattertape.streaming.runtime import read_file_stream


class Replay:
    """Stage a table's rows, unmodified, under ``root`` as micro-batches of roughly equal size.

    ``order_by`` is a numeric expression that defines arrival order; rows with the same value go in
    the same batch. By default, rows arrive in storage order.
    """

    def __init__(
        self,
        df: DataFrame,
        root: str,
        order_by: Column | None = None,
        num_batches: int = 3,
    ) -> None:
        self._spark = df.sparkSession
        self._schema = df.schema
        self._inbox = f"{root}/inbox"
        self._deliveries = num_batches
        self._waiting = Dataset(
            f"{root}/waiting", schemas.fields(df.schema, part=schemas.INT), ["part"]
        )

        sort_key = F.monotonically_increasing_id() if order_by is None else order_by
        keyed_df = df.withColumn("_place", sort_key.cast("double"))
        probabilities = [i / num_batches for i in range(1, num_batches)]
        bounds = keyed_df.approxQuantile("_place", probabilities, 0.01)
        batch_index = sum(
            ((F.col("_place") > bound).cast("int") for bound in bounds), F.lit(0)
        )
        self._waiting.append(keyed_df.withColumn("part", batch_index), arranged=True)

    def lateness(self, time_col: str) -> str:
        """Return a watermark delay for ``time_col`` long enough that no pending row is late."""
        time_ranges = (
            self._waiting.read(self._spark)
            .groupBy("part")
            .agg(
                epoch_hour(F.min(time_col)).alias("first"),
                epoch_hour(F.max(time_col)).alias("last"),
            )
        )
        prior_batches = Window.orderBy("part").rowsBetween(
            Window.unboundedPreceding, -1
        )
        delays = time_ranges.select(
            (F.max("last").over(prior_batches) - F.col("first")).alias("hours")
        )
        (max_delay_hours,) = delays.agg(F.greatest(F.max("hours"), F.lit(0))).first()
        return f"{max_delay_hours + 1} hours"

    def feed(self, start_query: Callable[[DataFrame], StreamingQuery]) -> None:
        """Replay the batches one at a time, running ``start_query`` to termination for each."""
        folders.make_dirs(self._spark, self._inbox)
        for batch_index in range(self._deliveries):
            batch_path = f"{self._waiting.path}/part={batch_index}"
            if folders.exists(self._spark, batch_path):
                folders.move(
                    self._spark, batch_path, f"{self._inbox}/delivery-{batch_index}"
                )
                start_query(
                    read_file_stream(self._spark, self._inbox, self._schema)
                ).awaitTermination()
