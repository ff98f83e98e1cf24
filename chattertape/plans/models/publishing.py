"""Guarantees for warehouse consumers: atomic publishing and stable table names and schemas."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chattertape import schemas
from chattertape.plans.inputs import split_latest_day
from chattertape.plans.models.build import transform
from chattertape.schemas import BOOLEAN, LONG, STRING
from chattertape.session import create_empty_df
from chattertape.sources.folders import record_run, stash, new_work_dir
from chattertape.sources.published import StagedWrite, PublishedTable
from chattertape.sources.raw_table import (
    ensure_raw_table,
    overwrite_day_partitions,
    raw_path,
)
from chattertape.sources.tables import scan_table
from chattertape.sources.warehouse import (
    StoredTable,
    Warehouse,
    open_table,
    list_stored_tables,
)

log = logging.getLogger(__name__)

_CATALOG_SCHEMA = schemas.fields(
    **dict.fromkeys(
        ["target", "table_name", "column_name", "layer", "data_type"], STRING
    ),
    is_partition=BOOLEAN,
    **dict.fromkeys(["n_rows", "n_nulls", "n_days"], LONG),
)


def _describe_table(spark: SparkSession, stored_table: StoredTable) -> DataFrame:
    table = stored_table.table
    null_counts = [F.count_if(F.isnull(name)) for name in table.schema.names]
    by_partition = table.read(spark).groupBy(*table.partition_by)
    by_partition = by_partition.agg(
        F.count("*").alias("rows"), F.array(*null_counts).alias("nulls")
    )
    column_stats = [
        F.struct(
            *map(
                F.lit,
                (
                    stored_table.target,
                    stored_table.name,
                    field.name,
                    stored_table.layer,
                ),
            ),
            F.lit(field.dataType.simpleString()),
            F.lit(field.name in table.partition_by),
            F.zeroifnull(F.sum("rows")),
            F.zeroifnull(F.sum(F.col("nulls")[index])),
            F.count("*"),
        ).cast(_CATALOG_SCHEMA)
        for index, field in enumerate(table.schema)
    ]
    return by_partition.agg(F.array(*column_stats).alias("columns")).select(
        F.inline("columns")
    )


def build_warehouse_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Write and return a column-level catalog of the tables under ``root``, scanning each once."""
    table_stats = [
        _describe_table(spark, table) for table in list_stored_tables(spark, root)
    ]
    catalog = reduce(
        DataFrame.union, table_stats, create_empty_df(spark, _CATALOG_SCHEMA)
    )
    return record_run(catalog, f"{root}/catalog")


def warehouse_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an empty dev target and a populated prod target, then catalog them in a new session."""
    root = new_work_dir(spark, "warehouse_catalog")
    ensure_raw_table(spark, raw_path(root))
    transform(spark, Warehouse(root, raw_path(root), "dev"), blocking=False)
    overwrite_day_partitions(scan_table(spark, data_dir, "raw_posts"), raw_path(root))
    ensure_raw_table(spark, raw_path(root))
    transform(spark, Warehouse(root, raw_path(root), "prod"), blocking=False)
    build_warehouse_catalog(spark.newSession(), root)
    return spark.read.parquet(f"{root}/catalog").select(_CATALOG_SCHEMA.names)


class _InjectedFailure(OSError):
    pass


class _FailingTable(PublishedTable):
    def draft(self, df: DataFrame, *days, **options) -> StagedWrite:
        super().draft(df.filter(F.hash("ticker") > 0), *days, **options)
        raise _InjectedFailure(f"the drill stopped the write of {self.path} halfway")


class _FailingWarehouse(Warehouse):
    """A warehouse whose mart write fails after staging about half of the rows."""

    def table(self, name: str) -> PublishedTable:
        table = super().table(name)
        return (
            _FailingTable(table.path, table.schema, table.day)
            if name == "mart"
            else table
        )


def publish_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failed rebuild and return mart snapshots after the failure and after the retry.

    The tables are first published without the latest ingest day. The rebuild that includes it
    fails partway through the mart write. The runs share no state other than the stored files.
    """
    root = new_work_dir(spark, "publish_models")
    warehouse = Warehouse(root, raw_path(root))

    def read_mart(phase: str) -> DataFrame:
        return open_table(spark, root, "mart").select(F.lit(phase).alias("moment"), "*")

    history, latest_batch = split_latest_day(scan_table(spark, data_dir, "raw_posts"))
    overwrite_day_partitions(history, warehouse.raw_path)
    transform(spark, warehouse, blocking=False)
    overwrite_day_partitions(latest_batch, warehouse.raw_path)
    try:
        transform(spark, _FailingWarehouse(root, warehouse.raw_path), blocking=False)
    except _InjectedFailure as exc:
        log.warning("the rebuild failed: %s", exc)
    after_failure = stash(read_mart("after_failure"), f"{root}/readings")
    transform(spark, warehouse, blocking=False)
    return after_failure.union(read_mart("after_retry"))
