"""Landing zone maintenance: manifest repair and small-file compaction."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chattertape import schemas
from chattertape.operators.listings import merge_ids
from chattertape.schemas import BATCH_KEY
from chattertape.sources.datasets import Dataset, collect_partitions
from chattertape.sources.folders import (
    journal_path,
    read_or_compute_journal,
    new_work_dir,
)
from chattertape.sources.json_lines import parse_ids
from chattertape.sources.landing import hourly_lines_dataset, landing_path
from chattertape.sources.manifests import (
    clean_ids,
    read_manifest_with_positions,
    write_manifest,
)
from chattertape.sources.tables import scan_table

_ID_KEY = [*BATCH_KEY, "id"]
_QUARANTINE_SCHEMA = schemas.fields(schemas.LANDING_LINES, run=schemas.STRING)


def repair_manifests(known_ids: DataFrame, lines: DataFrame, root: str) -> DataFrame:
    """Write manifests that merge ``known_ids`` with the ids in ``lines``, and read them back.

    ``position`` is an id's line number in its hourly manifest. It is safe to read ``known_ids``
    from the manifests being overwritten.
    """
    write_manifest(merge_ids(known_ids, clean_ids(parse_ids(lines), "id")), root)
    return read_manifest_with_positions(lines.sparkSession, root)


def _deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Keep the first line per hour and id, with a ``copies`` count, and all lines with no id."""
    parsed = parse_ids(lines).filter(F.col("shape") != "blank")
    null_id_key = F.when(F.col("id").isNull(), F.col("line_id")).alias("_apart")
    deduplicated = parsed.groupBy(*_ID_KEY, null_id_key).agg(
        F.min_by("json_line", "line_id").alias("json_line"),
        F.count("*").alias("copies"),
    )
    return deduplicated.drop("_apart")


def compact(lines: DataFrame, root: str, run_id: str) -> DataFrame:
    """Compact the landing partitions of ``lines``, keeping the first line per hour and id.

    Lines without an id go to the ``quarantine`` table. The deduplicated lines are journaled before
    any partition is modified, and are returned. After a failure, retry with the same ``run_id``:
    the partitions are then rewritten from the journal, so no records are lost.
    """
    spark = lines.sparkSession
    deduplicated = read_or_compute_journal(
        spark,
        journal_path(root, "compaction", run_id),
        lambda: _deduplicate_lines(lines),
    )
    has_id = F.col("id").isNotNull()
    quarantine = Dataset(f"{root}/quarantine", _QUARANTINE_SCHEMA, ["run"])
    quarantine.replace_partitions(
        deduplicated.filter(~has_id).withColumn("run", F.lit(run_id))
    )
    landing = hourly_lines_dataset(landing_path(root), "snappy")
    landing.replace_exactly(
        deduplicated.filter(has_id), collect_partitions(deduplicated, BATCH_KEY)
    )
    return deduplicated


def compact_in_place(
    spark: SparkSession, root: str, partitions: Iterable[tuple], run_id: str
) -> DataFrame:
    """Run :func:`compact` on ``(date,)`` or ``(date, hour)`` landing partitions.

    The partitions must no longer be receiving writes.
    """
    lines = hourly_lines_dataset(landing_path(root), "snappy").read(spark, partitions)
    line_id = F.struct(F.input_file_name(), F.monotonically_increasing_id())
    return compact(lines.withColumn("line_id", line_id), root, run_id)


def merge_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly manifests, cleaned, sorted and merged with the ids that actually landed."""
    known_ids = clean_ids(scan_table(spark, data_dir, "manifest_lines"))
    lines = scan_table(spark, data_dir, "batch_lines")
    manifests = repair_manifests(
        known_ids, lines, new_work_dir(spark, "merge_manifest")
    )
    existing_ids = known_ids.distinct().withColumn("added", F.lit(False))
    return manifests.join(existing_ids, _ID_KEY, "left").fillna({"added": True})


def compact_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the landed lines and return each with its occurrence count before deduplication."""
    root = new_work_dir(spark, "compact_batches")
    deduplicated = compact(scan_table(spark, data_dir, "batch_lines"), root, "initial")
    duplicate_counts = deduplicated.filter(F.col("copies") > 1).select(
        *_ID_KEY, "copies"
    )
    compacted = parse_ids(
        hourly_lines_dataset(landing_path(root), "snappy").read(spark)
    )
    compacted = compacted.select(*_ID_KEY, "json_line")
    return compacted.join(duplicate_counts, _ID_KEY, "left").fillna({"copies": 1})
