"""Hourly manifests: the sorted post ids landed in each hour."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chattertape.functions.text import strip
from chattertape.operators.sequences import with_row_number
from chattertape.schemas import BATCH_KEY, MANIFEST_LINES
from chattertape.sources.datasets import Dataset

# Ids that would not round-trip as a trimmed line of text are URL-encoded and given this prefix,
# as are ids that could be mistaken for an encoded value.
_ESCAPE = "%"
_NEEDS_ESCAPE = rf"(?sU)\A(?:\z|[\s\ufeff]|{_ESCAPE}(?:\z|.*[%+]))|\n|\s\z"


def manifest_dataset(root: str) -> Dataset:
    path = f"{root}/manifests"
    return Dataset(
        path, MANIFEST_LINES, BATCH_KEY, "text", {"lineSep": "\n"}, keeps_order=True
    )


def clean_ids(lines: DataFrame, column: str = "id_line") -> DataFrame:
    """Return the batch key and trimmed ``id`` of each non-blank line, keeping duplicates."""
    ids = lines.select(*BATCH_KEY, strip(column).alias("id"))
    return ids.filter(F.col("id") != "")


def _encode_id(post_id: Column) -> Column:
    escaped = F.concat(F.lit(_ESCAPE), F.url_encode(post_id))
    return F.when(post_id.rlike(_NEEDS_ESCAPE), escaped).otherwise(post_id)


def _decode_id(line: Column) -> Column:
    """Decode a line if :func:`_encode_id` could have produced it; otherwise return it unchanged."""
    decoded = F.try_url_decode(F.substr(line, F.lit(2)))
    return F.when(
        line.startswith(_ESCAPE) & (_encode_id(decoded) == line), decoded
    ).otherwise(line)


def read_manifest(
    spark: SparkSession, root: str, hours: Iterable[tuple] | None = None
) -> DataFrame:
    """Read the ids for the given ``(date, hour)`` partitions, or for all partitions by default.

    A missing manifest is treated as empty.
    """
    ids = clean_ids(manifest_dataset(root).read(spark, hours))
    return ids.withColumn("id", _decode_id(F.col("id")))


def write_manifest(ids: DataFrame, root: str) -> None:
    """Overwrite the manifest of every hour in ``ids``, writing the ids sorted, one per line.

    The input must already be deduplicated. Ids are range-partitioned, so a large hour is written
    by multiple tasks, and reading its files in name order preserves the sort order.
    """
    sort_cols = [*BATCH_KEY, "id"]
    sorted_ids = (
        ids.select(*sort_cols)
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    lines = sorted_ids.withColumn("id_line", _encode_id(F.col("id")))
    manifest_dataset(root).replace_partitions(lines, arranged=True)


def read_manifest_with_positions(spark: SparkSession, root: str) -> DataFrame:
    """Read :func:`write_manifest` output, with each id's per-hour line number as ``position``."""
    split = F.struct(
        F.input_file_name().alias("file"), F.input_file_block_start().alias("start")
    )
    ids = manifest_dataset(root).read(spark).withColumn("_split", split)
    ids = ids.select(*BATCH_KEY, _decode_id(F.col("id_line")).alias("id"), "_split")
    return with_row_number(ids, BATCH_KEY, ["id"], F.col("_split")).drop("_split")
