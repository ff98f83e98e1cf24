"""Readers for collector output: typed listings and unparsed responses."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chattertape import schemas
from chattertape.sources.json_lines import conforms_to, parse_json_lines

_RESPONSE_SCHEMA = schemas.fields(schemas.POLLED_POST, error=schemas.LONG)
_JSON_LISTING_SCHEMA = schemas.fields(
    schemas.POLLED_POST, fetch_seq=schemas.LONG, fetched_at=schemas.STRING
)

# Fields whose JSON types are validated per hourly batch by the ingest checks.
BATCH_CHECKED_FIELDS = ("id", "forum", "title")

# Codec by file extension, for the compression formats that can be checked for corruption.
_CODECS = {"gz": "gzip", "bz2": "bz2", "zst": "zstd"}


def conforms_except_checked_fields() -> Column:
    """Check a parsed line against the post schema, ignoring :data:`BATCH_CHECKED_FIELDS`."""
    other_fields = {
        f.name: f.dataType
        for f in schemas.POLLED_POST
        if f.name not in BATCH_CHECKED_FIELDS
    }
    return conforms_to(schemas.fields(**other_fields))


def checked_field_types() -> Column:
    return F.struct(
        *(F.col("kinds")[name].alias(name) for name in BATCH_CHECKED_FIELDS)
    ).alias("kinds")


def parse_listings(lines_df: DataFrame) -> DataFrame:
    """Parse JSON lines into a listing, with the JSON types of id, forum and title in ``kinds``.

    The ingest checks validate those fields later. Any other error in a line fails the job. A fetch
    timestamp without a time zone is interpreted as UTC.
    """
    fetched_at = F.from_json(
        F.to_json(F.struct("fetched_at")), "fetched_at timestamp", {"timeZone": "UTC"}
    )["fetched_at"]
    is_valid = (
        conforms_except_checked_fields()
        & F.col("fetch_seq").isNotNull()
        & fetched_at.isNotNull()
    )
    error_expr = F.raise_error(
        F.concat(F.lit("not a fetch: "), F.left("json_line", F.lit(200)))
    )
    parsed_df = parse_json_lines(lines_df, _JSON_LISTING_SCHEMA).filter(
        F.col("shape") != "blank"
    )
    parsed_df = parsed_df.withColumn(
        "fetched_at", F.when(is_valid, fetched_at).otherwise(error_expr)
    )
    return parsed_df.select(*schemas.LISTINGS.names, checked_field_types())


def scan_listings(
    spark: SparkSession, paths: str | Sequence[str], file_format: str = "parquet"
) -> DataFrame:
    """Read multiple forums' posts as one listing, from Parquet or via :func:`parse_listings`."""
    paths = paths if isinstance(paths, str) else list(paths)
    if file_format == "json":
        return parse_listings(
            spark.read.schema(schemas.TEXT_LINES).text(paths, lineSep="\n")
        )
    return spark.read.format(file_format).schema(schemas.LISTINGS).load(paths)


def find_corrupt_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``path`` of each compressed file under a directory that fails to fully decompress."""

    def can_decompress(file_name: str, content: bytes) -> bool:
        codec = _CODECS[file_name.rpartition(".")[2]]
        try:
            stream = pa.CompressedInputStream(pa.BufferReader(content), codec)
            while stream.read(1 << 20):
                pass
        except (OSError, ValueError):
            return False
        return True

    @F.arrow_udf("boolean")
    def can_decompress_udf(file_names: pa.Array, contents: pa.Array) -> pa.Array:
        return pa.array(
            map(can_decompress, file_names.to_pylist(), contents.to_pylist()),
            pa.bool_(),
        )

    files_df = spark.read.format("binaryFile").load(
        path, pathGlobFilter=f"*.{{{','.join(_CODECS)}}}"
    )
    return files_df.filter(~can_decompress_udf("path", "content")).select("path")


def scan_capture_files(spark: SparkSession, path: str) -> DataFrame:
    """Files of answers in ``polled_forum=<name>`` folders, as rows like those of ``capture_lines``.

    A file that is cut off or gone is skipped, and the lines read from it are kept; see
    :func:`damaged_files`. A line counts as fetched when its file was last written.
    """
    reader = spark.read.schema("json_line string, polled_forum string")
    reader = reader.options(ignoreCorruptFiles=True, ignoreMissingFiles=True)
    lines_df = reader.text(path, lineSep="\n")
    return lines_df.select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        "polled_forum",
        "json_line",
    )


def captures_to_listing(lines_df: DataFrame) -> DataFrame:
    """Convert non-error JSON object responses to a listing, leaving their values unchanged.

    Each row belongs to the listing of its ``polled_forum``, and is ``usable`` unless a field
    outside :data:`BATCH_CHECKED_FIELDS` has the wrong JSON type.
    """
    responses_df = parse_json_lines(lines_df, _RESPONSE_SCHEMA).filter(
        "shape = 'object' AND kinds.error IS NULL"
    )
    return responses_df.withColumnRenamed("line_id", "fetch_seq").select(
        *schemas.LISTINGS.names,
        checked_field_types(),
        "polled_forum",
        conforms_except_checked_fields().alias("usable"),
    )


def parse_captures(lines_df: DataFrame) -> DataFrame:
    """Parse and classify captured responses without failing on invalid input.

    ``outcome`` is ``accepted``, ``rejected`` or ``blank``. A rejected line has the first ``reason``
    that applies: ``malformed``, ``not_object``, ``source_error`` (the forum returned an error)
    or ``wrong_type``. Only rejected lines keep their ``json_line``.
    """
    shape = F.col("shape")
    reason = (
        F.when(shape != "object", F.nullif(shape, F.lit("blank")))
        .when(F.col("kinds.error").isNotNull(), "source_error")
        .when(~conforms_to(schemas.POLLED_POST), "wrong_type")
    )
    outcome = (
        F.when(shape == "blank", "blank")
        .when(F.col("reason").isNull(), "accepted")
        .otherwise("rejected")
    )
    parsed_df = parse_json_lines(lines_df, _RESPONSE_SCHEMA).withColumn(
        "reason", reason
    )
    rejected_line = F.when(F.col("reason").isNotNull(), F.col("json_line"))
    classified_df = parsed_df.withColumns(
        {"outcome": outcome, "json_line": rejected_line}
    )
    return classified_df.select(*schemas.CLASSIFIED_CAPTURES.names)
