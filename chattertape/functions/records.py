"""Derived fields and JSON serialization for post records."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType


def zero_if_null(column: Column | str) -> Column:
    return F.coalesce(column, F.lit(0))


def engagement(
    score: Column | str = "score", comments: Column | str = "num_comments"
) -> Column:
    """Return score plus comment count, treating nulls as 0. The result may be negative."""
    return zero_if_null(score) + zero_if_null(comments)


def permalink_url(path: Column | str, base_url: str) -> Column:
    """Build the URL of a post, falling back to ``base_url`` if the path is null."""
    return F.concat(F.lit(base_url), F.coalesce(path, F.lit("")))


def finite_or_null(column: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(column) < float("inf"), column)


def to_json_record(schema: StructType) -> Column:
    """Serialize the columns of ``schema`` as one line of standard JSON.

    Null fields are included and non-ASCII text is not escaped. JSON cannot represent NaN or
    infinity, so these become null.
    """
    columns = [
        (
            finite_or_null(F.col(field.name)).alias(field.name)
            if isinstance(field.dataType, DoubleType)
            else F.col(field.name)
        )
        for field in schema
    ]
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
