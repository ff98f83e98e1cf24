"""Top-k selection and share-of-total calculations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest k for which Spark limits each group to k rows on the map side of the shuffle.
MAP_SIDE_LIMIT = 1000


def top_k(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the top ``k`` rows by ``order_by`` with a 1-based ``rank``, ranking only those rows."""
    top_rows = df.orderBy(*order_by).limit(k)
    return top_rows.withColumn("rank", F.row_number().over(Window.orderBy(*order_by)))


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    k: int,
) -> DataFrame:
    """Return the top ``k`` rows of each group by ``order_by``, with a 1-based ``rank``."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def share_of_total(measure: str, *keys: str) -> Column:
    """Divide a measure by its sum within ``keys``. Intended for pre-aggregated rows."""
    return F.try_divide(measure, F.sum(measure).over(Window.partitionBy(*keys)))
