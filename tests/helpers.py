"""Helpers for building small test tables and comparing results."""

import json
import math
from datetime import UTC, date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from chattertape.operators.mentions import mention_mart, ticker_mentions
from chattertape.operators.posts import build_staged_posts
from chattertape.schemas import INPUT_TABLES
from chattertape.sources.tables import table_path


def at(iso_timestamp):
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC)


def epoch(iso_timestamp):
    return at(iso_timestamp).timestamp()


def raw_row(post_id, title, created="2024-01-01 10:00", **overrides):
    return {
        "id": post_id,
        "forum": "Stocks",
        "title": title,
        "selftext": "",
        "ups": 1,
        "num_comments": 0,
        "engagement": 1,
        "created_utc": epoch(created) if isinstance(created, str) else created,
        "ingest_date": date(2024, 1, 1),
        **overrides,
    }


def listing_row(fetch_seq, fetch_time, post_id, **overrides):
    return {
        "fetch_seq": fetch_seq,
        "fetched_at": at(fetch_time),
        "id": post_id,
        "forum": "Stocks",
        "title": "ABC rally",
        "selftext": "",
        "score": 1,
        "num_comments": 0,
        "stickied": False,
        "permalink": f"/p/{post_id}",
        "created_utc": epoch("2024-03-09 08:00"),
        **overrides,
    }


def record_line(post_id, title="ABC rally", created="2024-01-01 10:00", **overrides):
    record = raw_row(post_id, title, created, **overrides)
    del record["ingest_date"]
    return json.dumps(record, ensure_ascii=False)


def landing_file_row(file_name, content, ingest_date=date(2024, 1, 1), hour="07"):
    """Build a ``landing_files`` row. Strings are Snappy-compressed; bytes are used as is."""
    if isinstance(content, str):
        content = pa.compress(content.encode(), codec="snappy", asbytes=True)
    return {
        "file_name": file_name,
        "ingest_date": ingest_date,
        "ingest_hour": hour,
        "written_at": at(f"{ingest_date} {hour}:30"),
        "file_bytes": content,
    }


def make_arrow_table(table_name, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_TABLES[table_name]))


def table(spark, table_name, rows):
    """Create a DataFrame from dicts, using the schema of the named input table."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), INPUT_TABLES[table_name]
    )


def write_tables(folder, **tables):
    """Write all input tables to ``folder`` and return its path. Unspecified tables are empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), table_path(folder, name)
        )
    return str(folder)


def read_table(data_dir, table_name):
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def run_sql(data_dir, sql):
    """Run a DuckDB query over the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return pa.table(connection.sql(sql))


def _normalize_value(value):
    return (
        value.replace(tzinfo=UTC)
        if isinstance(value, datetime) and not value.tzinfo
        else value
    )


def _sort_key(row):
    exact_values = [
        repr(value) for value in row if not isinstance(value, float | datetime)
    ]
    timestamps = [value.timestamp() for value in row if isinstance(value, datetime)]
    return (
        exact_values,
        timestamps,
        [f"{value:.9e}" for value in row if isinstance(value, float)],
    )


def collect_sorted_rows(result, *columns):
    """Collect a DataFrame, Arrow table or iterable of rows as deterministically sorted tuples."""
    if hasattr(result, "toArrow"):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(
            *(result[name].to_pylist() for name in columns or result.column_names)
        )
    return sorted((tuple(map(_normalize_value, row)) for row in result), key=_sort_key)


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-14, abs_tol=1e-11)
    return left == right


def assert_same_rows(actual, expected):
    """Assert that both results contain the same rows, including duplicates, in any order."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def read_stored_files(folder):
    """Return the bytes of each data file under ``folder``, keyed by relative path."""
    files = Path(folder).rglob("part-*")
    return {str(file.relative_to(folder)): file.read_bytes() for file in sorted(files)}


def build_full_mart(raw_df):
    return mention_mart(ticker_mentions(build_staged_posts(raw_df)))
