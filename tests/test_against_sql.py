"""Compare each job that can be expressed in SQL against its reference query run in DuckDB."""

from importlib import import_module

import pyarrow as pa
import pytest

from chattertape.catalog import JOBS
from tests.helpers import assert_same_rows, run_sql


def find_jobs_with_sql():
    """Pair jobs with queries in their package's ``sql`` module (``top_posts`` -> ``TOP_POSTS``)."""
    for name, job in JOBS.items():
        sql_module = import_module("..sql", job.__module__)
        if hasattr(sql_module, name.upper()):
            yield pytest.param(job, getattr(sql_module, name.upper()), id=name)


def get_column_types(result):
    return [
        (field.name, "timestamp" if pa.types.is_timestamp(field.type) else field.type)
        for field in result.schema
    ]


@pytest.mark.parametrize(("job", "sql"), list(find_jobs_with_sql()))
def test_job_matches_reference_sql(spark, data_dir, job, sql):
    actual = job(spark, data_dir).toArrow()
    expected = run_sql(data_dir, sql)
    assert get_column_types(actual) == get_column_types(expected)
    # Row-by-row comparison is slow, so use it only to tolerate rounding or report a mismatch.
    sort_keys = [(name, "ascending") for name in actual.column_names]
    if not actual.sort_by(sort_keys).equals(
        expected.cast(actual.schema).sort_by(sort_keys)
    ):
        assert_same_rows(actual, expected)
