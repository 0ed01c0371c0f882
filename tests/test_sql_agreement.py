"""Tests that each job with a reference SQL query returns the same result as that query."""

import importlib.util
import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_matches_sql
from tests.settings import LARGE_INPUT_SETTINGS
from tickloom.cli import discover_jobs
from tickloom.plans import ingest_sql, storage_sql

# Jobs with writer-dependent columns, mapped to their reference query and the columns it excludes.
PARTIAL_SQL_REFERENCES = {
    "book_backfill": (ingest_sql.CAPTURED_BOOKS_SQL, ["host_name"]),
    "stream_book_ingest": (ingest_sql.LOGGED_BOOKS_SQL, ["host_name"]),
    "shard_assign": (storage_sql.SHARD_KEY_COUNTS_SQL, ["shard"]),
    "partition_inventory": (
        storage_sql.PARTITION_ROW_COUNTS_SQL,
        ["file_count", "byte_count", "modified_at"],
    ),
}


def collect_sql_references():
    references = dict(PARTIAL_SQL_REFERENCES)
    for name, job in discover_jobs().items():
        if importlib.util.find_spec(f"{job.__module__}_sql"):
            sql_module = importlib.import_module(f"{job.__module__}_sql")
            if query := getattr(sql_module, f"{name.upper()}_SQL", None):
                references[name] = (query, [])
    return references


SQL_REFERENCES = collect_sql_references()


def check(spark, folder, name, in_batches):
    job, (query, excluded_columns) = discover_jobs()[name], SQL_REFERENCES[name]
    supports_batching = "max_files" in inspect.signature(job).parameters
    is_batched = in_batches and supports_batching
    result = job(spark, folder, **({"max_files": 1} if is_batched else {})).drop(
        *excluded_columns
    )
    assert_matches_sql(result, folder, query)

    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not [
        node for node in ("Cartesian", "NestedLoop", "EvalPython") if node in plan
    ]


def checks_ahead(request, *args, in_batches):
    """Run the selected checks concurrently, since jobs this small each use only one core."""
    selected_items = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    job_names = [item.callspec.params["name"] for item in selected_items]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {name: pool.submit(check, *args, name, in_batches) for name in job_names}
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def rough_checks(request, spark, rough_market):
    session = spark.newSession()
    for key, value in LARGE_INPUT_SETTINGS.items():
        session.conf.set(key, value)
    yield from checks_ahead(request, session, rough_market, in_batches=True)


@pytest.fixture(scope="module")
def sample_checks(request, spark, small_market):
    yield from checks_ahead(request, spark, small_market, in_batches=False)


@pytest.mark.parametrize("name", SQL_REFERENCES)
def test_matches_sql_on_dirty_data_with_slicing_and_out_of_order_batches(
    rough_checks, name
):
    rough_checks[name].result()


@pytest.mark.parametrize("name", SQL_REFERENCES)
def test_matches_sql_on_sample_data(sample_checks, name):
    sample_checks[name].result()
