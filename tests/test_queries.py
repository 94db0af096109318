"""Tests for the catalog queries against their reference SQL."""

import importlib
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from geoenrich.plans.catalog import QUERIES
from geoenrich.sources.tables import TABLES
from tests.building import write_table
from tests.comparing import assert_matches_sql, get_physical_plan
from tests.conftest import LARGE_DATA_CONF


def get_reference_sql(name: str) -> str | None:
    module = importlib.import_module(f"{QUERIES[name].__module__}_sql")
    return getattr(module, name.upper(), None)


EXACT_QUERIES = [name for name in QUERIES if get_reference_sql(name)]


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name, schema in TABLES.items():
        write_table(data_dir / f"{name}.parquet", schema, [])
    return str(data_dir)


@pytest.fixture(scope="module", params=["small_dir", "odd_dir", "empty_dir"])
def comparisons(request, spark):
    """Yield futures, keyed by query name, that compare the selected queries with their SQL.

    Runs once per dataset; the edge-case dataset (`odd_dir`) uses the large-data config. On tables
    this small, single-threaded query planning is the bottleneck, so queries run concurrently.
    """
    data_dir = request.getfixturevalue(request.param)
    session = spark.newSession()
    if request.param == "odd_dir":
        for key, value in LARGE_DATA_CONF.items():
            session.conf.set(key, value)

    def check_query(name: str) -> None:
        assert_matches_sql(
            QUERIES[name](session, data_dir), get_reference_sql(name), data_dir
        )

    tests = (
        test for test in request.session.items if "comparisons" in test.fixturenames
    )
    selected_queries = dict.fromkeys(test.callspec.params["name"] for test in tests)
    pool = ThreadPoolExecutor(5)
    yield {name: pool.submit(check_query, name) for name in selected_queries}
    pool.shutdown(cancel_futures=True)


def test_only_approximate_and_live_service_queries_lack_reference_sql():
    assert set(QUERIES) - set(EXACT_QUERIES) == {
        "approx_site_cell_counts",
        "approx_temperature_quantiles",
        "climate_zones",
        "estimate_uncovered_cells",
        "forecast_next_day_temperature",
        "geocode_live_service",
    }


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("name", sorted(set(QUERIES) - set(EXACT_QUERIES)))
def test_non_exact_queries_return_no_rows_for_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []


def test_daily_average_prunes_columns_and_shuffles_once_without_python_udfs(
    spark, small_dir
):
    plan = get_physical_plan(QUERIES["weather_daily_cells"](spark, small_dir))
    assert plan.count("Exchange") == 1 and plan.count(" HashAggregate") == 2
    assert "Python" not in plan and "delivered_at" not in plan


def test_dates_are_validated_per_group_not_per_reading(spark, small_dir):
    plan = get_physical_plan(QUERIES["weather_daily_cells"](spark, small_dir))
    post_shuffle_plan, _, pre_shuffle_plan = plan.partition("Exchange")
    assert "RLIKE" in post_shuffle_plan and "RLIKE" not in pre_shuffle_plan


def test_every_query_is_documented():
    docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in QUERIES if f"| `{name}` |" not in docs] == []
