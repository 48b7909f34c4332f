"""Test the catalog queries against their reference SQL."""

import re
from collections.abc import Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from operator import itemgetter
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from civicmill.queries.catalog import QUERIES
from civicmill.queries.plain_sql import load_sql
from civicmill.session import temporary_settings
from civicmill.sources.scratch import store
from tests.comparing import assert_same_rows, physical_plan, run_sql, written_plans

# These queries can't be expressed in SQL. They are tested in test_analyses.py, test_learning.py and test_publishing.py.
QUERIES_WITHOUT_SQL = {
    "sample_seeded",
    "approx_demand_rollup",
    "merge_equivalent_categories",
    "predict_resolution_hours",
    "predict_repeat_properties",
    "cluster_property_needs",
    "forecast_monthly_demand",
    "merged_repeat_problems",
    "localize_request_times",
    "publish_analyses",
}


def assert_scalable(df: DataFrame, written: Sequence[tuple[SparkSession, str]]) -> None:
    """Assert that df's plan and its session's write plans have no Cartesian product, nested loop join or Python UDF."""
    for plan in [
        physical_plan(df),
        *(plan for session, plan in written if session is df.sparkSession),
    ]:
        assert plan.startswith("== Physical Plan ==")
        assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)


def compare_with_sql(
    spark: SparkSession, name: str, data_dir: str, written: Sequence[tuple] = ()
) -> None:
    result = QUERIES[name](spark, data_dir)
    assert_scalable(result, written)
    assert_same_rows(result, run_sql(load_sql(name), data_dir))


@pytest.fixture(scope="module")
def comparisons(
    request, spark, city_data, odd_data
) -> Iterator[dict[tuple[str, str], Future]]:
    """Submit all selected comparisons to a thread pool, since one small query leaves most cores idle."""
    data_dirs = {"city": city_data, "odd": odd_data}
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with written_plans() as written, ThreadPoolExecutor(max_workers=5) as pool:
        yield {
            (name, tables): pool.submit(
                compare_with_sql, spark.newSession(), name, data_dirs[tables], written
            )
            for name, tables in map(itemgetter("name", "tables"), selected_params)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["city", "odd"])
@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITHOUT_SQL]
)
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()


@pytest.mark.parametrize("is_stored", [False, True])
def test_plan_check_detects_cross_join(spark, is_stored):
    session = spark.newSession()
    cross_joined = session.range(3).crossJoin(session.range(3).toDF("other"))
    with written_plans() as written, pytest.raises(
        AssertionError, match="NestedLoopJoin"
    ):
        assert_scalable(
            store(cross_joined, "pairs") if is_stored else cross_joined, written
        )


@pytest.mark.parametrize("name", ["publish_silver", "property_profile"])
def test_query_matches_reference_sql_on_multi_partition_input(spark, data_root, name):
    compare_with_sql(spark, name, str(data_root / "sf0.1"))


@pytest.mark.parametrize(
    "name",
    [
        "upsert_silver_updates",
        "property_peer_comparison",
        "link_reports_into_incidents",
    ],
)
def test_query_matches_reference_sql_with_auto_broadcast_disabled(
    spark, odd_data, name
):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        compare_with_sql(spark, name, odd_data)


@pytest.mark.parametrize(
    "name",
    [
        "publish_request_lifecycle",
        "clean_lot_measures",
        "property_repeat_problems",
        "backlog_by_agency_month",
    ],
)
def test_results_are_independent_of_session_time_zone_and_ansi_mode(
    spark, odd_data, name
):
    settings = {
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.ansi.enabled": "false",
    }
    with temporary_settings(spark, settings):
        compare_with_sql(spark, name, odd_data)


def test_every_query_is_documented():
    docs_path = Path(__file__).parents[1] / "docs" / "queries.md"
    assert (
        set(re.findall(r"^\| `(\w+)`", docs_path.read_text(), re.MULTILINE))
        == QUERIES.keys()
    )
