"""Compare each query with its reference SQL on realistic, edge-case and empty tables, and on large-data code paths."""

import re
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from importlib import import_module

import pytest
from pyspark.sql import DataFrame, SparkSession

from caregrid.catalog import QUERIES
from caregrid.sources.scratch import store
from tests.guarantees import GUARANTEES
from tests.odd_tables import EdgeCaseTableGenerator
from tests.support import (
    as_if_large,
    assert_matches_sql,
    get_data_dir,
    get_physical_plan,
    write_tables,
)

# A query's reference SQL is defined in the sibling sql module, under the uppercased query name unless overridden here.
SQL_NAME_OVERRIDES = {
    "approx_top_search_terms": "TOP_SEARCH_TERMS",
    "learned_address_purpose": "LABELLED_ADDRESSES",
    "search_response_export": "RESPONSE_SUMMARIES",
    "stream_first_seen": "FIRST_SEEN",
    "stream_geocode_upsert": "CURRENT_COORDINATES",
    "stream_nearest_provider": "NEAREST_ANSWERS",
    "stream_page_messages": "PAGE_MESSAGE_TOTALS",
    "stream_provider_changes": "PROVIDER_CHANGES",
    "stream_search_alerts": "DAILY_DIGESTS",
    "stream_search_sessions": "SEARCH_SESSIONS",
    "stream_search_windows": "HOURLY_TRAFFIC",
}
# Columns that cannot be expressed in SQL. Like queries without reference SQL, they are validated by GUARANTEES instead.
UNCHECKED_COLUMNS = {
    "learned_address_purpose": ["score"],
    "search_response_export": ["body"],
}


def get_reference_sql(name: str) -> str | None:
    module = import_module(QUERIES[name].__module__.replace(".queries", ".sql"))
    return getattr(module, SQL_NAME_OVERRIDES.get(name, name.upper()), None)


def assert_scalable_plan(df: DataFrame) -> None:
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(df)
    )


@pytest.fixture(scope="module", autouse=True)
def guarded_writes(spark):
    """Patch DataFrame.write to also check the plan of every intermediate table a query stores or publishes."""
    dataframe_cls = type(spark.range(0))
    original_write = dataframe_cls.write.fget
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            dataframe_cls,
            "write",
            property(lambda df: assert_scalable_plan(df) or original_write(df)),
        )
        yield


def check_query(spark: SparkSession, folder: str, name: str) -> None:
    df = QUERIES[name](spark, folder)
    assert_scalable_plan(df)
    result = df.toArrow()
    assert (
        get_reference_sql(name) or name in GUARANTEES
    ), "nothing says what this query must return"
    if get_reference_sql(name):
        assert_matches_sql(
            result.drop_columns(UNCHECKED_COLUMNS.get(name, [])),
            folder,
            get_reference_sql(name),
        )
    if name in GUARANTEES:
        GUARANTEES[name](result, folder)


@pytest.fixture(scope="module", params=["realistic", "odd", "odd_as_if_large", "empty"])
def checks(request, spark, odd_folder, tmp_path_factory):
    """Yield a future for each selected query's check. They run concurrently, as small jobs leave most cores idle."""
    folder = odd_folder
    if request.param == "realistic":
        folder = get_data_dir("sf0.01")
    elif request.param != "odd":
        rows_by_table = (
            {}
            if request.param == "empty"
            else EdgeCaseTableGenerator(seed=1, odds=0.25).all()
        )
        folder = write_tables(tmp_path_factory.mktemp("tables"), rows_by_table)
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_query
    ]
    query_names = [
        params["name"]
        for params in selected_params
        if params["checks"] == request.param
    ]
    session_context = (
        as_if_large(spark) if request.param == "odd_as_if_large" else nullcontext(spark)
    )
    with session_context as session, ThreadPoolExecutor(8) as pool:
        yield {
            name: pool.submit(check_query, session, folder, name)
            for name in query_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query(checks, name):
    checks[name].result()


def test_detects_cross_join_in_intermediate_write(spark):
    with pytest.raises(AssertionError):
        store(spark.range(2).crossJoin(spark.range(2).toDF("other")))
