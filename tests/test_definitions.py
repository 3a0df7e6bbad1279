"""Test each built-in query against its reference SQL definition."""

import inspect
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from tests.compare import assert_matches_sql_definition, get_physical_plan
from unitbook.definitions import sql_definition
from unitbook.operators.skew import HEAVY_KEY_ROWS
from unitbook.ready_made import QUERIES

SQL_DEFINED_QUERIES = list(filter(sql_definition, QUERIES.values()))

# Maps each scenario to its registry data fixture and Spark session config.
SCENARIOS = {
    "realistic": ("sample_dir", {}),
    "messy": (
        "messy_dir",
        {
            HEAVY_KEY_ROWS: "20",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    ),
    "extreme": ("extreme_dir", {}),
    "empty": ("empty_dir", {}),
}
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture(scope="module", params=SCENARIOS)
def comparisons(request, spark) -> Iterator[dict[Callable, Future]]:
    """Run the selected comparisons concurrently, since each is too small to use all cores."""
    data_fixture, settings = SCENARIOS[request.param]
    data_dir = request.getfixturevalue(data_fixture)
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)

    def run_and_compare(query: Callable) -> DataFrame:
        result_df = query(session, data_dir)
        assert_matches_sql_definition(result_df, query, data_dir)
        return result_df

    cases = (
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    )
    selected_queries = [
        case["query"] for case in cases if case.get("comparisons") == request.param
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    original_parquet = DataFrameWriter.parquet

    def check_and_write(writer: DataFrameWriter, path: str) -> None:
        """Check the plan at write time, since reports and streams return their persisted output."""
        assert_scalable(writer._df)
        original_parquet(writer, path)

    with pytest.MonkeyPatch.context() as patch:
        if request.param == "messy":
            patch.setattr(DataFrameWriter, "parquet", check_and_write)
        yield {query: pool.submit(run_and_compare, query) for query in selected_queries}
        pool.shutdown(cancel_futures=True)


def assert_scalable(df: DataFrame) -> None:
    plan = get_physical_plan(df)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@pytest.mark.parametrize("query", SQL_DEFINED_QUERIES, ids=lambda query: query.__name__)
def test_query_matches_sql_definition(comparisons, query):
    assert_scalable(comparisons[query].result())


def test_every_sql_definition_has_matching_query():
    packages = {Path(inspect.getfile(query)).parent for query in QUERIES.values()}
    definitions = sorted(
        path.stem for package in packages for path in package.glob("sql/*.sql")
    )
    assert sorted(query.__name__ for query in SQL_DEFINED_QUERIES) == definitions
