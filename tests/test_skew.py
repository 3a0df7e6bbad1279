"""Tests that tasks stay balanced with AQE disabled when one key holds a third of a table's rows."""

from collections import defaultdict
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame

from tests.builders import RegistryBuilder
from tests.compare import connect
from tests.event_log import logged_tasks
from unitbook.analytics import queries as analytics
from unitbook.audits import queries as audits
from unitbook.lookups import matches
from unitbook.operators.skew import HEAVY_KEY_ROWS
from unitbook.plans import queries as ledger
from unitbook.reports import figures
from unitbook.reports import queries as reports
from unitbook.sources.schemas import ALL_TABLES

PARTITIONS = 16
HEAVY_ROWS = 500
# Broadcast threshold that fits funds, managers and prices, but none of the tables that grow.
LOOKUP_BYTES = 64_000

# Column overrides applied to about a third of each table's rows to create skew.
SKEWED_VALUES = {
    "investors": {"email": "'branch@example.com'"},
    "accounts": {
        "investor_id": "(SELECT min(investor_id) FROM investors WHERE status ILIKE 'approved')"
    },
    "unit_orders": {
        "account_id": "(SELECT min(account_id) FROM accounts WHERE fund_id IS NOT NULL)",
        "business_date": "DATE '2024-12-10'",
        "kind": "'surr'",
        "amount": "500",
    },
    "cash_txns": {
        "account_id": "(SELECT min(account_id) FROM accounts WHERE fund_id IS NOT NULL)",
        "business_date": "DATE '2024-12-12'",
        "amount": "500",
    },
    "order_changes": {"order_id": "(SELECT min(order_id) FROM unit_orders)"},
    "unit_stock": {
        "order_id": "(SELECT min(order_id) FROM unit_orders)",
        "business_date": "DATE '2024-12-10'",
    },
}


@pytest.fixture(scope="module")
def crowded_dir(large_sample_dir, tmp_path_factory) -> str:
    output_dir = str(tmp_path_factory.mktemp("crowded"))
    with connect(large_sample_dir) as connection:
        for table in ALL_TABLES:
            id_column = next(iter(table.columns))
            skewed_exprs = {
                name: f"if(hash({id_column}) % 3 = 0, {value}, {name}) AS {name}"
                for name, value in SKEWED_VALUES.get(table.name, {}).items()
            }
            columns = ", ".join(skewed_exprs.get(name, name) for name in table.columns)
            connection.sql(f"SELECT {columns} FROM {table.name}").to_parquet(
                table.path_in(output_dir)
            )
    return output_dir


@pytest.fixture(scope="module")
def one_client_dir(tmp_path_factory) -> str:
    """Write a registry in which nearly all investors fully surrender in the same month.

    A third of the investors share one client code, and another third have a null code.
    """
    book = RegistryBuilder()
    for i in range(12_000):
        account = book.account(
            book.investor(client_code=["BUSY", None, f"C{i}"][i % 3])
        )
        book.deal(account)
        if i % 30 != 2:
            book.deal(account, "surr", balance=0)
    return book.write(tmp_path_factory.mktemp("one_client"))


@pytest.fixture
def check_tasks(spark, configure, tmp_path) -> Callable[..., DataFrame]:
    """Return a helper that runs a query and asserts each stage's shuffle reads are balanced."""

    def assert_balanced(
        query: Callable, data_dir: str, broadcast_bytes: int = LOOKUP_BYTES
    ) -> DataFrame:
        configure(HEAVY_KEY_ROWS, HEAVY_ROWS)
        configure("spark.sql.shuffle.partitions", PARTITIONS)
        configure("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
        configure("spark.sql.adaptive.enabled", "false")
        with logged_tasks(spark, tmp_path) as tasks:
            result_df = query(spark, data_dir)
            result_df.write.format("noop").mode("overwrite").save()
        shuffle_rows_by_stage = defaultdict(list)
        for task in tasks:
            shuffle_rows_by_stage[task.stage].append(task.rows_from_shuffle)
        assert any(map(sum, shuffle_rows_by_stage.values()))
        for row_counts in shuffle_rows_by_stage.values():
            assert max(row_counts) <= 2 * (sum(row_counts) / PARTITIONS + HEAVY_ROWS)
        return result_df

    return assert_balanced


@pytest.mark.parametrize(
    "query",
    [
        analytics.fund_switches,
        analytics.linked_investor_groups,
        audits.order_payment_links,
        ledger.current_free_units,
        matches.account_directory,
        matches.same_day_postings,
        reports.flows_as_published,
        reports.investor_demographics,
        reports.kpi_backfill,
        reports.sip_surrenders,
    ],
)
def test_shuffle_reads_are_balanced_on_skewed_data(crowded_dir, check_tasks, query):
    check_tasks(query, crowded_dir)
