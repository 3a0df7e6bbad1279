"""Tests for importing the registry from a source with different table and column names."""

from uuid import uuid4

import pyarrow.parquet as pq
import pytest

from tests.builders import RegistryBuilder
from tests.compare import assert_rows_equal, collect_rows
from unitbook import Registry
from unitbook.cli import main
from unitbook.sources.jdbc import MAX_CONNECTIONS, SETTING_PREFIX
from unitbook.sources.mapped import FILES_PREFIX, MappedSource
from unitbook.sources.schemas import REGISTRY_TABLES, UNIT_ORDERS, SchemaError
from unitbook.upkeep.load import compute_control_totals, import_registry


@pytest.fixture(scope="module")
def extracts(messy_dir, tmp_path_factory) -> str:
    extracts_dir = tmp_path_factory.mktemp("extracts") / "it's `here`"
    extracts_dir.mkdir()
    for table in REGISTRY_TABLES:
        arrow_table = pq.read_table(table.path_in(messy_dir))
        renamed = arrow_table.rename_columns(
            [f"X_{name.upper()}" for name in table.columns]
        )
        pq.write_table(renamed, extracts_dir / f"old_{table.name}.parquet")
    return str(extracts_dir)


@pytest.fixture(scope="module")
def database(spark, extracts) -> str:
    """Load the extracts into an in-memory Derby database in the test JVM and return its URL."""
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    url = f"jdbc:derby:memory:{uuid4().hex}"
    for table in REGISTRY_TABLES:
        df = spark.read.parquet(f"{extracts}/old_{table.name}.parquet")
        df.write.jdbc(f"{url};create=true", f"old_{table.name}")
    return url


@pytest.fixture(params=["extracts", "database"])
def prefix(request, configure) -> str:
    """Configure a file or JDBC source and return its config key prefix."""
    source_types = {
        "extracts": (FILES_PREFIX, "folder"),
        "database": (SETTING_PREFIX, "url"),
    }
    key_prefix, location_key = source_types[request.param]
    configure(key_prefix + location_key, request.getfixturevalue(request.param))
    for table in REGISTRY_TABLES:
        columns = ", ".join(
            f"x_{name} AS {name.upper()}" for name in reversed(table.columns)
        )
        configure(
            f"{key_prefix}statement.{table.name}",
            f"SELECT {columns} FROM OLD_{table.name}",
        )
    return key_prefix


def test_import_matches_source_and_is_idempotent(
    spark, prefix, messy_dir, tmp_path, capsys
):
    views_before = spark.catalog.listTables()
    store_dir = f"{tmp_path}/store"
    assert main(["load", "--data", store_dir, "--totals"]) == 0
    assert "control_total" in capsys.readouterr().out
    totals = import_registry(MappedSource.from_session(spark), store_dir)
    source = Registry.from_parquet(spark, messy_dir)
    store = Registry.from_parquet(spark, store_dir)
    for table in REGISTRY_TABLES:
        assert_rows_equal(store.raw(table), collect_rows(source.normalised(table)))
    assert_rows_equal(
        totals, collect_rows(compute_control_totals(Registry(spark, source.normalised)))
    )
    assert spark.catalog.listTables() == views_before


@pytest.mark.parametrize(
    ("columns", "problem"),
    [
        ("x_fund_id AS fund_id", "fund_name should be string but is missing"),
        ("x_fund_name AS fund_name", "fund_id should be bigint but is missing"),
        (
            "x_fund_name AS fund_id, x_fund_name AS fund_name",
            "fund_id should be bigint but is str",
        ),
    ],
)
def test_schema_error_reports_table_and_column(
    spark, prefix, configure, columns, problem
):
    configure(f"{prefix}statement.funds", f"SELECT {columns} FROM old_funds")
    with pytest.raises(SchemaError, match=f"Table funds: {problem}"):
        MappedSource.from_session(spark).tables.funds.count()


def test_failed_statement_writes_no_output(spark, messy_dir, tmp_path):
    source = MappedSource.of_files(spark, messy_dir, {"funds": "SELECT * FROM nowhere"})
    with pytest.raises(SchemaError, match="Table funds: its statement fails.*nowhere"):
        import_registry(source, f"{tmp_path}/store")
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("prefix", ["database"], indirect=True)
def test_concurrent_reads_stay_within_connection_limit(spark, prefix):
    source = MappedSource.from_session(spark)
    num_partitions = source.tables.raw(UNIT_ORDERS).rdd.getNumPartitions()
    assert 1 < num_partitions * source.concurrency <= MAX_CONNECTIONS


def test_control_totals_are_exact(spark, tmp_path):
    book = RegistryBuilder()
    book.add("occupations", occupation_id=2**63 - 1, occupation="é🏠")
    book.add("occupations", occupation_id=2**63 - 2, occupation="")
    book.add("occupations", occupation_id=3)
    book.price("1969-12-31", "0.2500")
    book.price("1970-01-11", "0.2500")
    totals = compute_control_totals(Registry.from_parquet(spark, book.write(tmp_path)))
    totals_by_column = {row[:2]: row[2:] for row in collect_rows(totals)}
    assert totals_by_column["occupations", "occupation_id"] == (3, 0, 2**64)
    assert totals_by_column["occupations", "occupation"] == (3, 1, 6)
    assert totals_by_column["navs", "nav_date"] == (2, 0, 9)
    assert totals_by_column["navs", "sell_price"] == (2, 0, 0.5)
    assert totals_by_column["accounts", "account_id"] == (0, 0, 0)
