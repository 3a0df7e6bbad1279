from itertools import chain
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.builders import day, write_parquet
from tests.compare import assert_rows_equal, connect, get_physical_plan, collect_rows
from unitbook import Registry
from unitbook.lookups.listings import cash_book
from unitbook.plans.holdings import get_latest_snapshots
from unitbook.reports.queries import daily_summary
from unitbook.sources import schemas
from unitbook.sources.feeds import read_feed, replay_table
from unitbook.sources.jdbc import (
    SETTING_PREFIX,
    JdbcSettings,
    read_jdbc,
    read_registry_table,
)
from unitbook.sources.statements import run_statement
from unitbook.streaming.destination import StreamDestination
from unitbook.upkeep.load import KeyViolationError, load_registry
from unitbook.upkeep.queries import registry_load


@pytest.fixture(scope="module")
def database(spark):
    """Create an in-memory Derby database with an accounts table in the Spark driver JVM."""
    java = spark._jvm.java
    java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    url = f"jdbc:derby:memory:{uuid4().hex}"
    connection = java.sql.DriverManager.getConnection(f"{url};create=true")
    connection.createStatement().execute(
        "CREATE TABLE accounts (account_id BIGINT, investor_id BIGINT, fund_id BIGINT,"
        " reg_no VARCHAR(20), plan_type_id INT, opened_on DATE, remark VARCHAR(20))"
    )
    connection.createStatement().execute(
        "INSERT INTO accounts VALUES"
        " (-9223372036854775808, 1, NULL, ' aB ', NULL, '2024-02-29', 'x'),"
        " (7, 1, 2, '', 1, NULL, 'y'),"
        " (9223372036854775807, 2, 30, NULL, 2, '1900-01-01', 'z')"
    )
    yield JdbcSettings(url)
    connection.close()


def test_jdbc_read_preserves_values_and_types(spark, database, configure):
    configure("spark.sql.session.timeZone", "Pacific/Kiritimati")
    accounts_df = Registry.from_jdbc(spark, database).accounts
    assert dict(accounts_df.dtypes) == schemas.ACCOUNTS.columns
    assert (
        read_registry_table(spark, database, schemas.ACCOUNTS).rdd.getNumPartitions()
        == 10
    )
    assert_rows_equal(
        accounts_df,
        [
            (-(2**63), 1, None, " aB ", None, day("2024-02-29")),
            (7, 1, 2, "", 1, None),
            (2**63 - 1, 2, 30, None, 2, day("1900-01-01")),
        ],
    )


@pytest.mark.parametrize("split_by", [None, "fund_id", "opened_on"])
@pytest.mark.parametrize(("condition", "remarks"), [("1 = 1", "xyz"), ("1 = 0", "")])
def test_partitioned_jdbc_query_returns_all_rows(
    spark, database, split_by, condition, remarks
):
    statement = f"SELECT * FROM accounts WHERE {condition}"
    result_df = read_jdbc(spark, database, statement=statement, split_by=split_by)
    assert_rows_equal(result_df.select("remark"), zip(remarks))


def test_custom_query_overrides_table_and_is_fetched_once(spark, database, configure):
    configure(SETTING_PREFIX + "url", database.url)
    statement = "SELECT fund_id, remark AS fund_name FROM accounts WHERE fund_id > 0"
    configure(SETTING_PREFIX + "statement.funds", statement)
    registry = Registry.from_jdbc(spark, JdbcSettings.from_session(spark))
    assert_rows_equal(registry.funds, [(2, "y"), (30, "z")])
    assert "JDBC" not in get_physical_plan(
        registry.funds.join(registry.accounts, "fund_id")
    )
    assert registry.raw(schemas.FUNDS).inputFiles() == registry.funds.inputFiles()


def test_jdbc_error_is_propagated(spark, database):
    with pytest.raises(Exception, match="(?i)no_such_table"):
        read_jdbc(spark, database, table="no_such_table")


def test_jdbc_settings_load_from_session_and_omit_password_from_repr(spark, configure):
    with pytest.raises(ValueError, match="jdbc.url"):
        JdbcSettings.from_session(spark)
    # Dummy URL and credentials for this test.
    connection_options = {
        "url": "jdbc:example://host",
        "user": "reader",
        "password": "made-up",
    }
    for name, value in connection_options.items():
        configure(SETTING_PREFIX + name, value)
    settings = JdbcSettings.from_session(spark)
    limits = {"numPartitions": "10", "queryTimeout": "600"}
    assert (connection_options | limits).items() <= settings.options().items()
    assert "made-up" not in repr(settings)
    with pytest.raises(ValueError, match="connections"):
        JdbcSettings(connection_options["url"], connections=11)


def test_bound_parameters_prevent_sql_injection(spark, book, tmp_path):
    # Synthetic SQL injection payload.
    name = "x' OR '1' = '1"
    expected_id = book.investor(investor_name=name)
    book.investor()
    registry = Registry.from_parquet(spark, book.write(tmp_path))
    statement = (
        "SELECT investor_id, status, '{x}' FROM investors WHERE investor_name = :name"
    )
    assert_rows_equal(
        run_statement(registry, statement, {"name": name}),
        [(expected_id, "approved", "{x}")],
    )


@pytest.mark.parametrize("source", ["messy_dir", "empty_dir"])
def test_load_normalises_only_flags_and_profiles_all_columns(
    spark, request, tmp_path, source
):
    data_dir = request.getfixturevalue(source)
    registry_load(spark, data_dir, str(tmp_path))
    profile_df = registry_load(spark, data_dir, str(tmp_path))
    loaded_registry = Registry.from_parquet(spark, f"{tmp_path}/registry")
    expected = []
    with connect(data_dir) as connection:
        for table in schemas.REGISTRY_TABLES:
            raw = connection.table(table.name).to_arrow_table().to_pydict()
            normalised = raw | {
                flag: [value and value.rstrip(" ").lower() for value in raw[flag]]
                for flag in table.flags
            }
            assert_rows_equal(loaded_registry.raw(table), zip(*normalised.values()))
            for name, values in raw.items():
                changed_count = sum(
                    old != new for old, new in zip(values, normalised[name])
                )
                expected.append(
                    (table.name, name, len(values), values.count(None), changed_count)
                )
    assert_rows_equal(profile_df, expected)


@pytest.mark.parametrize(
    ("fund_id", "message"), [(1, "is 1 in 2 row"), (None, "is null in 1 row")]
)
def test_duplicate_or_null_key_fails_load_without_output(
    book, run, tmp_path, fund_id, message
):
    book.add("funds", fund_id=fund_id)
    with pytest.raises(KeyViolationError, match=f"funds: key fund_id {message}"):
        run(registry_load, output_dir=str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_schema_error_lists_missing_columns_and_type_mismatches(spark, book, tmp_path):
    data_dir = book.write(tmp_path)
    pq.write_table(pa.table({"fund_id": ["1"]}), schemas.FUNDS.path_in(data_dir))
    expected_error = "fund_id should be bigint but is string; fund_name should be string but is missing"
    with pytest.raises(schemas.SchemaError, match=expected_error):
        registry_load(spark, data_dir)


def test_missing_column_raises_schema_error_for_report_and_feed(spark, book, tmp_path):
    book.order(book.account())
    orders_path = schemas.UNIT_ORDERS.path_in(book.write(tmp_path))
    pq.write_table(pq.read_table(orders_path).drop_columns("settlement"), orders_path)
    with pytest.raises(schemas.SchemaError, match="settlement"):
        daily_summary(spark, str(tmp_path))
    with pytest.raises(schemas.SchemaError, match="settlement"):
        read_feed(spark, orders_path, schemas.UNIT_ORDERS)


@pytest.mark.parametrize(
    "column", ["settlement", "amount", "changed_at", "business_date"]
)
def test_missing_column_in_later_file_fails_micro_batch(spark, tmp_path, column):
    write_parquet(
        schemas.ORDER_CHANGES, [{"change_id": 1}], tmp_path / "feed/1.parquet"
    )
    stream_df = read_feed(spark, f"{tmp_path}/feed", schemas.ORDER_CHANGES)
    invalid_table = pq.read_table(tmp_path / "feed/1.parquet").drop_columns(column)
    pq.write_table(invalid_table, tmp_path / "feed/2.parquet")
    query = StreamDestination(spark, f"{tmp_path}/out").on_rows(
        stream_df, lambda df, _: df.count()
    )
    with pytest.raises(StreamingQueryException, match=f"lacks the column {column}"):
        query.awaitTermination()


def test_partitioned_table_supports_pruning_and_in_place_replay(
    spark, messy_dir, tmp_path
):
    cash_df = Registry.from_parquet(spark, messy_dir).cash_txns
    writer = cash_df.withColumn("branch", F.lit(1)).write.partitionBy(
        "branch", "business_date"
    )
    writer.parquet(schemas.CASH_TXNS.path_in(str(tmp_path)))

    december_df = cash_book(spark, str(tmp_path))
    assert "PartitionFilters: [isnotnull(business_date" in get_physical_plan(
        december_df
    )
    assert_rows_equal(december_df, collect_rows(cash_book(spark, messy_dir)))

    batches = []
    stream_df = replay_table(spark, str(tmp_path), schemas.CASH_TXNS)
    destination = StreamDestination(spark, str(tmp_path / "out"))
    destination.on_rows(
        stream_df, lambda df, _: batches.append(collect_rows(df))
    ).awaitTermination()
    assert len(batches) == 3
    assert_rows_equal(cash_df, chain(*batches))


def test_bucketed_registry_joins_stock_to_orders_without_shuffle(
    spark, messy_dir, tmp_path, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    source = Registry.from_parquet(spark, messy_dir)
    load_registry(source, f"{tmp_path}/it's stored", concurrency=4, buckets=4)
    unbucketed_df = get_latest_snapshots(source)
    bucketed_df = get_latest_snapshots(
        Registry.from_parquet(spark, f"{tmp_path}/it's stored")
    )
    assert "hashpartitioning(order_id" in get_physical_plan(unbucketed_df)
    assert "hashpartitioning(order_id" not in get_physical_plan(bucketed_df)
    assert_rows_equal(bucketed_df, collect_rows(unbucketed_df))


def test_reads_registry_from_catalog(spark, tmp_path):
    spark.sql(f"CREATE DATABASE kept LOCATION '{tmp_path}'")
    spark.sql(
        "CREATE TABLE kept.funds USING parquet AS SELECT 1L fund_id, 'Growth' fund_name"
    )
    assert_rows_equal(Registry.from_catalog(spark, "kept").funds, [(1, "Growth")])
