import pytest

from tests.builders import RegistryBuilder, day
from tests.compare import assert_rows_equal, get_physical_plan
from unitbook import Registry
from unitbook.cli import main
from unitbook.sources.parquet import read_table, write_table
from unitbook.sources.schemas import UNIT_ORDERS, SchemaError
from unitbook.upkeep.capture import diff_orders


def test_capture_emits_only_changed_rows_and_is_idempotent(spark, tmp_path):
    earlier = RegistryBuilder()
    later = RegistryBuilder()
    for order_id in (1, 2, 3):
        earlier.order(7, order_id=order_id)
    earlier.add("unit_orders", order_id=4)
    later.order(7, "SELL  ", order_id=1)
    later.order(None, " sell", order_id=2, status="Approved ", settlement=None)
    later.add("unit_orders", order_id=5)
    extract_args = [
        "--earlier",
        earlier.write(tmp_path / "a"),
        "--data",
        later.write(tmp_path / "b"),
    ]
    for _ in range(2):
        assert main(["capture", *extract_args, "--output", f"{tmp_path}/changes"]) == 0
    updated_values = (None, day("2024-12-10"), " sell", 10, 100, "Approved ", None)
    null_values = [None] * 8
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/changes"),
        [
            (2, "update", "account_id,kind,settlement", *updated_values),
            (3, "delete", *null_values),
            (4, "delete", *null_values),
            (5, "insert", *null_values),
        ],
    )


def test_rejects_extract_with_missing_column(spark, messy_dir):
    orders_df = Registry.from_parquet(spark, messy_dir).raw(UNIT_ORDERS)
    with pytest.raises(SchemaError, match="amount"):
        diff_orders(orders_df, orders_df.drop("amount"))


def test_bucketed_extracts_are_compared_without_a_shuffle(spark, messy_dir, tmp_path):
    registry = Registry.from_parquet(spark, messy_dir)
    paths = [f"{tmp_path}/a", f"{tmp_path}/b"]
    for df, path in zip([registry.raw(UNIT_ORDERS), registry.unit_orders], paths):
        write_table(df, path, UNIT_ORDERS, buckets=4)
    changes_df = diff_orders(*(read_table(spark, path, UNIT_ORDERS) for path in paths))
    assert "Exchange" not in get_physical_plan(changes_df)
    assert_rows_equal(changes_df, [])
