"""Test that a schema mismatch in one of many Parquet files is detected before processing."""

from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.event_log import logged_tasks
from unitbook.reports.queries import daily_summary
from unitbook.sources.feeds import read_feed
from unitbook.sources.queries import scan_table
from unitbook.sources.schemas import (
    ACCOUNTS,
    NAVS,
    ORDER_CHANGES,
    UNIT_ORDERS,
    SchemaError,
    Table,
)
from unitbook.streaming.destination import StreamDestination

NUM_FILES = 12


def split_table_into_files(
    table: Table, source_dir: str, target_dir: Path, path_template: str = "{}.parquet"
) -> list[Path]:
    """Copy a table into NUM_FILES Parquet files and return their paths."""
    data = pq.read_table(table.path_in(source_dir))
    table_dir = Path(table.path_in(str(target_dir)))
    files = [
        table_dir / path_template.format(f"{index + 1:02d}")
        for index in range(NUM_FILES)
    ]
    for index, file in enumerate(files):
        file.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(data[index::NUM_FILES], file)
    return files


def rewrite_parquet_file(file: Path, transform: Callable[[pa.Table], pa.Table]) -> None:
    pq.write_table(transform(pq.ParquetFile(file).read()), file)


@pytest.mark.parametrize(
    ("table", "columns"),
    [
        (
            ORDER_CHANGES,
            ["changed_at", "order_id", "business_date", "kind", "units", "amount"],
        ),
        (ACCOUNTS, ["plan_type_id"]),
        (NAVS, ["sell_price"]),
    ],
)
def test_footer_validation_covers_all_column_types(
    spark, extreme_dir, tmp_path, table, columns
):
    files = split_table_into_files(table, extreme_dir, tmp_path)
    with logged_tasks(spark, tmp_path) as initial_tasks:
        scan_table(spark, str(tmp_path), table)
    with logged_tasks(spark, tmp_path) as rescan_tasks:
        scan_table(spark, str(tmp_path), table)
    assert (
        len(initial_tasks) > 2
        and not any(task.rows_from_files for task in initial_tasks)
        and not rescan_tasks
    )

    rewrite_parquet_file(files[7], lambda data: data.drop_columns(columns))
    with pytest.raises(
        SchemaError, match=f"08.parquet lacks the column {' and '.join(columns)}$"
    ):
        scan_table(spark, str(tmp_path), table)


def test_single_invalid_file_fails_report_before_publishing(spark, messy_dir, tmp_path):
    for source in Path(messy_dir).glob("*.parquet"):
        if source.stem != UNIT_ORDERS.name:
            (tmp_path / source.name).write_bytes(source.read_bytes())
    rewrite_parquet_file(
        split_table_into_files(UNIT_ORDERS, messy_dir, tmp_path)[-1],
        lambda data: data.drop_columns("settlement"),
    )
    with pytest.raises(SchemaError, match="unit_orders.*settlement"):
        daily_summary(spark, str(tmp_path), output_dir=f"{tmp_path}/out")
    assert not list(tmp_path.glob("out/*"))


def test_rejects_type_mismatch_but_allows_extra_columns(spark, messy_dir, tmp_path):
    files = split_table_into_files(UNIT_ORDERS, messy_dir, tmp_path)
    rewrite_parquet_file(
        files[3], lambda data: data.add_column(0, "remark", data["kind"])
    )
    assert (
        scan_table(spark, str(tmp_path)).count() == scan_table(spark, messy_dir).count()
    )
    # Spark would silently read these integers as dates.
    rewrite_parquet_file(
        files[5],
        lambda data: data.set_column(2, "business_date", data[2].cast(pa.int32())),
    )
    with pytest.raises(SchemaError, match="disagree"):
        scan_table(spark, str(tmp_path))


def test_modified_partition_file_is_revalidated(spark, messy_dir, tmp_path):
    files = split_table_into_files(
        UNIT_ORDERS, messy_dir, tmp_path, "business_date=2024-12-{}/part.parquet"
    )
    for file in files:
        rewrite_parquet_file(file, lambda data: data.drop_columns("business_date"))
    with logged_tasks(spark, tmp_path) as tasks:
        scan_table(spark, str(tmp_path))
    assert not any(task.rows_from_files for task in tasks)
    rewrite_parquet_file(files[4], lambda data: data.drop_columns("status"))
    with pytest.raises(
        SchemaError, match="2024-12-05/part.parquet lacks the column status"
    ):
        scan_table(spark, str(tmp_path))


def test_stream_fails_when_filter_column_is_missing(spark, messy_dir, tmp_path):
    files = split_table_into_files(UNIT_ORDERS, messy_dir, tmp_path)
    honoured_df = read_feed(spark, str(files[0].parent), UNIT_ORDERS).filter(
        "settlement = 'h'"
    )
    rewrite_parquet_file(files[9], lambda data: data.drop_columns("settlement"))
    query = StreamDestination(spark, f"{tmp_path}/out").on_rows(
        honoured_df, lambda batch_df, _: batch_df.count()
    )
    with pytest.raises(StreamingQueryException, match="lacks the column settlement"):
        query.awaitTermination()
