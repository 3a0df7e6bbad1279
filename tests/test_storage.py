import csv
import random
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.builders import day
from tests.compare import assert_rows_equal
from tests.event_log import logged_tasks
from unitbook.storage.files import Folder
from unitbook.storage.key_ranges import (
    FileBounds,
    build_key_pruning_filter,
    find_candidate_files,
)
from unitbook.storage.keyed_table import KeyedTable
from unitbook.storage.scratch import (
    CHECKPOINT_DIR,
    materialise,
    materialised,
    scratch_scope,
)
from unitbook.storage.sheets import export_csv, read_csv
from unitbook.storage.snapshots import replace_snapshot, replace_table


def with_injected_failure(df):
    """Return the DataFrame with a filter that raises an error when evaluated."""
    return df.filter(F.assert_true(F.rand() < 0).isNull())


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    # Synthetic edge cases for CSV quoting and encoding.
    fragments = [*",\"\\\n\r \t#'a\0é🏠\ufeff\u2028", "\r\n", '""', "e\u0301", "N/A"]
    rng = random.Random(0)
    texts = [None, "", "x" * 100_000, *fragments]
    texts += ["".join(rng.choices(fragments, k=rng.randint(2, 6))) for _ in range(3000)]
    rows = [
        (text, rng.choice([None, day("2024-02-29")]), rng.choice(texts))
        for text in texts
    ]
    df = spark.createDataFrame(rows, "first string, day date, last string")
    export_csv(df, str(tmp_path / "sheet"))
    assert_rows_equal(read_csv(spark, str(tmp_path / "sheet"), df.schema), rows)


def test_csv_export_writes_header_per_file_and_overwrites_on_rerun(spark, tmp_path):
    headers = {"Says": F.lit('a "b", c'), "No. of Id": "id"}
    export_csv(spark.range(100, numPartitions=4), str(tmp_path / "sheet"), headers)
    export_csv(spark.range(2, numPartitions=2), str(tmp_path / "sheet"), headers)
    files = sorted((tmp_path / "sheet").glob("*.csv"))
    assert [list(csv.reader(file.read_text().splitlines())) for file in files] == [
        [["Says", "No. of Id"], ['a "b", c', "0"]],
        [["Says", "No. of Id"], ['a "b", c', "1"]],
    ]


def test_failed_write_preserves_existing_table_and_cleans_up_staging(spark, tmp_path):
    path = str(tmp_path / "table")
    replace_table(spark.range(2), path)
    with pytest.raises(SparkRuntimeException):
        replace_table(with_injected_failure(spark.range(5, numPartitions=1)), path)
    assert_rows_equal(spark.read.parquet(path), [(0,), (1,)])
    assert [entry.name for entry in tmp_path.iterdir()] == ["table"]


def test_replace_table_rolls_back_when_staging_move_fails(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "table")
    original_move_to = Folder.move_to
    replace_table(spark.range(2), path)

    def fail_staging_move(folder: Folder, target: Folder) -> None:
        if ".staging-" in str(folder):
            raise OSError("stopped for the test")
        original_move_to(folder, target)

    monkeypatch.setattr(Folder, "move_to", fail_staging_move)
    with pytest.raises(OSError, match="stopped for the test"):
        replace_table(spark.range(5), path)
    assert_rows_equal(spark.read.parquet(path), [(0,), (1,)])


@pytest.mark.parametrize(("renames", "edition"), [(0, 0), (1, 0), (2, 1)])
def test_snapshot_partition_recovers_from_crash_at_any_rename(
    spark, tmp_path, dying_after, renames, edition
):
    path = str(tmp_path)
    november = day("2024-11-30")
    december = day("2024-12-31")
    replace_snapshot(spark.range(1), path, november)
    with dying_after(renames):
        replace_snapshot(spark.range(1, 2), path, november)
    snapshots_df = replace_snapshot(spark.range(7, 8), path, december)
    assert_rows_equal(snapshots_df, [(edition, november), (7, december)])


def test_replace_table_retains_previous_version(spark, tmp_path):
    replace_table(spark.range(2), str(tmp_path / "table"))
    assert_rows_equal(replace_table(spark.range(1), str(tmp_path / "table")), [(0,)])
    [previous_version_dir] = tmp_path.glob(".superseded/table-*")
    assert_rows_equal(spark.read.parquet(str(previous_version_dir)), [(0,), (1,)])


def test_replace_table_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / ".notes").write_text("mine")
    with pytest.raises(FileExistsError):
        replace_table(spark.range(1), str(tmp_path))
    assert [file.read_text() for file in tmp_path.iterdir()] == ["mine"]


def test_snapshot_overwrites_only_its_date_partition_even_when_empty(spark, tmp_path):
    path = str(tmp_path)
    november = day("2024-11-30")
    december = day("2024-12-31")
    replace_snapshot(spark.range(1), path, november)
    november_files = set(tmp_path.glob("report_date=2024-11-30/*"))
    replace_snapshot(spark.range(5), path, december)
    assert_rows_equal(
        replace_snapshot(spark.range(7, 8), path, december),
        [(0, november), (7, december)],
    )
    assert_rows_equal(replace_snapshot(spark.range(0), path, december), [(0, november)])
    assert set(tmp_path.glob("report_date=2024-11-30/*")) == november_files


def test_folder_lists_only_visible_entries(spark, tmp_path):
    folder = tmp_path / "a, {b} é"
    assert Folder(spark, str(folder)).names() == []
    folder.mkdir()
    assert Folder(spark, str(folder)).names() == []
    for name in ("z}", "x,y", "_hidden", ".hidden"):
        (folder / name).mkdir()
    assert Folder(spark, f"{folder}/").names() == ["x,y", "z}"]


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    files = materialise(spark.range(3)).inputFiles()
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_job_cleans_up_intermediates_and_scope_cleans_up_result(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "unitbook.storage.scratch._shared_root", lambda _: Folder(spark, tmp_path)
    )
    job = materialised(
        lambda: materialise(materialise(spark.range(3)).filter("id > 1"))
    )
    with scratch_scope():
        assert_rows_equal(job(), [(2,)])
        assert len(list(tmp_path.iterdir())) == 1
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("data_type", ["bigint", "string"])
@pytest.mark.parametrize("step", [3, 50, 5000])
def test_pruning_filter_keeps_all_lookup_keys(spark, data_type, step):
    df = spark.range(10_000).withColumn("key", F.nullif("id", F.lit(0)).cast(data_type))
    keys_df = df.filter(F.col("id") % step == 0)
    candidates_df = df.filter(build_key_pruning_filter(keys_df, "key"))
    assert keys_df.exceptAll(candidates_df).isEmpty()
    assert step < 5000 or candidates_df.count() == 2


@pytest.mark.parametrize(
    ("data_type", "as_key"), [("bigint", int), ("string", "é{:04d}".format)]
)
def test_selects_exactly_the_files_whose_bounds_contain_a_lookup_key(
    spark, data_type, as_key
):
    rng = random.Random(0)
    key_ranges = [
        (low, low + rng.randrange(12)) for low in rng.choices(range(100, 900), k=130)
    ]
    files = [
        FileBounds(str(key_range), *map(as_key, key_range), False)
        for key_range in key_ranges
    ]
    files.append(FileBounds("nulls", None, None, True))
    keys = [as_key(key) for key in rng.sample(range(1000), 60)]
    expected = [
        bounds.file
        for bounds in files[:-1]
        if any(bounds.low <= key <= bounds.high for key in keys)
    ]
    for extra_keys, extra_files in (([], []), ([None], ["nulls"])):
        keys_df = spark.createDataFrame(zip(keys + extra_keys), f"key {data_type}")
        assert find_candidate_files(files, keys_df, "key") == expected + extra_files
    assert find_candidate_files(files[-1:], keys_df, "key") == ["nulls"]


def test_large_lookup_reads_only_candidate_files(spark, tmp_path):
    table = KeyedTable(spark, f"{tmp_path}/table", ["id"], file_rows=2500)
    table.upsert(spark.range(300_000), "history")
    for num_keys in (0, 500, 5000):
        # Cluster the keys near the start, middle and end of the table's key range.
        key = (F.col("id") % 3 * 140_000 + F.col("id")).alias("id")
        keys_df = spark.range(num_keys).select(key)
        with logged_tasks(spark, tmp_path) as tasks:
            assert table.lookup(keys_df).count() == num_keys
        assert len(table.lookup(keys_df).inputFiles()) <= 9 * bool(num_keys)
        assert sum(task.rows_from_files for task in tasks) <= 9 * 2500 + 5 * num_keys


def test_file_and_page_pruning_does_not_shuffle_large_batch(spark, tmp_path):
    table = KeyedTable(spark, f"{tmp_path}/table", ["id"], file_rows=10_000)
    table.upsert(spark.range(50_000), "history")
    with logged_tasks(spark, tmp_path) as tasks:
        matched_df = table.lookup(spark.range(20_000, 60_000))
    assert sum(task.rows_from_shuffle for task in tasks) < 1000
    assert matched_df.count() == 30_000


def test_pruning_filter_keeps_rare_key_after_many_duplicates(spark):
    key = F.when(F.col("id") < 29_999, 5).otherwise(900).alias("id")
    keys_df = spark.range(30_000, numPartitions=1).select(key)
    assert_rows_equal(
        spark.range(1000).filter(build_key_pruning_filter(keys_df, "id")),
        [(5,), (900,)],
    )


@pytest.mark.parametrize("broadcast_bytes", [-1, 1 << 20])
def test_lookup_for_join_returns_current_rows_for_join_keys(
    spark, tmp_path, configure, broadcast_bytes
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.upsert(spark.range(6).withColumn("value", F.lit("old")), "first")
    changes_df = spark.range(2, 4).withColumn("value", F.lit("new"))
    table.upsert(changes_df, "second", delete_when=F.col("id") == 3)
    keys_df = spark.range(1, 4)
    assert_rows_equal(
        keys_df.join(table.lookup_for_join(keys_df), "id"), [(1, "old"), (2, "new")]
    )


def test_batches_stay_applied_after_their_folders_expire(spark, tmp_path):
    def open_table() -> KeyedTable:
        return KeyedTable(spark, str(tmp_path), ["id"], compact_after=3, keep_batches=2)

    history_df = spark.range(50_000).withColumn("value", F.xxhash64("id"))
    open_table().upsert(history_df, "history")
    table = open_table()
    for batch in range(12):
        changes_df = spark.range(batch, batch + 2, numPartitions=1).withColumn(
            "value", F.col("id")
        )
        table.upsert(changes_df, f"b{batch}", delete_when=F.col("id") == batch)
    assert len(list(tmp_path.glob("0*"))) <= 6 and list(tmp_path.glob("*-merged-*"))
    assert (
        not open_table().upsert(history_df, "b0")
        and len(open_table().applied_batches()) == 13
    )
    assert_rows_equal(open_table().read().filter("id < 13"), [(12, 12)])
    assert open_table().read().count() == 50_000 - 12


def test_keyed_table_matches_reference_dict_across_compactions(spark, tmp_path):
    rng, expected = random.Random(0), {}
    for batch in range(7):
        table = KeyedTable(spark, str(tmp_path), ["key"], compact_after=2)
        changes = {
            key: rng.choice([None, -1, batch])
            for key in rng.sample([None, *range(9)], 5)
        }
        changes_df = spark.createDataFrame(changes.items(), "key int, value int")
        assert table.upsert(changes_df, f"b{batch}", delete_when=F.col("value") < 0)
        expected = {
            key: value for key, value in (expected | changes).items() if value != -1
        }
        assert_rows_equal(table.read(), expected.items())
        assert_rows_equal(
            table.lookup(changes_df),
            [item for item in expected.items() if item[0] in changes],
        )
    assert table.applied_batches() == [f"b{batch}" for batch in range(7)]
    assert {Path(file).parent.name for file in table.read().inputFiles()} == {
        "00000006-full-b6"
    }


def test_accumulate_is_atomic_and_idempotent(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    increments_df = spark.range(2).withColumn("total", F.lit(1).cast("bigint"))

    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("total").alias("total"))

    table.accumulate(increments_df, sum_by_id, "first")
    first_snapshot_df = table.read()
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        table.accumulate(with_injected_failure(increments_df), sum_by_id, "second")
    assert_rows_equal(table.read(), [(0, 1), (1, 1)])
    assert table.accumulate(increments_df, sum_by_id, "second")
    assert not table.accumulate(increments_df, sum_by_id, "second")
    assert_rows_equal(table.read(), [(0, 2), (1, 2)])
    assert_rows_equal(first_snapshot_df, [(0, 1), (1, 1)])


def test_rejects_path_traversal_in_batch_name(spark, tmp_path):
    with pytest.raises(ValueError, match="Name a batch"):
        KeyedTable(spark, str(tmp_path), ["id"]).upsert(spark.range(1), "../elsewhere")
