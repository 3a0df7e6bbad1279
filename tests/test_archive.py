from tests.builders import RegistryBuilder, day
from tests.compare import assert_matches_sql_definition, assert_rows_equal, collect_rows
from unitbook import Registry
from unitbook.cli import main
from unitbook.reports import queries as reports
from unitbook.sources.schemas import LEDGER_TABLES
from unitbook.upkeep.archive import (
    archive_closed_accounts,
    find_closed_accounts,
    count_stored_rows,
)

CUTOFF = day("2024-11-30")


def add_closed_account(
    book: RegistryBuilder, balance: int | None = 0, opened_on: str | None = "2024-01-01"
) -> int:
    account = book.account(opened_on=opened_on)
    book.deal(account, on="2024-02-01")
    book.deal(account, "Surr ", balance=balance, on="2024-11-30", status="rejected")
    book.cash(account, "2024-11-30")
    return account


def test_only_known_inactive_accounts_with_zero_balance_are_closed(
    spark, book, tmp_path
):
    closed_accounts = [
        add_closed_account(book),
        add_closed_account(book, balance=None),
        add_closed_account(book, balance=5),
    ]
    book.deal(closed_accounts[-1], balance=0, on="2024-01-05")
    for options in ({"balance": -1}, {"opened_on": None}, {"opened_on": "2024-12-01"}):
        add_closed_account(book, **options)
    for activity_date in ("2024-12-01", None):
        book.cash(add_closed_account(book), activity_date)
        book.order(add_closed_account(book), on=activity_date)
        book.stock(
            book.order(add_closed_account(book), on="2024-03-01"), 0, activity_date
        )
    book.order(book.account(opened_on="2024-01-01"), on="2024-02-01")
    book.deal(-7, balance=0, on="2024-02-01")
    registry = Registry.from_parquet(spark, book.write(tmp_path))
    assert_rows_equal(find_closed_accounts(registry, CUTOFF), zip(closed_accounts))


def test_archiving_preserves_rows_and_report_results(spark, sample_dir, tmp_path):
    args = [
        "--data",
        sample_dir,
        "--output",
        f"{tmp_path}/stores",
        "--cutoff",
        str(CUTOFF),
    ]
    assert main(["archive", *args]) == 0
    data_dirs = sample_dir, f"{tmp_path}/stores/live", f"{tmp_path}/stores/archive"
    source, live, archive = (
        Registry.from_parquet(spark, data_dir) for data_dir in data_dirs
    )
    for table in LEDGER_TABLES:
        archived_rows = collect_rows(archive.raw(table))
        assert archived_rows
        assert sorted(collect_rows(live.raw(table)) + archived_rows) == sorted(
            collect_rows(source.raw(table))
        )
    for query in (reports.daily_kpis, reports.full_surrender_details):
        assert_matches_sql_definition(query(spark, data_dirs[1]), query, sample_dir)


def test_reactivated_account_is_fully_restored_after_interrupted_run(
    spark, book, tmp_path, dying_after
):
    store_dir = f"{tmp_path}/stores"
    account = add_closed_account(book)
    first_extract = Registry.from_parquet(spark, book.write(tmp_path / "first"))
    archive_closed_accounts(first_extract, store_dir, CUTOFF)
    assert_rows_equal(
        count_stored_rows(spark, store_dir), [("archive", account, 2, 2, 1)]
    )

    book.rows["unit_orders"], book.rows["unit_stock"] = [], []
    book.deal(account, on="2024-12-02")
    book.stock(None, 0)
    second_extract = Registry.from_parquet(spark, book.write(tmp_path / "second"))
    # Three renames populate the new stores, the fourth backs up the old ones, and the last fails.
    with dying_after(4):
        archive_closed_accounts(second_extract, store_dir, CUTOFF)
    archive_closed_accounts(second_extract, store_dir, CUTOFF)
    expected = [("live", account, 3, 3, 1), ("live", None, 0, 1, 0)]
    assert_rows_equal(count_stored_rows(spark, store_dir), expected)
