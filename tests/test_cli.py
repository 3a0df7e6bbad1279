from datetime import date, datetime

import pytest

from tests.builders import RegistryBuilder
from tests.compare import assert_rows_equal
from unitbook.cli import main


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory) -> str:
    """Load a registry with a single purchase through the CLI and return its path."""
    book = RegistryBuilder()
    base_dir = tmp_path_factory.mktemp("cli")
    book.deal(book.account(), "Sell ", amount=1500)
    path_args = [
        "--source",
        book.write(base_dir / "raw"),
        "--data",
        f"{base_dir}/store",
    ]
    assert main(["load", *path_args, "--buckets", "2"]) == 0
    return f"{base_dir}/store"


def test_period_prints_month_to_date_or_fails(store, capsys):
    assert main(["period", "--data", store, "--run-date", "2025-01-01"]) == 0
    assert capsys.readouterr().out == "2024-12-01:2024-12-31\n"
    assert main(["period", "--data", store, "--run-date", "2020-01-01"]) == 1
    assert "no business day before 2020-01-01" in capsys.readouterr().err


def test_report_exit_code_indicates_whether_all_reports_were_written(store, tmp_path):
    command = ["report", "--data", store, "--output", str(tmp_path), "--run-date"]
    assert main([*command, "2025-01-01", "investor_contacts"]) == 0
    assert list(tmp_path.glob("2025-01-01/investor_contacts/sheet-01-01-2025/*.csv"))
    assert main([*command, "2020-01-01", "investor_contacts"]) == 1
    assert main([*command, "2025-01-01", "no_such_report"]) == 1


def test_sql_binds_period_parameters_and_writes_csv(store, tmp_path):
    sql_file = tmp_path / "sales.sql"
    sql_file.write_text(
        "SELECT kind, amount FROM unit_orders WHERE business_date > :start"
    )
    assert (
        main(["sql", str(sql_file), "--data", store, "--output", f"{tmp_path}/out"])
        == 0
    )
    [csv_file] = tmp_path.glob("out/*.csv")
    assert csv_file.read_text() == "kind,amount\nsell,1500.00\n"


def test_backfill_writes_history(spark, store, tmp_path):
    assert main(["backfill", "--data", store, "--output", f"{tmp_path}/history"]) == 0
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/history").select("total_sell_amount"), [(1500,)]
    )


def test_stream_processes_available_feed_data(store, tmp_path, capsys):
    assert (
        main(["stream", "monthly_flows", "--data", store, "--output", str(tmp_path)])
        == 0
    )
    assert "1500.00" in capsys.readouterr().out


def test_list_prints_query_descriptions(capsys):
    assert main(["list"]) == 0
    assert "top_holders_per_fund(cutoff): The ten largest" in capsys.readouterr().out


@pytest.mark.parametrize(("cutoff", "holders"), [("2024-12-09", 0), ("2024-12-10", 1)])
def test_query_accepts_typed_arguments(spark, store, tmp_path, cutoff, holders):
    path_args = ["--data", store, "--output", f"{tmp_path}/out"]
    assert main(["query", "active_holdings", f"cutoff={cutoff}", *path_args]) == 0
    assert spark.read.parquet(f"{tmp_path}/out").count() == holders
    assert main(["query", "active_holdings", "colour=red", *path_args]) == 1


def test_query_run_date_defaults_to_today(store, tmp_path):
    path_args = ["--data", store, "--output", f"{tmp_path}/out"]
    assert main(["query", "daily_summary", f"output_dir={tmp_path}", *path_args]) == 0
    [sheet_dir] = tmp_path.glob("daily_summary/sheet-*")
    assert (
        date.today() - datetime.strptime(sheet_dir.name, "sheet-%d-%m-%Y").date()
    ).days in (0, 1)
