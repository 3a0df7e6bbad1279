from datetime import UTC, datetime, time, timedelta, timezone

from tests.builders import day
from tests.compare import assert_rows_equal, get_physical_plan
from unitbook import Period, Registry
from unitbook.reports import restatements
from unitbook.reports.queries import flows_as_published

RUN_PERIOD = Period.parse("2025-04-01:2025-04-04")
SECOND_RUN = datetime(2025, 4, 2, 15, 45, tzinfo=UTC)
SALE = {
    "business_date": "2025-04-01",
    "kind": "Sell ",
    "status": "approved",
    "settlement": "h",
}
SALES_COLUMNS = ["day(run_date)", "published_sell", "current_sell", "restated_orders"]


def set_business_days(book, *dates: str) -> None:
    book.rows["business_days"] = [{"business_date": date_str} for date_str in dates]


def test_run_time_cutoff_is_inclusive(book, run, configure):
    configure("spark.sql.session.timeZone", "Pacific/Kiritimati")
    set_business_days(book, "2025-04-01")
    book.change(1, changed_at=SECOND_RUN, amount=1, **SALE)
    book.change(2, changed_at=SECOND_RUN + timedelta(microseconds=1), amount=20, **SALE)
    flows_df = run(flows_as_published, run_dates=RUN_PERIOD)
    assert_rows_equal(
        flows_df.selectExpr(*SALES_COLUMNS),
        [(2, 1, 21, 1), (3, 21, 21, 0), (4, 21, 21, 0)],
    )


def test_run_time_supports_utc_offset(spark, book, tmp_path):
    set_business_days(book, "2025-04-01")
    book.change(1, changed_at=SECOND_RUN, amount=1, **SALE)
    registry = Registry.from_parquet(spark, book.write(tmp_path))
    minute_before_change = time(21, 44, tzinfo=timezone(timedelta(hours=6)))
    flows_df = restatements.compute_flows_as_published(
        registry, RUN_PERIOD, minute_before_change
    )
    assert_rows_equal(
        flows_df.selectExpr(*SALES_COLUMNS), [(2, 0, 1, 1), (3, 1, 1, 0), (4, 1, 1, 0)]
    )


def test_later_change_with_lower_change_id_is_ignored(book, run):
    set_business_days(book, "2025-04-01")
    order = book.order(1, on="2025-04-01")
    book.change(order, changed_at=SECOND_RUN + timedelta(days=2), amount=7, **SALE)
    book.change(
        order, "delete", changed_at=SECOND_RUN + timedelta(days=1), amount=9, **SALE
    )
    flows_df = run(flows_as_published, run_dates=RUN_PERIOD)
    assert_rows_equal(
        flows_df.selectExpr(*SALES_COLUMNS),
        [(2, 100, 0, 1), (3, 0, 0, 0), (4, 0, 0, 0)],
    )


def test_order_is_restated_only_when_its_contribution_to_totals_changes(book, run):
    set_business_days(book, "2025-03-31", "2025-04-01", "2025-04-02")
    late_change = SALE | {"hours": 500, "amount": 100}
    book.change(book.order(1, on="2025-04-02"), **late_change)
    book.change(book.order(1, on="2025-03-05", amount=5), **late_change | {"amount": 5})
    book.change(
        book.order(1, "surr", on="2025-04-01", amount=30),
        **late_change | {"amount": 30}
    )
    book.change(
        book.order(1, on="2025-04-01", amount=None), **late_change | {"amount": 0}
    )
    assert_rows_equal(
        run(flows_as_published, run_dates=RUN_PERIOD),
        [
            (day("2025-04-01"), day("2025-03-31"), 5, 0, 0, 0, 1),
            (day("2025-04-02"), day("2025-04-01"), 0, 30, 135, 0, 3),
            (day("2025-04-03"), day("2025-04-02"), 100, 30, 135, 0, 2),
            (day("2025-04-04"), day("2025-04-02"), 100, 30, 135, 0, 2),
        ],
    )


def test_scans_each_table_once_and_pushes_down_order_date_filter(spark, sample_dir):
    plan = get_physical_plan(flows_as_published(spark, sample_dir))
    assert plan.count("unit_orders.parquet") == plan.count("order_changes.parquet") == 1
    assert "GreaterThanOrEqual(business_date,2025-03-01)" in plan
