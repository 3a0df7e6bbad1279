"""Test analytics not expressible in SQL against Python references, and check persisted tables."""

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict, deque
from decimal import Decimal

import pytest

from tests.builders import day
from tests.compare import assert_rows_equal, connect
from unitbook import Period, Registry
from unitbook.analytics import queries
from unitbook.audits import queries as audits
from unitbook.audits.orders import quarantine_orders
from unitbook.defaults import YEAR_END
from unitbook.lookups.totals import contact_coverage

SMALL_REGISTRIES = ("messy_dir", "extreme_dir", "empty_dir")

APPROVED_ORDERS = """
    SELECT order_id, account_id, business_date, lower(rtrim(kind, ' ')) AS kind, units, amount,
           lower(rtrim(settlement, ' ')) AS settlement
    FROM unit_orders WHERE lower(rtrim(status, ' ')) = 'approved'
"""
BOOKED_ORDERS = f"""
    SELECT account_id, business_date, kind, coalesce(units, 0), coalesce(amount, 0)
    FROM ({APPROVED_ORDERS})
    WHERE (kind IN ('div', 'surr') OR (kind = 'sell' AND settlement = 'h'))
      AND account_id IS NOT NULL AND business_date IS NOT NULL
    ORDER BY business_date, order_id
"""


@pytest.fixture(params=["sample_dir", *SMALL_REGISTRIES])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def fetch_rows(data_dir: str, statement: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.sql(statement).fetchall()


def test_average_cost_matches_sequential_reference(spark, data_dir, any_group_size):
    positions = {}
    for account, _, kind, units, amount in fetch_rows(data_dir, BOOKED_ORDERS):
        if units <= 0:
            continue
        balance, cost = positions.get(account, (Decimal(0), Decimal(0)))
        if kind != "surr":
            positions[account] = balance + units, cost + max(amount, 0)
        elif units >= balance:
            positions[account] = Decimal(0), Decimal(0)
        else:
            positions[account] = balance - units, cost * (balance - units) / balance
    expected = [
        (account, balance, float(cost), float(cost / balance) if balance else None)
        for account, (balance, cost) in positions.items()
    ]
    assert_rows_equal(queries.average_cost_basis(spark, data_dir), expected)


def bisect_growth(cash_flows: dict) -> float | None:
    terms = [
        (float(flow), (YEAR_END - flow_date).days / 365)
        for flow_date, flow in cash_flows.items()
    ]

    def future_value(growth: float) -> float:
        return sum(flow * growth**years for flow, years in terms)

    low, high = 0.01, 11.0
    if future_value(low) * future_value(high) >= 0:
        return None
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (
            (mid, high) if future_value(mid) * future_value(low) > 0 else (low, mid)
        )
    return low


def test_money_weighted_returns_match_bisection_reference(spark, data_dir):
    prices = dict(
        fetch_rows(
            data_dir,
            "SELECT fund_id, sell_price FROM navs WHERE sell_price > 0 AND fund_id IS NOT NULL"
            f" AND nav_date <= '{YEAR_END}' ORDER BY nav_date, sell_price",
        )
    )
    fund_by_account = dict(
        fetch_rows(data_dir, "SELECT account_id, fund_id FROM accounts")
    )
    balances = defaultdict(Decimal)
    cash_flows = defaultdict(lambda: defaultdict(Decimal))
    for account, order_date, kind, units, amount in fetch_rows(data_dir, BOOKED_ORDERS):
        if order_date <= YEAR_END and account in fund_by_account:
            balances[account] += -units if kind == "surr" else units
            cash_flows[account][order_date] += {
                "sell": -amount,
                "surr": amount,
                "div": 0,
            }[kind]
    expected = []
    for account, units in balances.items():
        if units > 0 and fund_by_account[account] not in prices:
            expected.append((account, None, None))
            continue
        closing_value = (
            units * prices[fund_by_account[account]] if units > 0 else Decimal(0)
        )
        cash_flows[account][YEAR_END] += closing_value
        expected.append((account, closing_value, bisect_growth(cash_flows[account])))
    assert_rows_equal(queries.money_weighted_return(spark, data_dir), expected)


def test_money_weighted_return_of_lump_sum_equals_annual_price_growth(book, run):
    book.order(book.account(), units=10, amount=100, on="2024-01-01")
    book.price("2024-12-31", 11)
    assert_rows_equal(
        run(queries.money_weighted_return).drop("account_id"), [(110, 1.1)]
    )


def test_linked_groups_match_bfs_connected_components(spark, data_dir, any_group_size):
    investors_by_key = defaultdict(set)
    match_keys = {}
    statement = (
        "SELECT investor_id, client_code, mobile, email FROM investors ORDER BY 1"
    )
    for investor, code, mobile, email in fetch_rows(data_dir, statement):
        values = (
            code or "",
            re.sub("[^0-9]", "", mobile or ""),
            (email or "").strip(" ").lower(),
        )
        match_keys[investor] = [key for key in enumerate(values) if key[1].strip(" ")]
        for key in match_keys[investor]:
            investors_by_key[key].add(investor)
    expected = {}
    for root in (investor for investor in match_keys if investor not in expected):
        component, frontier = set(), {root}
        while frontier:
            component |= frontier
            neighbours = (
                investors_by_key[key]
                for investor in frontier
                for key in match_keys[investor]
            )
            frontier = set().union(*neighbours) - component
        expected |= {
            investor: (investor, root, len(component)) for investor in component
        }
    assert_rows_equal(
        queries.linked_investor_groups(spark, data_dir), expected.values()
    )


@pytest.mark.parametrize(
    "data_dir", ["large_sample_dir", *SMALL_REGISTRIES], indirect=True
)
def test_active_investor_estimates_are_within_five_percent(spark, data_dir):
    active_investors = defaultdict(list)
    for fund, order_date, investor in fetch_rows(
        data_dir,
        f"SELECT fund_id, business_date, investor_id FROM ({APPROVED_ORDERS})"
        " JOIN accounts USING (account_id) WHERE kind IN ('sell', 'surr')",
    ):
        if fund is not None and order_date is not None:
            active_investors[fund, order_date.year * 12 + order_date.month].append(
                investor
            )
    estimates = queries.approx_active_investors(spark, data_dir).collect()
    assert len(estimates) == len(active_investors)
    for (
        fund,
        month_start,
        order_count,
        monthly_estimate,
        trailing_year_estimate,
    ) in estimates:
        month = month_start.year * 12 + month_start.month
        trailing_year_investors = set().union(
            *(active_investors[fund, month - lag] for lag in range(12))
        )
        assert order_count == len(active_investors[fund, month])
        assert monthly_estimate == pytest.approx(
            len(set(active_investors[fund, month])), rel=0.05, abs=2
        )
        assert trailing_year_estimate == pytest.approx(
            len(trailing_year_investors), rel=0.05, abs=2
        )


@pytest.mark.parametrize(
    "data_dir", ["large_sample_dir", *SMALL_REGISTRIES], indirect=True
)
def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(spark, data_dir):
    groups = defaultdict(list)
    for fund, kind, amount in fetch_rows(
        data_dir,
        f"SELECT fund_id, kind, amount FROM ({APPROVED_ORDERS}) JOIN accounts USING (account_id)"
        " WHERE kind IN ('sell', 'div', 'surr') AND amount IS NOT NULL ORDER BY amount",
    ):
        groups[fund, kind].append(amount)
    estimates = queries.approx_order_size_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(groups)
    for fund, kind, order_count, *values in estimates:
        amounts = groups[fund, kind]
        assert order_count == len(amounts) and values == sorted(values)
        for quantile, value in zip((0.5, 0.9, 0.99), values):
            assert value in amounts
            assert bisect_right(amounts, value) >= (quantile - 0.005) * order_count - 1
            assert bisect_left(amounts, value) <= (quantile + 0.005) * order_count + 1


def test_redemptions_consume_lots_in_fifo_order(book, run):
    account = book.account()
    newer_lot = book.order(account, "div", 10, "2024-02-01", amount=200)
    older_lot = book.order(account, "sell", 10, "2024-01-01", amount=100)
    first_redemption = book.order(account, "surr", 15, "2024-01-21", amount=300)
    second_redemption = book.order(account, "surr", 50, "2024-03-02", amount=None)
    assert_rows_equal(
        run(queries.fifo_redemption_lots).drop("account_id"),
        [
            (first_redemption, older_lot, 10, 20, 100.0, 200.0),
            (first_redemption, newer_lot, 5, -11, 100.0, 100.0),
            (second_redemption, newer_lot, 5, 30, 100.0, None),
        ],
    )


def test_gains_are_aggregated_by_year_and_term_across_accounts(book, run):
    investor = book.investor()
    first_account = book.account(investor)
    second_account = book.account(investor)
    book.order(first_account, "sell", 10, "2022-12-31", amount=100)
    book.order(first_account, "sell", 3, "2023-01-01", amount=100)
    book.order(first_account, "surr", 11, "2024-01-01", amount=220)
    book.order(first_account, "surr", 5, "2025-01-01", amount=None)
    book.order(second_account, "sell", 1, "2024-05-01", amount=10)
    book.order(second_account, "surr", 1, "2024-06-01", amount=12)
    assert_rows_equal(
        run(queries.realized_gains_by_year),
        [
            (investor, 2024, "long", 10, 0, 100, 200, 100),
            (investor, 2024, "short", 2, 0, Decimal("43.33"), 32, Decimal("-11.33")),
            (investor, 2025, "long", 2, 2, 0, 0, 0),
            (investor, 2025, "uncovered", 3, 0, 0, 0, 0),
        ],
    )


def test_later_purchase_does_not_restate_closed_year(book, run):
    investor = book.investor()
    account = book.account(investor)
    book.order(account, "sell", 4, "2023-01-01", amount=40)
    book.order(account, "surr", 10, "2023-06-01", amount=200)
    expected = [
        (investor, 2023, "short", 4, 0, 40, 80, 40),
        (investor, 2023, "uncovered", 6, 0, 0, 0, 0),
    ]
    assert_rows_equal(run(queries.realized_gains_by_year), expected)
    book.order(account, "sell", 5, "2024-02-01", amount=10)
    assert_rows_equal(run(queries.realized_gains_by_year), expected)


@pytest.mark.parametrize(
    ("cutoff", "missed"),
    [
        ("2024-11-29", []),
        ("2024-11-30", [(1,)]),
        ("2024-12-15", [(1,)]),
        ("2024-12-31", [(2,)]),
    ],
)
def test_only_completed_months_count_as_missed(book, run, cutoff, missed):
    book.deal(book.account(), on="2024-10-10")
    assert_rows_equal(
        run(queries.sip_arrears, cutoff=day(cutoff)).select("months_missed"), missed
    )


def test_contact_coverage_excludes_blank_values(book, run):
    for mobile, email in [
        ("0171", ""),
        (" ", "a@b.example"),
        ("", None),
        (None, "c@d.example"),
    ]:
        book.investor(mobile=mobile, email=email)
    assert_rows_equal(run(contact_coverage), [(4, 1, 2)])


def test_gains_match_fifo_reference(spark, messy_dir, any_group_size):
    owners = dict(fetch_rows(messy_dir, "SELECT account_id, investor_id FROM accounts"))
    orders = [
        row
        for row in fetch_rows(messy_dir, BOOKED_ORDERS)
        if row[3] > 0 and row[0] in owners
    ]
    lots = defaultdict(deque)
    redeemed = defaultdict(Decimal)
    for account, order_date, kind, units, _ in orders:
        if kind != "surr":
            lots[account].append((order_date, units))
    for account, order_date, kind, remaining_units, _ in orders:
        while kind == "surr" and remaining_units and lots[account]:
            lot_date, units = lots[account].popleft()
            matched_units = min(units, remaining_units)
            term = "long" if (order_date - lot_date).days > 365 else "short"
            redeemed[
                owners[account],
                order_date.year,
                "uncovered" if order_date < lot_date else term,
            ] += matched_units
            remaining_units -= matched_units
            if matched_units < units:
                lots[account].appendleft((lot_date, units - matched_units))
        if kind == "surr" and remaining_units:
            redeemed[owners[account], order_date.year, "uncovered"] += remaining_units
    gains_df = queries.realized_gains_by_year(spark, messy_dir)
    expected = [(*key, units) for key, units in redeemed.items()]
    assert_rows_equal(gains_df.select("investor_id", "year", "term", "units"), expected)


def test_month_end_rerun_overwrites_only_requested_months_even_when_empty(
    book, run, tmp_path
):
    account = book.account()
    book.deal(account, on="2025-01-15")
    run(queries.month_end_holdings, output_dir=str(tmp_path))
    book.deal(account, "surr", balance=0, on="2025-01-20")
    february = Period.month_to_date(day("2025-02-28"))
    stored_df = run(
        queries.month_end_holdings, months=february, output_dir=str(tmp_path)
    )
    assert_rows_equal(
        stored_df.select("month_end"), [(day("2025-01-31"),), (day("2025-03-31"),)]
    )


def test_every_order_is_either_valid_or_quarantined(spark, messy_dir, tmp_path):
    registry = Registry.from_parquet(spark, messy_dir)
    valid_df, quarantined_df = quarantine_orders(registry, str(tmp_path / "orders"))
    assert not valid_df.isEmpty() and not quarantined_df.isEmpty()
    assert_rows_equal(
        valid_df.union(quarantined_df.drop("reasons")), registry.unit_orders.collect()
    )


def test_order_validation_avoids_sort_and_shuffle(book, run, configure, written_plans):
    # The accounts table exceeds the broadcast threshold, but the unmatched account IDs do not.
    configure("spark.sql.autoBroadcastJoinThreshold", 32_000)
    accounts = [book.account() for _ in range(30_000)]
    book.add("business_days", business_date="2024-12-10")
    book.order(accounts[0])
    orphan_order = book.order(-1)
    null_account_order = book.order(None, units=0)
    expected = [
        (orphan_order, "no_account"),
        (null_account_order, "no_account"),
        (null_account_order, "bad_units"),
    ]
    assert_rows_equal(run(audits.order_validation), expected)
    plans = [plan for plan in written_plans if "reasons" in plan]
    assert plans and not any(") Sort" in plan or ") Exchange" in plan for plan in plans)
