"""Tests for model accuracy on held-out months and for leakage of data after the cutoff."""

from collections import Counter, defaultdict
from math import isfinite

import numpy as np
import pytest

from tests.builders import build_messy_registry
from tests.compare import assert_rows_equal, connect, collect_rows
from unitbook import Registry
from unitbook.defaults import NEXT_QUARTER, YEAR_END
from unitbook.models import queries
from unitbook.models.segments import BEHAVIOUR_FEATURES
from unitbook.plans.holdings import holding_accounts

TRADES_SQL = """
    SELECT *, lower(rtrim(kind, ' ')) = 'sell' AND lower(rtrim(settlement, ' ')) = 'h' AS bought,
           lower(rtrim(kind, ' ')) = 'surr' AS redeemed
    FROM unit_orders JOIN accounts USING (account_id) WHERE lower(rtrim(status, ' ')) = 'approved'
"""


@pytest.fixture(scope="module")
def messy_past_dir(tmp_path_factory) -> str:
    """Write the messy registry without accounts, orders or stock dated after the cutoff."""
    book = build_messy_registry(seed=1)
    date_cols = {
        "accounts": "opened_on",
        "unit_orders": "business_date",
        "unit_stock": "business_date",
    }
    for table, column in date_cols.items():
        rows = book.rows[table]
        rows[:] = [row for row in rows if (row[column] or YEAR_END) <= YEAR_END]
    return book.write(tmp_path_factory.mktemp("past"))


@pytest.fixture(params=["sample_dir", "large_sample_dir"])
def realistic_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_risk_scores_meet_auc_and_calibration_thresholds(spark, realistic_dir):
    scores = queries.surrender_risk_scores(spark, realistic_dir).toPandas()
    positives = scores.surrendered.sum()
    negatives = (~scores.surrendered).sum()
    rank_sum = scores.risk.rank()[scores.surrendered].sum()
    assert (rank_sum - positives * (positives + 1) / 2) / (
        positives * negatives
    ) >= 0.58
    assert abs(scores.risk.mean() - scores.surrendered.mean()) <= 0.08


def test_risk_scores_cover_all_holders_without_leakage(
    spark, messy_dir, messy_past_dir
):
    scores = queries.surrender_risk_scores(spark, messy_dir).collect()
    holders = holding_accounts(Registry.from_parquet(spark, messy_dir), YEAR_END)
    assert_rows_equal(holders.select("account_id"), [row[:1] for row in scores])
    with connect(messy_dir) as connection:
        redeemers = connection.sql(
            f"SELECT account_id FROM ({TRADES_SQL}) WHERE redeemed"
            f" AND business_date BETWEEN '{NEXT_QUARTER.start}' AND '{NEXT_QUARTER.end}'"
        ).fetchall()
    assert all(
        row.surrendered == (row[:1] in redeemers) and 0 <= row.risk <= 1
        for row in scores
    )

    cutoff_scores = queries.surrender_risk_scores(spark, messy_past_dir)
    cutoff_risks = dict(collect_rows(cutoff_scores.drop("surrendered")))
    matched_scores = [row for row in scores if row.account_id in cutoff_risks]
    assert len({row.risk for row in matched_scores}) > 20
    assert all(row.risk == cutoff_risks[row.account_id] for row in matched_scores)


def test_risk_defaults_to_half_without_history(book, run):
    account = book.account(investor_id=404)
    book.deal(account)
    assert_rows_equal(run(queries.surrender_risk_scores), [(account, False, 0.5)])


def test_segments_are_compact_and_converged(spark, realistic_dir):
    investors = queries.investor_segments(spark, realistic_dir).toPandas()
    features = np.log1p(investors[list(BEHAVIOUR_FEATURES)].astype(float))
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(investors.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    sq_distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[np.arange(len(features)), investors.segment]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95
    assert assigned_sq_distances.sum() <= 0.55 * (features.to_numpy() ** 2).sum()


def test_segment_features_match_sql_for_each_buyer(spark, messy_dir):
    with connect(messy_dir) as connection:
        expected = connection.sql(
            "SELECT investor_id, count(*) FILTER (bought), sum(amount) FILTER (bought),"
            f" count(*) FILTER (redeemed), DATE '{YEAR_END}' - max(business_date) FILTER (bought)"
            f" FROM ({TRADES_SQL}) WHERE amount > 0 AND business_date <= '{YEAR_END}'"
            " GROUP BY investor_id HAVING bool_or(bought)"
        ).fetchall()
    assert_rows_equal(
        queries.investor_segments(spark, messy_dir).drop("segment"), expected
    )


@pytest.mark.parametrize("kinds", [1, 2, 4])
def test_investors_with_identical_features_share_segment(book, run, kinds):
    for exponent in [*range(kinds)] * 3:
        book.order(book.account(), amount=10**exponent)
    segment_sizes = run(queries.investor_segments).groupBy("segment").count()
    assert_rows_equal(segment_sizes.select("count"), [(3,)] * kinds)


def test_forecast_outperforms_prior_year_mean(spark, realistic_dir):
    monthly_sales = queries.fund_sales_forecast(spark, realistic_dir).toPandas()
    error = (
        monthly_sales[["forecast", "baseline"]]
        .sub(monthly_sales.actual_count, axis=0)
        .abs()
        .sum()
    )
    assert error.forecast <= 0.75 * error.baseline


def test_forecast_has_exact_counts_and_no_leakage(spark, messy_dir, messy_past_dir):
    monthly_sales = queries.fund_sales_forecast(spark, messy_dir)
    with connect(messy_dir) as connection:
        expected = connection.sql(
            "SELECT fund_id, month::DATE,"
            " count(*) FILTER (date_trunc('month', business_date) = month),"
            " count(*) FILTER (year(business_date) = 2024) / 12"
            f" FROM funds LEFT JOIN (FROM ({TRADES_SQL}) WHERE bought) USING (fund_id),"
            " generate_series(DATE '2025-01-01', DATE '2025-03-01', INTERVAL 1 MONTH) t(month)"
            " GROUP BY fund_id, month"
        ).fetchall()
    assert_rows_equal(monthly_sales.drop("forecast"), expected)
    forecasts = monthly_sales.select("fund_id", "month_start", "forecast")
    cutoff_rows = (
        queries.fund_sales_forecast(spark, messy_past_dir)
        .select(forecasts.columns)
        .collect()
    )
    assert_rows_equal(forecasts, cutoff_rows)
    assert all(row.forecast >= 0 for row in cutoff_rows)
    assert [row.forecast for row in cutoff_rows if row.fund_id == 6] == [0.0] * 3


def funds_by_investor(data_dir: str, date_condition: str) -> dict[int, set[int]]:
    with connect(data_dir) as connection:
        rows = connection.sql(
            "SELECT investor_id, list(fund_id) FROM accounts JOIN funds USING (fund_id)"
            f" WHERE opened_on {date_condition} GROUP BY investor_id"
        ).fetchall()
    return {investor: set(funds) for investor, funds in rows}


def test_suggestions_outperform_popularity_baseline(spark, large_sample_dir):
    existing_funds = funds_by_investor(large_sample_dir, f"<= '{YEAR_END}'")
    new_funds = funds_by_investor(large_sample_dir, f"> '{YEAR_END}'")
    holder_counts = Counter(
        fund for held_funds in existing_funds.values() for fund in held_funds
    )
    popular = [fund for fund, _ in holder_counts.most_common()]
    baseline_hits = {
        investor
        for investor in existing_funds.keys() & new_funds.keys()
        if new_funds[investor]
        & {*[fund for fund in popular if fund not in existing_funds[investor]][:3]}
    }
    suggestions = collect_rows(queries.next_fund_suggestions(spark, large_sample_dir))
    hits = {
        investor
        for investor, _, fund, _ in suggestions
        if fund in new_funds.get(investor, ())
    }
    assert len(hits) > len(baseline_hits)


def test_suggestions_rank_new_funds_without_leakage(spark, messy_dir, messy_past_dir):
    suggestions = collect_rows(queries.next_fund_suggestions(spark, messy_dir))
    suggested = defaultdict(list)
    for investor, rank, fund, score in sorted(suggestions):
        assert isfinite(score) and rank == len(suggested[investor]) + 1
        suggested[investor].append((-score, fund))
    existing_funds = funds_by_investor(messy_dir, f"<= '{YEAR_END}'")
    assert suggested.keys() <= existing_funds.keys()
    for investor, held_funds in existing_funds.items():
        candidates = {*range(1, 7)} - held_funds
        assert suggested[investor] == sorted(suggested[investor])
        assert len({fund for _, fund in suggested[investor]} & candidates) == min(
            3, len(candidates)
        )
    assert_rows_equal(queries.next_fund_suggestions(spark, messy_past_dir), suggestions)


@pytest.mark.parametrize(
    "query",
    [
        queries.surrender_risk_scores,
        queries.investor_segments,
        queries.next_fund_suggestions,
    ],
)
def test_empty_registry_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
