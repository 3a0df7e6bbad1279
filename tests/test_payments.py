import random
from datetime import timedelta
from operator import itemgetter

import pytest

from tests.builders import RegistryBuilder, day
from tests.compare import assert_rows_equal
from unitbook.audits.queries import order_payment_links

LINK_COLUMNS = ["order_id", "txn_id", "days_to_clear"]


def reference_payment_links(book: RegistryBuilder, allowed_days: int) -> list[tuple]:
    unmatched_txns = sorted(
        book.rows["cash_txns"], key=itemgetter("business_date", "txn_id")
    )
    sorted_orders = sorted(
        book.rows["unit_orders"], key=itemgetter("business_date", "order_id")
    )
    links = []
    for order in sorted_orders:
        for txn in unmatched_txns:
            days_to_clear = (txn["business_date"] - order["business_date"]).days
            keys_match = all(
                txn[column] == order[column] for column in ("account_id", "amount")
            )
            if keys_match and 0 <= days_to_clear <= allowed_days:
                unmatched_txns.remove(txn)
                links.append((order["order_id"], txn["txn_id"], days_to_clear))
                break
        else:
            links.append((order["order_id"], None, None))
    return links


def test_unpaid_order_does_not_block_later_matches(book, run):
    book.cash(1, "2024-11-30")
    first_order, second_order, unpaid_order = (
        book.order(1, on="2024-12-01") for _ in range(3)
    )
    redemption = book.order(1, "SURR ", on="2024-12-02", settlement=None)
    last_day_txn = book.cash(1, "2024-12-08")
    same_day_txn = book.cash(1, "2024-12-01")
    lower_id_txn = book.cash(1, "2024-12-09")
    _ = book.cash(1, "2024-12-09")
    book.cash(1, "2024-12-03", amount=-100)
    book.order(1, on="2024-11-30", settlement="d")
    assert_rows_equal(
        run(order_payment_links).select(LINK_COLUMNS),
        [
            (first_order, same_day_txn, 0),
            (second_order, last_day_txn, 7),
            (unpaid_order, None, None),
            (redemption, lower_id_txn, 7),
        ],
    )


def test_nulls_never_match_and_rerun_overwrites_links(book, run, tmp_path):
    orders = [book.order(None), book.order(1, on=None), book.order(1, amount=None)]
    book.cash(None)
    book.cash(1, on=None)
    book.cash(1, amount=None)
    run(order_payment_links, output_dir=str(tmp_path))
    links = run(order_payment_links, output_dir=str(tmp_path))
    assert_rows_equal(
        links.select(LINK_COLUMNS), [(order, None, None) for order in orders]
    )
    with pytest.raises(ValueError, match="negative"):
        run(order_payment_links, allowed_days=-1)


@pytest.mark.parametrize("allowed_days", [0, 3, 20])
def test_links_for_competing_orders_match_reference(
    book, run, any_group_size, allowed_days
):
    rng = random.Random(allowed_days)
    for _ in range(250):
        business_date = day("2024-01-01") + timedelta(days=rng.randrange(150))
        match_keys = {
            "account_id": rng.choice([1, 1, 1, 2, 3]),
            "amount": rng.choice([5, 5, 5, -5]),
        }
        add_row = rng.choice([book.order, book.cash])
        for _ in range(rng.choice([1, 1, 1, 2, 3, 30])):
            add_row(on=business_date, **match_keys)
    links = run(order_payment_links, allowed_days=allowed_days)
    assert_rows_equal(
        links.select(LINK_COLUMNS), reference_payment_links(book, allowed_days)
    )
