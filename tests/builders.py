"""Builders for small test registries. All names, numbers and addresses are synthetic."""

import random
from collections import defaultdict
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from itertools import count, product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from unitbook.sources.schemas import ALL_TABLES, Table

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(18,4)": pa.decimal128(18, 4),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(12,4)": pa.decimal128(12, 4),
}

FEED_START = datetime(2025, 4, 1, tzinfo=UTC)


def day(text: str) -> date:
    return date.fromisoformat(text)


def write_parquet(table: Table, rows: list[dict], path: Path) -> None:
    """Write rows to a single Parquet file, casting date and decimal values to the column type."""

    def cast_value(value: object, data_type: str) -> object:
        if value is not None and data_type.startswith("decimal"):
            return Decimal(str(value))
        return day(value) if data_type == "date" and isinstance(value, str) else value

    columns = {
        name: pa.array(
            [cast_value(row.get(name), data_type) for row in rows],
            _ARROW_TYPES[data_type],
        )
        for name, data_type in table.columns.items()
    }
    path.parent.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file and rename it, so that a running stream never reads a partial file.
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(pa.table(columns), temp_path)
    temp_path.replace(path)


class RegistryBuilder:
    """Builds a registry row by row. By default, rows are valid and dated December 2024."""

    def __init__(self) -> None:
        self.rows: dict[str, list[dict]] = {table.name: [] for table in ALL_TABLES}
        self._ids = count(2**33)
        self.add("business_days", business_date="2024-12-31")
        self.add("funds", fund_id=1, fund_name="Growth")
        self.add("managers", user_id=1, employee_code="E1", user_name="Mira")

    def add(self, table: str, **values) -> dict:
        self.rows[table].append(values)
        return values

    def investor(self, **overrides) -> int:
        investor_id = next(self._ids)
        defaults = {
            "investor_id": investor_id,
            "client_code": f"C{investor_id}",
            "investor_name": "Ada",
            "status": "Approved ",
            "registered_on": "2024-12-01",
            "agent_id": 1,
            "employee_code": "E1",
        }
        return self.add("investors", **defaults | overrides)["investor_id"]

    def account(self, investor_id: int | None = None, **overrides) -> int:
        defaults = {
            "investor_id": investor_id or self.investor(),
            "account_id": next(self._ids),
            "fund_id": 1,
            "reg_no": "R1",
            "plan_type_id": 1,
            "opened_on": "2024-12-01",
        }
        return self.add("accounts", **defaults | overrides)["account_id"]

    def order(
        self, account_id, kind="sell", units=10, on="2024-12-10", **overrides
    ) -> int:
        defaults = {
            "order_id": next(self._ids),
            "account_id": account_id,
            "business_date": on,
            "kind": kind,
            "units": units,
            "amount": 100,
            "status": "approved",
            "settlement": "h",
        }
        return self.add("unit_orders", **defaults | overrides)["order_id"]

    def stock(self, order_id, balance, on="2024-12-10", **overrides) -> int:
        defaults = {
            "stock_id": next(self._ids),
            "order_id": order_id,
            "fund_id": 1,
            "business_date": on,
            "remaining_units": balance,
            "free_units": balance,
        }
        return self.add("unit_stock", **defaults | overrides)["stock_id"]

    def deal(
        self,
        account_id,
        kind="sell",
        units=10,
        balance=10,
        on="2024-12-10",
        **overrides,
    ) -> int:
        """Add an order and its stock row, and return the order id."""
        order_id = self.order(account_id, kind, units, on, **overrides)
        self.stock(order_id, balance, on)
        return order_id

    def cash(self, account_id, on="2024-12-10", amount=100) -> int:
        values = {"account_id": account_id, "business_date": on, "amount": amount}
        return self.add("cash_txns", txn_id=next(self._ids), **values)["txn_id"]

    def price(self, on, price, fund_id=1) -> None:
        self.add(
            "navs",
            fund_id=fund_id,
            nav_date=on,
            sell_price=price,
            surrender_price=price,
        )

    def change(self, order_id, change_type="update", hours=0, **overrides) -> dict:
        defaults = {
            "change_id": next(self._ids),
            "changed_at": FEED_START + timedelta(hours=hours),
            "change_type": change_type,
            "order_id": order_id,
        }
        return self.add("order_changes", **defaults | overrides)

    def write(self, output_dir: Path) -> str:
        for table in ALL_TABLES:
            write_parquet(
                table, self.rows[table.name], Path(table.path_in(str(output_dir)))
            )
        return str(output_dir)


def build_messy_registry(seed: int) -> RegistryBuilder:
    """Build a random registry from low-cardinality values, so that edge cases occur often.

    Every join key is skewed: a single hot key accounts for about a third of the rows.
    """
    rng = random.Random(seed)
    builder = RegistryBuilder()
    dates = [day("2024-10-28") + timedelta(days=offset) for offset in range(0, 125, 4)]
    dates += map(
        day, ["2023-06-15", "2024-02-29", "2024-11-30", "2024-12-01", "2025-01-01"]
    )
    dates += map(
        day, ["2024-08-31", "2025-02-16", "2025-02-18", "2025-02-22", "2021-12-20"]
    )

    def pick_or_null(*values):
        return None if rng.random() < 0.08 else rng.choice(values)

    def pick_skewed_key(keys: list[int]) -> int:
        return keys[0] if rng.random() < 1 / 3 else rng.choice([*keys, -7])

    def generate_order_values() -> dict:
        return {
            "kind": pick_or_null(
                "sell", "sell", "Sell ", "surr", "SURR", "div", " sell", "xfer"
            ),
            "units": pick_or_null(10, 10, 10, 10, 10, 10, 20, 2.5001, 0, -10),
            "amount": pick_or_null(100, 100, 100, 250.5, 99.5, 1234567.89, 0, -2.5),
            "status": pick_or_null(
                "approved", "approved", "approved", "APPROVED  ", "Pending"
            ),
            "settlement": pick_or_null("h", "h", "h", "h", "H ", "d", "c"),
        }

    builder.rows["business_days"] = [
        {"business_date": business_date}
        for business_date in {*rng.sample(dates, 25), day("2024-12-31")}
    ]
    for key in range(2, 7):
        builder.add(
            "funds", fund_id=key, fund_name=pick_or_null("Growth", "Income", "Bond")
        )
        code, name = pick_or_null("E1", "E2"), pick_or_null("Bo", "Él")
        builder.add("managers", user_id=key, employee_code=code, user_name=name)
        builder.add(
            "occupations",
            occupation_id=key,
            occupation=pick_or_null("Clerk", "clerk ", "Farmer"),
        )
    for _ in range(120):
        price_choices = (10, 10, 10.0501, 25.05, 0)
        prices = {
            name: pick_or_null(*price_choices)
            for name in ("sell_price", "surrender_price")
        }
        builder.add(
            "navs",
            fund_id=pick_or_null(1, 2, 3, 4),
            nav_date=pick_or_null(*dates[:-1]),
            **prices,
        )

    investor_ids = [
        builder.investor(
            client_code=pick_or_null(
                f"C{pick_skewed_key(range(150))}",
                f"C{pick_skewed_key(range(150))}",
                "c1",
                " ",
                "",
            ),
            investor_name=pick_or_null("Ada", "Zoë", 'Jo "J" O\'Neil', ""),
            institution_name=pick_or_null("Acme, Ltd", None),
            status=pick_or_null("approved", "approved", "Approved ", "pending"),
            registered_on=pick_or_null(*dates),
            birth_date=pick_or_null(
                "1980-02-29", "1995-01-01", "1995-01-02", "1900-01-01", "2030-05-05"
            ),
            gender=pick_or_null("M", "female", " F", ""),
            mailing_address=pick_or_null("1 High St,\r\nTown", 'C:\\"x"', " ", "🏠\n"),
            mobile=pick_or_null(
                f"+0-{rng.randrange(400)}", f"0{rng.randrange(400)}", "none", ""
            ),
            email=pick_or_null(
                f"U{rng.randrange(400)}@example.org ",
                f"u{rng.randrange(400)}@example.org",
            ),
            occupation_id=pick_or_null(2, 3, 4, 99),
            agent_id=pick_or_null(1, 2, 3, 4, 99),
            employee_code=pick_or_null("E1", "E2", "e1"),
        )
        for _ in range(300)
    ]
    account_ids = [
        builder.account(
            pick_skewed_key(investor_ids),
            fund_id=pick_or_null(1, 1, 2, 3, 4, 5, 99),
            reg_no=pick_or_null("R1", "R2 ", ""),
            plan_type_id=pick_or_null(1, 1, 1, 2, 3),
            opened_on=pick_or_null(*dates),
        )
        for _ in range(450)
    ]
    order_ids = [
        builder.order(
            pick_or_null(pick_skewed_key(account_ids)),
            on=pick_or_null(*dates),
            **generate_order_values(),
        )
        for _ in range(2400)
    ]
    for _ in range(3000):
        balances = (10, 10, 30.1234, 500, 0, 0, -1)
        overrides = {
            "fund_id": pick_or_null(1, 1, 2, 3, 5),
            "free_units": pick_or_null(*balances),
        }
        builder.stock(
            pick_or_null(pick_skewed_key(order_ids)),
            pick_or_null(*balances),
            pick_or_null(*dates),
            **overrides,
        )
    for _ in range(1200):
        builder.cash(
            pick_or_null(pick_skewed_key(account_ids)),
            pick_or_null(*dates),
            generate_order_values()["amount"],
        )

    changed_order_ids = [*rng.sample(order_ids, 60), *range(1, 60)]
    for _ in range(600):
        builder.change(
            pick_skewed_key(changed_order_ids),
            rng.choice(
                ["insert", "insert", "update", "update", "update", "delete", "DELETE"]
            ),
            hours=rng.choice([0, 0.5, 1, 72, 72.5, 73, rng.randrange(4000)]),
            account_id=pick_or_null(pick_skewed_key(account_ids)),
            business_date=pick_or_null(*dates, day("2025-04-02"), day("2025-06-02")),
            **generate_order_values()
            | {"status": pick_or_null("approved", "Approved ", "pending", "PENDING")},
        )
    changes = builder.rows["order_changes"]
    changes += rng.choices(changes, k=60)
    for rows in builder.rows.values():
        rng.shuffle(rows)
    return builder


def build_extreme_registry(seed: int) -> RegistryBuilder:
    """Build a messy registry with full-range 64-bit ids, extreme dates and boundary decimals."""
    rng = random.Random(seed)
    builder = build_messy_registry(seed)
    id_mapping = defaultdict(lambda: rng.randrange(-(2**63), 2**63))
    boundary_values = {
        "date": ["1753-01-01", "1969-12-31", "2199-12-31"],
        "decimal(18,4)": ["99999999999999.9999", "-99999999999999.9999", "0.0001"],
        "decimal(18,2)": ["9999999999999999.99", "-9999999999999999.99", "0.01"],
        "decimal(12,4)": ["99999999.9999", "-1", "0.0001"],
    }
    for table in ALL_TABLES:
        for row, (column, data_type) in product(
            builder.rows[table.name], table.columns.items()
        ):
            if data_type == "bigint" and row.get(column) is not None:
                row[column] = id_mapping[row[column]]
            elif (
                data_type in boundary_values
                and column != table.key
                and rng.random() < 0.02
            ):
                row[column] = rng.choice(boundary_values[data_type])
    return builder
