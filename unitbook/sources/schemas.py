"""Schema definitions for the registry tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from unitbook.functions.codes import normalise_flag


class SchemaError(ValueError):
    """Raised when a declared column is missing or has the wrong type."""


@dataclass(frozen=True)
class Table:
    """A table's name, column types, primary key, flag columns and foreign key to its parent."""

    name: str
    columns: dict[str, str]
    key: str | None = None
    flags: tuple[str, ...] = ()
    link: str | None = None

    @property
    def schema(self) -> str:
        """The columns as a DDL string."""
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.columns.items()
        )

    def path_in(self, folder: str) -> str:
        """Return the table's path in a registry folder, which may be a file or a directory."""
        return f"{folder}/{self.name}.parquet"

    def normalise(self, df: DataFrame) -> DataFrame:
        """Lowercase the flag columns and strip their trailing spaces."""
        return df.withColumns({flag: normalise_flag(flag) for flag in self.flags})

    def check_schema(self, df: DataFrame) -> None:
        """Raise :class:`SchemaError` listing every missing or mistyped column."""
        actual_types = dict(df.dtypes)
        errors = [
            f"{column} should be {expected_type} but is {actual_types.get(column, 'missing')}"
            for column, expected_type in self.columns.items()
            if actual_types.get(column) != expected_type
        ]
        if errors:
            raise SchemaError(f"Table {self.name}: {'; '.join(errors)}")

    def declared_columns(self, source_df: DataFrame) -> DataFrame:
        """Validate and select the declared columns from a query result, ignoring name case."""
        df = source_df.toDF(*(column.lower() for column in source_df.columns))
        self.check_schema(df)
        return df.select(*self.columns)


INVESTORS = Table(
    "investors",
    {
        "investor_id": "bigint",
        "client_code": "string",
        "investor_name": "string",
        "institution_name": "string",
        "status": "string",
        "registered_on": "date",
        "birth_date": "date",
        "gender": "string",
        "mailing_address": "string",
        "mobile": "string",
        "email": "string",
        "occupation_id": "bigint",
        "agent_id": "bigint",
        "employee_code": "string",
    },
    key="investor_id",
    flags=("status",),
)
ACCOUNTS = Table(
    "accounts",
    {
        "account_id": "bigint",
        "investor_id": "bigint",
        "fund_id": "bigint",
        "reg_no": "string",
        "plan_type_id": "int",
        "opened_on": "date",
    },
    key="account_id",
    link="investor_id",
)
UNIT_ORDERS = Table(
    "unit_orders",
    {
        "order_id": "bigint",
        "account_id": "bigint",
        "business_date": "date",
        "kind": "string",
        "units": "decimal(18,4)",
        "amount": "decimal(18,2)",
        "status": "string",
        "settlement": "string",
    },
    key="order_id",
    flags=("kind", "status", "settlement"),
    link="account_id",
)
UNIT_STOCK = Table(
    "unit_stock",
    {
        "stock_id": "bigint",
        "order_id": "bigint",
        "fund_id": "bigint",
        "business_date": "date",
        "remaining_units": "decimal(18,4)",
        "free_units": "decimal(18,4)",
    },
    key="stock_id",
    link="order_id",
)
CASH_TXNS = Table(
    "cash_txns",
    {
        "txn_id": "bigint",
        "account_id": "bigint",
        "business_date": "date",
        "amount": "decimal(18,2)",
    },
    key="txn_id",
    link="account_id",
)
NAVS = Table(
    "navs",
    {
        "fund_id": "bigint",
        "nav_date": "date",
        "sell_price": "decimal(12,4)",
        "surrender_price": "decimal(12,4)",
    },
)
FUNDS = Table("funds", {"fund_id": "bigint", "fund_name": "string"}, key="fund_id")
MANAGERS = Table(
    "managers",
    {"user_id": "bigint", "employee_code": "string", "user_name": "string"},
    key="user_id",
)
OCCUPATIONS = Table(
    "occupations",
    {"occupation_id": "bigint", "occupation": "string"},
    key="occupation_id",
)
BUSINESS_DAYS = Table("business_days", {"business_date": "date"}, key="business_date")

# Change data capture (CDC) log for orders. It has no primary key, as changes may be redelivered.
ORDER_CHANGES = Table(
    "order_changes",
    {
        "change_id": "bigint",
        "changed_at": "timestamp",
        "change_type": "string",
        **UNIT_ORDERS.columns,
    },
    flags=UNIT_ORDERS.flags,
)

REGISTRY_TABLES = (
    INVESTORS,
    ACCOUNTS,
    UNIT_ORDERS,
    UNIT_STOCK,
    CASH_TXNS,
    NAVS,
    FUNDS,
    MANAGERS,
    OCCUPATIONS,
    BUSINESS_DAYS,
)
LEDGER_TABLES = (UNIT_ORDERS, UNIT_STOCK, CASH_TXNS)
ALL_TABLES = (*REGISTRY_TABLES, ORDER_CHANGES)
TABLES_BY_NAME = {table.name: table for table in ALL_TABLES}
