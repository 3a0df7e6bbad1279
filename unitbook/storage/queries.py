"""Export jobs for a registry directory. Each job reads its result back from the written output.

Output goes under ``output_dir``, which defaults to the shared scratch directory.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unitbook.defaults import YEAR_END
from unitbook.functions.codes import APPROVED, normalise_flag
from unitbook.functions.numbers import money_total
from unitbook.functions.text import client_name, fill_na_text
from unitbook.period import Period
from unitbook.sources.registry import Registry
from unitbook.sources.schemas import UNIT_ORDERS
from unitbook.storage.scratch import resolve_output_path
from unitbook.storage.sheets import export_csv, read_csv
from unitbook.storage.snapshots import (
    REPORT_DATE,
    replace_date_partitions,
    replace_snapshot,
)

ADDRESS_BOOK_HEADERS = {
    "Investor Id": "investor_id",
    "Client Name": "client_name",
    "Portfolio Code": "client_code",
    "Registered On": "registered_on",
    "Mailing Address": "mailing_address",
    "Mobile": "mobile",
    "Email": "email",
}


def export_address_book(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export every investor's contact details as CSV, with ``N/A`` for missing text."""
    investors_df = Registry.from_parquet(spark, data_dir).investors
    contacts_df = investors_df.withColumn("client_name", client_name()).select(
        *ADDRESS_BOOK_HEADERS.values()
    )
    string_columns = [
        name for name, data_type in contacts_df.dtypes if data_type == "string"
    ]
    filled_df = contacts_df.withColumns(
        {name: fill_na_text(F.col(name)) for name in string_columns}
    )
    path = resolve_output_path(spark, output_dir, "address_book")
    export_csv(filled_df, path, ADDRESS_BOOK_HEADERS)
    exported_df = read_csv(spark, path, contacts_df.toDF(*ADDRESS_BOOK_HEADERS).schema)
    return exported_df.toDF(*contacts_df.columns)


def export_order_snapshots(
    spark: SparkSession,
    data_dir: str,
    month_end: date = YEAR_END,
    output_dir: str | None = None,
) -> DataFrame:
    """Write orders partitioned by month end, then restate one month with approved orders only.

    Returns the order count and total amount of each snapshot.
    """
    orders_df = (
        Registry.from_parquet(spark, data_dir)
        .raw(UNIT_ORDERS)
        .dropna(subset="business_date")
    )
    path = resolve_output_path(spark, output_dir, "order_snapshots")
    replace_date_partitions(
        orders_df.withColumn(REPORT_DATE, F.last_day("business_date")),
        path,
        REPORT_DATE,
    )
    in_month = Period.month_to_date(month_end).contains("business_date")
    approved_df = orders_df.filter(in_month & (normalise_flag("status") == APPROVED))
    return (
        replace_snapshot(approved_df, path, month_end)
        .groupBy(REPORT_DATE)
        .agg(
            F.count("*").alias("order_count"),
            money_total("amount").alias("total_amount"),
        )
    )
