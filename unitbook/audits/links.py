"""Referential integrity checks for the foreign keys that the reports join on."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unitbook.functions.numbers import count_total
from unitbook.operators.joins import union_by_name
from unitbook.sources import schemas
from unitbook.sources.registry import Registry
from unitbook.sources.schemas import Table


class ForeignKey(NamedTuple):
    """A column of ``source`` that references a column of ``target``."""

    source: Table
    column: str
    target: Table
    target_column: str


FOREIGN_KEYS = (
    ForeignKey(schemas.ACCOUNTS, "investor_id", schemas.INVESTORS, "investor_id"),
    ForeignKey(schemas.UNIT_ORDERS, "account_id", schemas.ACCOUNTS, "account_id"),
    ForeignKey(schemas.CASH_TXNS, "account_id", schemas.ACCOUNTS, "account_id"),
    ForeignKey(schemas.UNIT_STOCK, "order_id", schemas.UNIT_ORDERS, "order_id"),
    ForeignKey(schemas.ACCOUNTS, "fund_id", schemas.FUNDS, "fund_id"),
    ForeignKey(schemas.UNIT_STOCK, "fund_id", schemas.FUNDS, "fund_id"),
    ForeignKey(schemas.NAVS, "fund_id", schemas.FUNDS, "fund_id"),
    ForeignKey(
        schemas.INVESTORS, "occupation_id", schemas.OCCUPATIONS, "occupation_id"
    ),
    ForeignKey(schemas.INVESTORS, "agent_id", schemas.MANAGERS, "user_id"),
    ForeignKey(schemas.INVESTORS, "employee_code", schemas.MANAGERS, "employee_code"),
)


def registry_link_audit(registry: Registry) -> DataFrame:
    """Count the rows that a join on each foreign key would drop (null or orphaned) or duplicate."""
    return union_by_name(*(_audit_foreign_key(registry, fk) for fk in FOREIGN_KEYS))


def manager_assignment_conflicts(registry: Registry) -> DataFrame:
    """Return investors whose agent id and employee code do not resolve to the same single manager.

    The surrender report joins on employee code and the other reports join on agent id, so they
    would attribute these investors differently.
    """
    agents = registry.managers.select(
        F.col("user_id").alias("agent_id"),
        F.col("employee_code").alias("agent_code"),
        F.lit(True).alias("has_agent"),
    )
    code_counts = registry.managers.groupBy("employee_code").agg(
        F.count("*").alias("code_matches")
    )
    no_agent = F.col("has_agent").isNull()
    match_count = F.col("code_matches")
    conflict = (
        F.when(no_agent & (match_count == 0), "unassigned")
        .when(no_agent, "no_agent")
        .when(match_count == 0, "no_code_match")
        .when(~F.col("agent_code").eqNullSafe(F.col("employee_code")), "different")
        .when(match_count > 1, "ambiguous")
    )
    return (
        registry.investors.join(agents, "agent_id", "left")
        .join(code_counts, "employee_code", "left")
        .fillna({"code_matches": 0})
        .select(
            "investor_id",
            "agent_id",
            "employee_code",
            match_count,
            conflict.alias("problem"),
        )
        .dropna(subset="problem")
    )


def _audit_foreign_key(registry: Registry, fk: ForeignKey) -> DataFrame:
    """Audit one foreign key, aggregating both sides before the join to avoid skew from hot keys."""

    def count_by_key(table: Table, column: str, alias: str) -> DataFrame:
        grouped = registry.raw(table).groupBy(F.col(column).alias("value"))
        return grouped.agg(F.count("*").alias(alias))

    row_count = F.col("rows")
    is_null = F.col("value").isNull()
    is_orphan = ~is_null & F.col("matches").isNull()
    return (
        count_by_key(fk.source, fk.column, "rows")
        .join(count_by_key(fk.target, fk.target_column, "matches"), "value", "left")
        .agg(
            F.lit(f"{fk.source.name}.{fk.column}").alias("link"),
            count_total(row_count).alias("row_count"),
            count_total(F.when(is_null, row_count)).alias("null_rows"),
            count_total(F.when(is_orphan, row_count)).alias("orphan_rows"),
            count_total(F.when(F.col("matches") > 1, row_count)).alias(
                "multiplied_rows"
            ),
            F.count_if(is_orphan).alias("orphan_values"),
        )
    )
