"""Entity resolution for investor records that belong to the same client or household."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unitbook.functions.text import client_name, has_content
from unitbook.operators.components import connected_components
from unitbook.operators.groups import with_totals
from unitbook.sources.registry import Registry


def client_master(registry: Registry) -> DataFrame:
    """Deduplicate investors by client code, keeping each contact field's latest non-blank value.

    Each field is taken independently from the most recently registered investor that has a value.
    Null registration dates sort as oldest, and ties are broken by the highest investor id.
    """

    def get_latest_value(column: Column) -> Column:
        candidate = F.struct("registered_on", "investor_id", column.alias("value"))
        return F.max(F.when(has_content(column), candidate))["value"]

    return (
        registry.investors.filter(has_content(F.col("client_code")))
        .groupBy("client_code")
        .agg(
            F.count("*").alias("investor_count"),
            F.min("investor_id").alias("first_investor_id"),
            F.min("registered_on").alias("first_registered_on"),
            get_latest_value(client_name()).alias("client_name"),
            *(
                get_latest_value(F.col(name)).alias(name)
                for name in ("mobile", "email", "mailing_address")
            ),
        )
    )


def linked_investor_groups(registry: Registry) -> DataFrame:
    """Group investors transitively linked by a shared client code, mobile number or email.

    The group id is the lowest investor id in the group. Before matching, mobile numbers are
    stripped of non-digits and emails are trimmed and lowercased.
    """
    components = connected_components(_build_investor_edges(registry.investors))
    groups = with_totals(
        components, ["component"], group_id=F.min("node"), group_size=F.count("*")
    )
    return registry.investors.join(
        groups, F.col("investor_id") == F.col("node"), "left"
    ).select(
        "investor_id",
        F.coalesce("group_id", "investor_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def _build_investor_edges(investors: DataFrame) -> DataFrame:
    """Link each investor to the lowest investor id per match key, avoiding all-pairs edges."""
    match_keys = F.array(
        F.col("client_code"),
        F.regexp_replace("mobile", "[^0-9]", ""),
        F.lower(F.trim("email")),
    )
    investor_keys = investors.select(
        "investor_id", F.posexplode(match_keys).alias("field", "value")
    )
    valid_keys = investor_keys.filter(has_content(F.col("value")))
    matches = with_totals(
        valid_keys, ["field", "value"], first_holder=F.min("investor_id")
    )
    return matches.select(
        F.col("investor_id").alias("a"), F.col("first_holder").alias("b")
    )
