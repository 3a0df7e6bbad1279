"""Predefined maintenance jobs that run on a registry directory.

Jobs write to ``output_dir``, which defaults to the shared scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession

from unitbook.concurrency import DEFAULT_CONCURRENCY
from unitbook.sources.registry import Registry
from unitbook.storage.scratch import resolve_output_path
from unitbook.storage.snapshots import replace_table
from unitbook.upkeep.load import load_registry
from unitbook.upkeep.orders import build_order_versions
from unitbook.upkeep.pseudonyms import (
    get_personal_details,
    pseudonymise_registry,
    withheld_secret,
)


def registry_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate, normalise and write the ten tables, and return a profile of their columns."""
    source = Registry.from_parquet(spark, data_dir)
    return load_registry(
        source, resolve_output_path(spark, output_dir, "registry"), DEFAULT_CONCURRENCY
    )


def order_version_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return each order's version history, which explains changes to past figures."""
    versions = build_order_versions(
        Registry.from_parquet(spark, data_dir).order_changes
    )
    return replace_table(
        versions, resolve_output_path(spark, output_dir, "order_versions")
    )


def pseudonymised_registry(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a pseudonymised copy of the registry for analysts and return its investor details.

    The tokenisation secret is read from the ``spark.unitbook.pseudonym.secret`` config key.
    """
    path = resolve_output_path(spark, output_dir, "pseudonymised")
    with withheld_secret(spark) as secret:
        pseudonymised = pseudonymise_registry(
            Registry.from_parquet(spark, data_dir), path, secret
        )
        return get_personal_details(pseudonymised)
