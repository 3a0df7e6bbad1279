"""Create a copy of the registry for analysts with names and contact details pseudonymised.

Each identifying string is replaced with a token, its HMAC-SHA-256 under a secret key. Tokens match
exactly when the original values do, so joins, counts and daily figures are unchanged. They are
column-specific, deterministic across runs and independent of other rows. IDs, dates and amounts
are retained, so the copy is pseudonymous, not anonymous: anyone with the original can link the two.
"""

import hashlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from unitbook.concurrency import map_concurrently
from unitbook.operators.constants import constant_as_subquery
from unitbook.operators.joins import union_by_name
from unitbook.plans.holdings import with_investor
from unitbook.sources.registry import Registry
from unitbook.sources.schemas import ACCOUNTS, INVESTORS, REGISTRY_TABLES, Table
from unitbook.storage.files import publishing

# Spark redacts start-up config values from its logs when the key contains "secret".
SECRET_SETTING = "spark.unitbook.pseudonym.secret"
IDENTIFYING_COLUMNS = {
    INVESTORS.name: (
        "client_code",
        "investor_name",
        "institution_name",
        "mailing_address",
        "mobile",
        "email",
    ),
    ACCOUNTS.name: ("reg_no",),
}

_TOKEN_DIGITS = 32
# SHA-256's block size, and the inner and outer padding bytes of HMAC (RFC 2104).
_BLOCK_BYTES = 64
_HMAC_PADS = (0x36, 0x5C)


@contextmanager
def withheld_secret(spark: SparkSession) -> Iterator[str]:
    """Remove the secret from the session config, yield it, and restore it on exit.

    Otherwise, Spark would write a secret set after start-up to the event log with every job.
    """
    secret = spark.conf.get(SECRET_SETTING, "")
    if not secret:
        raise ValueError(
            f"Set {SECRET_SETTING}, best in a properties file, to make pseudonyms"
        )
    spark.conf.unset(SECRET_SETTING)
    try:
        yield secret
    finally:
        spark.conf.set(SECRET_SETTING, secret)


def pseudonymise_registry(source: Registry, store_dir: str, secret: str) -> Registry:
    """Publish a full pseudonymised copy of the ten tables, overwriting ``store_dir``.

    ``IDENTIFYING_COLUMNS`` are tokenised, preserving nulls and empty strings. Birth dates are
    truncated to the start of the year. All other values are unchanged, including flag casing.
    """
    spark = source.spark
    tokenise = _build_tokeniser(source.spark, secret.encode())

    def write_table(table: Table) -> None:
        replacements = {
            name: tokenise(name) for name in IDENTIFYING_COLUMNS.get(table.name, ())
        }
        if table == INVESTORS:
            replacements["birth_date"] = F.trunc("birth_date", "year")
        source.raw(table).withColumns(replacements).write.parquet(
            table.path_in(staging_dir)
        )

    with publishing(spark, store_dir) as staging_dir:
        map_concurrently(spark, write_table, REGISTRY_TABLES)
    return Registry.from_parquet(spark, store_dir)


def get_personal_details(registry: Registry) -> DataFrame:
    """Return each investor's personal details: one row per account, or one if they have none."""
    investors = registry.raw(INVESTORS)
    accounts = registry.accounts
    investors_without_accounts = investors.join(
        accounts.select("investor_id").distinct(), "investor_id", "left_anti"
    )
    return union_by_name(
        with_investor(registry, accounts, investors), investors_without_accounts
    ).select(
        "investor_id",
        "account_id",
        *IDENTIFYING_COLUMNS[ACCOUNTS.name],
        *IDENTIFYING_COLUMNS[INVESTORS.name],
        "birth_date",
        "status",
        "registered_on",
    )


def _build_tokeniser(spark: SparkSession, key: bytes) -> Callable[[str], Column]:
    """Return a function that tokenises a named column without exposing the key in query plans."""
    if not key:
        raise ValueError("The secret must not be empty")
    if len(key) > _BLOCK_BYTES:
        key = hashlib.sha256(key).digest()
    padded_keys = (
        bytes(byte ^ pad for byte in key.ljust(_BLOCK_BYTES, b"\0"))
        for pad in _HMAC_PADS
    )
    inner_key, outer_key = (
        constant_as_subquery(spark, pa.array([padded_key]))
        for padded_key in padded_keys
    )

    def tokenise(column_name: str) -> Column:
        value = F.col(column_name)
        message = F.concat(F.lit(f"{column_name}:"), value).cast("binary")
        digest = F.sha2(
            F.concat(outer_key, F.unhex(F.sha2(F.concat(inner_key, message), 256))), 256
        )
        return F.when(value == "", value).otherwise(
            F.substring(digest, 1, _TOKEN_DIGITS)
        )

    return tokenise
