"""Ad hoc SQL queries over the registry."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from unitbook.sources.registry import Registry
from unitbook.sources.schemas import REGISTRY_TABLES, Table


def run_statement(
    registry: Registry,
    statement: str,
    parameters: Mapping[str, object] | None = None,
    tables: Iterable[Table] = REGISTRY_TABLES,
) -> DataFrame:
    """Run a Spark SQL statement with named parameters (``:name``).

    The tables are registered as temporary views under their own names, with flags normalised.
    Parameters are bound as values and never parsed as SQL, which prevents SQL injection.
    """
    for table in tables:
        registry.normalised(table).createOrReplaceTempView(table.name)
    return registry.spark.sql(statement, args=dict(parameters or {}))
