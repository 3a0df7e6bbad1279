"""Constants that must not appear as literals in a query plan."""

import pyarrow as pa
from pyspark.sql import Column, SparkSession


def constant_as_subquery(spark: SparkSession, value: pa.Array) -> Column:
    """Return the single element of ``value`` as a scalar subquery that triggers no Spark job.

    Spark prints literals in every query plan and event log, but shows subqueries by name only.
    Use this for large or sensitive values.
    """
    return spark.createDataFrame(pa.table({"value": value})).scalar()
