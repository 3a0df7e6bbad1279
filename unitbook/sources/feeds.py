"""Registry tables as streams of Parquet files."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unitbook.sources.footers import find_missing_column_errors, build_sentinel_schema
from unitbook.sources.parquet import read_table
from unitbook.sources.schemas import Table
from unitbook.storage.scratch import create_scratch_folder

DEFAULT_FILES_PER_BATCH = 1000
REPLAY_BATCHES = 3


def read_feed(
    spark: SparkSession,
    folder: str,
    table: Table,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Stream the files that land in a folder, with the table's declared schema.

    An existing file with a mismatched schema raises ``SchemaError`` immediately. One that arrives
    later fails its micro-batch before the batch is committed.
    """
    if spark.read.schema(table.schema).parquet(folder).inputFiles():
        read_table(spark, folder, table)
    return _read_file_stream(spark, folder, table, files_per_batch)


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table: Table,
    batches: int = REPLAY_BATCHES,
    *,
    recut: bool = False,
) -> DataFrame:
    """Replay a stored table as a stream of approximately ``batches`` micro-batches.

    File streams read whole files, so a single-file table yields one batch. With ``recut``, a table
    with fewer files than batches is first rewritten as smaller files in the shared scratch folder.
    """
    folder = table.path_in(data_dir)
    df = read_table(spark, folder, table)
    if recut and len(df.inputFiles()) < batches:
        folder = table.path_in(create_scratch_folder(spark))
        df.write.option("maxRecordsPerFile", ceil(df.count() / batches**2)).parquet(
            folder
        )
        df = spark.read.schema(table.schema).parquet(folder)
    return _read_file_stream(spark, folder, table, ceil(len(df.inputFiles()) / batches))


def _read_file_stream(
    spark: SparkSession, folder: str, table: Table, files_per_batch: int
) -> DataFrame:
    """Stream files, opening each twice: to validate its footer and to read the required columns."""
    # By default Spark ignores files more than a week older than the newest one.
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    df = reader.schema(build_sentinel_schema(table)).parquet(folder)
    # rand() makes this nondeterministic, blocking pushdown of later filters that could hide errors.
    raise_schema_error = F.raise_error(F.col("complaint")).cast("double") < F.rand(0)
    columns = [F.col(column).alias(column, metadata={}) for column in table.columns]
    invalid_df = find_missing_column_errors(df, table, table.columns).filter(
        raise_schema_error
    )
    return df.select(columns).union(invalid_df.select(columns))
