"""Detect data skew by finding heavy keys, which have too many rows for one task.

Rows are sampled at a fixed rate, regardless of input size, and counted by key. The sample only
affects partitioning: every row is still processed, and results do not depend on the sample.
See :class:`KeyStatistics` to avoid resampling a stored table.
"""

import json
import math
from collections.abc import Callable, Sequence
from contextvars import Context
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from unitbook.storage.files import Folder, estimate_size_bytes, publishing
from unitbook.storage.scratch import materialise, scratch_scope

# Config key for the approximate row count at which a key is considered heavy.
HEAVY_KEY_ROWS = "spark.unitbook.heavyKeyRows"
_DEFAULT_HEAVY_KEY_ROWS = 200_000
# Expected number of sampled rows for a key at the threshold. Determines the sampling rate.
_HEAVY_DRAWS = 8

NUM_SPLITS_COLUMN = "_pieces"


@dataclass(frozen=True)
class HeavyKeys:
    """A materialised table of heavy keys and the number of splits for each.

    ``blocks`` is the estimated total row count of these keys divided by the heavy key threshold.
    """

    keys: Sequence[str]
    table: DataFrame
    most_pieces: int
    blocks: int

    def mark(self, df: DataFrame, salt_columns: Sequence[str] = ()) -> DataFrame:
        """Add the split count column ``_pieces``, which is 1 for keys that are not heavy.

        Spark broadcasts the lookup table if it is small enough. Otherwise the join shuffles, with
        rows salted by ``salt_columns`` and the lookup table replicated per salt value.
        """
        lookup = self.table
        condition = [F.col(key).eqNullSafe(F.col(f"_heavy_{key}")) for key in self.keys]
        if salt_columns and not is_broadcastable(lookup):
            shuffle_partitions = int(
                df.sparkSession.conf.get("spark.sql.shuffle.partitions")
            )
            num_salts = min(self.most_pieces, _HEAVY_DRAWS * shuffle_partitions)
            lookup = lookup.withColumn(
                "_copy", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
            )
            condition.append(
                F.pmod(F.hash(*salt_columns), F.lit(num_salts)) == F.col("_copy")
            )
        joined = df.join(lookup, condition, "left")
        return joined.select(
            *df.columns,
            F.coalesce(NUM_SPLITS_COLUMN, F.lit(1)).alias(NUM_SPLITS_COLUMN),
        )


class KeyStatistics:
    """Heavy key statistics for one version of a table, shared by all jobs that read it.

    Filtering cannot increase a key's row count, so the statistics apply to any subset of the rows.
    They are loaded from ``folder`` if persisted there, and otherwise computed on first request.
    Results are cached for the lifetime of this object.
    """

    def __init__(
        self,
        spark: SparkSession,
        read_table: Callable[[], DataFrame],
        folder: Folder | None = None,
    ) -> None:
        self._spark = spark
        self._read = read_table
        self._folder = folder
        self._known: dict[str, HeavyKeys | None] = {}
        self._turn = Lock()

    def heavy_keys(self, keys: Sequence[str]) -> HeavyKeys | None:
        """Return the cached result of :func:`find_heavy_keys` for the full table."""
        with self._turn:
            if (cache_key := self._name(keys)) not in self._known:
                # Run outside the caller's scratch scope, since later jobs reuse the result.
                self._known[cache_key] = Context().run(self._load_or_find, keys)
            return self._known[cache_key]

    def is_stored(self, keys: Sequence[str]) -> bool:
        """Check whether statistics are persisted for ``keys`` at the current threshold."""
        return self._folder is not None and (self._folder / self._name(keys)).exists()

    def store(self, keys: Sequence[str]) -> None:
        """Persist the statistics for ``keys`` so that later applications can skip the scan."""
        if self._folder is None:
            raise ValueError("Statistics can be stored only beside a table's files")
        if self.is_stored(keys):
            return
        path = f"{self._folder}/{self._name(keys)}"
        with scratch_scope(), publishing(self._spark, path) as staging_path:
            metadata = None
            if heavy_keys := find_heavy_keys(self._read(), keys):
                heavy_keys.table.write.parquet(f"{staging_path}/keys")
                schema = heavy_keys.table.schema.toDDL()
                metadata = {
                    "schema": schema,
                    "most_pieces": heavy_keys.most_pieces,
                    "blocks": heavy_keys.blocks,
                }
            Folder(self._spark, f"{staging_path}/sizes.json").write_bytes(
                json.dumps(metadata).encode()
            )

    def _load_or_find(self, keys: Sequence[str]) -> HeavyKeys | None:
        if not self.is_stored(keys):
            return find_heavy_keys(self._read(), keys)
        folder = self._folder / self._name(keys)
        if (metadata := json.loads((folder / "sizes.json").read_bytes())) is None:
            return None
        table = self._spark.read.schema(metadata.pop("schema")).parquet(
            f"{folder}/keys"
        )
        return HeavyKeys(keys, table, **metadata)

    def _name(self, keys: Sequence[str]) -> str:
        return "-".join([*keys, str(_get_heavy_key_threshold(self._spark))])


# Input for skew detection: a DataFrame to scan, or the key statistics of its source table.
KeySource = DataFrame | KeyStatistics


def find_heavy_keys(source: KeySource, keys: Sequence[str]) -> HeavyKeys | None:
    """Find heavy keys, including null keys, in at most one scan. Return None if there are none."""
    if isinstance(source, KeyStatistics):
        return source.heavy_keys(keys)
    threshold = _get_heavy_key_threshold(source.sparkSession)
    aliases = [f"_heavy_{key}" for key in keys]
    sample = (
        source.select(*keys)
        .toDF(*aliases)
        .sample(min(1.0, _HEAVY_DRAWS / threshold), seed=0)
    )
    key_counts = sample.groupBy(*aliases).agg(F.count("*").alias(NUM_SPLITS_COLUMN))
    observation = Observation()
    table = materialise(
        key_counts.filter(F.col(NUM_SPLITS_COLUMN) >= _HEAVY_DRAWS).observe(
            observation,
            F.max(NUM_SPLITS_COLUMN).alias("most"),
            F.sum(NUM_SPLITS_COLUMN).alias("all"),
        )
    )
    split_stats = observation.get
    if not split_stats["all"]:
        return None
    return HeavyKeys(
        keys, table, split_stats["most"], math.ceil(split_stats["all"] / _HEAVY_DRAWS)
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Check whether the estimated size of ``df`` is within Spark's auto-broadcast threshold."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def _get_heavy_key_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(HEAVY_KEY_ROWS, str(_DEFAULT_HEAVY_KEY_ROWS)))
