"""Select a count table's most frequent items, capped so they can be broadcast for any corpus."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_LEVELS_PER_DOUBLING = 8


class FrequentItems(NamedTuple):
    """The most frequent ``rows``, with the full table's number of ``entries`` and ``total`` count."""

    rows: DataFrame
    entries: int
    total: int


def find_frequent_items(counts: DataFrame, limit: int) -> FrequentItems:
    """Return at most ``limit`` rows with the highest ``count``, excluding items seen only once.

    The cutoff comes from a log-scale histogram of a few hundred buckets, which avoids a full sort.
    """
    bucket = F.floor(F.log2("count") * _LEVELS_PER_DOUBLING)
    histogram = sorted(
        counts.groupBy(bucket).agg(F.count("*"), F.sum("count")).collect(), reverse=True
    )
    bucket_ids, bucket_sizes, bucket_totals = (
        np.array(histogram, np.int64).reshape(-1, 3).T
    )
    cutoff = int(bucket_ids[np.cumsum(bucket_sizes) > limit].max(initial=0))
    return FrequentItems(
        counts.filter(bucket > cutoff),
        int(bucket_sizes.sum()),
        int(bucket_totals.sum()),
    )
