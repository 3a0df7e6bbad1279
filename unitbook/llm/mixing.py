"""Mix sources to target weights using Sainte-Laguë apportionment.

The mix is a sequence of blocks with a fixed word count. A source with ``k`` blocks has the quotient
``target / (2k + 1)``, and the highest quotient gets the next block. Consecutive blocks form a
shard. Blocks are never reassigned, so each shard, and each prefix of the shards, has integer quotas
close to the target shares. A source receives blocks until its target is met, ending with a partial
block, so even a source far smaller than a block gets its share.

Blocks are filled deterministically from a seed: a source's documents are shuffled, concatenated,
repeated if the source is upsampled, and split into blocks.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from unitbook.llm.documents import (
    DOCUMENT_KEY,
    document_id,
    key_columns,
    keyed_documents,
    shuffle_partitions,
    text_or_empty,
)
from unitbook.llm.tasks import Columns, make_text_udf
from unitbook.llm.words import Words
from unitbook.operators.groups import with_measures
from unitbook.operators.joins import join_parent
from unitbook.operators.measures import running_sum
from unitbook.operators.picks import with_serial_number
from unitbook.storage.scratch import materialise

_QUOTIENTS_PER_ROW = 10_000
_LANES_PER_PARTITION = 8


@dataclass(frozen=True)
class MixConfig:
    """Size and layout settings for a mix.

    The word budget is ``share`` times the corpus word count, and no document appears more than
    ``max_repeats`` times. ``block_words`` controls how finely sources are interleaved but does not
    affect how many words each gets.
    """

    share: float = 1.0
    max_repeats: int = 3
    block_words: int = 2048
    blocks_per_shard: int = 4096
    seed: int = 0

    def __post_init__(self) -> None:
        sizes = (self.max_repeats, self.blocks_per_shard, self.block_words)
        if self.share < 0 or min(sizes) < 1:
            raise ValueError(
                "share must not be negative, and the counts must be positive"
            )


@dataclass(frozen=True)
class MixPlan:
    """A planned mix. ``row`` identifies an input row, and ``stream`` is a non-null source key.

    * ``sizes``: each row's ``doc_id``, ``source`` and ``size`` in words.
    * ``targets``: each source's ``source_size``, ``target`` and ``quota`` (the rounded target).
    * ``blocks``: each source's allocated ``block``, its ``seat`` (index in the mix) and ``shard``.
    * ``pieces``: the document segments in each block: ``n_words`` of a row starting at
      ``first_word``, placed at ``position`` in the block, during the source's ``epoch``.
    """

    sizes: DataFrame
    targets: DataFrame
    blocks: DataFrame
    pieces: DataFrame

    def quotas(self) -> DataFrame:
        """Count the ``blocks`` per ``shard`` and ``source``."""
        return self.blocks.groupBy("shard", "source").agg(F.count("*").alias("blocks"))

    def report(self) -> DataFrame:
        """Report each row's ``size`` and words ``taken``, with its source's size and ``target``."""
        targets = self.targets.drop("source", "quota")
        joined = join_parent(
            self._taken(), targets, "stream", row_id="row", keys_of=self.sizes
        )
        return joined.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the sampled rows, whole and unchanged, repeated and ordered as planned.

        Each copy is ordered by the position of its first word. A document truncated by its
        source's last block is included if at least half of its words are sampled.
        """
        copies = self.pieces.groupBy("row", "epoch").agg(
            F.sum("n_words").alias("taken"),
            F.min("seat").alias("seat"),
            F.min_by("position", "seat").alias("position"),
        )
        selected = copies.join(self.sizes, "row").filter(
            2 * F.col("taken") >= F.col("size")
        )
        selected = materialise(selected.select(*DOCUMENT_KEY, "seat", "position"))
        unique_docs = keyed_documents(docs, "source").dropDuplicates(DOCUMENT_KEY)
        joined = join_parent(selected, unique_docs, DOCUMENT_KEY, row_id="seat")
        return joined.orderBy("seat", "position").select("document.*")

    def _taken(self) -> DataFrame:
        sampled_counts = self.pieces.groupBy("row").agg(F.sum("n_words").alias("taken"))
        return self.sizes.join(sampled_counts, "row", "left").fillna(0, ["taken"])


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling ``pattern`` in name order, nulls last."""
    sort_keys = [F.col("source").isNull(), F.col("source")]
    sources = with_serial_number(docs.select(_source()).distinct(), sort_keys, "number")
    weights = F.lit([float(weight) for weight in pattern])
    return sources.select(
        "source", weights[(F.col("number") - 1) % len(pattern)].alias("weight")
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> MixPlan:
    """Allocate the word budget to each ``source`` in proportion to its ``weight`` in ``weights``.

    A source's target is capped at ``max_repeats`` times its size, and the excess is redistributed
    by weight. Words are split on ASCII whitespace. The same rows and seed give the same mix.

    Null is a regular source, and a source without a positive weight gets nothing. A null or empty
    text has size 0 and is never sampled; a long one spans multiple blocks. Quotient ties are broken
    by source name, nulls first. Duplicate rows and null ids count as separate documents. Other
    columns are ignored, and empty input gives an empty mix.
    """
    sizes = materialise(_compute_document_sizes(docs))
    targets = materialise(_compute_source_targets(sizes, weights, config))
    blocks = materialise(_apportion_blocks(targets, config))
    return MixPlan(
        sizes,
        targets,
        blocks,
        _assign_documents_to_blocks(sizes, targets, blocks, config),
    )


def _compute_document_sizes(docs: DataFrame) -> DataFrame:
    def count_words(texts: pa.Array) -> Columns:
        return {"words": Words.split(texts).counts}

    size = make_text_udf(docs.sparkSession, count_words, "words bigint")(
        text_or_empty()
    ).words
    sizes = docs.select(
        document_id(), *key_columns("source"), _source(), size.alias("size")
    )
    return sizes.select(
        "*", _source_key(), F.monotonically_increasing_id().alias("row")
    )


def _source() -> Column:
    return F.col("source").cast("string").alias("source")


def _source_key() -> Column:
    return F.coalesce(F.concat(F.lit("+"), _source()), F.lit("")).alias("stream")


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute targets by water-filling: ``min(cap, weight * level)`` for one shared level.

    Sources saturate in order of cap / weight. For each source, assuming all earlier ones are
    saturated gives a candidate level for the rest. The largest candidate is the true level.
    """
    weights = weights.groupBy(_source_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    source_sizes = sizes.groupBy("stream", "source").agg(
        F.sum("size").alias("source_size")
    )
    sources = materialise(source_sizes.join(weights, "stream", "left"))
    budget = config.share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    weight = F.col("weight")
    cap = F.col("source_size") * config.max_repeats
    running_totals = with_measures(
        sources.filter(weight > 0).withColumns(
            {"all": F.lit(0), "fills_at": cap / weight}
        ),
        ["all"],
        ["fills_at", "stream"],
        caps_so_far=running_sum(cap),
        weight_left=running_sum(weight, backwards=True),
    )
    candidate_levels = (budget - F.col("caps_so_far") + cap) / F.col("weight_left")
    level = running_totals.agg(F.max(candidate_levels)).first()[0] or 0.0
    target = F.when(weight > 0, F.least(cap.cast("double"), weight * level)).otherwise(
        0.0
    )
    # The inner round removes floating-point error in the level, which depends on summation order.
    quota = F.round(F.round(target, 3)).cast("bigint").alias("quota")
    return sources.select(
        "stream", "source", "source_size", target.alias("target"), quota
    )


def _apportion_blocks(targets: DataFrame, config: MixConfig) -> DataFrame:
    """Generate a row for every block a source needs and rank the blocks by descending quotient."""
    last_block = _integer_divide(F.col("quota") - 1, config.block_words)
    batch_starts = F.sequence(F.lit(0), last_block, F.lit(_QUOTIENTS_PER_ROW))
    batch_blocks = F.sequence(
        "first", F.least(F.col("first") + _QUOTIENTS_PER_ROW - 1, last_block)
    )
    blocks = (
        targets.filter(F.col("quota") > 0)
        .withColumn("first", F.explode(batch_starts))
        .repartition(shuffle_partitions(targets.sparkSession), "stream", "first")
        .select("stream", "source", "target", F.explode(batch_blocks).alias("block"))
    )
    quotient = F.col("target") / (2 * F.col("block") + 1)
    ranked = with_serial_number(blocks, [-quotient, F.col("stream")], "rank")
    seat = F.col("rank") - 1
    return ranked.select(
        "stream",
        "source",
        "block",
        seat.alias("seat"),
        _integer_divide(seat, config.blocks_per_shard).alias("shard"),
    )


def _assign_documents_to_blocks(
    sizes: DataFrame, targets: DataFrame, blocks: DataFrame, config: MixConfig
) -> DataFrame:
    quotas = targets.select("stream", "source_size", "quota")
    block_words = config.block_words
    shuffled = _with_word_offsets(sizes.filter(F.col("size") > 0), config.seed)
    joined = join_parent(shuffled, quotas, "stream", row_id="row", keys_of=sizes)

    start = F.col("epoch") * F.col("source_size") + F.col("offset")
    end = F.least(start + F.col("size"), F.col("quota"))
    spanned_blocks = F.sequence(
        _integer_divide(start, block_words), _integer_divide(end - 1, block_words)
    )
    block_start = F.col("block") * block_words
    segment_start = F.greatest(start, block_start)
    return (
        joined.withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), F.lit(config.max_repeats - 1)))
        )
        .filter(start < F.col("quota"))
        .withColumn("block", F.explode(spanned_blocks))
        .join(blocks.drop("source"), ["stream", "block"])
        .select(
            "shard",
            "seat",
            (segment_start - block_start).alias("position"),
            "row",
            "doc_id",
            "source",
            "epoch",
            (segment_start - start).alias("first_word"),
            (F.least(end, block_start + block_words) - segment_start).alias("n_words"),
        )
    )


def _with_word_offsets(sizes: DataFrame, seed: int) -> DataFrame:
    """Add each row's word ``offset`` within its source, ordering rows by a seeded hash.

    Bucketing by hash range (``lane``) splits even a very large source into even window partitions.
    """
    n_buckets = _LANES_PER_PARTITION * shuffle_partitions(sizes.sparkSession)
    hashed = sizes.withColumn("draw", F.xxhash64(F.lit(seed), *DOCUMENT_KEY))
    hashed = hashed.withColumn("lane", F.floor(F.col("draw") * (n_buckets / 2.0**64)))

    def sum_preceding_sizes(*keys: str, order: Sequence[str]) -> Column:
        window = (
            Window.partitionBy(*keys)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("size").over(window) - F.col("size")

    bucket_sizes = hashed.groupBy("stream", "lane").agg(F.sum("size").alias("size"))
    bucket_offsets = bucket_sizes.select(
        "stream", "lane", sum_preceding_sizes("stream", order=["lane"]).alias("offset")
    )
    offset_in_bucket = sum_preceding_sizes(
        "stream", "lane", order=["draw", *DOCUMENT_KEY, "row"]
    )
    joined = hashed.join(bucket_offsets, ["stream", "lane"])
    return joined.withColumn("offset", F.col("offset") + offset_in_bucket)


def _integer_divide(dividend: Column, divisor: int) -> Column:
    """Divide as integers, avoiding the precision loss of double division."""
    return F.call_function("div", dividend, F.lit(divisor))
