"""From raw documents to token shards: language, near duplicates, benchmarks, mix and output.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
``sf_dir`` is the directory containing ``documents.parquet`` and ``benchmark.parquet``. Every stage
handles texts of any length without truncation and returns an empty result for empty input. All
stages except the last pass extra columns through unchanged, regardless of their names.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from unitbook.llm.decontamination import drop_contaminated
from unitbook.llm.documents import read_table, file_order_columns
from unitbook.llm.language_id import filter_by_language, fit_language_profiles
from unitbook.llm.mixing import assign_cyclic_weights, plan_mix
from unitbook.llm.near_dedup import drop_near_duplicates
from unitbook.llm.queries import SOURCE_WEIGHTS, write_and_index
from unitbook.session import build_session
from unitbook.storage.scratch import materialised
from unitbook.storage.snapshots import replace_table


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match none of the language profiles fitted on the labelled rows.

    Null and empty texts are dropped, and unlabelled rows are classified like any other. If no
    labelled text contains a letter, no profile can be fitted and all rows are kept.
    """
    profiles = fit_language_profiles(docs)
    return filter_by_language(docs, profiles) if profiles.languages else docs


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles.

    Keeps the row with the smallest id in each group, with nulls last. Duplicate rows are reduced
    to one. A text without words never matches another text.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or all of a shorter item.

    Null and empty texts are kept, and null and empty items match nothing. Duplicate rows are either
    all kept or all dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times to match source weights that cycle through 5, 2, 1.

    Rows are interleaved so that any contiguous range approximates those weights. Null is treated as
    its own source, texts without words are never sampled, and duplicate rows count separately.
    """
    return plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).apply(docs)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write token shards in stored row order and return a document index read back from them.

    A null or empty text is encoded as just the end-of-document token. Duplicate rows and rows with
    null ids are all written.
    """
    return write_and_index(docs, output_dir, order=file_order_columns())


STAGES = [
    ("language_id", keep_identified),
    ("near_dedup", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_sources),
    ("token_output", write_tokens),
]


@materialised
def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages in order, materialising each result, and return the last stage's output.

    Shards are written to ``<output_dir>/tokens``. Without ``output_dir``, they are kept only for
    the lifetime of the Spark application.
    """
    *transform_stages, (_, write_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in transform_stages:
        docs = materialised(stage)(spark, docs, sf_dir)
    return write_stage(spark, docs, sf_dir, output_dir)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="the folder of documents and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="gets the folders tokens and index"
    )
    args = parser.parse_args()
    index_df = run(build_session("corpus pipeline"), args.data, args.output)
    replace_table(index_df, f"{args.output}/index")


if __name__ == "__main__":
    main()
