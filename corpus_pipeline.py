"""Five-stage pipeline that turns raw documents into one shuffled epoch of training text.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
process text without truncation, pass through extra columns regardless of name, and return an empty
DataFrame for empty input. Every stage except the last returns exactly its input columns.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart.llm.decontamination import remove_contaminated
from snapmart.llm.documents import temp_column_name
from snapmart.llm.jaccard import deduplicate_near_duplicates
from snapmart.llm.mixing import mix_sources
from snapmart.llm.pii import mask_personal_data
from snapmart.llm.quality import filter_by_quality
from snapmart.llm.queries import read_table
from snapmart.llm.steps import materialize_step
from snapmart.session import build_session
from snapmart.sources.scratch import new_scratch_path, temporary_folder


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, and entire sources where most documents fail.

    Null and empty texts are dropped. Rows with a null source are evaluated on their text alone,
    and duplicate rows get the same result.
    """
    return filter_by_quality(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each cluster.

    Null ids sort last. Null and empty texts are not clustered. Duplicate rows collapse to one.
    """
    return deduplicate_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap the benchmark in ``sf_dir``.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and recompute ``n_chars`` for rows whose text changed.

    No rows are dropped. Null and empty texts are left unchanged.
    """
    original_text_col = temp_column_name()
    masked = mask_personal_data(docs.withColumn(original_text_col, F.col("text")))
    if "n_chars" in docs.columns:
        new_length = F.when(F.col("text") != F.col(original_text_col), F.length("text"))
        masked = masked.withColumn("n_chars", new_length.otherwise(F.col("n_chars")))
    return masked.drop(original_text_col)


def mix_and_shuffle(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source in proportion to the square root of its size, then shuffle.

    Adds or replaces ``copy`` and ``shuffle_key``. A null source is treated as its own source, null
    and empty texts are included, and duplicate rows get the same number of copies.
    """
    return mix_sources(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_benchmark_text),
    ("personal_data", hide_personal_data),
    ("mixing", mix_and_shuffle),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result to shared storage.

    The final result is written to the new directory ``output``, which defaults to a scratch path.
    Intermediate results are deleted.
    """
    output = output or new_scratch_path(spark, "epoch")
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, last_stage) = STAGES
    with temporary_folder(spark) as temp_dir:
        for _, stage in intermediate_stages:
            docs = materialize_step(stage(spark, docs, sf_dir), temp_dir)
        last_stage(spark, docs, sf_dir).write.parquet(output)
    return spark.read.parquet(output)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data", help="folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the result")
    args = parser.parse_args(argv)
    run(build_session("corpus pipeline"), args.data, args.output)


if __name__ == "__main__":
    main()
