"""Near-duplicate detection using connected components of an exact Jaccard join on word shingles.

Texts that provably match no others are filtered out first, identical sets are collapsed into one
node, and :mod:`snapmart.llm.set_join` joins those nodes on their PartEnum signatures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapmart.llm.documents import (
    KEY,
    MISSING_ID,
    join_on_document_key,
    key_columns,
    select_keyed_texts,
    temp_column_name,
)
from snapmart.llm.partenum import PartEnum
from snapmart.llm.set_join import (
    prefilter_isolated_sets,
    find_similarity_components,
    with_component,
)
from snapmart.llm.shingles import shingle_sets
from snapmart.llm.steps import materialize_step
from snapmart.operators.joins import lookup_join
from snapmart.sources.scratch import temporary_folder


def near_copy_groups(
    docs: DataFrame, width: int = 5, scheme: PartEnum = PartEnum()
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the minimum id among transitively similar texts.

    Shingle sets come from :func:`snapmart.llm.shingles.shingle_sets` and cover the full text. The
    similarity threshold is inclusive. Null, empty and blank texts never match. Duplicate rows are
    preserved and get the same result. ``component_id`` is null only if no member has an id. Other
    columns pass through unless they share a name with an output column. Empty input produces an
    empty result.
    """
    component = F.nullif(F.col("leader.id"), F.lit(MISSING_ID)).alias("component_id")
    groups = _find_group_representatives(docs, width, scheme)
    return join_on_document_key(
        docs, groups.select(*KEY, F.col("size").alias("n_shingles"), component)
    )


def deduplicate_near_duplicates(
    docs: DataFrame, width: int = 5, scheme: PartEnum = PartEnum()
) -> DataFrame:
    """Keep the row with the minimum id in each :func:`near_copy_groups` group, columns unchanged.

    Ties are broken by a hash. Rows with the same id and text are deduplicated even if the text
    contains no words.
    """
    *key_cols, hash_col, row_number_col = (
        temp_column_name() for _ in range(len(KEY) + 2)
    )
    duplicates = _find_group_representatives(docs, width, scheme).filter(
        F.struct(*KEY) != F.col("leader")
    )
    return (
        docs.withColumn(
            hash_col, F.xxhash64(F.struct("*").dropFields("text").cast("string"))
        )
        .withColumns(dict(zip(key_cols, key_columns())))
        .join(duplicates.select(*KEY).toDF(*key_cols), key_cols, "left_anti")
        .withColumn(
            row_number_col,
            F.row_number().over(Window.partitionBy(*key_cols).orderBy(hash_col)),
        )
        .filter(F.col(row_number_col) == 1)
        .drop(*key_cols, hash_col, row_number_col)
    )


def _find_group_representatives(
    docs: DataFrame, width: int, scheme: PartEnum
) -> DataFrame:
    """Return each document key with its set ``size`` and its group's minimum key as ``leader``."""
    texts = select_keyed_texts(docs)
    doc_key = F.struct(*KEY)
    with temporary_folder(docs.sparkSession) as temp_dir:
        isolated = materialize_step(
            prefilter_isolated_sets(shingle_sets(texts, width), KEY, scheme), temp_dir
        )
        candidates = shingle_sets(texts.join(isolated, list(KEY), "left_anti"), width)
        members = materialize_step(
            candidates.withColumn("node", F.monotonically_increasing_id()), temp_dir
        )

        by_digest = members.filter(F.col("size") > 0).groupBy("digest")
        nodes = materialize_step(by_digest.agg(F.min("node").alias("node")), temp_dir)
        distinct_sets = members.select("node", "size", "shingles").join(
            nodes, "node", "left_semi"
        )
        nodes = materialize_step(
            with_component(
                nodes, find_similarity_components(distinct_sets, scheme, temp_dir)
            ),
            temp_dir,
        )

        labelled = lookup_join(
            members.select(*KEY, "size", "digest"), nodes, ["digest"]
        )
        labelled = materialize_step(
            labelled.select(*KEY, "size", "component").distinct(), temp_dir
        )
        min_keys = materialize_step(
            labelled.groupBy("component").agg(F.min(doc_key).alias("least")), temp_dir
        )
        grouped = lookup_join(labelled, min_keys, ["component"])
        all_docs = grouped.unionByName(isolated, allowMissingColumns=True)
        representative = F.coalesce("least", doc_key).alias("leader")
        return materialize_step(all_docs.select(*KEY, "size", representative))
