"""Preprocessing pipeline that turns raw documents into shuffled training shards.

Each stage takes a SparkSession, the previous stage's output, and the data directory, which also
contains the `labels` and `benchmark` tables. All stages except the last preserve the input schema.
See each stage's underlying operator for how it handles null, empty and duplicate input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlake.llm.decontamination import drop_contaminated
from wardlake.llm.frames import select_with_passthrough, restore_passthrough
from wardlake.llm.jaccard_join import drop_near_duplicates
from wardlake.llm.jobs import NUM_SHARDS, TOXICITY_THRESHOLD, read
from wardlake.llm.mixing import mix_sources
from wardlake.llm.sharding import shuffle_into_shards
from wardlake.llm.toxicity import score_toxicity, train_from_labels
from wardlake.runtime import materialize, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on confirmed toxic documents and keep rows scoring below the threshold."""
    model = train_from_labels(docs, read(spark, sf_dir, "labels"))
    scored_df = score_toxicity(select_with_passthrough(docs, "text"), model)
    return restore_passthrough(
        scored_df.filter(scored_df["score"] < TOXICITY_THRESHOLD)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest ID in each cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so that each source is weighted by the square root of its size."""
    return restore_passthrough(
        mix_sources(select_with_passthrough(docs, "doc_id", "text", "source"))
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a `shard` and a `slot` within that shard, uniformly at random."""
    return shuffle_into_shards(docs, NUM_SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing intermediate results as Parquet."""
    docs = read(spark, sf_dir, "documents")
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    # Sharding reads its own checkpoint, so intermediate tables can be deleted once it is set up.
    with scratch_scope(spark):
        for stage in upstream_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return final_stage(spark, docs, sf_dir)
