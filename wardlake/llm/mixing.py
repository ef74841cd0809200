"""Mix sources to target weights by Poisson resampling.

A source is upsampled if its target share is above its actual share, and downsampled if below.
Each document's copy count is Poisson-distributed, with its source's sampling rate as the mean.
The count is the inverse CDF evaluated at a hash of the document, so it needs no coordination
between tasks and is deterministic across retries and input partitionings.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.llm.frames import select_with_passthrough, restore_passthrough
from wardlake.operators.relational import null_safe_join
from wardlake.runtime import materialize, shuffle_partitions

# A document's copies are generated in batches of this size to spread the work across tasks.
_RUN = 256


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    volume: float = 1.0,
) -> DataFrame:
    """Return the `size`, `target_share` and required sampling `rate` of each `source`.

    A document's size is its UTF-8 length plus one terminator byte, so empty and null texts count.
    `weights` need not sum to one. Unlisted sources get zero weight, and the weight of a source with
    no documents is redistributed. Without `weights`, each source is weighted by its size raised to
    `exponent`. The mix is `volume` times the size of the input. Null is treated as its own source.
    """
    if not all(0 <= value < math.inf for value in (volume, *(weights or {}).values())):
        raise ValueError("Weights and the volume must be finite and not negative.")
    size = F.sum(F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1)
    weight = (
        F.pow("size", F.lit(exponent))
        if weights is None
        else _lookup_source_weight(weights)
    )
    sources = materialize(docs.groupBy("source").agg(size.alias("size")))
    total_size, total_weight = sources.agg(F.sum("size"), F.sum(weight)).first()
    share = weight / (total_weight or 1.0)
    rate = share * (volume * (total_size or 0)) / F.col("size")
    return sources.withColumns({"target_share": share, "rate": rate})


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    volume: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Resample `docs` at the rates from `compute_sampling_rates` and shuffle them globally.

    Adds the source's `target_share` and `rate`, a zero-based `copy` index, and `shuffle_key`, by
    which the result is globally sorted. Rows with the same id and text get the same copy count.
    The result is empty if there are no documents or all of their sources have zero weight.
    """
    rates = compute_sampling_rates(docs, weights, exponent, volume).drop("size")
    doc_hash = F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw")
    sampled = null_safe_join(
        select_with_passthrough(docs, "source", doc_hash), rates, ["source"], "inner"
    )
    sampled = sampled.withColumn(
        "copies", poisson_quantile(F.col("rate"), _hash_to_uniform(F.col("draw")))
    )

    last_index = F.col("copies") - 1
    batch_starts = F.when(
        last_index >= 0, F.sequence(F.lit(0), last_index, F.lit(_RUN))
    )
    sampled = sampled.withColumn("run", F.explode(batch_starts))
    num_partitions = shuffle_partitions(docs.sparkSession)
    if not rates.filter(F.col("rate") > _RUN).isEmpty():
        sampled = sampled.repartition(num_partitions, "draw", "run")
    copy_indices = F.sequence("run", F.least(F.col("run") + (_RUN - 1), last_index))
    copies = sampled.withColumn("copy", F.explode(copy_indices))
    copies = copies.withColumn(
        "shuffle_key", _hash_to_uniform(F.xxhash64("draw", "copy"))
    )

    # Keys are uniform, so equal-width range partitions sort them without `orderBy`'s sampling pass.
    mixed = restore_passthrough(copies, "target_share", "rate", "copy", "shuffle_key")
    partition_id = (F.col("shuffle_key") * num_partitions).cast("int")
    return mixed.repartitionById(num_partitions, partition_id).sortWithinPartitions(
        "shuffle_key"
    )


def poisson_quantile(mean: Column, probability: Column) -> Column:
    """Return the smallest count at which the Poisson CDF exceeds `probability`.

    The PMF is summed over nine standard deviations on either side of the mean; the remaining tails
    are below double precision. Terms are scaled relative to the first one, because exp(-mean)
    underflows to zero for a large mean.
    """
    half_width = 9 * F.sqrt(mean)
    min_count = F.greatest(F.floor(mean - half_width), F.lit(0))
    counts = F.sequence(min_count, F.ceil(mean + half_width) + 12)

    def accumulate_cdf(limit: Column) -> Column:
        def add_term(state: Column, count: Column) -> Column:
            total = state["total"] + state["mass"]
            quantile = state["quantile"] + (total <= state["limit"]).cast("long")
            return _quantile_state(
                state["mass"] * mean / (count + 1), total, quantile, state["limit"]
            )

        return F.aggregate(
            counts, _quantile_state(F.lit(1.0), F.lit(0.0), min_count, limit), add_term
        )

    return accumulate_cdf(probability * accumulate_cdf(F.lit(0.0))["total"])["quantile"]


def _quantile_state(
    mass: Column, total: Column, quantile: Column, limit: Column
) -> Column:
    return F.struct(
        mass.alias("mass"),
        total.alias("total"),
        quantile.alias("quantile"),
        limit.alias("limit"),
    )


def _hash_to_uniform(hash_col: Column) -> Column:
    """Map a 64-bit hash to a uniform value in [0, 1)."""
    return F.shiftrightunsigned(hash_col, 12) / float(2**52)


def _lookup_source_weight(weights: Mapping[str | None, float]) -> Column:
    named_weights = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }
    weight_map = F.map_from_arrays(
        F.lit(list(named_weights)).cast("array<string>"),
        F.lit(list(named_weights.values())).cast("array<double>"),
    )
    source_weight = F.coalesce(
        F.try_element_at(weight_map, F.col("source")), F.lit(0.0)
    )
    return F.when(F.col("source").isNull(), float(weights.get(None, 0))).otherwise(
        source_weight
    )
