"""Toxicity classifier trained with positive-unlabelled (PU) learning.

Moderation confirms that some documents are toxic but says little about the rest. The classifier
needs no negative examples: it trains on confirmed positives and unlabelled text, given the class
prior (the fraction of documents that are toxic).

Features are binary indicators for words and word prefixes ("stems"), so an insult has the same
weight regardless of text length, and inflected forms share features. Spark counts stems over the
deduplicated training texts and selects all that are over-represented in the positives. The weights
are then fitted in NumPy on a bounded sample.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.llm.batches import distinct, split_batches, split_words
from wardlake.llm.frames import (
    broadcast_if_small,
    select_with_passthrough,
    restore_passthrough,
    eager_shuffle_cleanup,
    apply_bloom_filter,
    small_arrow_batches,
    sanitize_text,
)
from wardlake.llm.pu_learning import (
    TrainingSample,
    fit_non_negative,
    rank_features,
    sigmoid,
)
from wardlake.runtime import materialize, scratch_scope

_STEM_LENGTHS = range(3, 9)
_WORD_END = "$"


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model that scores a text as sigmoid(`bias` + the `weights` of its `stems`)."""

    stems: list[str]
    weights: list[float]
    bias: float


def train_toxicity(
    positives_df: DataFrame,
    unlabelled_df: DataFrame,
    prior: float,
    max_rows: int = 200_000,
) -> ToxicityModel:
    """Train a model on `unlabelled_df` and its confirmed toxic subset, `positives_df`.

    `prior` is the assumed fraction of unlabelled documents that are toxic. Stems are counted over
    all texts, and every predictive stem becomes a feature. The weights are fitted on a hash-based
    sample of at most about `max_rows` texts from each input.

    Null text is treated as empty, and texts are deduplicated. If there are no predictive stems,
    the model predicts the prior for every text.
    """
    if not 0 <= prior <= 1:
        raise ValueError("The prior is a share, between 0 and 1.")
    prior = min(max(prior, 1e-6), 1 - 1e-6)
    spark = unlabelled_df.sparkSession
    with scratch_scope(spark), eager_shuffle_cleanup(spark), small_arrow_batches(spark):
        positives_df = materialize(positives_df.select(sanitize_text("text")))
        positives_df, unlabelled_df = _deduplicate_texts(
            positives_df
        ), _deduplicate_texts(unlabelled_df)
        row_counts = positives_df.count(), unlabelled_df.count()
        stems = _select_predictive_stems(positives_df, unlabelled_df, row_counts, prior)
        if not stems:
            return ToxicityModel([], [], math.log(prior / (1 - prior)))
        sample = _build_training_sample(
            positives_df,
            unlabelled_df,
            [max_rows / count for count in row_counts],
            stems,
        )
    *weights, bias = fit_non_negative(sample, prior, len(stems)).tolist()
    active_indices = [i for i, weight in enumerate(weights) if weight > 0]
    return ToxicityModel(
        [stems[i] for i in active_indices], [weights[i] for i in active_indices], bias
    )


def train_from_labels(docs_df: DataFrame, labels_df: DataFrame) -> ToxicityModel:
    """Train a model from labels (`doc_id`, `toxic` as 0 or 1) for a random sample of `docs_df`.

    Documents labelled toxic are the positives. Clean labels are only used to estimate the prior,
    where all duplicates of a text together count as one document. Null labels and labels with no
    matching document in `docs_df` are ignored.
    """
    toxic_label = F.col("toxic").cast("int")
    positive_ids_df = broadcast_if_small(
        labels_df.filter(toxic_label == 1).select("doc_id").distinct()
    )
    positives_df = docs_df.join(positive_ids_df, "doc_id", "left_semi")
    return train_toxicity(positives_df, docs_df, _estimate_prior(docs_df, labels_df))


def score_toxicity(docs_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `score` for each row's full `text`, ranging from 0 (clean) to 1 (toxic).

    Null or empty text has no stems, so it gets the model's minimum score.
    """

    @F.arrow_udf("double")
    def score_udf(texts: pa.Array) -> pa.Array:
        stem_vocab = pa.array(model.stems, pa.string())
        weights = np.array(model.weights)
        logits = [[]]
        for batch in split_batches([pa.record_batch({"text": texts})], "text"):
            row_indices, stem_ids, _ = find_stems(batch["text"], stem_vocab)
            logits.append(
                np.bincount(row_indices, weights[stem_ids], len(batch)) + model.bias
            )
        return pa.array(sigmoid(np.concatenate(logits)))

    return restore_passthrough(
        select_with_passthrough(
            docs_df, score_udf(sanitize_text("text")).alias("score")
        ),
        "score",
    )


def find_stems(
    texts: pa.Array, stem_vocab: pa.Array | None = None
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return each text's distinct stems as (row indices, vocabulary indices, stem vocabulary).

    The vocabulary is `stem_vocab` if provided. Whole-word stems end in a dollar sign.
    """
    token_vocab, token_ids, row_indices = split_words(texts)
    split_tokens = pc.split_pattern_regex(
        token_vocab.cast(pa.string()), r"[^\pL\pN\pM]+"
    )
    words = pc.binary_join_element_wise(split_tokens.flatten(), _WORD_END, "")
    lengths = pc.utf8_length(words).to_numpy()
    word_token_ids = pc.list_parent_indices(split_tokens).to_numpy()
    stem_arrays = [words.filter(lengths > 1)]
    stem_token_ids = [word_token_ids[lengths > 1]]
    for length in _STEM_LENGTHS:
        stem_arrays.append(
            pc.utf8_slice_codeunits(words.filter(lengths > length), 0, length)
        )
        stem_token_ids.append(word_token_ids[lengths > length])
    stems = pa.concat_arrays(stem_arrays)
    stem_token_ids = np.concatenate(stem_token_ids)
    stem_vocab = pc.unique(stems) if stem_vocab is None else stem_vocab
    stem_ids = pc.index_in(stems, stem_vocab).fill_null(-1).to_numpy()

    # Stems are computed once per distinct token, then mapped back to the texts containing it.
    stem_token_ids = stem_token_ids[stem_ids >= 0]
    stem_ids = stem_ids[stem_ids >= 0]
    stem_counts = np.bincount(stem_token_ids, minlength=len(token_vocab))
    stems_by_token = pa.ListArray.from_arrays(
        np.r_[0, stem_counts.cumsum()], stem_ids[np.argsort(stem_token_ids)]
    )
    has_stems = stem_counts[token_ids] > 0
    matched_stems = stems_by_token.take(token_ids[has_stems])
    row_indices = row_indices[has_stems][
        pc.list_parent_indices(matched_stems).to_numpy()
    ]
    packed_pairs = distinct(row_indices << 32 | matched_stems.flatten().to_numpy())
    return packed_pairs >> 32, packed_pairs & 0xFFFFFFFF, stem_vocab


def _estimate_prior(docs_df: DataFrame, labels_df: DataFrame) -> float:
    """Estimate the toxic fraction, weighting each label by 1 / (labelled copies of its text)."""
    valid_labels_df = labels_df.select("doc_id", F.col("toxic").cast("int")).dropna()
    text_keys_df = docs_df.select(
        "doc_id", F.xxhash64(sanitize_text("text")).alias("text_key")
    ).distinct()
    doc_count = F.count_distinct("doc_id")
    labels_by_text = text_keys_df.join(valid_labels_df, "doc_id").groupBy("text_key")
    labels_by_text = labels_by_text.agg(
        (F.sum("toxic") / doc_count).alias("toxic"),
        (F.count("*") / doc_count).alias("n"),
    )
    # Decimal sums are order-independent, so the prior doesn't depend on the partitioning.
    toxic_weight, total_weight = (
        F.sum(F.col(name).cast("decimal(28, 12)")) for name in ("toxic", "n")
    )
    return (
        labels_by_text.agg(
            toxic_weight.cast("double") / total_weight.cast("double")
        ).first()[0]
        or 0.0
    )


def _deduplicate_texts(docs_df: DataFrame) -> DataFrame:
    """Return distinct `text` values, shuffling only those flagged by hash as likely duplicates."""
    texts_df = docs_df.select(sanitize_text("text")).withColumn(
        "text_key", F.xxhash64("text")
    )
    duplicate_keys_df = materialize(
        texts_df.groupBy("text_key").count().filter(F.col("count") > 1)
    )
    unique_df = apply_bloom_filter(
        texts_df, duplicate_keys_df, ["text_key"], keep=False
    ).select("text")
    return unique_df.union(
        materialize(
            apply_bloom_filter(texts_df, duplicate_keys_df, ["text_key"])
            .select("text")
            .distinct()
        )
    )


def _count_stems(texts_df: DataFrame) -> DataFrame:
    """Return per-batch document frequencies (`rows`) for each `stem`, for the caller to sum."""

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            _, stem_ids, stems = find_stems(batch["text"])
            yield pa.record_batch({"stem": stems, "rows": np.bincount(stem_ids)})

    return texts_df.mapInArrow(count_per_batch, "stem string, rows bigint")


def _select_predictive_stems(
    positives_df: DataFrame,
    unlabelled_df: DataFrame,
    row_counts: tuple[int, int],
    prior: float,
) -> list[str]:
    """Select stems that occur in multiple positives and are strongly over-represented in them."""
    if row_counts[0] < 2:
        return []

    def filter_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            positive_counts = batch["confirmed"].to_numpy()
            total_counts = batch["rows"].to_numpy()
            yield batch.select(["stem"]).take(
                rank_features(positive_counts, total_counts, row_counts, prior)
            )

    candidates_df = (
        _count_stems(positives_df).groupBy("stem").agg(F.sum("rows").alias("confirmed"))
    )
    candidates_df = materialize(candidates_df.filter(F.col("confirmed") > 1))
    totals_df = apply_bloom_filter(_count_stems(unlabelled_df), candidates_df, ["stem"])
    totals_df = totals_df.groupBy("stem").agg(F.sum("rows").alias("rows"))
    counts_df = candidates_df.join(totals_df, "stem", "left")
    counts_df = counts_df.withColumn("rows", F.greatest("confirmed", "rows"))
    return sorted(
        counts_df.mapInArrow(filter_stems, "stem string").toArrow()["stem"].to_pylist()
    )


def _build_training_sample(
    positives_df: DataFrame,
    unlabelled_df: DataFrame,
    fractions: list[float],
    stems: list[str],
) -> TrainingSample:
    """Sample both inputs at the given `fractions` and aggregate rows with identical `stems`."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stem_vocab = pa.array(stems, pa.string())
        for batch in split_batches(batches, "text"):
            row_indices, stem_ids, _ = find_stems(batch["text"], stem_vocab)
            offsets = np.searchsorted(row_indices, np.arange(len(batch) + 1))
            stem_lists = pa.ListArray.from_arrays(offsets, stem_ids.astype(np.int32))
            yield pa.record_batch(
                {"stems": stem_lists, "confirmed": batch["confirmed"]}
            )

    sample_key = F.pmod(F.xxhash64("text"), F.lit(2**40)) / 2**40
    sampled_df = positives_df.filter(sample_key < fractions[0]).withColumn(
        "confirmed", F.lit(True)
    )
    sampled_df = sampled_df.union(
        unlabelled_df.filter(sample_key < fractions[1]).withColumn(
            "confirmed", F.lit(False)
        )
    )
    feature_groups = sampled_df.mapInArrow(
        extract_features, "stems array<int>, confirmed boolean"
    ).groupBy("stems")
    feature_groups = feature_groups.agg(
        F.count_if("confirmed"), F.count_if(~F.col("confirmed"))
    )
    stem_lists, *counts = (
        column.combine_chunks() for column in feature_groups.orderBy("stems").toArrow()
    )
    coo_indices = pc.list_parent_indices(stem_lists), stem_lists.flatten()
    return TrainingSample(*(column.to_numpy() for column in (*coo_indices, *counts)))
