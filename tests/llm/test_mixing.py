"""Tests for mixing sources to target weights with Poisson resampling."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    to_multiset,
    clashing_columns_preserved,
    documents,
    with_clashing_columns,
)
from wardlake.llm.mixing import mix_sources, poisson_quantile, compute_sampling_rates


def reference_poisson_quantile(mean, probability):
    count, cdf = 0, math.exp(-mean)
    while cdf <= probability:
        count += 1
        cdf += math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))
    return count


def test_poisson_quantile_inverts_cdf(spark):
    means = (0.0, 1e-9, 0.3, 1.0, 7.5, 90.0, 5000.0)
    cases = [
        (mean, p) for mean in means for p in (1e-9, 0.01, 0.37, 0.5, 0.9, 0.999999)
    ]
    df = spark.createDataFrame(cases, "mean double, p double")
    actual = to_multiset(df, "mean", "p", poisson_quantile(F.col("mean"), F.col("p")))
    assert actual == Counter(
        (mean, p, reference_poisson_quantile(mean, p)) for mean, p in cases
    )


def test_sampling_rates_reflect_source_weights_and_sizes(spark):
    rows = [(1, "é" * 7 + "a", "web"), (2, None, None), (3, "", None), (4, "a", "code")]
    docs = documents(spark, rows)
    rates_df = compute_sampling_rates(docs, {"web": 1, None: 3, "absent": 9}, volume=2)
    assert set(to_multiset(rates_df)) == {
        ("web", 16, 0.25, 0.625),
        (None, 2, 0.75, 15),
        ("code", 2, 0, 0),
    }
    assert {row.rate for row in compute_sampling_rates(docs, exponent=1).collect()} == {
        1
    }


def test_output_matches_target_weights_and_is_shuffled(spark):
    rows = [(n, "text", "hot" if n < 8000 else f"small{n % 2}") for n in range(10_000)]
    weights = {"hot": 0.2, "small0": 0.3, "small1": 0.5}
    mixed_rows = mix_sources(documents(spark, rows), weights).collect()
    for sample in (mixed_rows, mixed_rows[:2000]):
        proportions = {
            name: n / len(sample)
            for name, n in Counter(row.source for row in sample).items()
        }
        assert proportions == pytest.approx(weights, abs=0.03)
    assert len(mixed_rows) == pytest.approx(10_000, rel=0.04)
    assert [row.shuffle_key for row in mixed_rows] == sorted(
        {row.shuffle_key for row in mixed_rows}
    )

    copy_counts = Counter(row.doc_id for row in mixed_rows if row.source == "small1")
    variance = sum((copy_counts[n] - 5) ** 2 for n in range(8001, 10_000, 2)) / 1000
    assert variance == pytest.approx(5, rel=0.15)


def test_output_depends_on_seed_but_not_partitioning(spark):
    docs = documents(spark, [(n, f"text {n}", f"s{n % 3}") for n in range(200)])
    baseline = mix_sources(docs).collect()
    assert mix_sources(docs.repartition(7)).collect() == baseline
    assert mix_sources(docs, seed=1).collect() != baseline


def test_upsamples_tiny_source_thousands_of_times(spark):
    docs = documents(spark, [(1, "", "tiny"), (2, "x" * 2999, "large")])
    copy_indices = sorted(row.copy for row in mix_sources(docs, {"tiny": 1}).collect())
    assert copy_indices == list(range(len(copy_indices))) and len(
        copy_indices
    ) == pytest.approx(3001, abs=250)


def test_handles_edge_case_rows_and_clashing_columns(spark):
    rows = [(None, None, None), (1, "", "a"), (2, "twice", "b"), (2, "twice", "b")]
    docs = with_clashing_columns(documents(spark, [*rows, (3, "long " * 100_000, "c")]))
    mixed_rows = mix_sources(
        docs.withColumn("Copy", F.lit("old")), exponent=1, volume=20
    ).collect()
    assert clashing_columns_preserved(mixed_rows)
    assert {row.doc_id for row in mixed_rows} == {None, 1, 2, 3}
    assert set(Counter(row.copy for row in mixed_rows if row.doc_id == 2).values()) == {
        2
    }


def test_handles_empty_inputs_and_rejects_negative_weights(spark):
    assert mix_sources(documents(spark, [])).count() == 0
    assert mix_sources(documents(spark, [(1, "text", "a")]), {}).count() == 0
    with pytest.raises(ValueError, match="not negative"):
        mix_sources(documents(spark, []), {"a": -1})
