"""Tests for the positive-unlabelled (PU) toxicity classifier, evaluated on held-out data."""

import random
import string
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    to_multiset,
    clashing_columns_preserved,
    documents,
    prose,
    table,
    with_clashing_columns,
)
from wardlake.llm.frames import MAX_BROADCAST_IDS, setting
from wardlake.llm.jobs import score_documents
from wardlake.llm.pu_learning import TrainingSample, fit_non_negative, sigmoid
from wardlake.llm.toxicity import (
    find_stems,
    score_toxicity,
    train_from_labels,
    train_toxicity,
)

# Synthetic placeholders for toxic terms.
INSULTS = ("grumblat", "snorfle", "wazzock")
WORDS = prose("vocabulary", 3000).split()


def is_toxic(doc_id):
    return doc_id % 7 == 0


def generate_text(doc_id):
    rng = random.Random(doc_id)
    words = rng.choices(WORDS, k=rng.randint(5, 150))
    for _ in range(rng.randint(1, 3) * is_toxic(doc_id)):
        words.insert(
            rng.randrange(len(words)),
            rng.choice(INSULTS) + rng.choice(["", "s", "ish!"]),
        )
    return " ".join(words)


def make_corpus_df(spark, doc_ids):
    return documents(spark, [(doc_id, generate_text(doc_id)) for doc_id in doc_ids])


def make_labels_df(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), toxic=pa.int32())


@pytest.fixture(scope="module")
def model(spark):
    docs_df = make_corpus_df(spark, range(3000))
    return train_toxicity(
        docs_df.filter("doc_id % 21 = 0"), docs_df, prior=1 / 7, max_rows=2000
    )


def test_classifies_unseen_documents(spark, model):
    scored = score_toxicity(make_corpus_df(spark, range(3000, 4000)), model).collect()
    assert sum((row.score >= 0.3) != is_toxic(row.doc_id) for row in scored) <= 5


def train_with_toxic_texts(spark, toxic_texts):
    """Train a model on the base corpus plus `toxic_texts`, with 40% of rows labelled."""
    rows = [(n, generate_text(n)) for n in range(1500)] + list(
        enumerate(toxic_texts, 1500)
    )
    labels = [(n, int(n >= 1500 or is_toxic(n))) for n, _ in rows if n % 5 < 2]
    return train_from_labels(documents(spark, rows), make_labels_df(spark, labels))


def compute_holdout_recall(spark, model):
    scored = score_toxicity(
        make_corpus_df(spark, filter(is_toxic, range(9000, 10_000))), model
    ).collect()
    return np.mean([row.score >= 0.3 for row in scored])


def test_exact_duplicates_do_not_change_model(spark):
    toxic_text = f"{prose('rant', 1200)} wazzock"
    baseline_model = train_with_toxic_texts(spark, [toxic_text])
    duplicates_model = train_with_toxic_texts(spark, [toxic_text] * 3000)
    assert compute_holdout_recall(spark, duplicates_model) > 0.95
    assert duplicates_model == baseline_model


def test_near_duplicates_do_not_degrade_recall(spark):
    toxic_text = f"{prose('rant', 1200)} wazzock"
    model = train_with_toxic_texts(spark, [f"{toxic_text} {n}" for n in range(500)])
    assert compute_holdout_recall(spark, model) > 0.95


def test_learns_rare_toxic_term_among_many_frequent_stems(spark):
    # The random words yield about 600,000 stems, each in more positive documents than the toxic term.
    rng = random.Random(0)
    filler = " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=10)) for _ in range(100_000)
    )
    texts = ["wazzock a", "wazzock b", *(f"{filler} {n}" for n in range(8))]
    docs_df = documents(spark, enumerate(texts + [f"plain {n}" for n in range(1000)]))
    assert (
        "wazzock$"
        in train_toxicity(docs_df.filter("doc_id < 5"), docs_df, prior=0.005).stems
    )


def test_scoring_handles_edge_cases_and_column_name_collisions(spark, model):
    long_text = "plain words " * 300_000
    rows = [(None, None), (1, ""), (2, "?!"), (3, long_text)]
    rows += [(4, f"{long_text}you/SNORFLERS"), (4, "wazzock")]
    scored = score_toxicity(
        with_clashing_columns(documents(spark, rows * 2)), model
    ).collect()
    assert len(scored) == 12 and clashing_columns_preserved(scored)
    assert all(
        0 <= row.score <= 1 and (row.score >= 0.3) == (row.doc_id == 4)
        for row in scored
    )


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    def run_scoring(data_dir, flip_held_out):
        held_out_ids = {n for n in range(1500) if zlib.crc32(str(n).encode()) % 4 == 2}
        labels = [
            (n, int(is_toxic(n) != (flip_held_out and n in held_out_ids)))
            for n in range(0, 1500, 2)
        ]
        make_corpus_df(spark, range(1500)).write.parquet(
            str(data_dir / "documents.parquet")
        )
        make_labels_df(spark, labels).write.parquet(str(data_dir / "labels.parquet"))
        scored_df = score_documents(spark, str(data_dir))
        assert [dtype for _, dtype in scored_df.dtypes] == [
            "bigint",
            "boolean",
            "double",
            "int",
        ]
        assert {
            row.doc_id for row in scored_df.filter("held_out").collect()
        } == held_out_ids
        return to_multiset(scored_df)

    baseline = run_scoring(tmp_path / "honest", flip_held_out=False)
    with setting(spark, MAX_BROADCAST_IDS.key, "0"):
        assert run_scoring(tmp_path / "lying", flip_held_out=True) == baseline
    assert (
        sum(predicted != is_toxic(doc_id) for doc_id, _, _, predicted in baseline) <= 8
    )


def test_sample_corpus_f1_exceeds_threshold(spark, samples):
    data_dir = samples / "sf0.1"
    labels_df = spark.read.parquet(str(data_dir / "labels.parquet"))
    held_out_df = (
        score_documents(spark, str(data_dir))
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    confusion = to_multiset(held_out_df, "toxic", "predicted")
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        > 0.85
    )


@pytest.mark.parametrize(
    ("size", "marks", "prior"),
    [
        (0, [], 0),
        (3, [(0, None), (None, 0)], 0),
        (3, [(0, 1), (1, 0), (1, 0), (2, 0)], 0.25),
    ],
)
def test_score_falls_back_to_prior_without_evidence(spark, size, marks, prior):
    docs_df = make_corpus_df(spark, range(size))
    scored = score_toxicity(
        docs_df, train_from_labels(docs_df, make_labels_df(spark, marks))
    ).collect()
    assert [row.score for row in scored] == pytest.approx([prior] * size, abs=1e-5)


def test_negative_class_risk_stays_non_negative():
    # Each positive has a unique feature, so an unbiased estimator would memorise them all.
    indices = np.arange(100)
    sample = TrainingSample(
        indices, indices, np.r_[np.ones(100), 0], np.r_[np.zeros(100), 1000]
    )
    weights = fit_non_negative(sample, 0.3, 100)
    assert (
        sigmoid(weights[-1]) - 0.3 * sigmoid(weights[:-1] + weights[-1]).mean() > -0.02
    )


def test_find_stems_returns_prefixes_and_whole_words():
    row_indices, stem_indices, stems = find_stems(pa.array(["", "Go, ÉCLAT go"]))
    assert set(row_indices) == {1}
    assert sorted(stems.take(stem_indices).to_pylist()) == [
        "go$",
        "écl",
        "écla",
        "éclat",
        "éclat$",
    ]
