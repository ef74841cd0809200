"""End-to-end pipeline tests on a corpus with known toxic, duplicate and contaminated documents."""

from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm.corpora import (
    to_multiset,
    documents,
    prose,
    replace_words,
    table,
    with_clashing_columns,
)
from wardlake.llm.jobs import JOBS

BENCHMARK_ITEM = prose("item", 25)
CLEAN = {n: prose(n, 80) for n in range(300)} | {
    300: None,
    301: "",
    None: prose("no id", 9),
}
# "grumblat" is a placeholder for a toxic term.
TOXIC = {n: f"{prose(n, 80)} grumblat" for n in range(400, 440)}
DUPLICATES = {500: CLEAN[1], 501: replace_words(CLEAN[2], {40})}
CONTAMINATED = {
    600: f"{prose(600, 50)} {BENCHMARK_ITEM}",
    601: replace_words(BENCHMARK_ITEM, {6, 13, 20}),
}


def write_corpus(spark, data_dir, texts):
    rows = [
        (n, text, None if not n else "hot" if n % 10 else "rare")
        for n, text in texts.items()
    ]
    labels = [(n, int(n in TOXIC)) for n in texts if n and n % 2]
    tables = {
        "documents": with_clashing_columns(documents(spark, rows + rows[:1])),
        "labels": table(spark, labels, doc_id=pa.int64(), toxic=pa.int32()),
        "benchmark": table(
            spark, [(0, BENCHMARK_ITEM)], item_id=pa.int64(), text=pa.string()
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_each_stage_removes_only_targeted_documents(spark, tmp_path):
    data_dir = write_corpus(spark, tmp_path, CLEAN | TOXIC | DUPLICATES | CONTAMINATED)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    input_dtypes, ids_by_stage = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        ids_by_stage[name] = Counter(row.doc_id for row in docs.collect())
        added_dtypes = (
            [("shard", "int"), ("slot", "bigint")] if name == "sharding" else []
        )
        assert docs.dtypes == input_dtypes + added_dtypes

    assert ids_by_stage["toxicity"] == Counter([0, *CLEAN, *DUPLICATES, *CONTAMINATED])
    assert ids_by_stage["near_duplicates"] == Counter([*CLEAN, *CONTAMINATED])
    assert ids_by_stage["decontamination"] == Counter([*CLEAN])
    assert ids_by_stage["mixing"] == ids_by_stage["sharding"] and set(
        ids_by_stage["mixing"]
    ) < set(CLEAN)
    assert to_multiset(docs, "source")["rare",] / docs.count() == pytest.approx(
        0.24, abs=0.07
    )
    assert to_multiset(
        corpus_pipeline.run(spark, data_dir), "doc_id", "text"
    ) == to_multiset(docs, "doc_id", "text")


def test_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, {})).count() == 0


@pytest.mark.parametrize("name", JOBS)
def test_every_job_runs_on_sample_data(spark, samples, name):
    assert JOBS[name](spark, str(samples / "sf0.001")).collect()
