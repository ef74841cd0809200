"""Job entry points for the corpus operators. Each takes a SparkSession and a data directory.

The directory holds `documents` (doc_id, text, source), `labels` (doc_id, toxic), `benchmark`
(item_id, text), `pages` (page_id, url, html) and `embeddings` (vec_id, embedding). Only the tables
that a job reads are required.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.llm import (
    decontamination,
    html_templates,
    impact_search,
    jaccard_join,
    line_dedup,
    mixing,
    sharding,
    token_counts,
    toxicity,
    warc,
)
from wardlake.llm.frames import eager_shuffle_cleanup
from wardlake.runtime import materialize_and_clean_up, new_output_dir
from wardlake.sources.tables import table_path

# Documents scoring at or above this value are classified as toxic.
TOXICITY_THRESHOLD = 0.3

NUM_SHARDS = 24

_VOCABULARY_FILE = "piece_bpe_32k.model"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def mix_documents(
    spark: SparkSession,
    data_dir: str,
    exponent: float = 0.5,
    volume: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Build a shuffled training mix, weighting each source by its size raised to `exponent`."""
    docs = read(spark, data_dir, "documents")
    return mixing.mix_sources(docs, exponent=exponent, volume=volume, seed=seed)


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, using a model trained without the 25% holdout set."""
    is_held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)
    )
    docs = read(spark, data_dir, "documents")
    labels = read(spark, data_dir, "labels")
    model = toxicity.train_from_labels(
        docs.filter(~is_held_out), labels.filter(~is_held_out)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", predicted)


def archive_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC files, then read them back and return the captures.

    A revisit record gets the payload size, payload digest and page id of the response it refers to.
    """
    out_dir = out_dir or new_output_dir(spark, "archives")
    warc.write_archives(read(spark, data_dir, "pages"), out_dir, min_revisit_bytes=0)

    def read_captures() -> DataFrame:
        return warc.assemble_captures(
            warc.read_records(spark, out_dir, payloads=False)
        ).select(
            F.get("metadata", 0)["fields"]["page-id"].cast("long").alias("page_id"),
            "response.payload_bytes",
            "response.payload_digest",
            "response.record_type",
            "response.refers_to",
            "capture_id",
            "response.target_uri",
            F.get("requests", 0)["start_line"].alias("request_line"),
            F.col("response.start_line").alias("status_line"),
        )

    with eager_shuffle_cleanup(spark):
        captures = materialize_and_clean_up(spark, read_captures)
    is_revisit = F.col("record_type") == "revisit"
    payload_cols = ("payload_bytes", "payload_digest")
    responses = captures.filter(~is_revisit).withColumn(
        "refers_to", F.lit(None).cast("long")
    )
    originals = responses.selectExpr(
        "capture_id AS original", "page_id AS refers_to", *payload_cols
    )
    revisits = (
        captures.filter(is_revisit)
        .withColumnRenamed("refers_to", "original")
        .drop(*payload_cols)
    )
    return responses.unionByName(
        revisits.join(originals, "original", "left").drop("original")
    )


def shard_documents(
    spark: SparkSession, data_dir: str, shards: int = NUM_SHARDS, seed: int = 0
) -> DataFrame:
    """Shuffle documents into shards of equal row count and return each one's shard and slot.

    `size` is the UTF-8 length of the text plus eight bytes for the id. The sharding strategy
    (`law`) is `rows`: changing the shard count reassigns all rows, so `grown_shard` is null.
    """
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return sharding.shuffle_into_shards(docs, shards, seed).select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 8).alias("size"),
        F.crc32("text").alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def link_documents(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Return each document's near-duplicate cluster and link count, using five-word shingles."""
    similarity = jaccard_join.NgramSimilarity(threshold=threshold)
    return jaccard_join.cluster_documents(
        read(spark, data_dir, "documents"), similarity
    )


def dedup_document_lines(
    spark: SparkSession, data_dir: str, threshold: float = 0.8, native: bool = True
) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.dedup_lines(
        docs, line_dedup.LineSimilarity(threshold=threshold), native
    )


def flag_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that share a 13-gram with a benchmark item, allowing two word substitutions."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return decontamination.flag_contaminated(
        docs, read(spark, data_dir, "benchmark")
    ).drop("text")


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page, removing its host's template boilerplate."""
    pages = read(spark, data_dir, "pages").select("page_id", "url", "html")
    articles = html_templates.extract_main_text(
        pages, html_templates.infer_templates(pages)
    )
    return articles.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 5, query_step: int = 50
) -> DataFrame:
    """Return the top `k` neighbors of each vector whose id is divisible by `query_step`.

    Each component x is quantized to floor(256 x), so scores are integers. Self-matches are
    excluded, as are vectors that are null or have a null or non-finite component.
    """
    components = F.col("embedding").cast("array<double>")
    quantized = F.transform(
        components, lambda x: F.when(F.abs(x) < float("inf"), F.floor(256 * x))
    )
    vectors = read(spark, data_dir, "embeddings").select(
        "vec_id", quantized.alias("vector")
    )
    queries = vectors.filter(F.col("vec_id") % query_step == 0)
    return impact_search.search(
        impact_search.build_index(vectors), queries, k, skip_own=True
    )


def count_document_tokens(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Count the unigram tokens in every document.

    `vocabulary` is the path to a SentencePiece model. It defaults to a file in $TOKENIZER_DIR.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], _VOCABULARY_FILE)
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, token_counts.load_pieces(path)).drop("text")


JOBS = {
    job.__name__: job
    for job in (
        mix_documents,
        score_documents,
        archive_pages,
        shard_documents,
        link_documents,
        dedup_document_lines,
        flag_benchmark_leaks,
        extract_articles,
        nearest_embeddings,
        count_document_tokens,
    )
}
