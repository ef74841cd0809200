"""Tests for Spark-native MinHash line signatures, checked against a Python reference."""

import pytest
import xxhash

from tests.llm.corpora import prose
from tests.support import configured
from wardlake.llm import line_shingles_native
from wardlake.llm.banding import Banding
from wardlake.llm.frames import BLOOM_FILTER_WORDS, setting
from wardlake.runtime import materialize

SIZE, SEED = 7, 42


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def chained_hash(*parts):
    digest = SEED
    for part in parts:
        digest = xxhash.xxh64_intdigest(part, digest)
    return to_signed_int64(digest)


def reference_band_hashes(line, banding):
    starts = range(max(len(line) - SIZE + 1, 1))
    shingles = [line[start : start + SIZE].encode("utf-32-be") for start in starts]
    minhashes = []
    for permutation in range(banding.hashes):
        family, shift = divmod(permutation, 36)
        hashes = (chained_hash(shingle, *[bytes(4)] * family) for shingle in shingles)
        minhash = min(to_signed_int64(shingle_hash << shift) for shingle_hash in hashes)
        minhashes.append(minhash.to_bytes(8, "little", signed=True))
    bands = range(banding.bands)
    return [
        chained_hash(n.to_bytes(4, "little"), *minhashes[n :: banding.bands])
        for n in bands
    ]


@pytest.mark.parametrize("banding", [Banding(9, 4), Banding(22, 4)])
def test_signatures_cover_all_shingles_for_any_line_length(spark, banding):
    texts = [prose(n, 100)[:n] for n in range(1, 110)] + ["=" * 900, "é😀" * 40 + "end"]
    lines_df = spark.createDataFrame(list(enumerate(texts)), "node long, line string")
    signatures = (
        line_shingles_native.sign(lines_df, SIZE, banding)
        .select("node", "buckets")
        .collect()
    )
    assert dict(signatures) == {
        node: reference_band_hashes(text, banding) for node, text in enumerate(texts)
    }


@pytest.mark.parametrize("banding", [Banding(9, 4), Banding(12, 4)])
def test_fast_path_resolves_most_lines_and_rest_fall_back_to_full_hashing(
    spark, banding
):
    texts = [prose(n, n)[:n] for n in [*range(1, 1200, 9), 9000]]
    repetitive_texts = ["=" * 900, "é😀" * 400 + "end", f"{prose('loop', 5)} " * 40]
    lines = dict(enumerate(texts + repetitive_texts))
    duplicated_df = spark.createDataFrame(
        [*lines.items()] * 2, "node long, line string"
    )
    fast_path_df = materialize(
        line_shingles_native.sign(duplicated_df, SIZE, banding, skim=True)
    )
    unresolved_lines = {
        lines[row.node] for row in fast_path_df.filter("NOT settled").collect()
    }
    assert set(repetitive_texts) <= unresolved_lines and len(unresolved_lines) < 10

    with configured(spark, {BLOOM_FILTER_WORDS: 1}):
        result_df = line_shingles_native.complete(
            fast_path_df, duplicated_df, SIZE, banding
        )
    expected = [
        (node, 2, reference_band_hashes(line, banding)) for node, line in lines.items()
    ]
    assert sorted(result_df.select("node", "copies", "buckets").collect()) == expected


def test_fast_path_and_full_hashing_generate_identical_code(spark, capsys):
    lines_df = spark.createDataFrame([(1, prose(1, 50))], "node long, line string")

    def get_generated_code(skim):
        line_shingles_native.sign(lines_df, SIZE, Banding(9, 4), skim).explain(
            "codegen"
        )
        return [
            line
            for line in capsys.readouterr().out.splitlines()
            if line.startswith("/*")
        ]

    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        assert get_generated_code(True) == get_generated_code(False) != []
