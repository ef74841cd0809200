"""Helpers for building small synthetic corpora and computing expected results by brute force."""

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
from pyspark.sql import functions as F

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "carried_text text_key node root first rows stays print size bands lines left kept words"
    " seed position draw copies run partition origin rank slice ends host"
    " elements fixed confirmed removed sieve_word sieve_bits a.b"
).split()


def prose(seed, num_words):
    """Generate text of random words. Different seeds produce almost no words in common."""
    rng = random.Random(seed)
    letters = "abcdefghijklmnopqrstuvwxyzéñ"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def replace_words(text, positions):
    return " ".join(
        f"x{n}x" if n in positions else word for n, word in enumerate(text.split(" "))
    )


def table(spark, rows, **column_types):
    """Create a multi-partition DataFrame from tuples."""
    records = [dict(zip(column_types, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, pa.schema(column_types))
    ).repartition(3)


def documents(spark, rows):
    """Create a DataFrame of `doc_id`, `text` and `source` (null if a row omits it)."""
    return table(spark, rows, doc_id=pa.int64(), text=pa.string(), source=pa.string())


def with_clashing_columns(df):
    return df.withColumns({name: F.lit(name) for name in CLASHING_COLUMNS})


def clashing_columns_preserved(rows):
    return bool(rows) and all(
        row[name] == name for row in rows for name in CLASHING_COLUMNS
    )


def to_multiset(df, *columns):
    return Counter(map(tuple, df.select(*columns or "*").collect()))


def brute_force_similar_pairs(sets, threshold):
    """Return the Jaccard similarity of each pair of keys whose sets meet the threshold."""
    pairs = combinations([key for key in sets if sets[key]], 2)
    similarities = {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b]) for a, b in pairs
    }
    return {
        pair: jaccard for pair, jaccard in similarities.items() if jaccard >= threshold
    }


def brute_force_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
