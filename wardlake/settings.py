"""Size thresholds for selecting execution strategies. They do not affect results."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    """An integer setting that can be overridden in the session configuration."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Skew threshold: ordered groups with at most this many rows are never split across tasks.
HOT_GROUP_ROWS = Limit("spark.wardlake.hotGroupRows", 100_000)

# Maximum number of entries from one history sorted in a single task.
SORTED_ENTRIES = Limit("spark.wardlake.sortedEntries", 50_000)

# Maximum JSON size when assembling a history over SORTED_ENTRIES into one row; jobs fail above it.
DOCUMENT_BYTES = Limit("spark.wardlake.documentBytes", 2**30)

# Maximum edge count for finishing a graph computation in memory in a single task.
TASK_GRAPH_EDGES = Limit("spark.wardlake.taskGraphEdges", 1_000_000)

# Maximum number of rooms in the name lookup map sent to every task.
ROOM_MAP_SIZE = Limit("spark.wardlake.roomMapSize", 1_000)

# Approximate maximum input size per streaming micro-batch.
BATCH_BYTES = Limit("spark.wardlake.batchBytes", 256 * 2**30)

# Compaction interval: a streaming upsert rewrites the whole table once per this many batches.
COMPACTION_BATCHES = Limit("spark.wardlake.compactionBatches", 10)
