"""Connected components using alternating star operations (Kiveris et al., 2014) with per-partition contraction."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from everwas.llm.blocks import rebatch_by_key
from everwas.llm.frames import aggregate_for_skew_join
from everwas.plans.scratch import checkpoint_to_parquet

EDGES_PER_TASK = 500_000

_EDGE_SCHEMA = "node long, root long, unsettled boolean"


def connected_components(
    edge_list: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return (`node`, `root`) for every non-root node, where `root` is the smallest node in its component.

    `edge_list` should be materialized node pairs. It is counted, then contracted in partitions of about `edges_per_task`
    edges, so a graph within that size needs only one pass. Each pass is checkpointed to shared storage. Edges are
    only grouped by their larger endpoint, which avoids skew from the many edges into a large component's root.
    """
    num_partitions = max(1, -(-edge_list.count() // edges_per_task))
    edges = edge_list.toDF("node", "root").withColumn("unsettled", F.lit(True))
    edges = edges.repartition(num_partitions).mapInArrow(
        _contract_partition, _EDGE_SCHEMA
    )
    if num_partitions == 1:
        return checkpoint_to_parquet(edges.drop("unsettled"))
    while True:
        edges = checkpoint_to_parquet(
            edges.repartition("node")
            .sortWithinPartitions("node")
            .mapInArrow(_contract_sorted_partition, _EDGE_SCHEMA)
        )
        if edges.filter("unsettled").isEmpty():
            return edges.drop("unsettled")
        parent_edges = edges.select(
            F.col("node").alias("root"), F.col("root").alias("above")
        )
        edges = edges.join(
            aggregate_for_skew_join(
                parent_edges, "root", F.min("above").alias("above")
            ),
            "root",
            "left",
        ).select(
            "node",
            F.coalesce("above", "root").alias("root"),
            F.col("above").isNotNull().alias("unsettled"),
        )


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if partition_batches := list(batches):
        yield _contract_edges(pa.concat_batches(partition_batches))


def _contract_sorted_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return map(_contract_edges, rebatch_by_key(batches, "node"))


def _contract_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Map each non-root node to the smallest node reachable through this batch of edges."""
    nodes, endpoints = np.unique(
        [edges["node"].to_numpy(), edges["root"].to_numpy()], return_inverse=True
    )
    src, dst = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    changed = edges["unsettled"].true_count > 0 or (root[src] != dst).any()
    is_non_root = root != np.arange(len(nodes))
    return pa.record_batch(
        {
            "node": nodes[is_non_root],
            "root": nodes[root[is_non_root]],
            "unsettled": np.full(is_non_root.sum(), changed),
        }
    )
