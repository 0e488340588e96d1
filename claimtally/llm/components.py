"""Connected components for graphs of documents or addresses."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from claimtally.operators.components import connected_components
from claimtally.tuning import Setting

# The number of edges that one task holds in memory.
MAX_EDGES_PER_TASK = Setting("spark.claimtally.llm.taskLinks", 250_000)


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with the smallest node in its `component`, omitting the smallest nodes themselves.

    `edges` must be a materialized table of two non-null columns. Each task first contracts a bounded
    partition of the edges into star graphs, so only stars from different partitions need a shuffle to merge.
    """
    edges = edges.toDF("high", "low")
    n_partitions = max(
        math.ceil(edges.count() / MAX_EDGES_PER_TASK.of(edges.sparkSession)), 1
    )
    star_edges = edges.repartition(n_partitions).mapInArrow(
        _contract_edges, edges.schema
    )
    if n_partitions == 1:
        return star_edges.toDF("node", "component")
    return connected_components(star_edges).filter("node != component")


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    batches = list(batches)
    if not batches:
        return
    endpoints = pa.concat_arrays(
        [batch[column] for column in ("high", "low") for batch in batches]
    )
    nodes = endpoints.unique().sort()
    edges = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[edges[0]] != root[edges[1]]).any():
        np.minimum.at(root, root[edges].max(axis=0), root[edges].min(axis=0))
        while (root[root] != root).any():
            root = root[root]
    leaves = np.flatnonzero(root != np.arange(len(nodes)))
    yield pa.record_batch({"high": nodes.take(leaves), "low": nodes.take(root[leaves])})
