"""Distributed connected components using alternating star contractions (Kiveris et al. 2014)."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.functions.names import alias_columns
from panelspark.llm.groups import salted_join
from panelspark.runtime import drop_scratch_tables, scratch_table

EDGE_SCHEMA = "child long, parent long"
# Number of edges a task contracts at once. A larger value would save iterations but not change the result.
_EDGES_PER_CHUNK = 1 << 20


def to_star_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Convert an edge list to stars, linking each node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    children = np.flatnonzero(parent != np.arange(len(nodes)))
    return pa.record_batch(
        {"child": nodes[children], "parent": nodes[parent[children]]}
    )


def _contract_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def contract(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        return to_star_edges(
            *(
                endpoints.to_numpy()
                for endpoints in pa.Table.from_batches(buffer).columns
            )
        )

    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _EDGES_PER_CHUNK:
            yield contract(buffer)
            buffer = []
    if buffer:
        yield contract(buffer)


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Partition edges by child, then link each node and its parents to the smallest of those parents."""
    partitioned = edges.repartition("child").distinct().sortWithinPartitions("child")
    return scratch_table(partitioned.mapInArrow(_contract_batches, EDGE_SCHEMA))


def _shortcut_edges(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that node's own smallest parent, if it has one (pointer jumping)."""
    grandparents = (
        edges.groupBy("child").agg(F.min("parent")).toDF("parent", "grandparent")
    )
    joined = salted_join(edges, grandparents, ["parent"], "child")
    return joined.select("child", F.coalesce("grandparent", "parent").alias("parent"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("child", "parent")).alias("end", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        *alias_columns(is_child=F.bool_or(F.col("end") == 0), degree=F.count("*"))
    )
    return nodes.where(F.col("is_child") & (F.col("degree") > 1)).count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``edges`` has two integer columns, in either order, and may contain duplicates. The number of
    iterations is logarithmic in the length of the longest path and is not capped.
    """
    endpoints = edges.toDF("left", "right").where("left != right")
    oriented = endpoints.select(
        F.greatest("left", "right").cast("long"), F.least("left", "right").cast("long")
    )
    edges = _contract_edges(oriented.toDF("child", "parent"))
    while not _is_star_forest(edges):
        previous_edges = edges
        edges = _contract_edges(_shortcut_edges(edges))
        drop_scratch_tables(previous_edges)
    return edges.toDF("node", "root")
