"""Distributed connected components using the large-star/small-star method (Kiveris et al. 2014)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnotnull, when

from halfstar.llm.batches import gather
from halfstar.llm.tables import stage
from halfstar.operators.lookup import attach
from halfstar.storage.scratch import discard
from halfstar.storage.sized import Sized

LINKS = "node bigint, root bigint"
LINK_BYTES_PER_TASK = 16 << 20


def connected_components(edges_df: DataFrame) -> Sized:
    """Map each ``node`` to the smallest node in its component (``root``). Roots get no row.

    ``edges_df`` holds the endpoints of each edge in ``node`` and ``root``, in either order. The
    edge count never grows, and every step is materialized. A long path converges in a logarithmic
    number of iterations.
    """
    staged = stage(edges_df.select("node", "root"))
    coalesced_df = staged.rows.coalesce(staged.n_bytes // LINK_BYTES_PER_TASK + 1)
    edges = _materialize_and_release(
        coalesced_df.mapInArrow(_contract_to_stars, LINKS), staged
    )
    while True:
        min_neighbors = stage(
            edges.rows.groupBy("node").agg(F.min("root").alias("lowest"))
        )
        is_forest = min_neighbors.n_rows == edges.n_rows
        if not is_forest:
            # Small-star: connect each node's smaller neighbors to its minimum neighbor.
            endpoint = when(col("root") == col("lowest"), col("node")).otherwise(
                col("root")
            )
            joined_df = attach(edges.rows, {"node": min_neighbors})
            small_star_df = joined_df.select(
                endpoint.alias("node"), col("lowest").alias("root")
            )
            edges = _materialize_and_release(
                small_star_df.distinct(), edges, min_neighbors
            )
            min_neighbors = stage(
                edges.rows.groupBy("node").agg(F.min("root").alias("lowest"))
            )

        # Large-star: connect each node's larger neighbors to its minimum neighbor.
        root_lookup = min_neighbors.derive(
            min_neighbors.rows.withColumnRenamed("node", "root")
        )
        large_star_df = attach(
            edges.rows.select("node", "root"), {"root": root_lookup}
        ).select(
            "node",
            coalesce("lowest", "root").alias("root"),
            isnotnull("lowest").alias("moved"),
        )
        edges = _materialize_and_release(
            large_star_df, edges, min_neighbors, moved=count_if("moved")
        )
        if is_forest and not edges.totals["moved"]:
            return edges.select("node", "root")


def with_roots(rows: DataFrame, roots: Sized) -> DataFrame:
    """Left join ``roots`` on ``node`` to add ``root``. Unmatched nodes are their own root."""
    return rows.join(roots.rows, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def local_connected_components(endpoints: np.ndarray) -> dict[str, np.ndarray]:
    """Compute ``connected_components`` in memory from a ``(2, n_edges)`` array of endpoints."""
    nodes, endpoints = np.unique(endpoints, return_inverse=True)
    roots = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    is_non_root = nodes[roots] != nodes
    return {"node": nodes[is_non_root], "root": nodes[roots[is_non_root]]}


def _materialize_and_release(rows: DataFrame, *superseded: Sized, **totals) -> Sized:
    staged = stage(rows, **totals)
    for table in superseded:
        discard(table)
    return staged


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract the edges within a partition into stars, preserving connected components."""
    for table in gather(batches, LINK_BYTES_PER_TASK):
        yield pa.record_batch(
            local_connected_components(
                np.stack([column.to_numpy() for column in table.columns])
            )
        )
