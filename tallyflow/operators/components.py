"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014).

Each iteration links nodes to the minimum node in their neighbourhood, until every component is a
star. A chain converges in a number of iterations logarithmic in its length, and the edge count
never grows. No component is ever collected into a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.operators.ordered import MergeableAggregate, with_window_aggregates
from tallyflow.operators.skew import SplitWindow
from tallyflow.sources.scratch import Iterations


def connected_components(links: DataFrame) -> DataFrame:
    """Label each linked `node` in a two-column edge list with its `component`'s minimum node."""
    src, dst = (F.col(name) for name in links.columns)
    checkpointer = Iterations(links.sparkSession, "components")
    edges = checkpointer.advance(
        links.where(src != dst)
        .select(F.greatest(src, dst).alias("node"), F.least(src, dst).alias("other"))
        .distinct()
    )
    while not _is_star_forest(edges):
        symmetric_edges = edges.select(
            _explode_edges(("node", "other"), ("other", "node"))
        )
        node_window = SplitWindow.salted(symmetric_edges, ["node"], ["other"])
        edges = checkpointer.advance(
            _small_star(_large_star(symmetric_edges, node_window), node_window)
        )
    roots = edges.select(F.col("other").alias("node"), "other").distinct()
    return edges.unionByName(roots).withColumnRenamed("other", "component")


def _large_star(symmetric_edges: DataFrame, node_window: SplitWindow) -> DataFrame:
    """Link each node's larger neighbours to the minimum node in its neighbourhood."""
    return (
        _with_min_neighbour(symmetric_edges, node_window)
        .where(F.col("other") > F.col("node"))
        .select(F.col("other").alias("node"), F.col("least").alias("other"))
    )


def _small_star(edges: DataFrame, node_window: SplitWindow) -> DataFrame:
    """Link each node and its smaller neighbours to the minimum node among them."""
    return (
        _with_min_neighbour(edges.distinct(), node_window)
        .select(_explode_edges(("node", "least"), ("other", "least")))
        .where(F.col("node") != F.col("other"))
        .distinct()
    )


def _with_min_neighbour(edges: DataFrame, node_window: SplitWindow) -> DataFrame:
    return with_window_aggregates(
        edges,
        node_window,
        overall={"least": MergeableAggregate(F.min, F.least("node", "other"))},
    )


def _explode_edges(*column_pairs: tuple[str, str]) -> Column:
    """Explode each row into one edge per pair of column names."""
    columns = (name for pair in column_pairs for name in pair)
    return F.stack(F.lit(len(column_pairs)), *columns).alias("node", "other")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every source node has exactly one outgoing edge and no incoming edges."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "other")).alias("end", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.min("end").alias("end"), F.count("end").alias("degree")
    )
    return degrees.where((F.col("end") == 0) & (F.col("degree") > 1)).isEmpty()
