"""Connected components of a graph with integer node ids."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from wardlens.llm.frames import stage_small_table
from wardlens.operators.joins import lookup


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, the smallest reachable node id.

    ``edge_list`` has two columns of node ids. Large-star and small-star steps (Kiveris et al.,
    2014) alternate until every component is a star, which takes about log n iterations. They use
    only min aggregations and joins, so no node's adjacency list is ever collected.
    """
    edges = stage_small_table(_canonicalize_edges(edge_list))
    while not _is_star_forest(edges):
        edges = stage_small_table(_small_star(_large_star(edges)))
    roots = edges.select(col("low").alias("high"), "low").distinct()
    return edges.union(roots).toDF("node", "component")


def spanning_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a task's local edges to at most one per node, preserving connected components."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = np.arange(len(nodes))
    low, high = np.sort(endpoints.reshape(2, -1), axis=0)
    while (low != high).any():
        np.minimum.at(roots, high, low)
        while (roots[roots] != roots).any():
            roots = roots[roots]
        low, high = np.minimum(roots[low], roots[high]), np.maximum(
            roots[low], roots[high]
        )
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return nodes[non_roots], nodes[roots[non_roots]]


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient each edge from ``high`` to ``low``, dropping self-loops and duplicates."""
    pairs = edges.toDF("one", "other").where(col("one") != col("other"))
    return pairs.select(
        greatest("one", "other").alias("high"), least("one", "other").alias("low")
    ).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = lookup(edges, _min_neighbours(edges).toDF("low", "lowest"), "low")
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = lookup(edges, _min_neighbours(edges), "high")
    node = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return _canonicalize_edges(joined.select(node, "lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("edges")
    )
    return degrees.where((col("is_high") == 1) & (col("edges") > 1)).count() == 0
