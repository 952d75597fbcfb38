"""Distributed connected components using the alternating large-star/small-star algorithm."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caselake.llm.work import Workspace


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("smallest"))


def _is_forest_of_stars(edges: DataFrame) -> bool:
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("edges")
    )
    return degrees.filter("is_child = 1 AND edges > 1").count() == 0


def connected_components(input_edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Return each ``node`` with its ``component``, the smallest node it is connected to. Root nodes are omitted.

    ``input_edges`` has the columns ``a`` and ``b``. The number of iterations is logarithmic in the component size.
    Neighbours are only aggregated or joined, never collected into a list, so node degree is not limited.
    """
    edges = input_edges.filter("a != b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent")
    )
    edges = workspace.store(edges.distinct())
    while not _is_forest_of_stars(edges):
        min_parents = workspace.store(_min_parents(edges))
        large_star = edges.join(
            min_parents.withColumnRenamed("node", "parent"), "parent", "left"
        )
        large_star = large_star.select(
            "node", F.coalesce("smallest", "parent").alias("parent")
        )
        child = F.when(F.col("parent") == F.col("smallest"), F.col("node")).otherwise(
            F.col("parent")
        )
        small_star = (
            large_star.join(_min_parents(large_star), "node")
            .select(child, "smallest")
            .toDF("node", "parent")
        )
        previous_edges = edges
        edges = workspace.store(small_star.distinct())
        workspace.release(previous_edges, min_parents)
    return edges.withColumnRenamed("parent", "component")
