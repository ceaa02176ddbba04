"""Distributed connected components, computed without collecting the graph to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions.columns import alias_columns
from loanbook.llm.frames import store_small


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column edge list with the smallest node in its ``component``.

    Each component's smallest node is omitted. In each iteration, the edge from a node to its parent
    (its smallest neighbour) is shortcut to the grandparent, and every other edge is rewired to the
    parents of its endpoints (based on Liu and Tarjan, 2019). Path lengths halve, and high-degree
    nodes need only aggregations and joins, which Spark can split across tasks.
    """
    endpoints = alias_columns(
        node=F.greatest(*pairs_df.columns), lower=F.least(*pairs_df.columns)
    )
    edges_df = pairs_df.select(*endpoints).filter("node != lower")
    while True:
        parents_df = store_small(
            edges_df.groupBy("node").agg(F.min("lower").alias("parent")), "parents"
        )
        joined_df = edges_df.join(parents_df, "node").join(
            parents_df.toDF("lower", "above"), "lower", "left"
        )
        is_parent_edge = F.col("lower") == F.col("parent")
        src = F.when(is_parent_edge, F.col("node")).otherwise(F.col("parent"))
        dst = F.coalesce("above", "lower")
        edges_df = store_small(
            joined_df.filter(src != dst)
            .groupBy(*alias_columns(node=F.greatest(src, dst), lower=F.least(src, dst)))
            .agg(
                F.bool_or(~is_parent_edge | F.col("above").isNotNull()).alias("moved")
            ),
            "edges",
        )
        if not edges_df.filter("moved").count():
            return edges_df.select("node", F.col("lower").alias("component"))
