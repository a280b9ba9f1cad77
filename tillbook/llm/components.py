"""Distributed connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.tasks import materialise


def find_component_roots(input_edges: DataFrame) -> DataFrame:
    """Given edges (`a`, `b`), return each `node` with its `root`, the smallest node in its component.

    Root nodes are omitted. In each iteration, every node takes its smallest neighbour as its parent, shortcuts to
    its grandparent, and moves its other edges to its parent, halving paths until only star graphs remain (Liu and
    Tarjan, "Simple Concurrent Labeling Algorithms for Connected Components", 2019). Parents are computed with
    partial aggregation and materialised before the joins, so Spark can split partitions skewed by high-degree nodes.
    """
    a, b = F.col("a"), F.col("b")
    edges = materialise(
        input_edges.filter(a != b).select(
            F.greatest(a, b).alias("high"), F.least(a, b).alias("low")
        )
    )
    while True:
        parents = materialise(edges.groupBy("high").agg(F.min("low").alias("parent")))
        with_parents = edges.join(parents, "high").join(
            parents.toDF("low", "low_parent"), "low", "left"
        )
        src = F.when(F.col("low") == F.col("parent"), F.col("high")).otherwise(
            F.col("parent")
        )
        dst = F.coalesce("low_parent", "low")
        changed = (F.col("low") != F.col("parent")) | F.col("low_parent").isNotNull()
        grouped_edges = with_parents.groupBy(
            F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
        )
        edges = materialise(
            grouped_edges.agg(F.bool_or(changed).alias("moved")).filter(
                F.col("high") != F.col("low")
            )
        )
        if edges.filter("moved").isEmpty():
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
