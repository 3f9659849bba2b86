"""Connected components by alternating large-star and small-star steps.

Each step is an aggregation and a join, so no task holds a whole component or a node's whole
neighbourhood. See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.llm.layout import store


def find_connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each non-root `node` in an edge list to its `root`, the smallest node in its component."""
    endpoints_df = pairs_df.toDF("one", "other").filter("one != other")
    edges_df = endpoints_df.selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS root"
    )
    edges_df = store(edges_df, "edges")
    while True:
        min_neighbours_df = store(_get_min_neighbours(edges_df), "lowest-neighbours")
        # Large-star: relink each node from its smaller neighbour to that one's minimum neighbour.
        joined_df = edges_df.join(
            min_neighbours_df.toDF("root", "lowest"), "root", "left"
        )
        root_changed = F.col("lowest").isNotNull().alias("moved")
        root = F.coalesce("lowest", "root").alias("root")
        edges_df = store(joined_df.select("node", root, root_changed), "edges")
        if (
            edges_df.filter("moved").isEmpty()
            and edges_df.count() == min_neighbours_df.count()
        ):
            return edges_df.drop("moved")
        edges_df = store(_small_star(edges_df), "edges")


def _get_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("lowest"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to its minimum neighbour."""
    source_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined_df = edges_df.join(_get_min_neighbours(edges_df), "node")
    return joined_df.select(
        source_node.alias("node"), F.col("lowest").alias("root")
    ).distinct()
