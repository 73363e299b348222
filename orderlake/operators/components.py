"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each node is assigned a leader: the node with the smallest hash among itself and its neighbours.
Contracting nodes into their leaders shrinks any graph, including long chains and stars, by a
constant factor on average, so the number of iterations is logarithmic and the total work is linear.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.workspace import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Find the connected components of a two-column edge list.

    Returns each ``node`` with its component's smallest node (``least``) and node count (``size``).
    """
    graph_df = edges_df.toDF("node", "other").unionByName(
        edges_df.toDF("other", "node")
    )
    graph_df = materialize(graph_df, "graph")
    levels: list[DataFrame] = []
    while not levels or not graph_df.isEmpty():
        leaders_df = materialize(_choose_leaders(graph_df, seed=len(levels)), "leaders")
        graph_df = materialize(_contract_edges(graph_df, leaders_df), "graph")
        levels.append(leaders_df)

    labels_df = levels.pop()
    for level_df in reversed(levels):
        labels_df = level_df.join(
            labels_df.toDF("leader", "final"), "leader", "left"
        ).select("node", F.coalesce("final", "leader").alias("leader"))
    labels_df = materialize(labels_df, "labels")
    components_df = labels_df.groupBy("leader").agg(
        F.min("node").alias("least"), F.count("*").alias("size")
    )
    # AQE can split a giant component's skewed partition only if both join sides are reshuffled.
    return labels_df.join(materialize(components_df, "components"), "leader").drop(
        "leader"
    )


def _choose_leaders(graph_df: DataFrame, seed: int) -> DataFrame:
    def build_rank_key(column: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), column).alias("rank"), F.col(column).alias("id")
        )

    min_hash_node = F.min(F.least(build_rank_key("node"), build_rank_key("other")))
    return graph_df.groupBy("node").agg(min_hash_node["id"].alias("leader"))


def _contract_edges(graph_df: DataFrame, leaders_df: DataFrame) -> DataFrame:
    """Map both endpoints of each edge to their leaders, then drop self-loops and duplicates."""
    return (
        graph_df.join(leaders_df, "node")
        .join(leaders_df.toDF("other", "other_leader"), "other")
        .select(F.col("leader").alias("node"), F.col("other_leader").alias("other"))
        .filter(F.col("node") != F.col("other"))
        .distinct()
    )
