"""Connected components of a graph represented as a DataFrame of edges.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", ICDE 2020). Each iteration ranks nodes by a reseeded hash, maps every node to the
lowest-ranked of itself and its neighbours, and drops the resulting self-loops. The graph shrinks by
a constant factor per iteration regardless of topology, so even a long chain converges in O(log n)
iterations.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unitbook.operators.joins import join_parent
from unitbook.storage.scratch import materialise, materialised


@materialised
def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` labels for the undirected edges ``(a, b)``.

    Each component is identified by one of its nodes. Nodes with no edge to another are omitted.
    High-degree nodes and large components are distributed across tasks. Contraction runs on the
    cluster until no edges remain, regardless of graph size.
    """
    mappings = []
    edges = materialise(_normalise_edges(edges))
    for seed in count():
        mappings.append(materialise(_choose_representatives(edges, seed)))
        edges = materialise(_contract_edges(edges, mappings[-1]))
        if edges.isEmpty():
            break

    labels = mappings.pop().toDF("node", "component")
    for mapping in reversed(mappings):
        parents = labels.toDF("representative", "component")
        labels = join_parent(
            mapping, parents, "representative", "left", row_id="node"
        ).select("node", F.coalesce("component", "representative").alias("component"))
    return labels


def _normalise_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return edges.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    # The first iteration ranks by node id, so a star centred on its lowest id contracts in one step.
    rank_a, rank_b = (
        F.xxhash64(F.lit(seed), name) if seed else F.col(name) for name in ("a", "b")
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.when(rank_a <= rank_b, F.col("a")).otherwise(F.col("b")).alias("candidate"),
        F.least(rank_a, rank_b).alias("rank"),
    )
    return candidates.groupBy("node").agg(
        F.min_by("candidate", "rank").alias("representative")
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    mapped = join_parent(edges, representatives.toDF("a", "new_a"), "a", row_id="b")
    mapped = join_parent(
        mapped, representatives.toDF("b", "new_b"), "b", row_id="a", keys_of=edges
    )
    return _normalise_edges(
        mapped.select(F.col("new_a").alias("a"), F.col("new_b").alias("b"))
    )
