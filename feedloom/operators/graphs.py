"""Connected components and PageRank as DataFrame joins, checkpointed to shared storage to truncate lineage."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.operators.joins import lookup_join
from feedloom.workspace import ScratchSpace, materialize

# PageRank iterations between checkpoints. They run as one query and so reuse one shuffle of the edges.
_CHECKPOINT_INTERVAL = 5


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return every `source`-`target` edge and its reverse, in a single pass."""
    forward = F.struct("source", "target")
    backward = F.struct(
        F.col("target").alias("source"), F.col("source").alias("target")
    )
    return edges.select(
        F.inline(F.array(forward, backward)), *edges.drop("source", "target").columns
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a `component` label for every `node` that has an undirected edge to another node.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): nodes merge into the neighbour
    with the lowest hash until no edges remain. Each level removes a constant fraction of the nodes, so even
    a long chain takes a logarithmic number of levels. The label is an arbitrary node of the component.
    """
    with ScratchSpace(edges.sparkSession) as scratch:
        edges = scratch.save(_simplify_edges(edges))
        levels: list[DataFrame] = []
        while not levels or not edges.isEmpty():
            merge_targets = scratch.save(_find_merge_targets(edges, seed=len(levels)))
            edges = scratch.save(
                _simplify_edges(
                    _relabel_nodes(
                        _relabel_nodes(edges, "source", merge_targets),
                        "target",
                        merge_targets,
                    )
                )
            )
            levels.append(merge_targets)

        labels = levels.pop()
        for merge_targets in reversed(levels):
            labels = _relabel_nodes(merge_targets, "component", labels)
        return materialize(labels, "components")


def page_rank(
    edges: DataFrame,
    save: Callable[[DataFrame], DataFrame],
    cliques: DataFrame | None = None,
    iterations: int = 10,
    damping: float = 0.85,
) -> DataFrame:
    """Compute the weighted PageRank `score` of every `node` in an undirected graph.

    `edges` has `source`, `target` and `weight`, with each edge listed in both directions. `cliques` has one
    row per `clique` and `node`; all members of a clique are also linked to each other with weight 1. `save`
    materializes a DataFrame and returns the stored copy, which truncates the lineage.
    """

    def aggregate_contributions(contributions: DataFrame | None) -> DataFrame:
        """Sum each node's `inflow` and `total` edge weight, where each source contributes `unit` per unit of weight."""
        links = (
            edges.withColumn("unit", F.lit(0.0))
            if contributions is None
            else lookup_join(edges, contributions, "source")
        )
        inflows = links.selectExpr(
            "target AS node", "weight * unit AS inflow", "weight"
        )
        if cliques is not None:
            inflows = inflows.union(
                _compute_clique_contributions(cliques, contributions)
            )
        return inflows.groupBy("node").agg(
            F.sum("inflow").alias("inflow"), F.sum("weight").alias("total")
        )

    nodes = save(aggregate_contributions(None))
    uniform_score = 1 / max(nodes.count(), 1)
    new_score = (1 - damping) * uniform_score + damping * F.col("inflow")

    scores = nodes.withColumn("score", F.lit(uniform_score))
    for iteration in range(iterations):
        # Clique contributions re-read the scores, so checkpoint every iteration when there are cliques.
        if iteration and (cliques is not None or iteration % _CHECKPOINT_INTERVAL == 0):
            scores = save(scores)
        scores = aggregate_contributions(
            scores.selectExpr("node AS source", "score / total AS unit")
        ).withColumn("score", new_score)
    return scores.select("node", "score")


def _compute_clique_contributions(
    cliques: DataFrame, contributions: DataFrame | None
) -> DataFrame:
    """Return each member's inflow (the clique total minus its own contribution) and weight (one per other member)."""
    members = cliques.withColumnRenamed("node", "source")
    members = (
        members.withColumn("unit", F.lit(0.0))
        if contributions is None
        else lookup_join(members, contributions, "source")
    )
    totals = members.groupBy("clique").agg(
        F.sum("unit").alias("units"), F.count("*").alias("size")
    )
    return lookup_join(members, totals, "clique").selectExpr(
        "source", "units - unit", "size - 1"
    )


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    endpoints = F.least("source", "target").alias("source"), F.greatest(
        "source", "target"
    ).alias("target")
    return edges.filter("source <> target").select(*endpoints).distinct()


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Find each node's merge target by taking two hops towards the lowest hash, which halves the number of levels."""

    def hash_node(node_col: str):
        return F.struct(
            F.xxhash64(F.lit(seed), node_col).alias("hash"),
            F.col(node_col).alias("node"),
        )

    min_hash_node = F.min(F.least(hash_node("source"), hash_node("target")))["node"]
    first_hop = (
        add_reverse_edges(edges)
        .groupBy(F.col("source").alias("node"))
        .agg(min_hash_node.alias("component"))
    )
    return _relabel_nodes(first_hop, "component", first_hop)


def _relabel_nodes(df: DataFrame, node_col: str, labels: DataFrame) -> DataFrame:
    """Replace each node in `node_col` with its component from `labels`, leaving unmatched nodes unchanged."""
    label_lookup = labels.select(
        F.col("node").alias(node_col), F.col("component").alias("_label")
    )
    return (
        lookup_join(df, label_lookup, node_col, "left")
        .withColumn(node_col, F.coalesce("_label", node_col))
        .drop("_label")
    )
