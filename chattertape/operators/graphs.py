"""Iterative algorithms on undirected graphs, implemented with joins and aggregations.

``edges`` has one row per edge, with its endpoints in columns ``a`` and ``b``. Intermediate results
are checkpointed to ``checkpoint_dir`` to truncate lineage and survive executor loss.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattertape.operators.joins import join_skewed_lookup
from chattertape.sources.folders import stash

# Number of PageRank iterations run as one Spark job between convergence checks.
_STEPS_PER_JOB = 10
_MAX_JOBS = 100


def _with_min_neighbor(edges: DataFrame, node_col: str) -> DataFrame:
    """Add ``least``: the minimum neighbor smaller than the node in ``node_col``, or null."""
    min_neighbors = edges.groupBy(F.col("node").alias(node_col)).agg(
        F.min("root").alias("least")
    )
    return join_skewed_lookup(edges, min_neighbors, node_col, "left")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has no other edge."""
    endpoints = edges.select(F.posexplode(F.array("node", "root")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), F.count("*").alias("links")
    )
    return degrees.filter((F.col("side") == 0) & (F.col("links") > 1)).isEmpty()


def connected_components(edges: DataFrame, checkpoint_dir: str) -> DataFrame:
    """Map each connected ``node`` to its ``root``, the smallest node in its component.

    Roots have no row of their own. Uses the large-star/small-star algorithm of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014): each iteration roughly halves path
    lengths, and a high-degree node's neighbors are reduced to their minimum rather than collected.
    """
    oriented_cols = [
        F.greatest("a", "b").alias("node"),
        F.least("a", "b").alias("root"),
    ]
    links = stash(
        edges.filter(F.col("a") != F.col("b")).select(oriented_cols), checkpoint_dir
    )
    while not _is_star_forest(links):
        large_star = _with_min_neighbor(links, "root")
        large_star = large_star.select(
            "node", F.coalesce("least", "root").alias("root")
        ).distinct()
        child = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
            F.col("root")
        )
        small_star = (
            _with_min_neighbor(large_star, "node")
            .select(child, "least")
            .toDF("node", "root")
        )
        links = stash(small_star.distinct(), checkpoint_dir)
    return links


def _rank_step(contribs: DataFrame, teleport: float, damping: float) -> DataFrame:
    """Sum each node's incoming contributions and extrapolate by the Chebyshev weight ``boost``."""
    state_aggs = [
        F.expr(f"max(if(node = target, {name}, NULL)) AS {name}")
        for name in ("rank", "earlier", "boost", "next_boost")
    ]
    incoming = contribs.groupBy("target").agg(
        F.expr(f"sum(rank * share) + {teleport}D AS pushed"), *state_aggs
    )
    return incoming.selectExpr(
        "target AS node",
        "earlier + boost * (pushed - earlier) AS rank",
        "rank AS earlier",
        "next_boost AS boost",
        f"1 / (1 - {damping**2 / 4}D * next_boost) AS next_boost",
        "abs(pushed - rank) AS residual",
    )


def page_rank(
    edges: DataFrame,
    checkpoint_dir: str,
    damping: float = 0.85,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Return each connected ``node`` with its ``neighbors`` count and PageRank by edge ``weight``.

    The ``rank`` values sum to 1, with an L1 error below ``tolerance``. An undirected graph has a
    real spectrum, so Chebyshev semi-iteration applies (Golub and Varga, 1961). It needs about a
    third as many shuffles as plain power iteration.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, not {damping}")
    both_directions = F.array(
        F.struct(F.col("a").alias("node"), F.col("b").alias("target")),
        F.struct(F.col("b").alias("node"), F.col("a").alias("target")),
    )
    directed_edges = stash(
        edges.select(F.inline(both_directions), "weight"), checkpoint_dir
    )
    nodes = directed_edges.groupBy("node").agg(
        F.count("*").alias("neighbors"), F.sum("weight").alias("total")
    )
    num_nodes, total_weight = nodes.agg(F.count("*"), F.sum("total")).first()
    if not num_nodes:
        return nodes.select("node", "neighbors", F.lit(0.0).alias("rank"))

    # Zero-weight self-loops carry each node's state into the next iteration. This avoids a
    # second join, which would double the query plan on every iteration.
    share = damping * F.col("weight") / F.col("total")
    edge_shares = directed_edges.join(nodes, "node").select("node", "target", share)
    self_loops = nodes.select("node", "node", F.lit(0.0))
    transitions = stash(
        edge_shares.union(self_loops).toDF("node", "target", "share"), checkpoint_dir
    )

    teleport = (1 - damping) / num_nodes
    initial_rank = teleport + damping * F.col("total") / total_weight
    ranks = nodes.withColumns(
        {
            "rank": initial_rank,
            "earlier": initial_rank,
            "boost": F.lit(1.0),
            "next_boost": F.lit(2 / (2 - damping**2)),
        }
    )
    for _ in range(_MAX_JOBS):
        for _ in range(_STEPS_PER_JOB):
            ranks = _rank_step(ranks.join(transitions, "node"), teleport, damping)
        ranks = stash(ranks, checkpoint_dir)
        # The residual bounds the error of the last iteration's input ranks.
        if ranks.agg(F.sum("residual")).first()[0] < tolerance * (1 - damping):
            return nodes.join(ranks, "node").selectExpr(
                "node", "neighbors", "earlier AS rank"
            )
    raise RuntimeError(f"PageRank did not come within {tolerance}")
