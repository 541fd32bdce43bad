"""Location centrality: PageRank weighted by the freight shipped between locations.

Every node starts with the same *base* residual, held in the ``pending`` column. In each iteration, a node
adds its residual to its score and propagates a damped share along its out-edges. Nodes with a negligible
residual are inactive, so later iterations only process the few that have not converged.

If no residual exceeds a fraction ``e`` of the base, every score is within ``e`` of its limit, and
normalizing the scores to sum to 1 leaves them within ``2e / (1 - e)`` of the exact PageRank.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, expr, when

from freightflow.graph.network import Graph
from freightflow.graph.propagation import OutEdges
from freightflow.operators.joins import join_lookup
from freightflow.operators.lanes import aggregate_loaded_legs
from freightflow.sources.scratch import Saved, save
from freightflow.sources.tables import read_table

STEPS_PER_CHECKPOINT = 5


def pagerank(
    shipments: DataFrame, damping: float = 0.85, max_error: float = 0.01
) -> DataFrame:
    """Compute each location's PageRank ``score``. Scores sum to 1, each with a relative error within ``max_error``."""
    graph = Graph.of(save(aggregate_loaded_legs(shipments)))
    edges = OutEdges(_build_transition_weights(graph, damping))
    tolerance = max_error / (2 + max_error)
    state = graph.nodes.frame.selectExpr("node", "0D AS score", "1D AS pending")
    base = max_residual = total_score = 1.0
    while graph.nodes.n_rows and max_residual > tolerance * base:
        checkpoint = save(
            _run_pagerank_steps(
                edges, state, graph.nodes.n_rows, negligible=tolerance * base / 2
            ),
            total=F.sum("score"),
            mean=avg("pending"),
            extremes=array(F.min("pending"), F.max("pending")),
        )
        # Normalization cancels out the base, so the mean residual can be subtracted from it directly.
        total_score, mean_residual = (
            checkpoint.measures["total"],
            checkpoint.measures["mean"],
        )
        base -= mean_residual
        state = checkpoint.frame.withColumn("pending", col("pending") - mean_residual)
        max_residual = max(
            abs(extreme - mean_residual) for extreme in checkpoint.measures["extremes"]
        )
    normalized = state.select("node", (col("score") / total_score).alias("score"))
    return graph.with_codes(normalized, node="location_code").select(
        "location_code", "score"
    )


def _build_transition_weights(graph: Graph, damping: float) -> DataFrame:
    """Return each edge's damped ``share`` of its source's outgoing weight, plus self-loops that retain node state."""
    edges = save(graph.edges).frame
    out_weights = save(edges.groupBy("src").agg(expr("sum(weight) AS sent")))
    edges_with_totals = join_lookup(edges, out_weights, ["src"], spread_by=["dst"])
    self_loops = graph.nodes.frame.selectExpr(
        "node AS src", "node AS dst", "0D AS share"
    )
    return self_loops.union(
        edges_with_totals.select("src", "dst", damping * col("weight") / col("sent"))
    )


def _run_pagerank_steps(
    edges: OutEdges, state: DataFrame, n_nodes: int, negligible: float
) -> DataFrame:
    """Run ``STEPS_PER_CHECKPOINT`` iterations, processing only the active nodes and the nodes they reach."""
    is_active = F.abs("pending") > negligible
    is_self_loop = col("src") == col("dst")
    propagated = when(is_active, col("pending")).otherwise(0.0)
    message_columns = [
        col("dst").alias("node"),
        when(is_self_loop, col("score") + propagated).otherwise(0.0).alias("score"),
        when(is_self_loop, col("pending") - propagated)
        .otherwise(propagated * col("share"))
        .alias("pending"),
    ]
    should_send = is_active | is_self_loop
    sums = [F.sum(name).alias(name) for name in ("score", "pending")]

    frontier = state.where(is_active)
    for _ in range(STEPS_PER_CHECKPOINT):
        messages = (
            edges.join(Saved(frontier, n_nodes))
            .where(should_send)
            .select(message_columns)
        )
        frontier = messages.groupBy("node").agg(*sums)
    return state.where(~is_active).unionByName(messages).groupBy("node").agg(*sums)


def location_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how central each location is in the freight network."""
    return pagerank(read_table(spark, data_dir, "shipments"))
