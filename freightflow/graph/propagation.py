"""Iterative message passing along graph edges.

Every iteration is saved to the shared checkpoint directory, so query plans stay short and a lost executor
costs at most one iteration. Loops run until convergence, with no iteration limit.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, count_if, expr, inline, lit, struct

from freightflow.operators.joins import SALT_COLUMN, HotKeys, join_lookup
from freightflow.session import setting
from freightflow.sources.scratch import Saved, save, save_as_table

STEPS_WITHOUT_SHORTCUTS = 15
# Each iteration would rebroadcast its values, so the broadcast size limit is split across this many iterations.
STEPS_PER_BROADCAST = 32
EDGES_PER_TASK = 4_000_000


class OutEdges:
    """Edges prepared for repeated joins with the values of their source nodes."""

    def __init__(self, edges: DataFrame):
        checkpoint = save(edges)
        self.edges = checkpoint.frame
        self.n_edges = checkpoint.n_rows

    def join(self, node_values: Saved) -> DataFrame:
        """Join each edge to its source's row in ``node_values``, which is keyed by ``node``."""
        sources = node_values.renamed(node="src")
        if sources.may_broadcast(times=STEPS_PER_BROADCAST):
            return self.edges.join(sources.for_join, "src")
        hot_keys, adjacency = self._partitioned
        joined = adjacency.join(
            hot_keys.replicate(sources.frame).hint("merge"), ["src", SALT_COLUMN]
        )
        return joined.select(
            "src", inline("_edges"), *sources.frame.drop("src").columns
        )

    @cached_property
    def _partitioned(self) -> tuple[HotKeys, DataFrame]:
        """The hot keys and adjacency lists, partitioned and sorted once. Hot keys are salted into multiple lists.

        Later joins shuffle only the node values, and explode only the lists of sources that have a value.
        """
        spark = self.edges.sparkSession
        hot_keys = HotKeys.of(self.edges, ["src"])
        n_partitions = max(
            spark.sparkContext.defaultParallelism, self.n_edges // EDGES_PER_TASK
        )
        # A checkpoint preserves its partitioning only if it was planned with adaptive query execution disabled.
        with setting(spark, "spark.sql.adaptive.enabled", "false"):
            salted = hot_keys.scatter(self.edges, ["dst"]).repartition(
                n_partitions, "src", SALT_COLUMN
            )
            edge = struct(*self.edges.drop("src").columns)
            adjacency = salted.groupBy("src", SALT_COLUMN).agg(
                collect_list(edge).alias("_edges")
            )
            return (
                hot_keys,
                save(adjacency.sortWithinPartitions("src", SALT_COLUMN)).frame,
            )


def propagate_min_labels(
    edges: OutEdges,
    labels: DataFrame,
    message: Column,
    *,
    within: Sequence[str] = (),
    labels_are_nodes: bool = False,
) -> DataFrame:
    """Propagate labels along the edges until every ``node`` has the minimum ``label`` that can reach it.

    ``message`` computes a candidate label from an edge and its source's label; nulls are ignored. Only nodes
    whose label just improved send messages. ``within`` names columns of ``labels`` that identify independent
    searches. With ``labels_are_nodes``, pointer jumping starts after ``STEPS_WITHOUT_SHORTCUTS`` iterations:
    each node also receives the label of its label, so long chains converge in far fewer iterations.
    """
    state = save(labels.withColumn("is_fresh", lit(True)), n_fresh=count_if("is_fresh"))
    n_steps = 0
    while n_active := state.measures["n_fresh"]:
        n_steps += 1
        active_edges = edges.join(state.where("is_fresh", n_active))
        candidates = active_edges.select(
            *within, col("dst").alias("node"), message.alias("label")
        )
        current = state.frame.selectExpr(*within, "node", "label", "label AS before")
        save_state = save
        if labels_are_nodes and n_steps > STEPS_WITHOUT_SHORTCUTS:
            lookup = state.select("node AS before", "label")
            current = join_lookup(
                current.drop("label"), lookup, ["before"], spread_by=["node"]
            )
            save_state = save_as_table
        min_labels = (
            current.unionByName(candidates, allowMissingColumns=True)
            .groupBy(*within, "node")
            .agg(
                expr("min(label) AS label"),
                expr("min(label) IS DISTINCT FROM min(before) AS is_fresh"),
            )
        )
        state = save_state(
            min_labels.where("label IS NOT NULL"), n_fresh=count_if("is_fresh")
        )
    return state.frame.drop("is_fresh")
