"""The shipment graph, with locations as nodes and origin-destination pairs as edges."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, expr, monotonically_increasing_id

from freightflow.functions.reshape import explode_to_two_rows
from freightflow.operators.joins import join_on_endpoints, join_lookup
from freightflow.operators.ordering import index_distinct_values
from freightflow.operators.routing import ENDPOINTS
from freightflow.sources.scratch import Saved, save

EDGE_COLUMNS = ("src", "dst")


def add_ordered_ids(
    df: DataFrame, order: Sequence[Column | str], id_column: str
) -> Saved:
    """Add unique ids that increase in ``order``. They are cheaper than ranks, but their values vary between runs."""
    return save(df.orderBy(*order).withColumn(id_column, monotonically_increasing_id()))


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return every edge and its reverse."""
    return edges.select(
        explode_to_two_rows(src=EDGE_COLUMNS, dst=EDGE_COLUMNS[::-1]),
        *edges.drop(*EDGE_COLUMNS).columns,
    )


@dataclass(frozen=True)
class Graph:
    """``nodes`` maps each ``location_code`` to a ``node`` id in code order; ``edges`` link ``src`` to ``dst``.

    Integer ids make downstream shuffles smaller and let Spark aggregate them without sorting.
    """

    nodes: Saved
    edges: DataFrame

    @classmethod
    def of(cls, pairs: Saved) -> "Graph":
        """Build a graph from distinct ``origin`` and ``destination`` pairs, keeping other columns as edge attributes.

        A pair with a null endpoint, or with identical endpoints, adds a node but no edge.
        """
        codes = pairs.frame.select(explode(array(*ENDPOINTS)).alias("location_code"))
        nodes = index_distinct_values(codes, "location_code", "node")
        edges = join_on_endpoints(
            pairs.frame.where("origin <> destination"),
            nodes,
            "location_code",
            ENDPOINTS,
        )
        return cls(
            nodes,
            edges.drop(*ENDPOINTS).withColumnsRenamed(
                {"origin_node": "src", "destination_node": "dst"}
            ),
        )

    def with_codes(self, df: DataFrame, **column_mapping: str) -> DataFrame:
        """Replace ids with location codes, given as ``id_column="code_column"``. Expects one row per ``node``."""
        for id_column, code_column in column_mapping.items():
            codes = self.nodes.renamed(node=id_column, location_code=code_column)
            df = join_lookup(df, codes, [id_column], how="left", spread_by=["node"])
        return df.drop(*column_mapping)

    def name_groups(self, groups: DataFrame, output_column: str) -> DataFrame:
        """Return each ``location_code`` with the smallest code in its ``group``, as ``output_column``, and the group size.

        A ``node`` missing from ``groups`` forms a singleton group.
        """
        members = save(self.nodes.frame.join(groups, "node", "left")).frame
        group_stats = members.groupBy("group").agg(
            expr("min(location_code) AS smallest"), expr("count(*) AS n")
        )
        joined = join_lookup(
            members, save(group_stats), ["group"], how="left", spread_by=["node"]
        )
        return joined.selectExpr(
            "location_code",
            f"coalesce(smallest, location_code) AS {output_column}",
            "coalesce(n, 1) AS n_locations",
        )
