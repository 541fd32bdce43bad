"""Test that node values propagated along edges in each iteration are broadcast only if the table is very small."""

import pytest

from freightflow.graph.propagation import OutEdges
from freightflow.session import setting
from freightflow.sources.scratch import BROADCAST_BYTES_KEY, save
from tests.helpers import rows


@pytest.mark.parametrize(("n_values", "is_shuffled"), [(10, False), (900, True)])
def test_values_above_per_iteration_broadcast_threshold_are_shuffled(
    spark, capsys, n_values, is_shuffled
):
    columns = (
        "if(id % 2 = 0, 0, id % 997) AS src",
        "id % 50 AS dst",
        "nullif(id % 3, 0) AS days",
    )
    edges = spark.range(20_000).selectExpr(*columns)
    node_values = save(spark.range(n_values).selectExpr("id AS node", "-id AS label"))
    with setting(spark, BROADCAST_BYTES_KEY, "50000"):
        assert node_values.is_small
        joined = OutEdges(edges).join(node_values)
    joined.explain()
    assert ("SortMergeJoin" in capsys.readouterr().out) == is_shuffled
    assert rows(joined) == rows(
        edges.join(node_values.renamed(node="src").frame, "src")
    )
