"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The edge count never grows, and the number of iterations is logarithmic in the size of the largest
component. Each iteration is materialized to truncate lineage and limit the cost of executor loss.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmood.operators.joins import join_lookup
from cellmood.sources.storage import materialize


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its connected ``component``.

    A component is identified by its minimum node id. That node is omitted from the output.
    """
    df = pairs_df.toDF("a", "b").filter("a != b")
    edges_df = materialize(
        df.selectExpr("greatest(a, b) AS high", "least(a, b) AS low").distinct()
    )
    while not _is_star_forest(edges_df):
        edges_df = materialize(_large_star(materialize(_small_star(edges_df))))
    return edges_df.toDF("node", "component")


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum id among them."""
    joined_df = join_lookup(edges_df, _get_min_neighbours(edges_df, "high"), ["high"])
    return joined_df.selectExpr(
        "if(low = smallest, high, low) AS high", "smallest AS low"
    ).distinct()


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum id among the node and its neighbours."""
    joined_df = join_lookup(
        edges_df, _get_min_neighbours(edges_df, "low"), ["low"], "left"
    )
    return joined_df.selectExpr("high", "coalesce(smallest, low) AS low").distinct()


def _get_min_neighbours(edges_df: DataFrame, key: str) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low")).toDF(key, "smallest")


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has no other neighbour."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, high, true, low, false) AS (node, is_high)"
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        F.expr("count(1) > 1 AND max(is_high) AS is_unsettled")
    )
    return nodes_df.filter("is_unsettled").count() == 0
