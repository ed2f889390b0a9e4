"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of steps grows
logarithmically with path length, and no step increases the edge count. Edges always point from the larger
node, ``high``, to the smaller node, ``low``.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rentmart.operators.joins import lookup_join
from rentmart.sources.scratch import IterationCheckpoint


def _smallest_neighbours(edges: DataFrame, node_alias: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_alias)).agg(
        F.min(edges.low).alias("smallest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` node with that node's smallest neighbour, if it has a smaller one."""
    return lookup_join(edges, _smallest_neighbours(edges, "low"), "low").selectExpr(
        "high", "coalesce(smallest, low) AS low", "smallest IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its smallest neighbour and reconnect its other smaller neighbours to that neighbour."""
    return lookup_join(
        edges, _smallest_neighbours(edges, "high"), "high", "inner"
    ).selectExpr(
        "if(low = smallest, high, low) AS high",
        "smallest AS low",
        "low != smallest AS moved",
    )


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, identified by the component's smallest node.

    ``edge_list`` has two columns. Edge direction and duplicates are ignored.
    """
    node_pairs = edge_list.toDF("a", "b").filter("a != b")
    edges = IterationCheckpoint(
        node_pairs.selectExpr("greatest(a, b) AS high", "least(a, b) AS low").distinct()
    )
    steps = cycle((_large_star, _small_star))
    unchanged_steps = 0
    while unchanged_steps < 2:
        edges.advance(
            next(steps)(edges.rows)
            .groupBy("high", "low")
            .agg(F.max("moved").alias("moved"))
        )
        unchanged_steps = (
            unchanged_steps + 1 if edges.rows.filter("moved").isEmpty() else 0
        )
    roots = edges.rows.selectExpr("low AS node", "low AS component").distinct()
    return edges.rows.selectExpr("high AS node", "low AS component").unionByName(roots)
