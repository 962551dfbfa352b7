"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwell.operators.joins import join_summary
from meterwell.reporting import observe_counts
from meterwell.scratch import scratch_path
from meterwell.sources.tables import write_table


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the smallest id in its component.

    Root nodes are omitted from the output. The number of iterations is logarithmic in the longest path, and
    a node's neighbours are never collected in one place.
    """
    src, dst = edge_list.columns
    node = F.col("node")
    root = F.col("root")
    min_neighbour = F.col("lowest")
    edges = edge_list.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    ).filter(node > root)
    while True:
        edges = _materialise_edges(edges)
        neighbourhoods = (
            edges.select(
                F.explode(F.array(node, root)).alias("centre"), root.alias("lowest")
            )
            .groupBy(F.col("centre").alias("root"))
            .agg(F.min(min_neighbour).alias("lowest"), F.count("*").alias("degree"))
        )
        neighbourhoods, counts = observe_counts(
            neighbourhoods, unsettled=(min_neighbour < root) & (F.col("degree") > 1)
        )
        # Large-star: connect each node's larger neighbours to its minimum neighbour.
        edges_with_min = join_summary(edges, neighbourhoods, ["root"], spread_by="node")
        if not counts.get["unsettled"]:
            return edges
        edges = _materialise_edges(
            edges_with_min.select(node, min_neighbour.alias("root"))
        )
        # Small-star: connect each node and its smaller neighbours to the minimum among them.
        edges_with_min = join_summary(
            edges,
            edges.groupBy(node).agg(F.min(root).alias("lowest")),
            ["node"],
            spread_by="root",
        )
        edges = edges_with_min.select(
            F.when(root == min_neighbour, node).otherwise(root).alias("node"),
            min_neighbour.alias("root"),
        )


def _materialise_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate the edges and write them to a scratch table.

    Unlike a checkpoint, a table also resets Spark's size estimate, which each join would otherwise square.
    """
    return write_table(edges.distinct(), scratch_path(edges.sparkSession, "edges"))
