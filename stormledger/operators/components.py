"""Connected components of a graph represented as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormledger.operators.joins import Dimension, lookup
from stormledger.workspace import materialize_with_metric

EDGE_COLUMNS = ("node", "neighbour")


def with_component(
    df: DataFrame, node_col: str, edges: DataFrame, output_col: str = "component"
) -> DataFrame:
    """Add a connected component id to each row, based on the undirected edges (`node`, `neighbour`).

    The id is one of the component's nodes. The graph is contracted separately and the rows are joined
    only once, on their own node, so a component containing most of the rows does not become a hot key.
    """
    labelled = df.withColumn(output_col, F.col(node_col))
    mappings = _contract_graph(edges)
    if not mappings:
        return labelled
    final_mapping = mappings.pop()
    while mappings:
        final_mapping = _map_to_representatives(
            mappings.pop(), "_leader", Dimension.of(final_mapping)
        )
    labelled = lookup(
        labelled, final_mapping.toDF(node_col, "_leader"), node_col, "left"
    )
    return labelled.withColumn(output_col, F.coalesce("_leader", output_col)).drop(
        "_leader"
    )


def _contract_graph(edges: DataFrame) -> list[DataFrame]:
    """Contract all edges and return each iteration's mapping from node (`_member`) to representative (`_leader`).

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node maps to the node with the lowest
    hash among itself and its neighbours, and the edges are relabelled. Rehashing in each iteration shrinks
    the graph by a constant factor on average, so even a long chain takes O(log n) iterations.
    """
    mappings: list[DataFrame] = []
    while True:
        normalized = edges.filter(F.col("node") != F.col("neighbour")).select(
            F.least(*EDGE_COLUMNS), F.greatest(*EDGE_COLUMNS)
        )
        edges, edge_count = materialize_with_metric(
            normalized.toDF(*EDGE_COLUMNS).distinct(), F.count("*")
        )
        if edge_count == 0:
            return mappings

        endpoint = F.explode(F.array(*EDGE_COLUMNS))
        candidates = edges.select(endpoint.alias("_member"), endpoint.alias("choice"))
        representative = F.min_by(
            "choice", F.xxhash64(F.lit(len(mappings)), "choice")
        ).alias("_leader")
        mapping = Dimension.of(candidates.groupBy("_member").agg(representative))
        mappings.append(mapping.rows)
        edges = _map_to_representatives(
            _map_to_representatives(edges, "node", mapping), "neighbour", mapping
        )


def _map_to_representatives(
    df: DataFrame, column: str, mapping: Dimension
) -> DataFrame:
    joined = mapping.renamed(column, "_next").join(df, column, "left")
    return joined.withColumn(column, F.coalesce("_next", column)).select(*df.columns)
