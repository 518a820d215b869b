"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from adtally.operators.joins import lookup_join
from adtally.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one row per `node` of the undirected edges (`a`, `b`), labelled with its `component`.

    Each iteration merges every node into the node with the smallest hash among itself and its
    neighbours. The graph shrinks by a constant factor each time, so even a long chain takes a
    logarithmic number of iterations. Joins are salted to handle skew from high-degree nodes and
    giant components. Self-loops are ignored.
    """
    edges = materialize(_normalise_edges(edges))
    mappings = []
    while not edges.isEmpty():
        mappings.append(materialize(_choose_representatives(edges, seed=len(mappings))))
        edges = materialize(_contract_edges(edges, mappings[-1]))

    # Propagate labels back from the smallest graph so that each mapping is joined only once.
    labels = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        joined = lookup_join(mapping, labels.toDF("component", "final"), ["component"])
        final_component = coalesce("final", "component").alias("component")
        labels = materialize(joined.select("node", final_component))
    return labels


def _normalise_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return edges.filter("a != b").select(*endpoints).distinct()


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    def sort_key(endpoint: str) -> Column:
        return struct(
            xxhash64(lit(seed), endpoint).alias("rank"), col(endpoint).alias("node")
        )

    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        least(sort_key("a"), sort_key("b")).alias("offer"),
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("component"))


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = lookup_join(
            edges, mapping.toDF(endpoint, f"new_{endpoint}"), [endpoint]
        )
    return _normalise_edges(edges.select("new_a", "new_b").toDF("a", "b"))
