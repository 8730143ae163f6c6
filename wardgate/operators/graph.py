"""Connected components and PageRank. Each iteration is materialized, so executor loss reruns at most one."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    struct,
    when,
)

from wardgate.operators.lookup import lookup
from wardgate.sources.scratch import materialize, release


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy(col("high").alias("node")).agg(F.min("low").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the lower endpoint of each edge with that node's smallest lower neighbour, if it has one."""
    return lookup(edges, _min_neighbours(edges), {"node": col("low")}).select(
        "high",
        coalesce("smallest", "low").alias("low"),
        isnotnull("smallest").alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to the smallest of them."""
    is_rewired = col("low") != col("smallest")
    return (
        lookup(edges, _min_neighbours(edges), {"node": col("high")}, "inner")
        .groupBy(
            when(is_rewired, col("low")).otherwise(col("high")).alias("high"),
            col("smallest").alias("low"),
        )
        .agg(bool_or(col("moved") | is_rewired).alias("moved"))
    )


def find_component_roots(
    edges: DataFrame, node_column: str, component_column: str
) -> DataFrame:
    """Map each non-root node in ``edges`` (two id columns) to its root, the smallest id in its component.

    Uses the alternating star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). Each iteration roughly halves the length of a path, without adding edges or
    collecting any node's neighbours.
    """
    stars = materialize(
        edges.select(
            greatest(*edges.columns).alias("high"), least(*edges.columns).alias("low")
        )
        .filter(col("high") != col("low"))
        .withColumn("moved", lit(True))
    )
    while not stars.filter("moved").isEmpty():
        previous = stars
        stars = materialize(_small_star(_large_star(stars)))
        release(previous)
    return stars.select(
        col("high").alias(node_column), col("low").alias(component_column)
    )


def connected_components(
    nodes: DataFrame,
    edges: DataFrame,
    id_column: str,
    component_column: str,
    size_column: str = "size",
) -> DataFrame:
    """Label each node with the smallest id and the size of its component. ``edges`` has two id columns."""
    labels = find_component_roots(edges, id_column, component_column)
    sizes = labels.groupBy(component_column).agg((count("*") + 1).alias(size_column))
    labelled = lookup(nodes, labels, id_column).withColumn(
        component_column, coalesce(component_column, id_column)
    )
    return lookup(labelled, sizes, component_column).fillna(1, size_column)


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute weighted PageRank over ``edges`` (source, target, weight), starting from uniform scores.

    Returns ``node``, ``weight_in``, ``weight_out`` and ``score``. The scores of dangling nodes (no
    outgoing edges) are redistributed across all nodes, so the scores always sum to 1.
    """
    edges = materialize(edges)
    endpoints = array(
        struct(
            col("source").alias("node"),
            lit(0).alias("weight_in"),
            col("weight").alias("weight_out"),
        ),
        struct(
            col("target").alias("node"),
            col("weight").alias("weight_in"),
            lit(0).alias("weight_out"),
        ),
    )
    nodes = materialize(
        edges.select(inline(endpoints))
        .groupBy("node")
        .agg(
            F.sum("weight_in").alias("weight_in"),
            F.sum("weight_out").alias("weight_out"),
        )
    )
    node_count = nodes.count()
    if node_count == 0:
        return nodes.withColumn("score", lit(0.0))
    transitions = materialize(
        lookup(edges, nodes, {"node": col("source")}, "inner").select(
            "source",
            "target",
            (damping * col("weight") / col("weight_out")).alias("share"),
        )
    )

    # A score is the sum of incoming contributions plus a uniform base score. The base score comes from the
    # rank mass not propagated along edges, so a single sum observed during the write determines it.
    contributions = nodes.select("node", lit(0.0).alias("arrived"))
    base_score = 1 / node_count
    for iteration in range(iterations):
        score = coalesce("arrived", lit(0.0)) + base_score
        previous = contributions
        observation = Observation()
        contributions = materialize(
            lookup(transitions, previous, {"node": col("source")})
            .groupBy(col("target").alias("node"))
            .agg(F.sum(score * col("share")).alias("arrived"))
            .observe(observation, F.sum("arrived").alias("total"))
        )
        base_score = (1 - observation.get["total"]) / node_count
        if iteration > 0:
            release(previous)
    return (
        lookup(nodes, contributions, "node")
        .withColumn("score", coalesce("arrived", lit(0.0)) + base_score)
        .drop("arrived")
    )
