"""Distributed union-find over an edge list, with the forest stored as a DataFrame."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, least

from barwright.llm.frames import stored


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest ID connected to it by ``a``-``b`` edges.

    Roots are omitted from the output. Each iteration merges every tree with its smallest neighbour,
    compresses paths, and keeps the edges that still connect two trees. The number of trees halves
    at least every two iterations. No step collects a whole component in one task: aggregations are
    partial, and Spark splits skewed joins in which one root has many nodes.
    """
    edges = _normalize_edges(edges)
    forest = edges.select(col("a").alias("node"), col("b").alias("root")).limit(0)
    while not edges.isEmpty():
        parents = edges.groupBy(col("a").alias("node")).agg(F.min("b").alias("root"))
        parents = _compress_paths(stored(parents, "parents"))
        forest = stored(
            _replace_with_parents(forest, "root", parents).unionByName(parents),
            "forest",
        )
        edges = _normalize_edges(
            _replace_with_parents(
                _replace_with_parents(edges, "a", parents), "b", parents
            )
        )
    return forest


def _normalize_edges(edges: DataFrame) -> DataFrame:
    oriented = edges.select(greatest("a", "b").alias("a"), least("a", "b").alias("b"))
    return stored(oriented.where(col("a") != col("b")).distinct(), "links")


def _replace_with_parents(df: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its parent, if it has one."""
    return (
        df.join(parents.toDF(column, "parent"), column, "left")
        .withColumn(column, coalesce("parent", column))
        .select(df.columns)
    )


def _compress_paths(parents: DataFrame) -> DataFrame:
    """Point every node at its root by pointer jumping, halving path lengths each iteration."""
    while True:
        observation = Observation()
        grandparents = _replace_with_parents(
            parents.withColumn("former", col("root")), "root", parents
        )
        n_changed = count_if(col("root") != col("former")).alias("moved")
        parents = stored(
            grandparents.observe(observation, n_changed).drop("former"), "parents"
        )
        if not observation.get["moved"]:
            return parents
