"""Connected components."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windsift.operators.joins import join_dimension
from windsift.storage.scratch import materialize

# Both sides of each join are as large as the graph, so use few salts; adaptive execution handles any remaining skew.
_SALTS = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to the minimum node of its component, `root`. The roots themselves get no row.

    `edges` has non-null endpoint columns `a` and `b` of any orderable type. Uses the alternating
    large-star, small-star algorithm (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014).
    Path lengths halve on each iteration, and no step collects a node's full adjacency list.
    """
    links = materialize(_links(edges, F.col("a"), F.col("b")), "links")
    while not _is_star_forest(links):
        links = materialize(
            _small_star(materialize(_large_star(links), "links")), "links"
        )
    return links


def _links(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    oriented_df = df.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    return oriented_df.filter(F.col("node") != F.col("root")).distinct()


def _min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours_df = _min_neighbours(links).withColumnRenamed("node", "root")
    joined_df = join_dimension(
        links, min_neighbours_df, ["root"], "left", spread=["node"], salts=_SALTS
    )
    return joined_df.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined_df = join_dimension(
        links, _min_neighbours(links), ["node"], spread=["root"], salts=_SALTS
    )
    relinked_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return _links(joined_df, relinked_node, F.col("least"))


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node that links to a root has degree 1."""
    endpoints_df = links.unpivot([], ["node", "root"], "end", "id")
    degrees_df = endpoints_df.groupBy("id").agg(
        F.count("*").alias("n"), F.bool_or(F.col("end") == "node").alias("has_root")
    )
    return degrees_df.filter(F.col("has_root") & (F.col("n") > 1)).isEmpty()
