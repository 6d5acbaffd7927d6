"""Community detection on bipartite graphs by label propagation, with cost linear in the number of edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct, xxhash64

from spendmart.operators.joins import lookup_join, apply_lookups
from spendmart.sources.scratch import materialize


def bipartite_communities(
    edges: DataFrame, num_iterations: int = 3, resolution: float = 4.0
) -> DataFrame:
    """Return ``(node, community)`` for the nodes in the first column of a materialized DataFrame of distinct edges.

    Each of these nodes starts in its own community, and the two sides are then updated alternately. A node joins the
    community with the highest neighbour count minus ``resolution`` times the count expected by chance. This penalty
    stops one community from absorbing the rest (Barber and Clark, 2009). Every edge contributes a vote in every
    update, and neighbour pairs are never generated.
    """
    edges = edges.toDF("first", "second")
    num_edges = max(edges.count(), 1)
    labels = edges.groupBy("first").agg(
        col("first").alias("community"), count("*").alias("degree")
    )
    for src_col, dst_col in [("first", "second"), ("second", "first")] * num_iterations:
        degree_shares = labels.groupBy("community").agg(
            (F.sum("degree") / num_edges).alias("share")
        )
        labelled_edges = lookup_join(edges, labels.drop("degree"), src_col)
        votes = materialize(
            labelled_edges.groupBy(dst_col, "community").count(), "votes"
        )
        degrees = votes.groupBy(dst_col).agg(F.sum("count").alias("degree"))
        # Round to whole votes so that near ties break the same way for all nodes, which lets small communities merge.
        modularity_gain = F.round(
            col("count") - resolution * col("degree") * col("share")
        )
        best_community = max_by(
            "community", struct(modularity_gain, xxhash64("community"))
        )
        enriched_votes = apply_lookups(
            votes, [(degree_shares, "community", "inner"), (degrees, dst_col, "inner")]
        )
        labels = materialize(
            enriched_votes.groupBy(dst_col, "degree").agg(
                best_community.alias("community")
            ),
            "communities",
        )
    return labels.select(col("first").alias("node"), "community")
