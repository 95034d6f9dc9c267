"""Connected components of members linked through shared identities.

Links are given as (identity, member) pairs: every member sharing an
identity belongs to one component.  Each member points to a smaller member of
its component.  In every round, members and the members they point to take
the smallest label seen across their identities; then every label is replaced
by the label's own label.  These shortcuts halve the distance to the smallest
member, so the rounds grow with the logarithm of the longest chain.  No pair
list within an identity is ever built, so an identity shared by a third of all
members costs one row per member, not the square.

Each round's labels are checkpointed to the cluster's shared checkpoint
folder so lineage stays short and a lost executor only recomputes a round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pubshare.sources.tables import ensure_checkpoint_dir


def connected_components(links: DataFrame, identity: str = "identity", member: str = "member") -> DataFrame:
    """Label each member with the smallest member of its component.

    ``links`` holds distinct (identity, member) rows; members must be
    non-NULL and orderable.  Returns ``member, component``.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = links.select(F.col(identity).alias("i"), F.col(member).alias("m")).distinct()
    edges = edges.checkpoint(eager=True)
    labels = edges.groupBy("m").agg(F.first("m").alias("c"))
    moved = True
    while moved:
        labelled = edges.join(labels, "m")
        nearest = labelled.groupBy("i").agg(F.min("c").alias("n"))
        seen = labelled.join(nearest, "i")
        lower = (seen.select("m", "n").union(seen.where("n < c").select(F.col("c").alias("m"), "n"))
                 .groupBy("m").agg(F.min("n").alias("c")))
        short = lower.alias("a").join(lower.alias("b"), F.col("a.c") == F.col("b.m")).select("a.m", "b.c")
        new = short.join(labels.withColumnRenamed("c", "old"), "m").select(
            "m", F.least("c", "old").alias("c"), (F.col("c") < F.col("old")).alias("moved"))
        new = new.checkpoint(eager=True)
        moved = not new.where("moved").isEmpty()
        labels = new.select("m", "c")
    return labels.select(F.col("m").alias(member), F.col("c").alias("component"))
