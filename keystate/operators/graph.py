"""Connected components of a bipartite membership graph.

People are linked when they share a group, transitively.  Rather than
materialising every pair of people in a group, the graph is kept bipartite
(person -- group) and labels are propagated through the groups:

1. each group takes the smallest label of its members;
2. each person takes the smallest label of its groups (the candidate);
3. hooking: the owner of a person's current label also takes the candidate,
   so whole label trees move at once;
4. pointer jumping: a person adopts the label of its label's owner.

Labels are always ids from the same component and only decrease; at the
fixpoint every person's label is at most its neighbours' and its label
owner's, so a component shares one label, its smallest id.

Rounds repeat until no label changes.  Each round is a few joins and
aggregations on distributed tables, written once with a per-person
``changed`` flag; the driver only checks whether any flag is set.  Every round's labels are written to the shared working folder and
read back: that cuts lineage (a lost executor recomputes from the last round,
not from the start) and also resets the optimizer's size estimates, which a
checkpoint would carry over and square on every round of self-joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keystate.session import fresh_dir


def _step(e: DataFrame, labels: DataFrame) -> DataFrame:
    """Propagation through the groups, hooking of label owners, one pointer jump."""
    group_label = e.join(labels, "n").groupBy("g").agg(F.min("label").alias("gl"))
    via_groups = e.join(group_label, "g").groupBy("n").agg(F.min("gl").alias("cand"))
    stepped = labels.join(via_groups, "n", "left").select(
        "n", F.least(F.col("label"), F.coalesce("cand", F.col("label"))).alias("label")
    )
    hooks = labels.join(via_groups, "n").groupBy(F.col("label").alias("n")).agg(F.min("cand").alias("hook"))
    stepped = stepped.join(hooks, "n", "left").select(
        "n", F.least(F.col("label"), F.coalesce("hook", F.col("label"))).alias("label")
    )
    owner = stepped.select(F.col("n").alias("label"), F.col("label").alias("jump"))
    return stepped.join(owner, "label", "left").select(
        "n", F.least(F.col("label"), F.coalesce("jump", F.col("label"))).alias("label")
    )


def connected_components(edges: DataFrame, node: str = "person", group: str = "family") -> DataFrame:
    """``node, component`` where component is the smallest node id in its component.

    ``edges`` holds one row per (node, group) membership.  Labels only ever
    decrease, so the rounds stop once a round changes none; there is no round
    limit.
    """
    spark = edges.sparkSession
    root = fresh_dir(spark, "components")

    def cut(df: DataFrame, name: str) -> DataFrame:
        path = f"{root}/{name}"
        df.write.parquet(path)
        return spark.read.parquet(path)

    e = cut(edges.select(F.col(node).alias("n"), F.col(group).alias("g")).distinct(), "edges")
    labels = cut(e.select("n").distinct().withColumn("label", F.col("n")), "round-0")
    i = 0
    while True:
        i += 1
        stepped = _step(e, labels).join(labels.withColumnRenamed("label", "old"), "n")
        flagged = cut(stepped.select("n", "label", (F.col("label") != F.col("old")).alias("changed")), f"round-{i}")
        labels = flagged.select("n", "label")
        if flagged.where("changed").limit(1).count() == 0:
            break
    return labels.select(F.col("n").alias(node), F.col("label").alias("component"))
