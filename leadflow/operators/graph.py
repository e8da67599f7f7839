"""Connected components of entities linked through shared keys.

Entities that share a key value are linked; a key never becomes a list of
entity pairs. Each round, every key takes the smallest label among its
entities (a grouped min with a map-side partial step, so a key shared by a
huge number of entities is still cheap) and every entity takes the smallest
label among its keys. A pointer-jumping step (label := label of label)
shortens long chains. Labels only decrease and stay inside the component,
so at the fixed point every entity carries its component's smallest id.

Lineage is cut every round with a reliable checkpoint in the folder named by
`spark.checkpoint.dir`.

Both sides of every join grow with the number of nodes, so the joins ask for a
sorted merge. Spark guesses the size of a few columns from the size of the
compressed file they came from, and would send millions of labels through its
driver to broadcast them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.session import ensure_checkpoint_dir


def smaller_labels(members: DataFrame, labels: DataFrame) -> DataFrame:
    """(node, label) after one round over the (node, key) `members`."""
    key_min = members.join(labels.hint("merge"), "node").groupBy("key").agg(F.min("label").alias("kl"))
    node_min = members.join(key_min.hint("merge"), "key").groupBy("node").agg(F.min("kl").alias("nl"))
    hooked = labels.join(node_min.hint("merge"), "node", "left").select(
        "node", F.least("label", F.coalesce("nl", "label")).alias("label"))
    parent = hooked.select(F.col("node").alias("label"), F.col("label").alias("pl"))
    return hooked.join(parent.hint("merge"), "label", "left").select(
        "node", F.least("label", F.coalesce("pl", "label")).alias("label"))


def connected_components(members: DataFrame, node: str = "node", key: str = "key",
                         max_rounds: int = 100) -> DataFrame:
    """(node, key) memberships -> (node, component) with component = smallest node id.

    Every node of `members` appears once; a node alone on its keys is its own
    component. Raises if the labels are still changing after `max_rounds`.
    """
    spark = members.sparkSession
    ensure_checkpoint_dir(spark)
    m = members.select(F.col(node).alias("node"), F.col(key).alias("key")).distinct().checkpoint()
    labels = m.select("node").distinct().withColumn("label", F.col("node")).checkpoint()
    for _ in range(max_rounds):
        jumped = smaller_labels(m, labels).checkpoint()
        changed = (jumped.alias("n").join(labels.alias("o").hint("merge"), "node")
                   .where(F.col("n.label") != F.col("o.label")).limit(1).count())
        labels = jumped
        if changed == 0:
            return labels.select(F.col("node").alias(node), F.col("label").alias("component"))
    raise RuntimeError(f"components did not converge in {max_rounds} rounds")
