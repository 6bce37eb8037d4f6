"""Connected components of a graph held as an edge DataFrame.

Minimum-label propagation with pointer jumping: each node starts with its own id as label; every
round a node takes the smallest label among itself and its neighbours, then jumps to the label of
its label. Labels only decrease, so the round in which the label sum stops changing is the fixed
point, where every node carries the smallest id of its component. Pointer jumping makes long
chains converge in a logarithmic number of rounds.

Each round is a pair of equi-joins and one aggregate. The lowered labels are checkpointed before
the jump, so both of its sides are dealt anew and adaptive execution can split the label that a
giant component shares. Checkpoints lie in the shared checkpoint folder: they keep the plan short
and survive executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """``nodes(node bigint)`` and ``edges(src bigint, dst bigint)`` to ``(node, component)``,
    where ``component`` is the smallest node id reachable from ``node``. Raises ``RuntimeError``
    when labels still change after ``max_rounds`` rounds."""
    both = (edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
            .where(F.col("src") != F.col("dst")).distinct()).checkpoint(eager=True)
    labels = nodes.select("node").distinct().withColumn("label", F.col("node")).checkpoint(eager=True)
    previous = _label_sum(labels)
    for _ in range(max_rounds):
        offers = both.join(labels, both["src"] == labels["node"]).select(both["dst"].alias("node"), "label")
        lowered = labels.unionByName(offers).groupBy("node").agg(F.min("label").alias("label")).checkpoint(eager=True)
        labels = jump_labels(lowered).checkpoint(eager=True)
        current = _label_sum(labels)
        if current == previous:
            return labels.withColumnRenamed("label", "component")
        previous = current
    raise RuntimeError(f"component labels still change after {max_rounds} rounds")


def jump_labels(labels: DataFrame) -> DataFrame:
    """Give every node of ``labels(node, label)`` the label of its label."""
    target = labels.select(F.col("node").alias("t_node"), F.col("label").alias("t_label"))
    return labels.join(target, F.col("label") == F.col("t_node")).select("node", F.col("t_label").alias("label"))


def _label_sum(labels: DataFrame):
    return labels.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]
