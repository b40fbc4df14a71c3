"""Connected components by randomised contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradewatch.operators.joins import lookup_join
from gradewatch.session import materialize


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its ``root`` from ``labels``, if it has one."""
    joined = lookup_join(
        df.withColumn("member", F.col(column)), labels, ["member"], "left"
    )
    return joined.withColumn(column, F.coalesce("root", column)).select(*df.columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node (``member``) of the edge list (``a``, ``b``) to its component's ``root``.

    Each iteration relabels every node to the node with the lowest hash among itself and its
    neighbours, then rewrites the edges. This shrinks any graph, even a long chain, by a constant
    fraction, so it takes O(log n) progressively cheaper iterations. No single task has to collect
    an entire component.
    """
    edges = materialize(edges.select("a", "b").filter("a != b").distinct())
    label_history = []
    while not edges.isEmpty():
        endpoints = F.explode(F.array("a", "b"))
        pairs = edges.withColumn("member", endpoints).select(
            "member", endpoints.alias("choice")
        )
        rank = F.xxhash64(F.lit(len(label_history)), "choice")
        labels = materialize(
            pairs.groupBy("member").agg(F.min_by("choice", rank).alias("root"))
        )
        contracted = _relabel_nodes(
            _relabel_nodes(edges, "a", labels), "b", labels
        ).filter("a != b")
        canonical = contracted.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )
        edges = materialize(canonical.distinct())
        label_history.append(labels)

    roots = label_history.pop() if label_history else edges.toDF("member", "root")
    for labels in reversed(label_history):
        resolved = _relabel_nodes(labels.toDF("node", "target"), "target", roots)
        roots = materialize(resolved.toDF("member", "root"))
    return roots
