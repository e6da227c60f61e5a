"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farepath.llm.frames import written


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest reachable node for every node of ``links`` (a, b): columns node, component.

    Each round a node takes the smallest label around it and then that label's
    own label, so chains shrink by halves. All steps are joins and minima; no
    node's neighbours are gathered.
    """
    both = written(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = written(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "components")
    while True:
        near = (both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        met = labels.join(near, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("met"))
        above = labels.select(F.col("node").alias("met"), F.col("component").alias("top"))
        after = written(met.join(above, "met").select("node", "old", F.col("top").alias("component")), "components")
        labels = after.select("node", "component")
        if after.filter("old <> component").isEmpty():
            return labels
