"""Classes of nodes that links connect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timeweave.llm.storage import stored
from timeweave.operators.components import connected_components


def linked_classes(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for the ends of ``links``,
    whose first two columns are the ends. Nodes without a link are not returned."""
    a, b = (F.col(c) for c in links.columns[:2])
    ways = F.array(F.struct(a.alias("src"), b.alias("dst")), F.struct(b.alias("src"), a.alias("dst")))
    both = stored(links.where(a != b).select(F.inline(ways)).distinct(), "links")
    classes = connected_components(both.select(F.col("src").alias("node")).distinct(), both)
    return stored(classes, "classes")  # else every reader joins all rounds of the search again
