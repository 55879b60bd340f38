"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.common import keep


def components(edges: DataFrame) -> DataFrame:
    """Smallest reachable id for every id that has an edge: columns ``id``, ``root``.

    ``edges`` has two orderable columns ``a``, ``b``; loops and repeated edges are harmless, nulls are dropped.
    Every round hooks each node to its smallest smaller neighbour, follows the hooks to their ends and contracts
    the graph, which at least halves the nodes of each unfinished component. All steps are joins and pre-aggregated
    minima, so no component is ever gathered in one task.
    """
    smaller, larger = F.least("a", "b"), F.greatest("a", "b")
    live = keep(edges.where(F.col("a") != F.col("b")).select(larger.alias("a"), smaller.alias("b")).distinct(), "edges")
    hooks = []
    while not live.isEmpty():
        hook = keep(live.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("up")), "hooks")
        while True:
            above = hook.select(F.col("id").alias("up"), F.col("up").alias("above"))
            moved = hook.join(above, "up")
            if moved.isEmpty():
                break
            hook = keep(hook.join(above, "up", "left").select("id", F.coalesce("above", "up").alias("up")), "hooks")
        hooks.append(hook)
        for end in ("a", "b"):
            to = hook.select(F.col("id").alias(end), "up")
            other = "b" if end == "a" else "a"
            live = live.join(to, end, "left").select(F.coalesce("up", end).alias(end), other)
        live = keep(live.where("a != b").select(larger.alias("a"), smaller.alias("b")).distinct(), "edges")
    if not hooks:
        return live.select(F.col("a").alias("id"), F.col("b").alias("root"))
    # A node hooked in a late round was a root before; walk the rounds backwards so that each map is final.
    final = hooks[-1]
    for hook in reversed(hooks[:-1]):
        top = final.select(F.col("id").alias("up"), F.col("up").alias("top"))
        final = hook.join(top, "up", "left").select("id", F.coalesce("top", "up").alias("up")).unionByName(final)
    roots = final.select(F.col("up").alias("id"), F.col("up").alias("root")).distinct()
    return keep(final.select("id", F.col("up").alias("root")).unionByName(roots), "components")
