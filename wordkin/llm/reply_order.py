"""Compute the depth-first order of reply trees without collecting a conversation into one task.

An Euler tour (Tarjan and Vishkin, 1985) has one enter event and one exit event per message, each
pointing to its predecessor. Pointer jumping over these events gives every message's position and
depth in a logarithmic number of shuffles, with at most two rows per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordkin.operators.ranking import with_global_row_number
from wordkin.runtime.scratch import checkpoint_with_metrics


def _build_euler_tour_events(tree: DataFrame) -> DataFrame:
    """Build each message's enter event (``2 * message``) and exit event (``2 * message + 1``)."""
    siblings = with_global_row_number(tree, ["conv_id", "parent", "message"], "rank")
    prev_siblings = siblings.selectExpr(
        "rank + 1 AS rank", "struct(conv_id, parent, message) AS elder"
    )
    last_children = tree.groupBy(F.col("parent").alias("message")).agg(
        F.max("message").alias("last")
    )
    has_prev_sibling = (
        "elder IS NOT NULL AND elder.conv_id <=> conv_id AND elder.parent <=> parent"
    )
    enter_expr = f"2 * message, if({has_prev_sibling}, 2 * elder.message + 1, 2 * parent), 1L, 0L"
    exit_expr = "2 * message + 1, coalesce(2 * last + 1, 2 * message), 0L, 1L"
    return (
        siblings.join(prev_siblings, "rank", "left")
        .join(last_children, "message", "left")
        .selectExpr(
            f"stack(2, {enter_expr}, {exit_expr}) AS (event, before, n_entered, n_left)"
        )
    )


def compute_depth_first_order(tree: DataFrame) -> DataFrame:
    """Return ``(message, position, depth)`` for a materialized ``(conv_id, message, parent)`` tree.

    Position and depth are zero-based, and each message precedes its replies (preorder). Siblings,
    including a conversation's root messages, are ordered by message number, which must be unique
    and non-negative.
    """
    events = _build_euler_tour_events(tree)
    while True:
        events, metrics = checkpoint_with_metrics(events, n_open="count(before)")
        if not metrics["n_open"]:
            return events.filter("event % 2 = 0").selectExpr(
                "event div 2 AS message",
                "n_entered - 1 AS position",
                "n_entered - n_left - 1 depth",
            )
        # Give finished events unique, non-matching keys to avoid skew from null keys.
        count_cols = "n_entered", "n_left"
        successors = events.selectExpr(
            "coalesce(before, -1 - event) AS key", "event", *count_cols
        )
        predecessors = events.selectExpr("event AS key", "before", *count_cols)
        events = (
            successors.unionByName(predecessors, allowMissingColumns=True)
            .groupBy("key")
            .agg(F.max("event"), F.max("before"), *map(F.sum, count_cols))
            .toDF("key", *events.columns)
            .filter("event IS NOT NULL")
            .drop("key")
        )
