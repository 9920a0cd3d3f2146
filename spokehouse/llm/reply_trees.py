"""Depth-first ordering of messages in reply trees of any size or depth."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    shiftright,
    stack,
)

from spokehouse.operators.keyed import null_safe_join
from spokehouse.operators.sequences import SkewSafeWindow
from spokehouse.workspace import IterationState, materialize


def compute_depth_first_order(replies: DataFrame) -> DataFrame:
    """Compute each message's ``position`` in a preorder traversal, visiting replies oldest first.

    ``replies`` has ``conv_id``, ``message`` (0, 1, ... in time order) and ``parent`` (an earlier
    message, or null for the root). Conversations without branches are already in order and are
    omitted from the result.

    An Euler tour enters and exits each message once, and each step's successor can be derived from
    the first reply and next sibling. Pointer jumping then counts the entries after each step, in a
    logarithmic number of passes with unique join keys (Tarjan and Vishkin, 1985).
    """
    has_branches = bool_or(col("parent") != col("message") - 1)
    sizes = replies.groupBy("conv_id").agg(
        count("*").alias("size"), has_branches.alias("branches")
    )
    trees = materialize(
        null_safe_join(replies, sizes.filter("branches"), ["conv_id"]), "reply-trees"
    )
    if trees.isEmpty():
        return trees.select("conv_id", "message", col("message").alias("position"))

    state = IterationState(replies.sparkSession, "walk")
    metric_exprs = {"open": count("next")}
    steps, metrics = state.step(_build_euler_tour(trees), **metric_exprs)
    while metrics["open"]:
        steps, metrics = state.step(_jump_pointers(steps), **metric_exprs)
    return steps.filter(col("step") % 2 == 0).select(
        "conv_id",
        shiftright("step", 1).alias("message"),
        (col("size") - col("entries")).alias("position"),
    )


def _build_euler_tour(trees: DataFrame) -> DataFrame:
    """Build the tour as steps linked by ``next``. Step 2m enters message m and 2m + 1 exits it."""
    sibling_window = SkewSafeWindow(
        ["conv_id", "parent"], ["message"], next_values={"sibling": col("message")}
    )
    first_replies = trees.groupBy("conv_id", "parent").agg(F.min("message"))
    first_replies = first_replies.toDF("conv_id", "message", "reply")
    linked = null_safe_join(
        sibling_window.over(trees), first_replies, ["conv_id", "message"], "left"
    )
    entry_step = 2 * col("message")
    exit_step = 2 * col("message") + 1
    entry_successor = coalesce(2 * col("reply"), exit_step)
    exit_successor = coalesce(2 * col("sibling"), 2 * col("parent") + 1)
    one = lit(1).cast("long")
    zero = lit(0).cast("long")
    stacked = stack(
        lit(2), entry_step, entry_successor, one, exit_step, exit_successor, zero
    )
    return linked.select("conv_id", "size", stacked.alias("step", "next", "entries"))


def _jump_pointers(steps: DataFrame) -> DataFrame:
    """Point each step at its successor's successor, summing the messages entered in ``entries``."""
    successors = steps.select("conv_id", "step", "next", "entries")
    successors = successors.toDF("conv_id", "next", "beyond", "more")
    advanced = null_safe_join(
        steps.filter(isnotnull("next")), successors, ["conv_id", "next"]
    ).withColumns({"next": col("beyond"), "entries": col("entries") + col("more")})
    return steps.filter(isnull("next")).unionByName(advanced.drop("beyond", "more"))
