"""Select conversations from reply trees using only DataFrame operations.

A message has a ``tree_id``, a ``message_id``, the ``parent_id`` it replies to, a ``role``, a ``text`` and
a ``score``. A branch is a root-to-leaf path. Ancestors are resolved by pointer jumping, so a tree of depth d
needs log2(d) self-joins. These shuffle ids rather than text, which is joined once at the end.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinetally.llm.frames import clean_text_column
from cinetally.operators.ranking import first_row_per_key, top_k_per_group
from cinetally.store.scratch import materialize, materialize_steps

BRANCH_COLUMNS = ["branch", "leaf_id", "branch_score"]


def to_reply_chains(conversations: DataFrame) -> DataFrame:
    """Convert ``conv_id``, ``turn``, ``role`` and ``text`` rows to messages that each reply to the previous one.

    Null roles and texts become empty strings. Duplicate rows are kept, ties on turn are ordered by role and
    then text, and null turns sort last. Rows with a null ``conv_id`` form one conversation.
    """
    turns = conversations.select(
        "conv_id",
        "turn",
        clean_text_column("role").alias("role"),
        clean_text_column().alias("text"),
    )
    turn_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    row_number = F.row_number().over(turn_window)
    return turns.withColumn("message_id", row_number).select(
        F.col("conv_id").alias("tree_id"),
        "message_id",
        F.nullifzero(F.col("message_id") - 1).alias("parent_id"),
        "role",
        "text",
        F.lit(0.0).alias("score"),
    )


def select_top_branches(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """Return the messages on each tree's top ``per_tree`` branches, ranked by mean score.

    Each row has the ``tree_id``, the 1-based ``branch`` rank, its ``leaf_id`` and ``branch_score``, and
    the message's ``position`` (0 at the root), ``message_id``, ``role`` and ``text``.

    Ties go to the longer branch, then to the lower leaf id. Null and NaN scores count as 0. A message whose
    parent is missing is a root. Messages with a null id or a cycle in their ancestry are excluded.
    Duplicate ids resolve to the highest-scoring row. Messages with a null ``tree_id`` form one tree.
    """
    # Wrap the tree id in a struct to make the join key null-safe.
    keyed_messages = messages.filter(F.isnotnull("message_id")).select(
        F.struct("tree_id").alias("tree"),
        F.col("message_id").alias("node"),
        "parent_id",
        F.coalesce(
            F.nanvl(F.col("score").cast("double"), F.lit(0.0)), F.lit(0.0)
        ).alias("score"),
        "role",
        "text",
    )
    dedup_order = [F.desc("score"), "parent_id"]
    nodes = first_row_per_key(
        keyed_messages.drop("role", "text"), ["tree", "node"], dedup_order
    )
    paths = materialize_steps(
        messages.sparkSession, lambda: _select_top_paths(nodes, per_tree), "paths"
    )
    contents = first_row_per_key(
        keyed_messages, ["tree", "node"], [*dedup_order, "role", "text"]
    )
    return paths.join(contents, ["tree", "node"]).select(
        "tree.tree_id",
        *BRANCH_COLUMNS,
        "position",
        F.col("node").alias("message_id"),
        "role",
        "text"
    )


def _select_top_paths(nodes: DataFrame, per_tree: int) -> DataFrame:
    jump_tables = _build_jump_tables(nodes)
    parents = jump_tables[0].select("tree", F.col("ancestor").alias("node")).distinct()
    leaves = (
        jump_tables[-1]
        .filter(F.isnull("ancestor"))
        .join(parents, ["tree", "node"], "left_anti")
    )
    branches = leaves.withColumn("branch_score", F.col("score") / F.col("length"))
    top_branches = top_k_per_group(
        branches, ["tree"], [F.desc("branch_score"), F.desc("length"), "node"], per_tree
    )
    paths = top_branches.select(
        "tree",
        "node",
        F.col("place").alias("branch"),
        F.col("node").alias("leaf_id"),
        "branch_score",
        (F.col("length") - 1).alias("position"),
    )

    # Expand leaves into full paths, longest jump first, by adding each node's ancestor 2**level steps up.
    for level, jump_table in reversed(list(enumerate(jump_tables[:-1]))):
        ancestor = F.struct(
            F.col("ancestor").alias("node"),
            (F.col("position") - 2**level).alias("position"),
        )
        node_and_ancestor = F.inline(F.array(F.struct("node", "position"), ancestor))
        paths = (
            paths.join(jump_table.select("tree", "node", "ancestor"), ["tree", "node"])
            .select("tree", *BRANCH_COLUMNS, node_and_ancestor)
            .filter(F.col("position") >= 0)
        )
    return paths


def _build_jump_tables(nodes: DataFrame) -> list[DataFrame]:
    """Build jump tables, where table k holds each node's ``ancestor`` 2**k steps up, or null past the root.

    Each table also holds the ``length`` and total ``score`` of the traversed path. In the last table, only
    paths that lead into a cycle still have a non-null ancestor.
    """
    initial_length = F.lit(1).cast("bigint").alias("length")
    base_table = nodes.select(
        "tree", "node", F.col("parent_id").alias("ancestor"), "score", initial_length
    )
    jump_tables = [materialize(base_table, "jumps")]
    unresolved_count = jump_tables[-1].filter(F.isnotnull("ancestor")).count()
    while unresolved_count:
        paths = jump_tables[-1]
        ancestor_paths = paths.toDF(
            "tree", "ancestor", "next_ancestor", "more_score", "more_length"
        )
        extended_paths = (
            paths.filter(F.isnotnull("ancestor"))
            .join(ancestor_paths, ["tree", "ancestor"], "left")
            .select(
                "tree",
                "node",
                "next_ancestor",
                F.col("score") + F.zeroifnull("more_score"),
                F.col("length") + F.zeroifnull("more_length"),
            )
        )
        jump_tables.append(
            materialize(
                paths.filter(F.isnull("ancestor")).union(extended_paths), "jumps"
            )
        )
        remaining_count = jump_tables[-1].filter(F.isnotnull("ancestor")).count()
        unresolved_count = remaining_count if remaining_count < unresolved_count else 0
    return jump_tables
