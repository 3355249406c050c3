"""Tests for chat formatting and reply trees. All chat turns are synthetic."""

import math
from random import Random

import pytest
from pyspark.sql import functions as F

from cinetally.llm.chat import ChatTemplate, format_reply_trees
from cinetally.llm.reply_trees import to_reply_chains, select_top_branches
from tests.builders import frame
from tests.compare import assert_rows, get_physical_plan
from tests.llm.corpus import EDGE_CASE_TEXTS

MESSAGE_SCHEMA = "tree_id string, message_id bigint, parent_id bigint, role string, text string, score double"
TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def rank_paths(messages):
    parents, scores = (
        {message[1]: message[field] for message in messages} for field in (2, 5)
    )
    paths = [[leaf] for leaf in parents.keys() - parents.values()]
    for path in paths:
        while parents[path[0]] is not None:
            path.insert(0, parents[path[0]])
    return sorted(
        paths,
        key=lambda path: (
            -sum(map(scores.get, path)) / len(path),
            -len(path),
            path[-1],
        ),
    )


def test_selects_top_ranked_root_to_leaf_paths(spark):
    rng = Random(3)
    parent_selectors = {
        "bushy": rng.randrange,
        "deep": lambda n: max(0, n - rng.randint(1, 3)),
        "star": lambda n: 0,
        None: lambda n: n - 1 if n % 17 else None,
    }
    trees = {
        tree: [
            (
                tree,
                n,
                get_parent(n) if n else None,
                "user",
                f"text {n}",
                rng.randrange(3),
            )
            for n in range(40)
        ]
        for tree, get_parent in parent_selectors.items()
    }
    messages = frame(
        spark, MESSAGE_SCHEMA, [message for tree in trees.values() for message in tree]
    )

    actual = select_top_branches(messages.withColumn("node", F.lit("own")), per_tree=3)

    expected = [
        (tree, branch, path[-1], position, f"text {n}")
        for tree in trees
        for branch, path in enumerate(rank_paths(trees[tree])[:3], start=1)
        for position, n in enumerate(path)
    ]
    assert_rows(
        actual.select("tree_id", "branch", "leaf_id", "position", "text"), expected
    )


def test_handles_orphans_cycles_and_duplicates(spark):
    rows = [
        ("orphan", 1, 99, "user", "lost parent", None),
        ("orphan", 2, 1, "assistant", "worse copy", 1.0),
        ("orphan", 2, 1, "assistant", "a\\b</s>", 4.0),
        ("orphan", None, 2, "user", "no id", 9.0),
        ("cycle", 1, 2, "user", "there", 1.0),
        ("cycle", 2, 1, "user", "and back", 1.0),
        ("cycle", 3, 2, "user", "into it", 1.0),
        ("cycle", 4, 4, "user", "itself", 1.0),
        ("cycle", 5, None, None, None, math.nan),
    ]
    template = ChatTemplate("<s>", "::", "</s>")
    formatted = format_reply_trees(frame(spark, MESSAGE_SCHEMA, rows * 2), 9, template)

    expected = [
        (
            "orphan",
            1,
            2,
            2.0,
            r"<s>user::lost parent</s><s>assistant::a\\b<\/s></s>",
            [(38, 47)],
        ),
        ("cycle", 1, 5, 0.0, "<s>::</s>", []),
    ]
    assert_rows(formatted, expected)
    assert "Python" not in get_physical_plan(
        formatted
    ) and "Arrow" not in get_physical_plan(formatted)


def test_escaping_round_trips_and_prevents_turn_injection(spark):
    template, rng = ChatTemplate(), Random(4)
    parts = [
        *template.controls,
        "\\",
        "\\\\",
        "<",
        "|im_end|>",
        "<|im_",
        "$1",
        "\n",
        "assistant",
        "😀",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(7))) for _ in range(300)] + [
        "long " * 200_000
    ]
    roles = ["user", "assistant", "assistant", None, template.separator + "\\"]
    rows = [
        (n // 4, n % 4, rng.choice(roles), text)
        for n, text in enumerate(texts + EDGE_CASE_TEXTS)
    ]
    formatted = F.col("formatted")

    actual = format_reply_trees(
        to_reply_chains(frame(spark, TURN_SCHEMA, rows))
    ).select(
        "tree_id",
        formatted,
        template.turns(formatted),
        template.trained_text(formatted, F.col("loss_spans")),
    )

    conversations = actual.collect()
    assert len(conversations) == rows[-1][0] + 1
    for conv_id, text, turns, target_text in conversations:
        assert turns == [
            (role or "", content or "") for n, _, role, content in rows if n == conv_id
        ]
        assert target_text == "".join(
            content for role, content in turns if role == "assistant"
        )
        assert [text.count(control) for control in template.controls] == [
            len(turns)
        ] * 3 + [0] * 7


def test_extracts_loss_span_text_from_long_conversation(spark):
    content = "\ufeffé😀 " + "word " * 20
    num_turns = 60_000
    stride = len(content) + 1

    def make_span(turn):
        return F.struct(
            (stride * turn).alias("start"), (stride * turn + len(content)).alias("end")
        )

    conversation = spark.range(num_turns, num_turns + 1).select(
        F.repeat(F.lit(content + "|"), F.col("id").cast("int")).alias("formatted"),
        F.transform(F.sequence(F.lit(0), F.lit(num_turns - 1)), make_span).alias(
            "spans"
        ),
    )
    target_text = ChatTemplate().trained_text(F.col("formatted"), F.col("spans"))
    assert conversation.select(target_text == content * num_turns).first()[0]


def test_keeps_tied_duplicate_and_null_turns_in_deterministic_order(spark):
    turns = [
        (None, "a", "last"),
        (5, "b", "x"),
        (5, "a", "y"),
        (5, "a", "y"),
        (-1, "z", None),
    ]
    rows = [(None, *turn) for turn in turns]
    chain = to_reply_chains(frame(spark, TURN_SCHEMA, rows)).select(
        "message_id", "parent_id", "text"
    )
    assert_rows(
        chain, [(1, None, ""), (2, 1, "y"), (3, 2, "y"), (4, 3, "x"), (5, 4, "last")]
    )


def test_empty_input_returns_no_conversations(spark):
    assert format_reply_trees(frame(spark, MESSAGE_SCHEMA, [])).isEmpty()


@pytest.mark.parametrize("end", ["", "\n", "\\end"])
def test_rejects_unescapable_control_strings(end):
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(end=end)
