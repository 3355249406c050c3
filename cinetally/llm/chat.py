"""Format conversations for training and parse them back, using only DataFrame operations."""

import re
from codecs import BOM_UTF32_BE
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinetally.llm.frames import clean_text_column
from cinetally.llm.reply_trees import select_top_branches


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format that renders each turn as ``start``, the role, ``separator``, the text and ``end``.

    Delimiters and ``reserved`` strings in a role or text are escaped with a backslash after their first
    character, and existing backslashes are doubled. This prevents turn injection and is reversible.
    """

    start: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    # Strings that common tokenizers and other templates treat as control tokens.
    reserved: tuple[str, ...] = (
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
        "<|endoftext|>",
    )
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        if any(len(token) < 2 or "\\" in token for token in self.controls):
            raise ValueError(
                "a control string needs two characters or more, and none may be a backslash"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.start, self.separator, self.end, *self.reserved)

    def escape(self, text: Column) -> Column:
        start_pattern = "|".join(
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in self.controls
        )
        return F.regexp_replace(text, rf"\\|{start_pattern}", r"$0\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def turns(self, formatted: Column) -> Column:
        """Parse a formatted conversation into the original ``role`` and ``text`` of each turn."""

        def parse_turn(turn: Column) -> Column:
            body = F.substr(turn, F.lit(len(self.start) + 1))
            role, text = (
                self.unescape(F.split_part(body, F.lit(self.separator), F.lit(n)))
                for n in (1, 2)
            )
            return F.struct(role.alias("role"), text.alias("text"))

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.end)), ""), parse_turn
        )

    def trained_text(self, formatted: Column, loss_spans: Column) -> Column:
        """Return the concatenated, unescaped text covered by the loss mask.

        Spans are sliced from a fixed-width UTF-32 copy. In UTF-8, each slice would scan from the start
        of the text, which is quadratic in the number of turns.
        """

        def concat_spans(encoded: Column) -> Column:
            def extract_span(span: Column) -> Column:
                span_bytes = F.substr(
                    encoded, 4 * span["start"] + 1, 4 * (span["end"] - span["start"])
                )
                return F.decode(F.concat(F.lit(BOM_UTF32_BE), span_bytes), "UTF-32")

            return F.array_join(F.transform(loss_spans, extract_span), "")

        # Bind the encoded text to a lambda argument so that it is evaluated once, not once per span.
        return self.unescape(
            F.transform(F.array(F.encode(formatted, "UTF-32")), concat_spans)[0]
        )


def format_reply_trees(
    messages: DataFrame, per_tree: int = 1, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format one conversation per branch from :func:`select_top_branches`, which handles malformed trees.

    Each row has ``tree_id``, ``branch``, ``leaf_id``, ``branch_score``, the ``formatted`` text, and the loss
    mask as ``loss_spans``: the ``start`` and ``end`` code point offsets of each text from the trained role.
    Null roles and texts are treated as empty. No task needs more than one branch of a tree in memory.
    """
    header = F.concat(
        F.lit(template.start),
        template.escape(clean_text_column("role")),
        F.lit(template.separator),
    )
    turn_columns = {"heading": header, "text": template.escape(clean_text_column())}
    turns = select_top_branches(messages, per_tree).withColumns(turn_columns)

    branch_key = ["tree_id", "branch"]
    turn_length = F.length("heading") + F.length("text") + len(template.end)
    running_window = Window.partitionBy(*branch_key).orderBy("position")
    end_offset = F.sum(turn_length).over(running_window).cast("int") - len(template.end)
    is_trained_role = F.col("role") == template.trained_role
    span = F.struct((F.col("end") - F.length("text")).alias("start"), "end")
    sortable_turn = F.struct(
        "position", F.concat("heading", "text", F.lit(template.end)).alias("turn")
    )
    return (
        turns.withColumn("end", end_offset)
        .groupBy(*branch_key, "leaf_id", "branch_score")
        .agg(
            F.array_join(F.sort_array(F.collect_list(sortable_turn))["turn"], "").alias(
                "formatted"
            ),
            F.sort_array(F.collect_list(F.when(is_trained_role, span))).alias(
                "loss_spans"
            ),
        )
    )
