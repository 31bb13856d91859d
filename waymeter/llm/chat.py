"""Convert conversations to prefix-target training examples using only Spark SQL.

Each assistant turn produces one example: all earlier turns form the context, and the loss mask
covers only that reply.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waymeter.execution import measured
from waymeter.functions.sql import aliased_exprs
from waymeter.llm.frames import quoted_col, read_table, text_or_empty
from waymeter.operators.ordered import OrderedScan

_ESCAPE = "&#"

# Long conversations are salted across tasks. Each salt (``lane``) writes about this many full rows.
_ROWS_PER_SALT = 64


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats a turn as ``start``, the role, a line feed, the text and ``end``.

    Within roles and texts, the first character of each marker and ``reserved`` string is escaped
    as a numeric character reference, so content cannot be mistaken for a control token.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")

    def __post_init__(self):
        first_chars = {token[:1] for token in self._controls}
        for token in self._controls[1:]:
            if (
                not token
                or first_chars & {*token[1:]}
                or re.search(r"^\d|[&#;\n]", token)
            ):
                raise ValueError(f"{token!r} cannot be escaped without ambiguity.")
        if self.start.startswith(self.end) or self.end.startswith(self.start):
            raise ValueError("Neither marker may begin with the other.")

    @property
    def _controls(self) -> tuple[str, ...]:
        return _ESCAPE, self.start, self.end, *self.reserved

    def escape(self, text: Column, *extra_tokens: str) -> Column:
        for token in (*self._controls, *extra_tokens):
            text = F.replace(
                text, F.lit(token), F.lit(f"&#{ord(token[0])};{token[1:]}")
            )
        return text

    def unescape(self, text: Column, *extra_tokens: str) -> Column:
        first_chars = dict.fromkeys(
            token[0] for token in (*self._controls, *extra_tokens)
        )
        for character in reversed(first_chars):
            text = F.replace(text, F.lit(f"&#{ord(character)};"), F.lit(character))
        return text

    def opening(self, role: Column) -> Column:
        return F.concat(F.lit(self.start), self.escape(role, "\n"), F.lit("\n"))

    def read_turns(self, formatted: Column) -> Column:
        """Parse formatted text into the original ``role`` and ``text`` of each turn."""

        def parse_turn(turn: Column) -> Column:
            parts = F.split(F.substr(turn, F.lit(len(self.start) + 1)), "\n", 2)
            role = self.unescape(parts[0], "\n")
            text = self.unescape(parts[1])
            return F.struct(role.alias("role"), text.alias("text"))

        turns = F.array_remove(F.split(formatted, re.escape(self.end)), "")
        return F.transform(turns, parse_turn)

    def read_target(self) -> Column:
        """Return the unescaped text covered by the loss mask of an ``expand_examples`` row."""
        return self.unescape(
            F.expr("substring(text, loss_start + 1, loss_end - loss_start)")
        )


def expand_examples(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
    keep_unanswered: bool = False,
    train_end_marker: bool = False,
    row_chars: int = 2**20,
    id_column: str = "conv_id",
    order: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """Build one example per ``trained_role`` turn, numbered from 0 within each conversation.

    Each row has the conversation ``id``, ``example_no``, the formatted ``text``, and the loss mask
    as the code point range [``loss_start``, ``loss_end``). ``is_final`` flags a conversation's last
    example. With ``keep_unanswered``, trailing turns with no reply are preserved in one extra
    example with an empty mask.

    An example longer than ``row_chars`` is split at turn boundaries into multiple rows, ordered by
    their ``offset`` in the example, so no task has to hold an entire long conversation. Output is
    quadratic in the number of turns, so long conversations are salted across tasks before their
    examples are built.

    Null roles and texts are treated as empty. Turns with a null order sort last, ties are broken by
    role and text, and duplicate rows count as separate turns. Turns with a null id form one
    conversation. A single turn is never split, regardless of length. Empty input gives empty
    output, and other columns are not read.
    """
    header = template.opening(F.col("role"))
    body = template.escape(F.col("text"))
    normalized_turns = turns.select(
        quoted_col(id_column).alias("id"),
        quoted_col(order).isNull().alias("unnumbered"),
        quoted_col(order).alias("turn"),
        text_or_empty(role).alias("role"),
        text_or_empty(text).alias("text"),
        (text_or_empty(role) == trained_role).alias("is_reply"),
    ).withColumn("turn_chars", F.length(header) + F.length(body) + len(template.end))

    # Only long conversations need their total example count joined back in.
    ends_in_reply = "max(struct(unnumbered, turn, role, is_reply)).is_reply"
    unanswered_expr = f"int({keep_unanswered} AND NOT {ends_in_reply})"
    totals = normalized_turns.groupBy(F.struct("id").alias("key")).agg(
        *aliased_exprs(
            total=f"count_if(is_reply) + {unanswered_expr}", chars="sum(turn_chars)"
        )
    )
    chars_per_salt = _ROWS_PER_SALT * row_chars
    loads = totals.selectExpr("*", f"double(chars) * total / {chars_per_salt} AS load")
    long_conversations = measured(
        loads.filter(f"chars > {row_chars} OR load > 1").drop("chars")
    )
    with_offsets = OrderedScan(split=long_conversations.count > 0).with_earlier(
        normalized_turns,
        ["id"],
        ["unnumbered", "turn", "role", "text"],
        position=("sum", "turn_chars"),
        example_no=("sum", "int(is_reply)"),
    )
    formatted_turns = with_offsets.fillna(0, ["position", "example_no"]).withColumns(
        {
            "written": F.concat(header, body, F.lit(template.end)),
            "until": F.expr("position + turn_chars"),
            "loss_start": F.col("position") + F.length(header),
            "loss_end": F.col("until") - (0 if train_end_marker else len(template.end)),
        }
    )
    chunks = formatted_turns.groupBy(
        "id", F.expr(f"position DIV {row_chars} AS part")
    ).agg(
        *aliased_exprs(
            key="struct(id)",
            offset="min(position)",
            until="max(until)",
            formatted="concat_ws('', sort_array(collect_list(struct(position, written))).written)",
            replies="collect_list(struct(example_no, until, loss_start, loss_end))"
            " FILTER (WHERE is_reply)",
            replies_so_far="max(example_no + int(is_reply))",
            unanswered=unanswered_expr,
        )
    )
    with_counts = long_conversations.join_to(
        chunks, "key", "offset", "left"
    ).selectExpr("*", "nvl(total, replies_so_far + unanswered) AS examples")
    if not long_conversations.count:
        return _build_examples(with_counts)
    (num_partitions,) = long_conversations.rows.selectExpr(
        "ceil(sum(load)) + 1"
    ).first()
    num_rows = "(size(replies) + examples - replies_so_far)"
    salted_chunks = (
        with_counts.filter("total IS NOT NULL")
        .selectExpr(
            "*",
            f"least((until - offset) * {num_rows} DIV {chars_per_salt}, {num_rows}) + 1 AS lanes",
        )
        .selectExpr("*", "explode(sequence(0, lanes - 1)) AS lane")
        .repartition(num_partitions, "key", "offset", "lane")
    )
    salted_examples = _build_examples(
        salted_chunks, "example.example_no % lanes = lane"
    )
    return _build_examples(with_counts.filter("total IS NULL")).union(salted_examples)


def conversation_examples(spark: SparkSession, source: str) -> DataFrame:
    """Build a training example for every assistant turn in the conversations table."""
    examples = expand_examples(read_table(spark, source, "conversations"))
    return examples.withColumnRenamed("id", "conv_id")


def _build_examples(chunks: DataFrame, condition: str = "true") -> DataFrame:
    """Explode each chunk into a target row per reply in it and a context row per later example."""
    target_rows = """transform(replies, reply -> struct(
        reply.example_no, reply.until - offset AS chars,
        reply.loss_start - offset AS loss_start, reply.loss_end - offset AS loss_end))"""
    context_rows = """transform(array_remove(sequence(replies_so_far, examples), examples), n -> struct(
        n AS example_no, until - offset AS chars, 0L AS loss_start, 0L AS loss_end))"""
    examples = f"filter(concat({target_rows}, {context_rows}), example -> {condition})"
    return chunks.selectExpr("*", f"inline({examples})").selectExpr(
        "id",
        "example_no",
        "offset",
        "left(formatted, int(chars)) AS text",
        "int(loss_start)",
        "int(loss_end)",
        "example_no = examples - 1 AS is_final",
    )
