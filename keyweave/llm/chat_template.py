"""Render canonical turns as training text with a loss mask, and parse that text back into turns."""

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyweave.llm.batches import map_partition_rows
from keyweave.llm.chat_layouts import LAYOUTS, Layouts, normalize_turns
from keyweave.llm.text import to_utf8_bytes

DIGEST_SCHEMA = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as ``start``, role, ``middle``, text and ``end``.

    These delimiters and the ``reserved`` strings, which a tokenizer may also treat as control tokens,
    are escaped in roles and text: a backslash is inserted after their first character, and literal
    backslashes are doubled. This prevents turn injection and keeps the encoding reversible.
    """

    start: str = "<s>"
    middle: str = "[TEXT]"
    end: str = "</s>"
    reserved: Sequence[str] = ("[INST]", "[/INST]")
    trained_role: str = "assistant"

    def __post_init__(self):
        first_chars = {token[:1] for token in self._controls()}
        if any(
            len(token) < 2 or "\\" in token or first_chars & set(token[1:])
            for token in self._controls()
        ):
            raise ValueError(
                "a control string needs two characters, no backslash, and no opening character inside"
            )

    def escape(self, text: Column) -> Column:
        """The text without any control string."""
        token_patterns = [
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in self._controls()
        ]
        return F.regexp_replace(text, "|".join([r"\\", *token_patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape``."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def render(self, turns: Column) -> Column:
        """Render turns as a struct of ``text`` and ``loss_spans`` ``(start, length)``, in zero-based code points."""

        def escape_turn(turn: Column) -> Column:
            header = F.concat(
                F.lit(self.start), self.escape(turn["role"]), F.lit(self.middle)
            )
            is_trained = turn["role"] == self.trained_role
            return F.struct(
                header.alias("head"),
                self.escape(turn["text"]).alias("body"),
                is_trained.alias("is_trained"),
            )

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = acc["at"] + F.length(turn["head"])
            length = F.length(turn["body"])
            extended_spans = F.array_append(
                acc["spans"], F.struct(start.alias("start"), length.alias("length"))
            )
            spans = F.when(turn["is_trained"], extended_spans).otherwise(acc["spans"])
            return F.struct(
                (start + length + len(self.end)).alias("at"), spans.alias("spans")
            )

        def build_chat(escaped_turns: Column) -> Column:
            text = F.array_join(
                F.transform(
                    escaped_turns,
                    lambda t: F.concat(t["head"], t["body"], F.lit(self.end)),
                ),
                "",
            )
            initial_acc = F.expr(
                "struct(0 AS at, cast(array() AS array<struct<start int, length int>>) AS spans)"
            )
            return F.struct(
                text.alias("text"),
                F.aggregate(escaped_turns, initial_acc, accumulate_spans)[
                    "spans"
                ].alias("loss_spans"),
            )

        # Bind the turns to a lambda argument so they are escaped only once for both output fields.
        return F.transform(F.array(F.transform(turns, escape_turn)), build_chat)[0]

    def parse(self, text: Column) -> Column:
        """Parse rendered text into an array of ``(role, text)`` turns."""

        def parse_turn(rendered_turn: Column) -> Column:
            role = F.substr(
                F.substring_index(rendered_turn, self.middle, 1),
                F.lit(len(self.start) + 1),
            )
            body = F.substring_index(rendered_turn, self.middle, -1)
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(body).alias("text")
            )

        return F.transform(
            F.array_remove(F.split(text, re.escape(self.end)), ""), parse_turn
        )

    def loss_text(self, chat: Column) -> Column:
        """Return the concatenated, unescaped text of a rendered chat's loss spans."""
        span_texts = F.transform(
            chat["loss_spans"],
            lambda s: F.substr(chat["text"], s["start"] + 1, s["length"]),
        )
        return self.unescape(F.array_join(span_texts, ""))

    def _controls(self) -> list[str]:
        return [self.start, self.middle, self.end, *self.reserved]


def format_chats(
    records: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    layouts: Layouts = LAYOUTS,
) -> DataFrame:
    """Apply ``normalize_turns`` and add a ``chat`` column with the training ``text`` and its ``loss_spans``.

    The spans cover exactly the texts of the trained role, including empty ones. Records without turns
    get nulls. Formatted texts can be concatenated, so a conversation too long for one record may be
    split across several. Text is never truncated, and empty input produces empty output.
    """
    return normalize_turns(records, layouts).withColumn(
        "chat", template.render(F.col("turns"))
    )


def compute_audit_digests(
    chats: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    is_whole: str | None = None,
) -> DataFrame:
    """Compute counts and SHA-256 digests of each formatted conversation's content, for auditing against its source.

    ``chats`` has ``(conv_id, part, chat)`` rows. Parts are hashed incrementally in ``part`` order, nulls
    last, so a conversation need not fit in memory. ``turns_sha256`` covers each turn's role and text,
    each followed by a line feed. Null ids are grouped as one conversation, and null chats contribute nothing.

    ``is_whole`` names a boolean column marking rows known to be the only part of their conversation.
    These rows are hashed map-side, so their digests are shuffled instead of their text. The job fails
    if such a conversation turns out to have another part.
    """

    def text_or_digest(text: Column | str) -> Column:
        return F.when(
            F.col("is_whole"), F.unhex(F.sha2(to_utf8_bytes(text), 256))
        ).otherwise(to_utf8_bytes(text))

    turns = template.parse(F.col("chat.text"))
    loss_text = template.loss_text(F.col("chat"))
    is_whole_expr = F.col(is_whole) if is_whole else F.lit(False)
    parsed = chats.select(
        "conv_id",
        "part",
        "chat",
        is_whole_expr.alias("is_whole"),
        turns.alias("turns"),
        loss_text.alias("loss"),
    )
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit(""))
    )
    parts = parsed.select(
        F.col("conv_id").cast("bigint"),
        "part",
        "is_whole",
        text_or_digest(F.array_join(lines, "")).alias("lines"),
        text_or_digest("loss").alias("loss"),
        F.array_size("turns").alias("n_turns"),
        F.length("loss").alias("loss_chars"),
        F.length("chat.text").alias("formatted_chars"),
    )
    sorted_parts = parts.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.asc_nulls_last("part"), "lines"
    )
    return map_partition_rows(
        sorted_parts.drop("part"), _digest_conversations, DIGEST_SCHEMA
    )


def _digest_conversations(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, parts in groupby(rows, itemgetter(0)):
        turns_hasher, loss_hasher, totals, precomputed_digests = (
            hashlib.sha256(),
            hashlib.sha256(),
            [0, 0, 0],
            None,
        )
        for part_index, (_, is_whole, lines, loss, *counts) in enumerate(parts):
            if part_index and (precomputed_digests or is_whole):
                raise ValueError(
                    f"conversation {conv_id} has several parts, but one is marked as whole"
                )
            precomputed_digests = (lines, loss) if is_whole else None
            turns_hasher.update(lines)
            loss_hasher.update(loss)
            totals = [total + (count or 0) for total, count in zip(totals, counts)]
        n_turns, loss_chars, formatted_chars = totals
        turns_digest, loss_digest = precomputed_digests or (
            turns_hasher.digest(),
            loss_hasher.digest(),
        )
        yield conv_id, n_turns, turns_digest.hex(), loss_chars, loss_digest.hex(), formatted_chars
