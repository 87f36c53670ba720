"""Format conversation turns as training text with a loss mask, and parse it back."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    expr,
    length,
    lit,
    sha2,
    transform,
    unhex,
    when,
)

from plumbline.llm.batches import to_valid_utf8, map_rows
from plumbline.llm.chat_template import ChatTemplate, Turn
from plumbline.operators.skew import join_lookup_table
from plumbline.sources.scratch import as_table

TRAINED_ROLE = "assistant"


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    block_turns: int = 256,
    part_characters: int = 2**20,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text``, with round-trip validation.

    Returns ``conv_id``, ``block``, ``part``, ``is_last``, ``text`` and ``loss_spans``, the
    ``[start, end)`` code point ranges of assistant messages. A typical conversation produces one
    row. Long ones are distributed across tasks in blocks of turn numbers and split into parts at
    turn boundaries. Concatenate them in ``block`` and ``part`` order to get the full text.

    A null role or text is treated as an empty string. Null turn numbers sort first, ties are
    broken by role and then text, and duplicate rows are preserved. Rows with a null ``conv_id``
    are dropped. Empty input produces an empty result.
    """

    def render_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (conv_id, block, is_last_block), group in groupby(
            rows, itemgetter(0, 1, 2)
        ):
            turns = (Turn(role, text) for *_, role, text in group)
            for part, (chunk, is_last_part) in enumerate(
                _parts(turns, part_characters)
            ):
                text, parsed = template.render(chunk)
                prefix = template.begin if block == part == 0 else ""
                spans = [
                    (len(prefix) + start, len(prefix) + end)
                    for turn, start, end in parsed
                    if turn.role == TRAINED_ROLE
                ]
                yield conv_id, block, part, is_last_block and is_last_part, prefix + text, spans

    normalized_df = turns_df.filter("conv_id IS NOT NULL").select(
        col("conv_id").cast("long"),
        expr(f"greatest(turn, 0) DIV {block_turns}").alias("block"),
        "turn",
        to_valid_utf8("role").alias("role"),
        to_valid_utf8("text").alias("text"),
    )
    # Few conversations extend past block 0. Renumber their blocks to start from 0.
    block_ranges_df = normalized_df.groupBy("conv_id").agg(
        F.min("block").alias("low"), F.max("block").alias("high")
    )
    sorted_df = (
        join_lookup_table(
            normalized_df, as_table(block_ranges_df.filter("high > 0")), ["conv_id"]
        )
        .withColumn("is_last_block", expr("block = coalesce(high, 0)"))
        .withColumn("block", expr("block - coalesce(low, 0)"))
        .repartition("conv_id", "block")
        .sortWithinPartitions(*normalized_df.columns)
        .select("conv_id", "block", "is_last_block", "role", "text")
    )
    schema = "conv_id long, block long, part long, is_last boolean, text string"
    spans_field = "loss_spans array<struct<start: long, end: long>>"
    return map_rows(sorted_df, render_partition, f"{schema}, {spans_field}")


def parse_conversations(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse each output row of ``format_conversations`` back into turns.

    Replaces ``text`` and ``loss_spans`` with ``turns`` (``role``, ``text``), ``loss_text`` (the
    unescaped text of all loss spans) and ``formatted_chars`` (the length of the formatted text).
    """

    def parse_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for *metadata, text, spans in rows:
            loss_texts = (
                template.unescape(text[span["start"] : span["end"]]) for span in spans
            )
            turns = [tuple(item.turn) for item in template.parse(text)]
            yield *metadata, turns, "".join(loss_texts), len(text)

    return map_rows(
        formatted_df.select(
            "conv_id", "block", "part", "is_last", "text", "loss_spans"
        ),
        parse_partition,
        "conv_id long, block long, part long, is_last boolean,"
        " turns array<struct<role: string, text: string>>, loss_text string, formatted_chars long",
    )


def digest_conversations(parsed_df: DataFrame) -> DataFrame:
    """Compute audit counts and SHA-256 digests of each conversation's turns and loss text.

    Single-row conversations are hashed map-side to avoid shuffling their text. Hashing is
    order-dependent, so the parts of longer conversations are sorted and hashed incrementally.
    """

    def digest_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (conv_id, is_digested), parts in groupby(rows, itemgetter(0, 1)):
            turns_hasher = hashlib.sha256()
            loss_hasher = hashlib.sha256()
            n_turns = loss_chars = formatted_chars = 0
            for (
                _,
                _,
                turns_bytes,
                loss_bytes,
                part_turns,
                part_loss_chars,
                part_chars,
            ) in parts:
                turns_hasher.update(turns_bytes)
                loss_hasher.update(loss_bytes)
                n_turns += part_turns
                loss_chars += part_loss_chars
                formatted_chars += part_chars
            if not is_digested:
                turns_bytes = turns_hasher.digest()
                loss_bytes = loss_hasher.digest()
            yield conv_id, n_turns, turns_bytes.hex(), loss_chars, loss_bytes.hex(), formatted_chars

    def hash_if_single_part(text: Column) -> Column:
        return when(is_single_part, unhex(sha2(text, 256))).otherwise(
            text.cast("binary")
        )

    is_single_part = expr("block = 0 AND part = 0 AND is_last")
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    parts_df = parsed_df.select(
        "conv_id",
        "block",
        "part",
        is_single_part.alias("is_digested"),
        hash_if_single_part(array_join(lines, "")).alias("said"),
        hash_if_single_part(col("loss_text")).alias("masked"),
        F.size("turns").alias("n_turns"),
        length("loss_text").alias("loss_chars"),
        "formatted_chars",
    )
    sorted_df = parts_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "block", "part"
    )
    return map_rows(
        sorted_df.drop("block", "part"),
        digest_partition,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,"
        " formatted_chars long",
    )


def _parts(
    turns: Iterable[Turn], part_characters: int
) -> Iterator[tuple[list[Turn], bool]]:
    """Chunk whole turns into parts of about ``part_characters``, yielding ``(part, is_last)``."""
    part, size = [], 0
    for turn in turns:
        if size >= part_characters:
            yield part, False
            part, size = [], 0
        part.append(turn)
        size += len(turn.role) + len(turn.text) + 1
    yield part, True
