"""Convert multi-party conversations into training examples, one from each speaker's perspective.

    <|im_start|>user name=Ana
    Is it windy?<|im_end|>
    <|im_start|>assistant
    Very.<|im_end|>

In each perspective, one speaker takes the assistant role and all others are named users. Only the assistant's messages
and their end markers count towards the loss, so across all perspectives each message is trained on exactly once.
"""

from collections.abc import Iterator
from functools import cache, partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from windsift.llm import batches
from windsift.llm.byte_bpe import DEFAULT_RANKS, ByteTokenizer, load_tokenizer
from windsift.llm.expressions import text_or_empty
from windsift.llm.runtime import (
    join_skewed_lookup,
    ship_package,
    store,
    resolve_tokenizer_path,
)

START, END = "<|im_start|>", "<|im_end|>"
SYSTEM, UNKNOWN = "system", "unknown"
MAX_MESSAGES_PER_PART = 1024

_EXAMPLE_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "perspective": pa.string(),
        "n_messages": pa.int64(),
        "text": pa.string(),
        "loss_spans": pa.list_(
            pa.struct([("start", pa.int64()), ("stop", pa.int64())])
        ),
        "input_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
    }
)


def rotate_perspectives(
    turns: DataFrame,
    speaker: str = "role",
    ranks_path: str | None = None,
    part_messages: int = MAX_MESSAGES_PER_PART,
) -> DataFrame:
    """Render each conversation in `turns` (`conv_id`, `turn`, `speaker`, `text`) once per speaker.

    Each output row has `conv_id`, `perspective`, `n_messages`, `text` with its `loss_spans` (in code points), and
    `input_ids` with their `loss_mask`. The start and end markers use the tokenizer's first two unused ids; a marker
    inside a message is encoded as ordinary text. The "system" speaker keeps its role and gets no perspective.

    Each perspective is split into rows of up to `part_messages` messages, numbered from 0 in `part`. Every speaker gets
    every part, fully masked if they have no messages in it. Concatenating the parts in order gives the text, ids and
    mask of the whole conversation. `n_messages` and `loss_spans` are relative to the part.

    Messages are ordered by `turn` (nulls first), then speaker and text. Duplicate rows are removed. A null or empty
    speaker becomes "unknown", null text is treated as empty, and long texts are not truncated. A row with a null
    `conv_id` is its own conversation. Other columns are ignored. Empty or system-only input produces no rows.
    """
    if part_messages < 1:
        raise ValueError("part_messages must be positive")
    messages = turns.select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        F.coalesce(F.nullif(text_or_empty(speaker), F.lit("")), F.lit(UNKNOWN)).alias(
            "speaker"
        ),
        text_or_empty().alias("text"),
    )
    parts = _group_into_parts(messages, part_messages)
    ship_package(turns.sparkSession)
    render = partial(_render_batches, resolve_tokenizer_path(ranks_path, DEFAULT_RANKS))
    return parts.mapInArrow(render, from_arrow_schema(_EXAMPLE_SCHEMA))


def render_perspectives(
    messages: list[dict], speakers: list[str], tokenizer: ByteTokenizer
) -> Iterator[dict]:
    """Render `messages` (`speaker`, `text`) from each non-system speaker's perspective, tokenizing each text once."""
    encode = cache(tokenizer.encode)
    start_id = tokenizer.size
    end_id = tokenizer.size + 1
    for perspective in sorted(set(speakers) - {SYSTEM}):
        segments = []
        offset = 0
        spans = []
        ids = []
        mask = []
        for message in messages:
            is_assistant = message["speaker"] == perspective
            role_line = _format_role_line(message["speaker"], perspective)
            for text, tokens, in_loss in (
                (START + role_line, [start_id, *encode(role_line)], False),
                (
                    message["text"] + END,
                    [*encode(message["text"]), end_id],
                    is_assistant,
                ),
                ("\n", encode("\n"), False),
            ):
                if in_loss:
                    spans.append((offset, offset + len(text)))
                segments.append(text)
                offset += len(text)
                ids += tokens
                mask += [in_loss] * len(tokens)
        yield {
            "perspective": perspective,
            "text": "".join(segments),
            "loss_spans": spans,
            "input_ids": ids,
            "loss_mask": mask,
        }


def _format_role_line(speaker: str, perspective: str) -> str:
    if speaker in (perspective, SYSTEM):
        return "assistant\n" if speaker == perspective else "system\n"
    # Percent-encode the name so it cannot inject a newline or a marker.
    return f"user name={''.join(char if char.isalnum() else quote(char, safe='') for char in speaker)}\n"


def _group_into_parts(messages: DataFrame, max_messages: int) -> DataFrame:
    """Return one row per `part` of up to `max_messages` sorted `messages`, with all of the conversation's `speakers`."""
    sorted_messages = F.sort_array(
        F.collect_set(F.struct("turn", "speaker", "text"))
    ).alias("messages")
    fallback_key = F.when(
        F.isnull("conv_id"), F.sha2(F.to_json(F.struct("turn", "speaker", "text")), 256)
    )
    messages = messages.withColumn(
        "conversation", F.struct("conv_id", fallback_key.alias("stray"))
    )
    long_conversations = (
        messages.groupBy("conversation").count().where(F.col("count") > max_messages)
    )
    messages = join_skewed_lookup(
        messages,
        long_conversations,
        "conversation",
        "left",
        spread="text",
        counted="count",
    )
    unsplit = (
        messages.where("count IS NULL").groupBy("conversation").agg(sorted_messages)
    )
    unsplit = unsplit.withColumns(
        {"part": F.lit(0), "speakers": F.array_distinct("messages.speaker")}
    )

    ranked = _rank_messages(messages.where("count IS NOT NULL").drop("count"))
    ranked = ranked.withColumn("part", F.expr(f"rank div {max_messages}"))
    speakers = F.collect_set("speaker").alias("speakers")
    n_parts = (F.max("part") + 1).alias("count")
    speaker_lookup = ranked.groupBy("conversation").agg(speakers, n_parts)
    parts = ranked.groupBy("conversation", "part").agg(sorted_messages)
    parts = join_skewed_lookup(
        parts, speaker_lookup, "conversation", spread="part", counted="count"
    ).drop("count")
    return unsplit.unionByName(parts).selectExpr(
        "conversation.conv_id", "part", "messages", "speakers"
    )


def _rank_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate messages and add a zero-based `rank` within each conversation.

    Uses a global sort so that no conversation has to fit in a single task. A `block` is the consecutive rows of one
    conversation within one partition.
    """
    ordered = messages.distinct().orderBy("conversation", "turn", "speaker", "text")
    block = F.struct("conversation", F.spark_partition_id().alias("task"))
    ordered = store(
        ordered.withColumns({"block": block, "place": F.monotonically_increasing_id()}),
        "ordered",
    )
    blocks = ordered.groupBy("block").agg(
        F.count("*").alias("count"), F.min("place").alias("first")
    )
    running_count = F.sum("count").over(
        Window.partitionBy("block.conversation").orderBy("block.task")
    )
    blocks = blocks.select(
        "block",
        "count",
        (running_count - F.col("count") - F.col("first")).alias("shift"),
    )
    with_offsets = join_skewed_lookup(
        ordered, blocks, "block", spread="place", counted="count"
    )
    return with_offsets.select(
        *messages.columns, (F.col("place") + F.col("shift")).alias("rank")
    )


def _render_batches(
    ranks_path: str, stream: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    examples = (
        part | example | {"n_messages": len(part["messages"])}
        for part in batches.iter_rows(stream)
        for example in render_perspectives(
            part["messages"], part["speakers"], load_tokenizer(ranks_path)
        )
    )
    return batches.rows_to_batches(
        examples, _EXAMPLE_SCHEMA, lambda example: 8 * len(example["input_ids"])
    )
