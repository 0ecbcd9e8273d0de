"""Deduplicate logged conversations and render them as training text.

Chat logs often store a snapshot of the conversation after every turn. A rolling prefix hash detects
these snapshots, and only conversations that are not a prefix of a longer one are rendered.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    floor,
    greatest,
    isnull,
    length,
    lit,
    md5,
    octet_length,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from riskweave.llm.documents import broadcast_join_if_small
from riskweave.operators.joins import salted_join
from riskweave.operators.ordering import running_totals
from riskweave.workspace import discard_stages, materialize, materialize_with_cleanup

UNKNOWN_ROLE = "unknown"

# Minimum size counted for each turn, which also bounds the number of turns per part.
MIN_TURN_BYTES = 1024

HASH_COLUMNS = ("hash_a", "hash_b")


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters (ChatML by default) and the roles whose turns contribute to the training loss."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_roles: tuple[str, ...] = ("assistant",)


def format_chats(
    conversations: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_bytes: int = 4 * 1024**2,
) -> DataFrame:
    """Deduplicate and render conversations from ``conv_id, turn, role, text`` rows. Other columns are ignored.

    A conversation is dropped if its roles and texts are a prefix of a longer one. Among exact duplicates,
    the lowest id is kept. Returns ``conv_id, part, n_copies, n_turns, text, trained_spans``, where each span
    holds the ``start`` and ``end`` character offsets of a trained turn's text and closing delimiter.

    Each conversation produces one row with ``part`` 0. One that exceeds ``part_bytes`` is split at turn
    boundaries into rows with increasing part numbers, so no task holds an entire oversized conversation.

    Null text is treated as empty, a null role becomes ``unknown``, and rows with a null id form one
    conversation. Duplicate rows count once. Turns are ordered by number (nulls last), then by role and
    the MD5 of the text. Turns are never truncated, and empty input produces empty output.
    """
    turns_df = _extract_turns(conversations)
    prefixes_df = materialize_with_cleanup(
        lambda: _with_prefix_hashes(turns_df, part_bytes)
    )
    parts_df = prefixes_df.select("conversation", "part").distinct()
    deduped_df = materialize(
        salted_join(
            parts_df,
            _find_maximal_conversations(prefixes_df),
            ["conversation"],
            "inner",
        )
    )
    overflow_df = materialize(
        prefixes_df.where("part > 0").select("conversation", "message", "part")
    )
    discard_stages(prefixes_df)

    turn_parts_df = broadcast_join_if_small(
        turns_df, overflow_df, ["conversation", "message"], "left"
    ).fillna({"part": 0})
    grouped_df = turn_parts_df.groupBy("conversation", "part").agg(
        collect_set(struct("message", "text")).alias("turns")
    )
    sorted_turns = sort_array("turns")
    return grouped_df.join(deduped_df, ["conversation", "part"]).select(
        "conversation.conv_id",
        "part",
        "n_copies",
        F.size("turns").alias("n_turns"),
        array_join(
            transform(sorted_turns, lambda turn: concat(*_render_turn(turn, template))),
            "",
        ).alias("text"),
        _loss_mask_spans(sorted_turns, template).alias("trained_spans"),
    )


def _extract_turns(conversations: DataFrame) -> DataFrame:
    """Return ``conversation, message, text`` per turn. Both keys are structs, for null-safe joins and sorting."""
    role = coalesce("role", lit(UNKNOWN_ROLE)).alias("role")
    text = coalesce("text", lit(""))
    conversation_key = struct(isnull("conv_id").alias("unnamed"), "conv_id")
    message_key = struct(
        isnull("turn").alias("unnumbered"),
        "turn",
        role,
        unhex(md5(text)).alias("digest"),
    )
    return conversations.select(
        conversation_key.alias("conversation"),
        message_key.alias("message"),
        text.alias("text"),
    )


def _with_prefix_hashes(turns_df: DataFrame, part_bytes: int) -> DataFrame:
    """Compute each turn's ``part`` number and ``prefix``, the hash of the conversation up to and including that turn.

    The rolling hash is a running sum of per-turn hashes of position, role and text. Unlike a hash chain, a
    sum can be computed over separate ranges, so a very long conversation can be distributed across tasks.
    """
    size = greatest(octet_length("text"), lit(MIN_TURN_BYTES)).alias("size")
    messages_df = materialize(
        turns_df.select(
            "conversation", "message", lit(1).alias("turns"), size
        ).distinct()
    )
    running_totals_df = running_totals(
        messages_df, ["message"], ["turns", "size"], ["conversation"]
    )
    turn_hashes_df = running_totals_df.select(
        "conversation",
        "message",
        floor((col("running_size") - col("size")) / part_bytes).alias("part"),
        (col("running_turns") == col("total_turns")).alias("is_last"),
        *[
            xxhash64(lit(seed), "running_turns", "message.role", "message.digest")
            .cast("decimal(20)")
            .alias(name)
            for seed, name in enumerate(HASH_COLUMNS)
        ],
    )
    rolling_hashes_df = running_totals(
        materialize(turn_hashes_df), ["message"], HASH_COLUMNS, ["conversation"]
    )
    prefix_hash = struct(*[f"running_{name}" for name in HASH_COLUMNS])
    return rolling_hashes_df.select(
        "conversation", "message", "part", "is_last", prefix_hash.alias("prefix")
    )


def _find_maximal_conversations(prefixes_df: DataFrame) -> DataFrame:
    """Return ``conversation, n_copies`` for each distinct conversation that is not a prefix of a longer one."""
    min_conversation = F.min("conversation").alias("conversation")
    n_copies = count("*").alias("n_copies")
    distinct_conversations_df = (
        prefixes_df.where("is_last").groupBy("prefix").agg(min_conversation, n_copies)
    )
    proper_prefixes_df = prefixes_df.where("NOT is_last").select("prefix").distinct()
    return distinct_conversations_df.join(
        proper_prefixes_df, "prefix", "left_anti"
    ).drop("prefix")


def _render_turn(turn: Column, template: ChatTemplate) -> tuple[Column, Column]:
    """Apply the template to a turn and return its header and body."""
    header = concat(
        lit(template.before_role), turn["message"]["role"], lit(template.after_role)
    )
    return header, concat(turn["text"], lit(template.after_text))


def _loss_mask_spans(turns: Column, template: ChatTemplate) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        header, body = _render_turn(turn, template)
        start = acc["end"] + length(header)
        end = start + length(body)
        updated_spans = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(
            turn["message"]["role"].isin(*template.trained_roles), updated_spans
        ).otherwise(acc["spans"])
        return struct(end.alias("end"), spans.alias("spans"))

    initial_value = struct(lit(0), array()).cast(
        "struct<end: int, spans: array<struct<start: int, end: int>>>"
    )
    return aggregate(turns, initial_value, accumulate_spans)["spans"]
