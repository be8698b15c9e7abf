"""Format conversations for training as templated text with a loss mask, attachments and token counts."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    floor,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from chainmart.llm import chat_template
from chainmart.llm.chat_parts import PartFlattener, MediaTokenCosts, parse_part
from chainmart.llm.corpus import broadcast_if_small
from chainmart.operators.lookup import lookup_join
from chainmart.session import materialize

_ROW_BATCH_SIZE = 64
_FORMATTED_SCHEMA = (
    "text string, n_turns long, n_tokens long, loss_spans array<struct<start: long, end: long>>, "
    "attachments array<struct<kind: string, uri: string, tokens: long, start: long>>"
)
_DIGEST_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, "
    "n_tokens long, n_attachments long"
)


def count_words(text: str) -> int:
    return len(text.split())


def make_sentencepiece_counter(model_file: str) -> Callable[[str], int]:
    """Count tokens with a SentencePiece model. The file is read once, here, and travels with the job."""
    model = SentencePieceProcessor(model_proto=Path(model_file).read_bytes())
    return lambda text: len(model.encode(text))


@dataclass(frozen=True)
class ChatFormat:
    """Settings for token counting, the role to train on, and splitting long conversations."""

    count_tokens: Callable[[str], int] = count_words
    costs: MediaTokenCosts = MediaTokenCosts()
    trained_role: str = "assistant"
    block_turns: int = 1000
    segment_chars: int = 1 << 18

    def format_turn(
        self, role: str, parts: Iterable[Mapping | None]
    ) -> FormattedSegment:
        flattener = PartFlattener(self.costs)
        for part in filter(None, parts):
            parse_part(part).accept(flattener)
        opening, closing = chat_template.get_role_delimiters(role)
        turn = FormattedSegment(opening, n_turns=1)
        for text, attachment in zip(flattener.texts, [*flattener.attachments, None]):
            start = len(turn.text)
            turn.text += chat_template.escape(text)
            if text and role == self.trained_role:
                turn.loss_spans.append({"start": start, "end": len(turn.text)})
            if attachment:
                turn.attachments.append(
                    {**attachment._asdict(), "start": len(turn.text)}
                )
                turn.text += chat_template.PLACEHOLDERS[attachment.kind]
                turn.n_tokens += attachment.tokens - 1
        turn.text += closing
        fragments = chat_template.split_at_controls(turn.text)
        turn.n_tokens += len(fragments[1::2]) + sum(
            map(self.count_tokens, filter(None, fragments[::2]))
        )
        return turn


@dataclass
class FormattedSegment:
    """One or more complete formatted turns. Offsets are measured in code points of `text`."""

    text: str = ""
    n_turns: int = 0
    n_tokens: int = 0
    loss_spans: list[dict] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)

    def extend(self, other: FormattedSegment) -> None:
        offset = len(self.text)
        self.loss_spans += [
            {"start": span["start"] + offset, "end": span["end"] + offset}
            for span in other.loss_spans
        ]
        self.attachments += [
            {**attachment, "start": attachment["start"] + offset}
            for attachment in other.attachments
        ]
        self.text += other.text
        self.n_turns += other.n_turns
        self.n_tokens += other.n_tokens


def format_chats(
    turns_df: DataFrame,
    chat_format: ChatFormat = ChatFormat(),
    parts: str | None = None,
) -> DataFrame:
    """Apply the template in `chat_template` to rows with ``conv_id``, ``turn`` and ``role`` columns.

    `parts` names a column of typed parts, an array of `chat_parts.PART_SCHEMA`. If omitted, ``text`` is each turn's
    only part. Returns ``conv_id``, ``block``, ``segment``, ``text``, ``n_turns``, ``n_tokens``, ``loss_spans`` covering
    the trained role's text, and ``attachments``, each with the ``start`` of its placeholder and the ``tokens`` it
    expands to. ``n_tokens`` is the sum of attachment tokens, text tokens and one token per remaining control string.

    A conversation with at most `block_turns` turns is a single block, regardless of turn numbering. Longer ones are
    split into blocks of `block_turns` turn numbers, which are assembled in parallel. Each block produces one row, with
    a new segment row started whenever the text reaches `segment_chars`. Turns are ordered by ``turn`` (nulls last),
    role and text, and duplicate rows are kept. A null text, role or parts array is treated as empty, null parts are
    skipped, and rows with a null ``conv_id`` form one conversation.
    """
    content = (
        col(parts)
        if parts
        else array(struct(lit("text").alias("type"), col("text").alias("text")))
    )
    role = coalesce(col("role").cast("string"), lit(""))
    input_df = turns_df.select(
        col("conv_id").cast("long"), col("turn").cast("long"), role, content
    )
    long_convs_df = materialize(
        input_df.groupBy("conv_id")
        .count()
        .where(col("count") > chat_format.block_turns)
    )
    formatted_df = _map_rows(
        input_df,
        partial(_format_turns, chat_format),
        f"conv_id long, turn long, role string, {_FORMATTED_SCHEMA}",
    )
    sorted_df = (
        lookup_join(
            formatted_df,
            broadcast_if_small(long_convs_df),
            ["conv_id"],
            match_nulls=True,
        )
        .withColumn(
            "block",
            when(isnull("count"), 0).otherwise(
                floor(col("turn") / chat_format.block_turns)
            ),
        )
        .repartition("conv_id", "block")
        .sortWithinPartitions(
            "conv_id", "block", asc_nulls_last("turn"), "role", "text"
        )
        .select("conv_id", "block", *vars(FormattedSegment()))
    )
    join_turns = partial(_join_turns, chat_format.segment_chars)
    return _map_rows(
        sorted_df,
        join_turns,
        f"conv_id long, block long, segment long, {_FORMATTED_SCHEMA}",
    )


def digest_formatted_chats(formatted_df: DataFrame) -> DataFrame:
    """Parse the output of `format_chats` and compute checksums to verify that no content was lost or added.

    Returns one row per ``conv_id`` with ``n_turns``; ``turns_sha256`` over each turn's role and text, both followed by
    a newline; ``loss_chars`` and ``loss_sha256`` over the unescaped text in the loss spans; ``formatted_chars``,
    ``n_tokens`` and ``n_attachments``. A digest must be computed sequentially, so all segments of a conversation are
    streamed through a single task, one at a time.
    """
    segments_df = formatted_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", asc_nulls_last("block"), "segment"
    )
    return _map_rows(
        segments_df.select("conv_id", "text", "loss_spans", "n_tokens", "attachments"),
        _digest_conversations,
        _DIGEST_SCHEMA,
    )


def _format_turns(chat_format: ChatFormat, rows: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, turn, role, parts in rows:
        yield conv_id, turn, role, *vars(
            chat_format.format_turn(role, parts or ())
        ).values()


def _join_turns(segment_chars: int, rows: Iterator[tuple]) -> Iterator[tuple]:
    for block_key, turns in groupby(rows, itemgetter(0, 1)):
        segment_index = 0
        segment = FormattedSegment(chat_template.BOS_TOKEN, n_tokens=1)
        for _, _, *turn in turns:
            if segment.n_turns and len(segment.text) >= segment_chars:
                yield *block_key, segment_index, *vars(segment).values()
                segment_index = segment_index + 1
                segment = FormattedSegment(chat_template.BOS_TOKEN, n_tokens=1)
            segment.extend(FormattedSegment(*turn))
        yield *block_key, segment_index, *vars(segment).values()


def _digest_conversations(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, segments in groupby(rows, itemgetter(0)):
        turns_hash, loss_hash = sha256(), sha256()
        n_turns = loss_chars = formatted_chars = n_tokens = n_attachments = 0
        for _, text, loss_spans, segment_tokens, attachments in segments:
            for role, texts in chat_template.parse_turns(text):
                turns_hash.update(f"{role}\n{''.join(texts)}\n".encode())
                n_turns += 1
            for span in loss_spans:
                loss_text = chat_template.unescape(text[span["start"] : span["end"]])
                loss_hash.update(loss_text.encode())
                loss_chars += len(loss_text)
            formatted_chars += len(text)
            n_tokens += segment_tokens
            n_attachments += len(attachments)
        totals = (formatted_chars, n_tokens, n_attachments)
        yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), *totals


def _map_rows(
    rows: DataFrame, func: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows through `func`, converting from and to Arrow in small batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch.slice(start, _ROW_BATCH_SIZE)
            for batch in batches
            for start in range(0, len(batch), _ROW_BATCH_SIZE)
        )
        results = func(
            row
            for batch in slices
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        while chunk := list(islice(results, _ROW_BATCH_SIZE)):
            yield pa.record_batch(list(zip(*chunk)), arrow_schema)

    return rows.toDF(*(f"c{i}" for i in range(len(rows.columns)))).mapInArrow(
        map_partition, schema
    )
