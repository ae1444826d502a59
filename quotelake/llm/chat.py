"""Conversation formatting for fine-tuning, with round-trip validation of all rendered text."""

import hashlib
from collections.abc import Callable, Iterator, Sequence
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotelake.functions.casts import quoted
from quotelake.llm.chat_template import (
    INSTRUCTION_TEMPLATE,
    ChatSyntaxError,
    ChatTemplate,
    Turn,
)
from quotelake.llm.columns import column, clean_text
from quotelake.session import materialize

TURNS_PER_PART = 256
ROWS_PER_BATCH = 256
PARTS_SCHEMA = "section long, part long, formatted string, loss_spans array<struct<start: long, end: long>>"
DIGESTS_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    *,
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
    id_column: str = "conv_id",
) -> DataFrame:
    """Render rows of ``turn``, ``role`` and ``text`` as ``formatted`` text, with ``loss_spans`` for the trained roles.

    A conversation usually produces one row. Long conversations are distributed across tasks in sections of
    ``turns_per_part`` turn numbers, with at most that many turns per row. Concatenate the rows in ``section`` (nulls
    last) and ``part`` order to reconstruct the conversation.

    Null turn numbers sort last, and ties are broken by role and text. Null roles and texts are treated as empty,
    duplicate rows are kept as repeated turns, rows with a null ID form one conversation, and empty input gives no rows.
    """
    message_cols = (clean_text(name).alias(name) for name in Turn._fields)
    sectioned_df = turns.select(
        column(id_column).alias("id"),
        _section_index(turns_per_part),
        *message_cols,
        "turn",
    )
    sorted_df = sectioned_df.repartition("id", "section").sortWithinPartitions(
        "id", "section", "turn", "role", "text"
    )

    def format_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, group in groupby(rows, itemgetter(0, 1)):
            for part, source_turns in enumerate(
                batched((Turn(*row[2:4]) for row in group), turns_per_part)
            ):
                formatted = "".join(map(template.render, source_turns))
                parsed = template.parse(formatted)
                if tuple(turn for turn, _ in parsed) != source_turns:
                    raise ChatSyntaxError(
                        "The template's marks run into each other between turns"
                    )
                yield *key, part, formatted, [
                    span for turn, span in parsed if turn.role in trained_roles
                ]

    return _map_partitions(sorted_df, format_partition, PARTS_SCHEMA).withColumnRenamed(
        "id", id_column
    )


def digest_chats(
    parts: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    id_column: str = "conv_id",
) -> DataFrame:
    """Compute per-conversation counts and checksums of ``format_chats`` output, for auditing against the source.

    ``turns_sha256`` hashes role, newline, text, newline for each of the ``n_turns`` turns. ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text in the loss spans. SHA-256 cannot be computed in parallel, so each
    conversation's parts are streamed through a single task, which holds only a few in memory at a time.
    """
    sort_cols = column(id_column), F.asc_nulls_last("section"), "part"
    return _digest_sorted_parts(
        parts.repartition(column(id_column)).sortWithinPartitions(*sort_cols),
        template,
        id_column,
    )


def audit_chats(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    *,
    turns_per_part: int = TURNS_PER_PART,
    id_column: str = "conv_id",
) -> DataFrame:
    """Apply ``format_chats`` then ``digest_chats``, skipping the second shuffle for single-section conversations."""
    sections = turns.select(
        column(id_column).alias("id"), _section_index(turns_per_part)
    ).distinct()
    multi_section_ids = materialize(
        sections.groupBy("id").count().where("count > 1").select("id"),
        "long-conversations",
    )
    single_section_df, multi_section_df = (
        format_chats(
            turns.join(
                multi_section_ids,
                turns[quoted(id_column)].eqNullSafe(multi_section_ids["id"]),
                join_type,
            ),
            template,
            turns_per_part=turns_per_part,
            id_column=id_column,
        )
        for join_type in ("left_anti", "left_semi")
    )
    return _digest_sorted_parts(single_section_df, template, id_column).union(
        digest_chats(multi_section_df, template, id_column)
    )


def _section_index(turns_per_part: int) -> Column:
    return F.expr(f"turn DIV {int(turns_per_part)}").alias("section")


def _digest_sorted_parts(
    parts: DataFrame, template: ChatTemplate, id_column: str
) -> DataFrame:
    """Compute digests, assuming each conversation's parts are contiguous and sorted within a single partition."""
    sorted_df = parts.select(column(id_column).alias("id"), "formatted", "loss_spans")

    def digest_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, group in groupby(rows, itemgetter(0)):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = loss_chars = formatted_chars = 0
            for _, formatted, spans in group:
                turns = [turn for turn, _ in template.parse(formatted)]
                loss_text = "".join(
                    template.unescape(formatted[span["start"] : span["end"]])
                    for span in spans
                )
                turns_hash.update(
                    "".join(f"{role}\n{text}\n" for role, text in turns).encode()
                )
                loss_hash.update(loss_text.encode())
                n_turns += len(turns)
                loss_chars += len(loss_text)
                formatted_chars += len(formatted)
            yield key, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars

    return _map_partitions(
        sorted_df, digest_partition, DIGESTS_SCHEMA
    ).withColumnRenamed("id", id_column)


def _map_partitions(
    df: DataFrame,
    transform: Callable[[Iterator[tuple]], Iterator[tuple]],
    fields_ddl: str,
) -> DataFrame:
    """Stream each partition through ``transform`` as tuples. The output schema is ``id`` followed by ``fields_ddl``."""
    schema = StructType([df.schema["id"], *StructType.fromDDL(fields_ddl)])

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, len(batch), ROWS_PER_BATCH):
                chunk = batch.slice(start, ROWS_PER_BATCH)
                yield from zip(
                    *(values.to_pylist() for values in chunk.columns), strict=True
                )

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batched(transform(iter_rows(batches)), ROWS_PER_BATCH):
            yield pa.record_batch(
                [list(values) for values in zip(*chunk, strict=True)],
                schema=to_arrow_schema(schema),
            )

    return df.mapInArrow(transform_batches, schema)
