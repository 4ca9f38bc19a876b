"""Audit formatted conversations by hashing the turns and loss span text parsed from the output."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    length,
    lit,
    lower,
    sha2,
    size,
    transform,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from daybook.functions.names import column
from daybook.llm.chat import ChatTemplate
from daybook.llm.words import batch_texts

_DIGEST_SCHEMA = (
    "n_turns bigint, turns_sha256 binary, loss_chars bigint, loss_sha256 binary,"
    " formatted_chars bigint"
)
_BATCH_ROWS = 4096


def digest_conversations(
    formatted_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    id_column: str = "conv_id",
) -> DataFrame:
    """Compute one digest row per conversation from the text and spans of `format_conversations`.

    `turns_sha256` hashes the role and text of all `n_turns` turns, each followed by a newline.
    `loss_chars` and `loss_sha256` are the length and hash of the unescaped text in the loss spans.
    `formatted_chars` is the length of the formatted text in code points.

    Short conversations are hashed map-side, so their text is not shuffled. Partial SHA-256 digests
    cannot be merged, so one task streams a long conversation's parts without loading them all.
    """
    text, newline = col("text"), lit("\n")
    turns = transform(
        template.read_turns(text),
        lambda turn: concat(turn.role, newline, turn.text, newline),
    )
    loss_text = array_join(template.read_loss_texts(text, col("loss_spans")), "")
    parts_df = (
        formatted_df.select(
            column(id_column).alias("id"), "part", "text", "loss_spans", "is_short"
        )
        .withColumns({"turns": turns, "trained": loss_text})
        .select(
            "id",
            "part",
            "is_short",
            _digest_if_short(array_join("turns", "")).alias("spoken"),
            _digest_if_short(col("trained")).alias("trained"),
            size("turns").alias("n_turns"),
            length("trained").alias("loss_chars"),
            length(text).alias("formatted_chars"),
        )
        .repartition("id")
        .sortWithinPartitions("id", "part")
    )
    schema = StructType([parts_df.schema["id"], *StructType.fromDDL(_DIGEST_SCHEMA)])
    arrow_schema = to_arrow_schema(schema)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in batch_texts(batch["spoken"])
        )
        rows = (row for chunk in chunks for row in chunk.to_pylist())
        results = (
            {"id": key, **_compute_digests(parts)}
            for key, parts in groupby(rows, lambda r: r["id"])
        )
        while output_rows := list(islice(results, _BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    hex_columns = {name: lower(F.hex(name)) for name in ("turns_sha256", "loss_sha256")}
    return (
        parts_df.mapInArrow(digest_partition, schema)
        .withColumns(hex_columns)
        .withColumnRenamed("id", id_column)
    )


def _digest_if_short(text: Column) -> Column:
    content = text.cast("binary")
    return when(col("is_short"), unhex(sha2(content, 256))).otherwise(content)


def _compute_digests(parts: Iterable[dict]) -> dict:
    turns_hasher = hashlib.sha256()
    loss_hasher = hashlib.sha256()
    counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        counts = {name: count + part[name] for name, count in counts.items()}
        if part["is_short"]:
            return {
                **counts,
                "turns_sha256": part["spoken"],
                "loss_sha256": part["trained"],
            }
        turns_hasher.update(part["spoken"])
        loss_hasher.update(part["trained"])
    return {
        **counts,
        "turns_sha256": turns_hasher.digest(),
        "loss_sha256": loss_hasher.digest(),
    }
