"""DataFrame helpers for assigning unique row keys and joining results back to documents."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    isnull,
    lit,
    map_from_entries,
    octet_length,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from daybook.functions.names import column, quoted
from daybook.operators.ordering import Ordered
from daybook.operators.skew import salted_lookup_join
from daybook.sources.scratch import ScratchFolder, materialize

BROADCAST_BYTES_CONF = "spark.daybook.llm.broadcastBytes"

_DEFAULT_BROADCAST_BYTES = 32 * 2**20
_HASH_TABLE_BYTES_PER_ROW = 48
# The Bloom filter uses pages of 64 words of 64 bits each: 16 bits per key, capped at 32 MiB.
_PAGE_WORDS = 64
_KEYS_PER_PAGE = 256
_MOST_PAGES = 2**16


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with one or a few rows per key, and its size statistics."""

    rows: DataFrame
    count: int
    size: int

    @classmethod
    def store(cls, rows: DataFrame, scratch: ScratchFolder) -> "Lookup":
        """Write `rows` to shared scratch storage, recording row count and estimated memory size."""
        column_sizes = [
            _estimate_bytes(column(field.name), field.dataType) for field in rows.schema
        ]
        size = F.sum(sum(column_sizes, lit(_HASH_TABLE_BYTES_PER_ROW)))
        stored, (count, size) = scratch.store_and_measure(
            rows, struct(F.count("*"), size)
        )
        return cls(stored, count, size or 0)

    @property
    def is_small(self) -> bool:
        """Whether this table fits within the broadcast threshold."""
        limit = self.rows.sparkSession.conf.get(
            BROADCAST_BYTES_CONF, str(_DEFAULT_BROADCAST_BYTES)
        )
        return self.size <= int(limit)

    def join(self, rows: DataFrame, key: str, how: str = "inner") -> DataFrame:
        """Join `rows` to this table, broadcasting it if small and salting hot keys otherwise."""
        if self.is_small:
            return rows.join(broadcast(self.rows), key, how)
        return salted_lookup_join(rows, self.rows, [key], how)

    def pick_from(self, documents: DataFrame) -> DataFrame:
        """Inner join `documents` to this table on `key`, which must be unique on both sides.

        If the table is too large to broadcast, a Bloom filter of its keys is broadcast instead, and
        only the documents that pass the filter are shuffled.
        """
        if self.is_small:
            return self.join(documents, "key")
        candidates, _ = self._sift(documents)
        return candidates.join(self.rows, "key")

    def remove_from(self, documents: DataFrame) -> DataFrame:
        """Anti join `documents` on `key`. Rows that fail the Bloom filter are not shuffled."""
        if self.is_small:
            return self.join(documents, "key", "left_anti")
        candidates, unmatched = self._sift(documents)
        # Use an outer join because Spark would push an anti join down below the Bloom filter.
        joined = candidates.join(
            self.rows.select("key", lit(True).alias("listed")), "key", "left"
        )
        return unmatched.unionByName(joined.where(isnull("listed")).drop("listed"))

    def _sift(self, documents: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `documents` into possible matches and non-matches using a Bloom filter on `key`.

        The filter reaches its maximum size at 16 million keys, after which false positives rise.
        """
        key_hash = xxhash64("key")
        word_index, *bits = (
            shiftrightunsigned(key_hash, shift).bitwiseAND(63)
            for shift in range(34, 64, 6)
        )
        one = lit(1).cast("bigint")
        masks = [call_function("shiftleft", one, bit.cast("int")) for bit in bits]
        mask = reduce(Column.bitwiseOR, masks)
        word_index = word_index.cast("int")
        page_index = pmod(
            key_hash, lit(min(self.count // _KEYS_PER_PAGE + 1, _MOST_PAGES))
        )

        word_indices = sequence(lit(0), lit(_PAGE_WORDS - 1))
        dense_words = transform(
            word_indices, lambda i: coalesce(col("words")[i], lit(0))
        )
        pages = materialize(
            self.rows.groupBy(page_index.alias("page"), word_index.alias("word"))
            .agg(bit_or(mask).alias("bits"))
            .groupBy("page")
            .agg(map_from_entries(collect_list(struct("word", "bits"))).alias("words"))
            .select("page", dense_words.alias("words"))
        )
        joined = documents.withColumn("page", page_index).join(
            broadcast(pages), "page", "left"
        )
        may_match = col("words")[word_index].bitwiseAND(mask).eqNullSafe(mask)
        return tuple(
            joined.where(condition).select(documents.columns)
            for condition in (may_match, ~may_match)
        )


def pack_with_unique_key(rows: DataFrame, id_column: str) -> DataFrame:
    """Pack each row into a `row` struct and add a unique `key` of `anonymous`, `id` and `repeat`.

    Packing prevents name collisions between input columns and an operator's own columns. Rows with
    duplicate or null ids are numbered by content, so keys are independent of input partitioning.
    Keys sort by id, nulls last. If ids are unique, only the id column is read.
    """
    packed = rows.select(
        struct(column(id_column).alias("value")).alias("id"), row_struct()
    )
    counts = packed.groupBy("id").count()
    duplicate_ids = Lookup.store(
        counts.where(col("count") > 1).select("id"), ScratchFolder(rows.sparkSession)
    )
    numbered = packed.withColumn("repeat", lit(1).cast("bigint"))
    if duplicate_ids.count and duplicate_ids.is_small:
        duplicates = _with_duplicate_index(
            duplicate_ids.join(packed, "id", "left_semi")
        )
        numbered = duplicate_ids.join(numbered, "id", "left_anti").unionByName(
            duplicates
        )
    elif duplicate_ids.count:
        # Splitting out this many duplicates takes two full shuffles. Numbering all rows takes one.
        numbered = _with_duplicate_index(packed)
    id_value = col("id.value")
    key = struct(id_value.isNull().alias("anonymous"), id_value.alias("id"), "repeat")
    return numbered.select(key.alias("key"), "row")


def row_struct() -> Column:
    """Return all columns as a single struct named `row`."""
    return struct("*").alias("row")


def unpack_rows(packed: DataFrame, **extra_columns: Column) -> DataFrame:
    """Flatten the `row` struct and add `extra_columns`, replacing any with the same name."""
    row = col("row")
    for name, value in extra_columns.items():
        row = row.withField(quoted(name), value)
    return packed.select(row.alias("row")).select("row.*")


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, avoiding the rounding errors of floating-point division."""
    return call_function("div", dividend, lit(divisor))


def _with_duplicate_index(packed: DataFrame) -> DataFrame:
    hashed = packed.withColumn("content", xxhash64(col("row").cast("string")))
    numbered = Ordered.by(hashed, "id", ["content"]).running_count(lit(True), "repeat")
    return numbered.rows().drop("content")


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        field_sizes = [
            _estimate_bytes(value[field.name], field.dataType) for field in data_type
        ]
        payload_size = sum(field_sizes, lit(0))
    elif isinstance(data_type, ArrayType):
        zero = lit(0).cast("bigint")
        payload_size = aggregate(
            value, zero, lambda acc, x: acc + _estimate_bytes(x, data_type.elementType)
        )
    elif isinstance(data_type, StringType | BinaryType):
        payload_size = octet_length(value)
    else:
        return lit(8)
    return coalesce(payload_size, lit(0)) + 16
