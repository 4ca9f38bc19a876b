"""Row deletion and deduplication. An interrupted run never loses rows that should be retained."""

from pyspark.sql import Column
from pyspark.sql.functions import xxhash64

from daybook.functions.names import column
from daybook.functions.predicates import is_not_true
from daybook.operators.duplicates import duplicate_keys
from daybook.sources.tables import Target


def delete_where(target: Target, condition: Column) -> int:
    """Delete rows where the condition is true (not false or null) and return the number deleted."""
    rows_to_delete = target.read().where(condition)
    count = rows_to_delete.count()
    if count:
        partitions = target.partitions_holding(rows_to_delete)
        target.rewrite(
            target.read(partitions).where(is_not_true(condition)), partitions
        )
    return count


def deduplicate_rows(target: Target) -> int:
    """Deduplicate rows on all columns and return the number removed.

    Row hashes are shuffled first to find partitions that may contain duplicates. Only those
    partitions are rewritten.
    """
    hashed_rows = target.read().withColumn(
        "_hash", xxhash64(*map(column, target.schema.names))
    )
    duplicate_hashes = duplicate_keys(hashed_rows, [*target.partition_columns, "_hash"])
    partitions = target.partitions_holding(duplicate_hashes)
    partition_rows = target.read(partitions)
    return partition_rows.count() - target.rewrite(
        partition_rows.distinct(), partitions
    )
