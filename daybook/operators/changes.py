"""Apply change data capture (CDC) feeds and build version history from them."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

from daybook.operators.ordering import Ordered
from daybook.operators.shaping import align_to_schema
from daybook.operators.skew import HotKeys, salted_lookup_join

UPSERT = "upsert"
DELETE = "delete"


@dataclass(frozen=True)
class ChangeFeed:
    """Key and metadata columns of a feed of upserts and deletes. Other columns hold the new values.

    Changes are applied in `time` order, with ties resolved by the highest `number`.
    """

    key: str = "id"
    kind: str = "change_type"
    time: str = "changed_at"
    number: str = "change_id"

    def defect(self) -> Column:
        """Return the reason a change is invalid, or null if it is valid."""
        is_known_type = coalesce(col(self.kind).isin(UPSERT, DELETE), lit(False))
        return (
            when(isnull(self.key), "missing_key")
            .when(isnull(self.time), "missing_time")
            .when(~is_known_type, "unknown_type")
        )

    def usable(self, changes_df: DataFrame) -> DataFrame:
        return changes_df.where(self.defect().isNull())

    def unusable(self, changes_df: DataFrame) -> DataFrame:
        """Return the invalid changes with a `reason` column."""
        return changes_df.withColumn("reason", self.defect()).where(
            col("reason").isNotNull()
        )

    def latest(self, changes_df: DataFrame) -> DataFrame:
        """Return the latest valid change per key, using an aggregation to support streaming."""
        order_cols = [self.time, self.number]
        other_cols = [
            name for name in changes_df.columns if name not in (self.key, *order_cols)
        ]
        return (
            self.usable(changes_df)
            .groupBy(self.key)
            .agg(F.max(struct(*order_cols, *other_cols)).alias("_latest"))
            .select(self.key, "_latest.*")
        )

    def apply(
        self,
        target_df: DataFrame,
        latest_df: DataFrame,
        hot_keys: HotKeys | None = None,
    ) -> DataFrame:
        """Delete all target rows whose key is in `latest_df`, then insert one row per upsert."""
        unchanged_df = salted_lookup_join(
            target_df, latest_df.select(self.key), [self.key], "left_anti", hot=hot_keys
        )
        upserts_df = latest_df.where(col(self.kind) == UPSERT)
        return unchanged_df.unionByName(align_to_schema(upserts_df, target_df.schema))

    def history(self, changes_df: DataFrame, value_cols: Sequence[str]) -> DataFrame:
        """Build SCD Type 2 versions, each valid from its upsert until the next version or delete.

        An upsert that leaves the values unchanged does not create a new version.
        """
        change_time = col(self.time)
        is_upsert = col(self.kind) == UPSERT
        content = struct(self.kind, *value_cols)
        return (
            Ordered.by(self.usable(changes_df), self.key, [self.time, self.number])
            .lead(change_time, "_next_time")
            .where(~change_time.eqNullSafe(col("_next_time")))
            .lag(content, "_previous_content")
            .where(~content.eqNullSafe(col("_previous_content")))
            .lead(change_time, "valid_to")
            .running_count(is_upsert, "version_no")
            .rows()
            .where(is_upsert)
            .select(
                self.key,
                col("version_no").cast("int"),
                change_time.alias("valid_from"),
                "valid_to",
                *value_cols,
            )
        )

    def versions_at(
        self, changes_df: DataFrame, value_cols: Sequence[str], as_of: Column
    ) -> DataFrame:
        """Return the versions that were current at `as_of`, ignoring later changes."""
        history_df = self.history(changes_df.where(col(self.time) <= as_of), value_cols)
        return history_df.where(isnull("valid_to")).drop("valid_to")


def update_rows(
    target_df: DataFrame,
    changes_df: DataFrame,
    key: str,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Overwrite rows matched by key with the new values, including nulls. Duplicates are kept.

    `changes_df` must have the target's columns and at most one row per key.
    """
    row_struct = struct(*target_df.columns)
    updates_df = align_to_schema(changes_df, target_df.schema).select(
        key, row_struct.alias("_new")
    )
    joined_df = salted_lookup_join(target_df, updates_df, [key], hot=hot_keys)
    return joined_df.select(coalesce("_new", row_struct).alias("_row")).select("_row.*")
