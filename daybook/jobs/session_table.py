"""A persistent table of booking sessions, updated incrementally as files arrive."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, trunc, when

from daybook.functions.predicates import is_not_true
from daybook.operators.sessions import (
    SESSION_GAP,
    sessionize,
    get_latest_session_labels,
    sessionize_incrementally,
)
from daybook.operators.skew import HotKeys, salted_lookup_join
from daybook.rides.bookings import PASSENGER_KEY, with_epoch_second
from daybook.rides.sessions import session_id
from daybook.sources.literals import create_literal_df
from daybook.sources.scratch import ScratchFolder
from daybook.sources.tables import Target

_BOOKING_COLUMNS = ("id_booking", PASSENGER_KEY, "file_date", "second")
_TABLE_SCHEMA = (
    "id_booking string, id_passenger string, file_date date, second bigint, session_no bigint,"
    " id_session string, previous_session string, run_no int, file_week date"
)
_RUN_SCHEMA = "run_no int, file_date date"
_LAST_SESSION_SCHEMA = "id_passenger string, second bigint, session_no bigint"
_WEEK_SCHEMA = "file_week date, second bigint"


class SessionTable:
    """Incrementally sessionized bookings whose session IDs match a full recomputation.

    A late booking can merge two sessions or create one, renumbering the passenger's later sessions.
    Each update therefore re-sessionizes a passenger's bookings from the earliest new one onward and
    rewrites only the affected `file_week` partitions. `NAME_runs` logs the file dates of each run.

    Two summary tables avoid scanning the full history. `NAME_last` stores each passenger's latest
    session label, which is enough for in-order bookings. `NAME_weeks` stores each week's maximum
    timestamp, used to prune partitions for late bookings. It is empty while a run is writing, so
    if that run fails, the next one rebuilds both summaries.
    """

    def __init__(self, spark: SparkSession, name: str, gap: int = SESSION_GAP):
        self._table = Target.create(
            spark, name, _TABLE_SCHEMA, partition_by=["file_week"]
        )
        self._runs = Target.create(spark, f"{name}_runs", _RUN_SCHEMA)
        self._last = Target.create(spark, f"{name}_last", _LAST_SESSION_SCHEMA)
        self._weeks = Target.create(spark, f"{name}_weeks", _WEEK_SCHEMA)
        self._gap = gap

    def read(self) -> DataFrame:
        """Return bookings with `id_session` and its value before the last run, `previous_session`."""
        stored_df = self._table.read()
        in_last_run = col("run_no") == self._runs.read().agg(F.max("run_no")).scalar()
        previous_session = when(in_last_run, col("previous_session")).otherwise(
            col("id_session")
        )
        return stored_df.select(
            "id_booking",
            PASSENGER_KEY,
            "file_date",
            "id_session",
            previous_session.alias("previous_session"),
        )

    def add(self, bookings: DataFrame) -> None:
        """Ingest bookings from complete daily files. A redelivered day adds only its missing rows.

        A batch that only repeats earlier data is not logged as a run, but an empty batch is.
        """
        runs = self._runs.read().collect()
        run_no = max((run.run_no for run in runs), default=0) + 1
        days = {day for (day,) in bookings.select("file_date").distinct().collect()}
        inserted_count = self._store(bookings, days, run_no) if days else 0
        if inserted_count or not days or not days <= {run.file_date for run in runs}:
            entries = [(run_no, day) for day in days or [None]]
            self._runs.append(
                create_literal_df(self._table.spark, entries, _RUN_SCHEMA).coalesce(1)
            )

    def _store(self, bookings: DataFrame, days: set[date], run_no: int) -> int:
        """Insert the bookings for `days` that are not yet stored and return the number inserted."""
        incoming_df = (
            with_epoch_second(bookings)
            .withColumnRenamed("id", "id_booking")
            .select(*_BOOKING_COLUMNS)
        )
        if not self._table.partitions():
            sessionized_df = sessionize(
                _with_null_previous_session(incoming_df),
                PASSENGER_KEY,
                "second",
                self._gap,
            )
            count = self._table.append(_with_storage_columns(sessionized_df, run_no))
            self._summarise()
            return count

        week_filter = col("file_week").isin(
            {day - timedelta(days=day.weekday()) for day in days}
        )
        existing_df = (
            self._table.read(week_filter)
            .where(col("file_date").isin(days))
            .select(*_BOOKING_COLUMNS)
        )
        with ScratchFolder(self._table.spark) as scratch:
            new_df, count = scratch.store_and_measure(
                incoming_df.exceptAll(existing_df), F.count("*")
            )
            if count:
                self._merge(_with_null_previous_session(new_df), run_no, scratch)
        return count

    def _summarise(self) -> None:
        stored_df = self._table.read()
        self._last.rewrite(
            get_latest_session_labels(stored_df, PASSENGER_KEY, "second")
        )
        self._weeks.rewrite(_get_latest_per_week(stored_df))

    def _merge(self, new_df: DataFrame, run_no: int, scratch: ScratchFolder) -> None:
        """Sessionize new bookings along with stored ones at or after each passenger's cutoff."""
        if self._weeks.read().isEmpty():
            self._summarise()
        cutoffs_df = scratch.store(
            new_df.groupBy(PASSENGER_KEY).agg(F.min("second").alias("cut"))
        )
        prior_labels_df, affected_df = self._split_at(cutoffs_df, scratch)
        previous_session = col("id_session").alias("previous_session")
        pending_df = affected_df.select(*_BOOKING_COLUMNS, previous_session).union(
            new_df
        )
        sessionized_df = scratch.store(
            sessionize_incrementally(
                pending_df, prior_labels_df, PASSENGER_KEY, "second", self._gap
            )
        )

        week_filter = self._table.partitions_holding(
            sessionized_df.select(_file_week())
        )
        unaffected_df = salted_lookup_join(
            self._table.read(week_filter), cutoffs_df, [PASSENGER_KEY], nulls_match=True
        )
        unaffected_df = unaffected_df.where(is_not_true(_is_affected())).drop("cut")
        week_summary_df = self._weeks.read().union(
            new_df.select(_file_week(), "second")
        )
        week_summary_df = scratch.store(_get_latest_per_week(week_summary_df))

        self._weeks.rewrite(week_summary_df.limit(0))
        self._table.rewrite(
            unaffected_df.unionByName(_with_storage_columns(sessionized_df, run_no)),
            week_filter,
        )
        unchanged_labels_df = _join_passengers(
            self._last.read(), cutoffs_df.dropna(subset="cut"), "left_anti"
        )
        self._last.rewrite(
            unchanged_labels_df.unionByName(
                get_latest_session_labels(sessionized_df, PASSENGER_KEY, "second")
            )
        )
        self._weeks.rewrite(week_summary_df)

    def _split_at(
        self, cutoffs_df: DataFrame, scratch: ScratchFolder
    ) -> tuple[DataFrame, DataFrame]:
        """Return each passenger's last label before the cutoff and stored bookings at or after it."""
        lookback_start = col("cut") - self._gap
        latest_labels_df, min_lookback_start = scratch.store_and_measure(
            _join_passengers(self._last.read(), cutoffs_df, "inner"),
            F.min(when(_is_affected(), lookback_start)),
        )
        is_recent = col("second") >= lit(min_lookback_start)
        week_filter = self._table.partitions_holding(
            self._weeks.read().where(is_recent)
        )
        late_cutoffs_df = latest_labels_df.where(_is_affected()).select(
            PASSENGER_KEY, "cut"
        )
        recent_df = self._table.read(week_filter).where(is_recent)
        lookback_df = salted_lookup_join(
            recent_df, late_cutoffs_df, [PASSENGER_KEY], "inner", nulls_match=True
        )
        lookback_df = scratch.store(lookback_df.where(col("second") >= lookback_start))

        # A booking before the lookback start is too old to link to a new one, so only its session
        # number matters. Unless a later booking shares that session, it is the next one's minus 1.
        inferred_labels_df = lookback_df.groupBy(PASSENGER_KEY).agg(
            (F.min(lookback_start) - 1).alias("second"),
            (F.min("session_no") - 1).alias("session_no"),
        )
        prior_labels_df = inferred_labels_df.where(col("session_no") >= 0)
        for df in (latest_labels_df, lookback_df):
            prior_labels_df = prior_labels_df.union(
                df.where(~_is_affected()).select(inferred_labels_df.columns)
            )
        return scratch.store(
            get_latest_session_labels(prior_labels_df, PASSENGER_KEY, "second")
        ), lookback_df.where(_is_affected())


def _is_affected() -> Column:
    return col("second") >= col("cut")


def _join_passengers(left_df: DataFrame, right_df: DataFrame, how: str) -> DataFrame:
    """Join two DataFrames that have one row per passenger and so need no skew handling."""
    return salted_lookup_join(
        left_df, right_df, [PASSENGER_KEY], how, nulls_match=True, hot=HotKeys()
    )


def _get_latest_per_week(bookings: DataFrame) -> DataFrame:
    return bookings.groupBy("file_week").agg(F.max("second").alias("second"))


def _with_null_previous_session(bookings: DataFrame) -> DataFrame:
    return bookings.withColumn("previous_session", lit(None).cast("string"))


def _with_storage_columns(sessionized_df: DataFrame, run_no: int) -> DataFrame:
    return sessionized_df.select(
        "*", session_id(), lit(run_no).alias("run_no"), _file_week()
    )


def _file_week() -> Column:
    return trunc("file_date", "week").alias("file_week")
