"""Streaming sessionization of bookings.

Per-key stateful functions would send all of a passenger's rows to one task, and `session_window`
emits a session only after the watermark closes it. These jobs instead apply the batch session
operators, which split hot keys, to each micro-batch combined with the state from earlier batches.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnull, lit, unix_date, when

from daybook.functions.times import SECONDS_PER_DAY
from daybook.operators.sessions import (
    SESSION_GAP,
    events_to_intervals,
    get_latest_session_labels,
    merge_intervals,
    sessionize_incrementally,
)
from daybook.operators.skew import salted_lookup_join
from daybook.rides.bookings import (
    PASSENGER_KEY,
    get_passenger_events,
    with_epoch_second,
)
from daybook.rides.sessions import session_id, interval_timestamp_columns
from daybook.sources.literals import create_literal_df
from daybook.sources.scratch import ScratchFolder
from daybook.streaming.base import MAX_DAYS_LATE, StreamJob, is_on_time
from daybook.streaming.outputs import BatchOutput


class SessionTracker(StreamJob):
    """Maintains sessions incrementally, extending and merging them as late bookings arrive.

    The `horizon` acts as a watermark: it is the earliest event time accepted from the newest file.
    Sessions that ended more than `gap` seconds before it are closed and never reprocessed; only
    open sessions carry over to the next batch. Files must arrive in `file_date` order, otherwise
    their rows from before the watermark are rejected as late.
    """

    def __init__(
        self,
        stream: DataFrame,
        folder: str,
        gap: int = SESSION_GAP,
        max_days_late: int = MAX_DAYS_LATE,
    ):
        super().__init__(get_passenger_events(stream), folder)
        self._gap = gap
        self._max_days_late = max_days_late
        self._horizons = BatchOutput(self.spark, f"{folder}/horizons", "horizon bigint")
        self._too_late = BatchOutput(
            self.spark, f"{folder}/too_late", stream.schema.toDDL()
        )
        self._sessions = BatchOutput(
            self.spark,
            f"{folder}/sessions",
            "id_passenger string, start bigint, end bigint, row_count bigint, state string",
            partition_by=["state"],
        )

    def result(self) -> DataFrame:
        """Return one row per session, including open sessions."""
        closed_df = self._sessions.all().where(col("state") == "closed").drop("state")
        return closed_df.unionByName(self._open()).select(
            PASSENGER_KEY, *interval_timestamp_columns(), "row_count"
        )

    def too_late(self) -> DataFrame:
        """Return the bookings rejected for arriving too late."""
        return self._too_late.all()

    def _open(self, before: int | None = None) -> DataFrame:
        return self._sessions.latest(before).where(col("state") == "open").drop("state")

    def _process(
        self, batch_df: DataFrame, batch_id: int, scratch: ScratchFolder
    ) -> None:
        max_epoch_day = unix_date(F.max("file_date")).cast("long")
        watermark_expr = (max_epoch_day - self._max_days_late) * SECONDS_PER_DAY
        is_accepted = is_on_time(self._max_days_late)
        if previous := self._horizons.latest(batch_id).first():
            watermark_expr = greatest(watermark_expr, lit(previous.horizon))
            is_accepted &= col("second") >= previous.horizon

        batch_df, watermark = scratch.store_and_measure(batch_df, watermark_expr)
        if watermark is None:
            return
        self._horizons.write(
            create_literal_df(self.spark, [(watermark,)], "horizon bigint"), batch_id
        )
        self._too_late.write(batch_df.where(~is_accepted), batch_id)

        new_intervals_df = events_to_intervals(
            batch_df.where(is_accepted), PASSENGER_KEY, "second"
        )
        intervals_df = self._open(batch_id).unionByName(new_intervals_df)
        state = when(col("end") + self._gap < watermark, "closed").otherwise("open")
        sessions_df = merge_intervals(
            intervals_df, PASSENGER_KEY, self._gap
        ).withColumn("state", state)
        self._sessions.write(sessions_df, batch_id)


class SessionLabeller(StreamJob):
    """Assigns each booking an immutable session id on arrival.

    As a trade-off, a booking that predates one from an earlier file for the same passenger is
    marked `late` and gets no session. Days must arrive in order, each in a single batch.
    """

    def __init__(self, stream: DataFrame, folder: str, gap: int = SESSION_GAP):
        event_time = when(col(PASSENGER_KEY).isNotNull(), col("second")).alias("second")
        events_df = with_epoch_second(stream).select(
            col("id").alias("id_booking"), PASSENGER_KEY, "file_date", event_time
        )
        super().__init__(events_df, folder)
        self._gap = gap
        self._labels = BatchOutput(
            self.spark,
            f"{folder}/labels",
            "id_booking string, id_passenger string, file_date date, status string,"
            " id_session string, second bigint, session_no bigint",
        )
        self._progress = BatchOutput(
            self.spark,
            f"{folder}/passengers",
            "id_passenger string, second bigint, session_no bigint",
        )

    def result(self) -> DataFrame:
        """Return every booking with its `status`: `labelled`, `late` or `unusable`."""
        return self._labels.all().drop("second", "session_no")

    def _process(
        self, batch_df: DataFrame, batch_id: int, scratch: ScratchFolder
    ) -> None:
        batch_df = scratch.store(batch_df)
        state_df = self._progress.latest(batch_id)
        batch_keys_df = batch_df.select(PASSENGER_KEY).distinct()
        batch_state_df = scratch.store(
            state_df.join(batch_keys_df, PASSENGER_KEY, "left_semi")
        )
        status_df = scratch.store(self._with_status(batch_df, batch_state_df))
        sessionized_df = sessionize_incrementally(
            status_df, batch_state_df, PASSENGER_KEY, "second", self._gap
        )
        labels_df = self._labels.write(
            sessionized_df.select("*", session_id()), batch_id
        )
        combined_df = state_df.unionByName(labels_df.select(state_df.columns))
        self._progress.write(
            get_latest_session_labels(combined_df, PASSENGER_KEY, "second"), batch_id
        )

    @staticmethod
    def _with_status(batch_df: DataFrame, state_df: DataFrame) -> DataFrame:
        """Add a `status` column and set `second` to null for rows that are not `labelled`."""
        prior_days = (
            Window.partitionBy(PASSENGER_KEY)
            .orderBy("file_date")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        watermarks_df = (
            batch_df.groupBy(PASSENGER_KEY, "file_date")
            .agg(F.max("second").alias("latest"))
            .join(state_df, PASSENGER_KEY, "left")
            .withColumn(
                "seen_until", greatest("second", F.max("latest").over(prior_days))
            )
            .select(PASSENGER_KEY, "file_date", "seen_until")
        )
        is_late = col("second") < col("seen_until")
        status = (
            when(isnull("second"), "unusable")
            .when(is_late, "late")
            .otherwise("labelled")
        )
        return (
            salted_lookup_join(batch_df, watermarks_df, [PASSENGER_KEY, "file_date"])
            .withColumn("status", status)
            .withColumn("second", when(col("status") == "labelled", col("second")))
            .drop("seen_until")
        )
