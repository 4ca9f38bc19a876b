"""Streaming aggregation, deduplication and joins for bookings and registrations."""

from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    current_timestamp,
    explode,
    lit,
    sequence,
    timestamp_seconds,
    when,
)

from daybook.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    parse_second,
    time_bucket,
)
from daybook.operators.ranking import min_struct
from daybook.operators.skew import salted_lookup_join
from daybook.rides.bookings import PASSENGER_KEY, with_epoch_second
from daybook.rides.cohorts import newly_registered
from daybook.rides.passengers import (
    current_registrations,
    home_countries,
    type_passengers,
    with_country_from,
)
from daybook.sources.datasets import SCHEMAS
from daybook.sources.scratch import ScratchFolder, materialize
from daybook.streaming.base import MAX_DAYS_LATE, StreamJob, is_on_time
from daybook.streaming.outputs import BatchOutput


class BookingDeduplicator(StreamJob):
    """Deduplicates bookings by id, keeping the first delivered record.

    Days must arrive in order, each in a single batch. `dropDuplicates` would keep an arbitrary row
    within a batch, so the state store instead tracks the earliest row per id, along with the
    timestamps of the first and last batches containing that id.
    """

    def __init__(self, stream: DataFrame, folder: str):
        super().__init__(stream, folder)
        self._bookings = BatchOutput(
            self.spark, f"{folder}/bookings", SCHEMAS["bookings"]
        )

    def result(self) -> DataFrame:
        return self._bookings.all()

    def _updates(self) -> DataFrame:
        first_record = min_struct(
            "file_date", "date_created", PASSENGER_KEY, "date_close"
        )
        is_new = F.min("batch_time") == F.max("batch_time")
        return (
            self.stream.where(col("id").isNotNull())
            .withColumn("batch_time", current_timestamp())
            .groupBy("id")
            .agg(first_record.alias("first"), is_new.alias("is_new"))
            .where("is_new")
            .select("id", "first.*")
        )

    def _process(
        self, batch_df: DataFrame, batch_id: int, scratch: ScratchFolder
    ) -> None:
        self._bookings.write(batch_df, batch_id)


class NewPassengerCounter(StreamJob):
    """Counts new passengers per country. A correction retracts the count of the row it replaces.

    The state store keeps the current registration per id. Each batch writes counts by country and
    registration date, so the total can be computed as of any date.
    """

    _output_mode = "complete"

    def __init__(self, stream: DataFrame, folder: str, as_of: date):
        super().__init__(stream, folder)
        self._as_of = as_of
        self._counts = BatchOutput(
            self.spark,
            f"{folder}/registered",
            "country_code string, date_registered string, passengers bigint",
        )

    def result(self) -> DataFrame:
        cohort_df = newly_registered(self._counts.latest(), self._as_of)
        return cohort_df.groupBy("country_code").agg(
            F.sum("passengers").alias("new_passengers")
        )

    def _updates(self) -> DataFrame:
        return current_registrations(self.stream)

    def _process(
        self, batch_df: DataFrame, batch_id: int, scratch: ScratchFolder
    ) -> None:
        grouped = type_passengers(batch_df).groupBy(
            "country_code", "dt_date_registered"
        )
        # Only the date matters, so any raw timestamp in the group can represent it.
        raw_timestamp = F.min("date_registered").alias("date_registered")
        self._counts.write(
            grouped.agg(raw_timestamp, count("*").alias("passengers")), batch_id
        )


class HourlyBookingCounter(StreamJob):
    """Counts on-time bookings per UTC hour and home country, using a static passenger table."""

    def __init__(
        self,
        stream: DataFrame,
        folder: str,
        passengers: DataFrame,
        max_days_late: int = MAX_DAYS_LATE,
    ):
        hour = timestamp_seconds(
            time_bucket(col("second"), SECONDS_PER_HOUR) * SECONDS_PER_HOUR
        )
        on_time_hour = when(is_on_time(max_days_late), hour).alias("hour_start")
        super().__init__(
            with_epoch_second(stream).select(PASSENGER_KEY, on_time_hour), folder
        )
        self._passengers = passengers
        self._keys = ["hour_start", "country_code"]
        self._counts = BatchOutput(
            self.spark,
            f"{folder}/counts",
            "hour_start timestamp, country_code string, row_count bigint",
        )

    def result(self) -> DataFrame:
        return self._counts.latest()

    def _process(
        self, batch_df: DataFrame, batch_id: int, scratch: ScratchFolder
    ) -> None:
        # Pre-aggregate before the lookup join so even hot keys have only one row per hour.
        passenger_counts_df = (
            batch_df.groupBy(PASSENGER_KEY, "hour_start")
            .agg(count("hour_start").alias("row_count"))
            .where(col("row_count") > 0)
        )
        new_df = with_country_from(self._countries, passenger_counts_df).drop(
            PASSENGER_KEY
        )
        self._counts.write(
            self._summed(self._counts.latest(batch_id).unionByName(new_df)), batch_id
        )

    @cached_property
    def _countries(self) -> DataFrame:
        """Passenger-to-country lookup, materialized once per run rather than once per batch."""
        return materialize(home_countries(self._passengers))

    def _summed(self, counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy(self._keys).agg(F.sum("row_count").alias("row_count"))


class SignupMatcher(StreamJob):
    """Joins signups to bookings made up to `within_seconds` later, regardless of arrival order.

    On-time events from both streams are stored with an index of the time buckets in each batch.
    A batch reads only the earlier batches with matching or adjacent buckets. Joining on passenger
    and time bucket spreads hot keys across buckets to reduce skew.
    """

    def __init__(
        self,
        passengers: DataFrame,
        bookings: DataFrame,
        folder: str,
        within_seconds: int = SECONDS_PER_DAY,
        max_days_late: int = MAX_DAYS_LATE,
    ):
        signups_df = passengers.select(
            lit("signup").alias("kind"),
            col("id").alias(PASSENGER_KEY),
            parse_second("date_registered").alias("second"),
            "file_date",
        )
        bookings_df = with_epoch_second(bookings).select(
            lit("booking").alias("kind"), PASSENGER_KEY, "second", "file_date", "id"
        )
        super().__init__(
            signups_df.unionByName(bookings_df, allowMissingColumns=True), folder
        )
        self._within = within_seconds
        self._max_days_late = max_days_late
        self._events = BatchOutput(
            self.spark,
            f"{folder}/events",
            "id_passenger string, second bigint, id string, kind string",
            partition_by=["kind"],
        )
        self._periods = BatchOutput(
            self.spark, f"{folder}/periods", "period bigint, held_by bigint"
        )
        self._pairs = BatchOutput(
            self.spark,
            f"{folder}/pairs",
            "id_passenger string, id_booking string, registered_at timestamp, booked_at timestamp,"
            " wait_seconds bigint",
        )

    def result(self) -> DataFrame:
        return self._pairs.all()

    def _process(
        self, batch_df: DataFrame, batch_id: int, scratch: ScratchFolder
    ) -> None:
        is_valid = col(PASSENGER_KEY).isNotNull() & is_on_time(self._max_days_late)
        new_df = self._events.write(batch_df.where(is_valid), batch_id)
        prior_df = self._stored_near(new_df, batch_id)
        pairs_df = self._matches(new_df.unionByName(prior_df), new_df).union(
            self._matches(new_df, prior_df)
        )
        self._pairs.write(pairs_df, batch_id)

    def _period(self) -> Column:
        return time_bucket(col("second"), self._within + 1)

    def _stored_near(self, new_df: DataFrame, batch_id: int) -> DataFrame:
        """Index this batch's time buckets and return prior events in those or adjacent buckets."""
        buckets_df = new_df.select(self._period(), lit(batch_id)).distinct()
        index = self._periods.write(
            self._periods.latest(batch_id).union(buckets_df), batch_id
        ).collect()
        nearby_buckets = {
            bucket + offset
            for bucket, batch in index
            if batch == batch_id
            for offset in (-1, 0, 1)
        }
        batch_ids = {
            batch
            for bucket, batch in index
            if batch < batch_id and bucket in nearby_buckets
        }
        prior_df = self._events.read_batches(sorted(batch_ids))
        return prior_df.where(self._period().isin(nearby_buckets)).select(
            new_df.columns
        )

    def _matches(self, signups_df: DataFrame, bookings: DataFrame) -> DataFrame:
        """Join signup events in `signups_df` to booking events in `bookings` within the window."""
        bucket = self._period()
        signups_df = (
            signups_df.where(col("kind") == "signup")
            .withColumn("period", explode(array(bucket, bucket + 1)))
            .groupBy(PASSENGER_KEY, "period", col("second").alias("registered"))
            .agg(count("*").alias("copies"))
        )
        bookings = bookings.where(col("kind") == "booking").withColumn("period", bucket)
        wait_seconds = col("second") - col("registered")
        return (
            salted_lookup_join(bookings, signups_df, [PASSENGER_KEY, "period"], "inner")
            .where(wait_seconds.between(0, self._within))
            .withColumn("copy", explode(sequence(lit(1), "copies")))
            .select(
                PASSENGER_KEY,
                col("id").alias("id_booking"),
                timestamp_seconds("registered").alias("registered_at"),
                timestamp_seconds("second").alias("booked_at"),
                wait_seconds.alias("wait_seconds"),
            )
        )
