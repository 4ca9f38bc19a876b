"""Test streaming jobs over multiple deliveries, interrupting and restarting during the last one."""

from datetime import date, datetime
from functools import partial
from itertools import count

import pytest

from daybook.sources.datasets import SCHEMAS
from daybook.sources.literals import create_literal_df
from daybook.sources.scratch import ScratchFolder
from daybook.streaming import checks, loads, rides, sessions
from daybook.streaming.base import read_file_stream
from daybook.streaming.outputs import BatchOutput
from tests.helpers import to_multiset, collect_multiset, stopping_at


def july_date(day):
    return date(2021, 7, day)


def july_timestamp(day, time_of_day):
    return datetime.fromisoformat(f"{july_date(day)} {time_of_day}")


def booking(booking_id, passenger_id, day, time_of_day, delivered=None):
    return (
        booking_id,
        passenger_id,
        f"{july_date(day)} {time_of_day}:00",
        None,
        july_date(delivered or day),
    )


class FileStreamSource:
    def __init__(self, spark, base_dir, dataset):
        self._spark = spark
        self._schema = SCHEMAS[dataset]
        self._numbers = count()
        self._path = base_dir / dataset
        self._path.mkdir()

    def deliver(self, rows):
        df = create_literal_df(self._spark, rows, self._schema).coalesce(2)
        df.write.parquet(f"{self._path}/{next(self._numbers)}")

    def stream(self):
        return read_file_stream(self._spark, str(self._path), self._schema)


def run_with_restart(make_job):
    """Interrupt the job after a batch is written but before Spark commits it, then restart."""
    with stopping_at(ScratchFolder, "__exit__"):
        make_job().run()
    job = make_job()
    job.run()
    return job


@pytest.fixture
def feed(spark, tmp_path):
    """Provide a helper that runs a new job after each delivery and returns the final job."""

    def run_deliveries(job_factory, dataset, *deliveries):
        source = FileStreamSource(spark, tmp_path, dataset)

        def make_job():
            return job_factory(source.stream(), f"{tmp_path}/job")

        for rows in deliveries[:-1]:
            source.deliver(rows)
            make_job().run()
        source.deliver(deliveries[-1])
        return run_with_restart(make_job)

    return run_deliveries


def test_files_are_appended_exactly_once(feed, table):
    def make_staged_row(record_id, country):
        return record_id, country, None, None, None, None

    target = table("id bigint, country string", [(0, "old")])
    job_factory = partial(loads.FileLoader, target=target, countries=["IN"])
    first_delivery = [
        make_staged_row(1, "IN"),
        make_staged_row(2, "US"),
        make_staged_row(3, None),
    ]
    job = feed(
        job_factory,
        "huge_table",
        first_delivery,
        [make_staged_row(1, "IN"), make_staged_row(4, "IN")],
    )
    original_files = sorted(target.read().inputFiles())
    job.run()
    assert sorted(target.read().inputFiles()) == original_files
    assert collect_multiset(job.result(), "id") == to_multiset(zip([0, 1, 1, 4]))


def test_stale_change_does_not_overwrite_newer_row_or_undo_delete(feed, table):
    def make_change(change_id, record_id, change_type, time_of_day, amount=None):
        return (
            change_id,
            record_id,
            change_type,
            july_timestamp(1, time_of_day),
            "IN",
            july_date(change_id),
            amount,
            None,
        )

    target = table(
        "id bigint, amount bigint, created_at date", partition_by=["created_at"]
    )
    job = feed(
        partial(loads.ChangeApplier, target=target),
        "huge_table_changes",
        [make_change(1, 1, "upsert", "12:00", 10), make_change(2, 2, "delete", "12:00")]
        + [
            make_change(3, 3, "upsert", "12:00", 30),
            make_change(4, 4, "upsert", "12:00", 40),
        ],
        [
            make_change(5, 1, "upsert", "11:00", 11),
            make_change(6, 2, "upsert", "11:00", 21),
        ]
        + [make_change(7, 3, "delete", "12:00"), make_change(8, 4, "upsert", "13:00")]
        + [make_change(9, 1, None, "14:00")],
    )
    assert collect_multiset(job.result()) == to_multiset(
        [(1, 10, july_date(1)), (4, None, july_date(8))]
    )
    assert collect_multiset(job.unusable(), "change_id", "reason") == to_multiset(
        [(9, "unknown_type")]
    )


def test_upsert_does_not_rewrite_unaffected_partitions(spark, table, tmp_path):
    rows = [(day, 0, july_date(day)) for day in (1, 2, 3)]
    target = table("id bigint, amount bigint, created_at date", rows, ["created_at"])
    unaffected_files = {
        path for path in target.read().inputFiles() if str(july_date(2)) not in path
    }
    source = FileStreamSource(spark, tmp_path, "huge_table_changes")
    source.deliver(
        [(1, 2, "upsert", july_timestamp(2, "12:00"), "IN", july_date(2), 5, None)]
    )
    loads.ChangeApplier(source.stream(), f"{tmp_path}/job", target).run()
    assert collect_multiset(target.read()) == to_multiset(
        [rows[0], (2, 5, july_date(2)), rows[2]]
    )
    assert len(unaffected_files) == 2 and unaffected_files < set(
        target.read().inputFiles()
    )


def test_day_is_loaded_after_all_upstream_countries_succeed(feed, table, frame):
    def make_run(day, country, state="success"):
        return 0, july_date(day), country, state

    schema = "created_at date, country string"
    source_df = frame(
        schema,
        [(july_date(day), country) for day in (1, 2, 3) for country in ("IN", "US")],
    )
    job = feed(
        partial(
            loads.DependentLoader,
            target=table(schema),
            source=source_df,
            countries=["IN", "HK"],
        ),
        "load_runs",
        [
            make_run(1, "IN"),
            make_run(1, "HK"),
            make_run(2, "IN"),
            make_run(2, "HK", "failed"),
            make_run(3, "IN"),
        ],
        [
            make_run(1, "HK"),
            make_run(2, "IN", "failed"),
            make_run(2, "HK"),
            make_run(3, "IN"),
            make_run(3, "US"),
        ],
    )
    assert collect_multiset(job.result()) == to_multiset(
        [(july_date(1), "IN"), (july_date(2), "IN")]
    )


def test_backlog_can_be_split_into_micro_batches(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "huge_table")
    for amount in (1, 2):
        source.deliver([(1, "IN", july_date(1), None, amount, None)])
    stream = read_file_stream(
        spark, f"{tmp_path}/huge_table", SCHEMAS["huge_table"], batch_bytes=1
    )
    job = checks.SliceAggregator(stream, f"{tmp_path}/job")
    job.run()
    assert collect_multiset(job.result(), "amount_total") == to_multiset([(3,)])
    assert len(list((tmp_path / "job/totals").iterdir())) >= 2


def test_signup_matcher_prunes_batches_outside_join_window(spark, tmp_path):
    passengers, bookings = (
        FileStreamSource(spark, tmp_path, dataset)
        for dataset in ("passengers", "bookings")
    )

    def run_job():
        job = rides.SignupMatcher(
            passengers.stream(), bookings.stream(), f"{tmp_path}/job"
        )
        job.run()
        return job.result()

    bookings.deliver([booking("1", "A", 1, "08:00")])
    run_job()
    # Corrupt the first batch's event files so the job fails if it reads them.
    for file in (tmp_path / "job/events").rglob("*.parquet"):
        file.write_text("unreadable")
    passengers.deliver([("B", f"{july_date(9)} 07:00:00", "DE", july_date(9))] * 2)
    bookings.deliver([booking("2", "B", 9, "08:00")])
    assert collect_multiset(run_job(), "id_booking", "wait_seconds") == to_multiset(
        [("2", 3600)] * 2
    )


def test_late_bookings_merge_sessions_within_allowed_lateness(feed):
    future_booking = ("9", "B", "2099-01-01", None, july_date(1))
    job = feed(
        sessions.SessionTracker,
        "bookings",
        [booking("1", "A", 1, "08:00"), booking("2", "A", 1, "23:55"), future_booking],
        [
            booking("3", "A", 2, "00:05", delivered=10),
            booking("4", "A", 1, "08:01", delivered=10),
        ],
        [
            booking("5", "A", 2, "00:00", delivered=10),
            booking("6", "A", 1, "08:02", delivered=2),
        ]
        + [booking("7", None, 10, "08:00"), ("8", "A", "n/a", None, july_date(10))],
    )
    assert collect_multiset(job.result()) == to_multiset(
        [
            ("A", july_timestamp(1, "08:00"), july_timestamp(1, "08:00"), 1),
            ("A", july_timestamp(1, "23:55"), july_timestamp(2, "00:05"), 3),
            ("B", datetime(2099, 1, 1), datetime(2099, 1, 1), 1),
        ]
    )
    assert collect_multiset(job.too_late(), "id") == to_multiset([("4",), ("6",)])


def test_session_labels_continue_across_runs_and_are_immutable(feed):
    job = feed(
        sessions.SessionLabeller,
        "bookings",
        [
            booking("1", "A", 1, "08:00"),
            booking("2", "A", 1, "23:58"),
            booking("3", None, 1, "08:00"),
        ],
        [
            booking("4", "A", 2, "00:03"),
            booking("5", "A", 1, "08:01", delivered=2),
            booking("6", "A", 2, "09:00"),
            booking("7", "A", 2, "08:59", delivered=3),
            booking("8", "A", 2, "09:00", delivered=3),
            booking("9", "B", 3, "08:00"),
        ],
    )
    session_by_booking = {
        "1": "A_0",
        "2": "A_1",
        "4": "A_1",
        "6": "A_2",
        "8": "A_2",
        "9": "B_0",
    }
    expected = [
        (booking_id, "labelled", session_id)
        for booking_id, session_id in session_by_booking.items()
    ]
    expected += [("3", "unusable", None), ("5", "late", None), ("7", "late", None)]
    assert collect_multiset(
        job.result(), "id_booking", "status", "id_session"
    ) == to_multiset(expected)


def test_booking_deduplication_keeps_first_delivery(feed):
    first_delivery = [
        booking("1", passenger_id, 1, "08:00") for passenger_id in ("B", "A", None)
    ]
    second_delivery = [
        booking(booking_id, "A", 1, "07:00", delivered=30)
        for booking_id in ("1", "2", None)
    ]
    job = feed(rides.BookingDeduplicator, "bookings", first_delivery, second_delivery)
    assert collect_multiset(job.result()) == to_multiset(
        [first_delivery[1], second_delivery[1]]
    )


def test_new_passenger_counts_reflect_corrections_and_as_of_date(feed):
    job = feed(
        partial(rides.NewPassengerCounter, as_of=july_date(15)),
        "passengers",
        [
            ("1", "2021-07-01", "DE", july_date(1)),
            ("2", "2021-04-17", "FR", july_date(1)),
            (None, "2021-07-01", "DE", july_date(1)),
        ],
        [
            ("1", "2021-07-01", None, july_date(2)),
            ("2", "2021-04-17", "FR", july_date(2)),
            ("3", "n/a", "ES", july_date(2)),
        ],
    )
    assert collect_multiset(job.result()) == to_multiset([("OTHER", 1), ("FR", 1)])
    next_day_job = rides.NewPassengerCounter(job.stream, job.folder, july_date(16))
    assert collect_multiset(next_day_job.result()) == to_multiset([("OTHER", 1)])


def test_hourly_counts_accumulate_across_runs(feed, frame):
    registrations = [("A", None, "FR", july_date(1)), ("A", None, "DE", july_date(2))]
    passengers_df = frame(SCHEMAS["passengers"], registrations)
    job = feed(
        partial(rides.HourlyBookingCounter, passengers=passengers_df),
        "bookings",
        [booking("1", "A", 1, "08:00"), booking("2", None, 1, "08:10")],
        [
            booking("3", "A", 1, "08:59", delivered=9),
            booking("4", "A", 1, "08:30", delivered=10),
        ],
    )
    assert collect_multiset(job.result()) == to_multiset(
        [
            (july_timestamp(1, "08:00"), "DE", 2),
            (july_timestamp(1, "08:00"), "OTHER", 1),
        ]
    )


def test_signups_join_bookings_regardless_of_arrival_order(spark, tmp_path):
    passengers, bookings = (
        FileStreamSource(spark, tmp_path, dataset)
        for dataset in ("passengers", "bookings")
    )

    def make_job():
        return rides.SignupMatcher(
            passengers.stream(), bookings.stream(), f"{tmp_path}/job"
        )

    passengers.deliver([("A", "2021-07-01 08:00:00", None, july_date(1))])
    bookings.deliver([booking("1", "A", 1, "08:00"), booking("2", "B", 1, "09:00")])
    make_job().run()
    passengers.deliver(
        [("B", "2021-07-01 08:00:00", None, july_date(day)) for day in (2, 9, 10)]
    )
    out_of_window_bookings = [
        booking("4", "A", 2, "08:01"),
        booking("5", "A", 1, "07:59", delivered=2),
    ]
    bookings.deliver([booking("3", "A", 2, "08:00"), *out_of_window_bookings])
    matches = collect_multiset(
        run_with_restart(make_job).result(), "id_booking", "wait_seconds"
    )
    assert matches == to_multiset([("1", 0), ("2", 3_600), ("2", 3_600), ("3", 86_400)])


def test_slice_totals_accumulate(feed):
    max_int32 = 2**31 - 1
    job = feed(
        checks.SliceAggregator,
        "huge_table",
        [
            (1, "IN", july_date(1), july_timestamp(3, "08:00"), max_int32, None),
            (2, None, None, None, None, None),
        ],
        [(1, "IN", july_date(1), july_timestamp(2, "08:00"), max_int32, None)],
    )
    expected = [
        (july_date(1), "IN", 2, 2 * max_int32, july_timestamp(3, "08:00")),
        (None, None, 1, 0, None),
    ]
    assert collect_multiset(job.result()) == to_multiset(expected)


def test_duplicate_keys_are_dated_by_second_occurrence(feed):
    def make_logins(*occurrences):
        return [
            (None, None, None, session_id, day and july_date(day))
            for session_id, day in occurrences
        ]

    job = feed(
        partial(checks.DuplicateKeyMonitor, key="session_id", day="inserted_dt"),
        "session_tgt",
        make_logins(
            ("a", 1),
            ("b", 5),
            ("b", 9),
            ("c", 2),
            ("c", 2),
            (None, 1),
            ("d", 1),
            ("d", None),
        ),
        make_logins(("a", 30), ("b", 3), ("c", 4), (None, 2), ("A", 1)),
    )
    expected = [("a", 1, 30, 2), ("b", 3, 5, 3), ("c", 2, 2, 3), (None, 1, 2, 2)]
    assert collect_multiset(job.result()) == to_multiset(
        (key, july_date(first_day), july_date(second_day), n)
        for key, first_day, second_day, n in expected
    )


def test_invalid_day_is_fully_quarantined_without_blocking_others(feed):
    def make_delivery(day, invalid_count):
        timestamps = ["n/a"] * invalid_count + [str(july_date(day))] * (
            10 - invalid_count
        )
        return [
            (str(n), "A", timestamp, None, july_date(day))
            for n, timestamp in enumerate(timestamps)
        ]

    accepted_rows = make_delivery(1, invalid_count=1)
    malformed_rows = make_delivery(2, invalid_count=2)
    duplicate_rows = make_delivery(3, invalid_count=0) * 2
    later_rows = make_delivery(4, invalid_count=0)
    job = feed(
        checks.DeliveryQualityGate,
        "bookings",
        accepted_rows + malformed_rows,
        duplicate_rows + later_rows,
    )
    assert collect_multiset(job.published()) == to_multiset(accepted_rows + later_rows)
    assert collect_multiset(job.quarantined()) == to_multiset(
        malformed_rows + duplicate_rows
    )
    quality_metrics = collect_multiset(
        job.result(), "unreadable_rows", "duplicate_keys", "published_rows"
    )
    assert quality_metrics == to_multiset(
        [(1, 0, 10), (2, 0, 0), (0, 10, 0), (0, 0, 10)]
    )


def test_partially_written_batch_is_not_read(spark, frame, tmp_path):
    output = BatchOutput(spark, f"{tmp_path}/out", "id int")
    output.write(frame("id int", [(1,)]), 0)
    frame("id int", [(2,)]).write.parquet(f"{tmp_path}/out/batch_id=1")
    assert (
        collect_multiset(output.all())
        == collect_multiset(output.latest())
        == to_multiset([(1,)])
    )


def corrupt_data_files(directory):
    """Corrupt all Parquet files under a directory so that any job reading them fails."""
    files = list(directory.rglob("*.parquet"))
    assert files
    for file in files:
        file.write_text("unreadable")


@pytest.mark.parametrize("name", ["slices", "passengers"])
def test_totals_resume_from_streaming_state(spark, tmp_path, name):
    job_factory, dataset, make_row, result_columns = {
        "slices": (
            checks.SliceAggregator,
            "huge_table",
            lambda n, country: (n, country, july_date(1), None, 1, None),
            ("country", "row_count"),
        ),
        "passengers": (
            partial(rides.NewPassengerCounter, as_of=july_date(15)),
            "passengers",
            lambda n, country: (
                str(n),
                f"{july_date(1)} 08:00:0{n}",
                country,
                july_date(1),
            ),
            ("country_code", "new_passengers"),
        ),
    }[name]
    source = FileStreamSource(spark, tmp_path, dataset)
    source.deliver([make_row(1, "DE"), make_row(2, "FR")])
    job_factory(source.stream(), f"{tmp_path}/job").run()
    corrupt_data_files(tmp_path / "job")
    source.deliver([make_row(3, "DE")])
    job = job_factory(source.stream(), f"{tmp_path}/job")
    job.run()
    assert collect_multiset(job.result(), *result_columns) == to_multiset(
        [("DE", 2), ("FR", 1)]
    )


def test_only_duplicate_keys_are_written_when_day_spans_batches(spark, feed, tmp_path):
    deliveries = [[("a", 1), ("b", 1)], [("a", 1)], [("a", 2), ("c", 2)]]
    job = feed(
        partial(checks.DuplicateKeyMonitor, key="session_id", day="inserted_dt"),
        "session_tgt",
        *[
            [(None, None, None, key, july_date(day)) for key, day in rows]
            for rows in deliveries
        ],
    )
    assert collect_multiset(job.result()) == to_multiset(
        [("a", july_date(1), july_date(1), 3)]
    )
    written_df = spark.read.parquet(*map(str, (tmp_path / "job").rglob("*.parquet")))
    assert {row.session_id for row in written_df.collect()} == {"a"}


def test_latest_snapshot_includes_passengers_from_earlier_batches(spark, feed):
    deliveries = [
        [booking(str(day), passenger_id, day, "08:00")]
        for day, passenger_id in enumerate("ABA", 1)
    ]
    job = feed(sessions.SessionLabeller, "bookings", *deliveries)
    assert collect_multiset(job.result(), "id_session") == to_multiset(
        zip(["A_0", "B_0", "A_1"])
    )
    snapshot_df = spark.read.parquet(f"{job.folder}/passengers/batch_id=2")
    assert collect_multiset(snapshot_df, "id_passenger", "session_no") == to_multiset(
        [("A", 1), ("B", 0)]
    )


def test_latest_snapshot_includes_hours_from_earlier_batches(feed, frame, tmp_path):
    job_factory = partial(
        rides.HourlyBookingCounter, passengers=frame(SCHEMAS["passengers"], [])
    )
    job = feed(
        job_factory, "bookings", *[[booking("1", "A", day, "08:00")] for day in (1, 2)]
    )
    corrupt_data_files(tmp_path / "job/counts/batch_id=0")
    assert collect_multiset(job.result()) == to_multiset(
        (july_timestamp(day, "08:00"), "OTHER", 1) for day in (1, 2)
    )


def test_rejects_job_directory_with_bucketed_batches(spark, tmp_path):
    (tmp_path / "job/totals/batch_id=3/key_buckets=1").mkdir(parents=True)
    with pytest.raises(ValueError, match="new folder"):
        checks.SliceAggregator(
            FileStreamSource(spark, tmp_path, "huge_table").stream(), f"{tmp_path}/job"
        )
