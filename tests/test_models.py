"""Validate the models against independent reference fits or by their accuracy on holdout data."""

import math
from datetime import date, datetime, timezone

import numpy as np
import pandas as pd
import pytest

from daybook.functions.times import parse_instant
from daybook.models.rebooking import score_rebookings
from daybook.models.returning import score_returns
from daybook.queries import models
from daybook.queries import sql_parts as sql
from daybook.sources.datasets import read_dataset
from tests.helpers import assert_matches_sql, connect_duckdb

BOOKING_EVENTS_SQL = f"""(
    SELECT id_passenger, made,
        min(epoch(closed) - epoch(made)) FILTER (closed >= made) AS duration,
        lead(epoch(made)) OVER (PARTITION BY id_passenger ORDER BY made) - epoch(made) AS gap
    FROM (SELECT *, {sql.second("date_close")} AS closed FROM {sql.VALID_BOOKINGS})
    GROUP BY id_passenger, made)"""


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def fetch_sql_rows(data_dir, statement):
    connection = connect_duckdb(data_dir)
    return connection.sql(statement).fetchall()


def area_under_curve(labels, scores):
    labels = np.array(labels, dtype=bool)
    ranks = pd.Series(scores).rank().to_numpy()
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (ranks[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_gap_mixture_is_em_fixed_point_over_all_gaps(spark, sample_dir):
    gaps = np.array(
        fetch_sql_rows(
            sample_dir, f"SELECT gap FROM {BOOKING_EVENTS_SQL} WHERE gap IS NOT NULL"
        )
    )[:, 0]
    log_gaps = np.log(gaps)

    def compute_densities(weight, short_mean, short_sd, long_mean, long_sd, x=log_gaps):
        short_density = (
            weight / short_sd * np.exp(-(((x - short_mean) / short_sd) ** 2) / 2)
        )
        return short_density, (1 - weight) / long_sd * np.exp(
            -(((x - long_mean) / long_sd) ** 2) / 2
        )

    def estimate_params(responsibilities):
        params = [responsibilities.mean()]
        for weights in (responsibilities, 1 - responsibilities):
            mean = np.average(log_gaps, weights=weights)
            params += [
                mean,
                math.sqrt(np.average((log_gaps - mean) ** 2, weights=weights)),
            ]
        return params

    gap_count, *fitted_params, threshold = models.learn_session_gap(
        spark, sample_dir
    ).first()
    short_density, long_density = compute_densities(*fitted_params)
    assert gap_count == len(gaps)
    assert estimate_params(
        short_density / (short_density + long_density)
    ) == pytest.approx(fitted_params, abs=1e-4)
    assert (
        np.log(short_density + long_density).sum()
        >= np.log(sum(compute_densities(*estimate_params((gaps <= 300) * 1.0)))).sum()
    )
    assert fitted_params[1] < math.log(threshold) < fitted_params[3]
    assert np.subtract(
        *compute_densities(*fitted_params, x=math.log(threshold))
    ) == pytest.approx(0, abs=1e-9)


def test_gap_mixture_is_null_with_too_few_gaps(spark, empty_dir):
    assert models.learn_session_gap(spark, empty_dir).collect() == [(0, *[None] * 6)]


def test_volume_bounds_match_numpy_least_squares(spark, data_dir):
    counts_sql = sql.slice_counts("huge_table", "2024-12-01", "2025-03-09")
    statement = f"SELECT country, list(row_count ORDER BY created_at) FROM {counts_sql} GROUP BY 1"
    series = fetch_sql_rows(data_dir, statement)
    forecasts = (
        models.learn_volume_bounds(spark, data_dir).orderBy("created_at").collect()
    )
    design_matrix = np.column_stack([np.arange(99), np.eye(7)[np.arange(99) % 7]])
    assert len(forecasts) == 63
    for country, counts in series:
        fitted = (
            design_matrix
            @ np.linalg.lstsq(design_matrix[:90], counts[:90], rcond=None)[0]
        )
        margin = 3 * math.sqrt(((counts - fitted)[:90] ** 2).sum() / 82)
        lower = np.maximum(fitted - margin, 0)
        upper = fitted + margin
        expected = np.column_stack([counts, fitted, lower, upper])
        actual = np.array([row[2:] for row in forecasts if row.country == country])
        assert actual == pytest.approx(expected[90:], abs=2e-6)


def test_rebooking_examples_and_labels_match_sql(spark, data_dir):
    scored_df = models.predict_rebooking(spark, data_dir)
    statement = f"""
        SELECT id_passenger, made AS booked_at, coalesce(gap <= 300, false) AS rebooked
        FROM {BOOKING_EVENTS_SQL} WHERE made >= '2021-06-01'"""
    assert_matches_sql(
        scored_df.where("score BETWEEN 0 AND 1").drop("score"), statement, data_dir
    )


def test_rebooking_scores_beat_duration_baseline_without_leakage(spark, sample_dir):
    def collect_scores(bookings_df):
        scored_df = score_rebookings(
            bookings_df, datetime(2021, 6, 1, tzinfo=timezone.utc)
        )
        return {
            (passenger_id, booked_at.timestamp()): score
            for passenger_id, booked_at, _, score in scored_df.collect()
        }

    bookings_df = read_dataset(spark, sample_dir, "bookings")
    scores_by_key = collect_scores(bookings_df)
    holdout_rows = fetch_sql_rows(
        sample_dir,
        f"""SELECT id_passenger, epoch(made), coalesce(gap <= 300, false), -coalesce(duration, 1e18)
        FROM {BOOKING_EVENTS_SQL} WHERE made >= '2021-06-01'""",
    )
    _, _, labels, baseline_scores = zip(*holdout_rows)
    model_scores = [scores_by_key[row[:2]] for row in holdout_rows]
    assert area_under_curve(labels, model_scores) > area_under_curve(
        labels, baseline_scores
    )
    assert np.mean(model_scores) == pytest.approx(np.mean(labels), abs=0.03)

    cutoff = datetime(2021, 6, 15, tzinfo=timezone.utc)
    pre_cutoff_scores = collect_scores(
        bookings_df.where(parse_instant("date_created") < cutoff)
    )
    assert (
        max(abs(score - scores_by_key[key]) for key, score in pre_cutoff_scores.items())
        < 1e-9
    )


def test_return_examples_and_labels_match_sql(spark, data_dir):
    scored_df = models.predict_passenger_return(spark, data_dir)
    statement = f"""
        SELECT id_passenger, min(age) FILTER (age > 0) AS days_idle,
            bool_or(age BETWEEN -29 AND 0) AS returned
        FROM (SELECT *, DATE '2021-06-15' - made::DATE AS age FROM {sql.VALID_BOOKINGS})
        GROUP BY 1 HAVING days_idle <= 90"""
    assert_matches_sql(
        scored_df.where("score BETWEEN 0 AND 1").drop("score"), statement, data_dir
    )


def test_return_scores_beat_recency_baseline_without_leakage(spark, sample_dir):
    def collect_scores(bookings_df):
        return (
            score_returns(bookings_df, date(2021, 6, 15))
            .orderBy("id_passenger")
            .toPandas()
        )

    bookings_df = read_dataset(spark, sample_dir, "bookings")
    scored_pdf = collect_scores(bookings_df)
    baseline_auc = area_under_curve(scored_pdf.returned, -scored_pdf.days_idle)
    assert area_under_curve(scored_pdf.returned, scored_pdf.score) > baseline_auc

    cutoff = datetime(2021, 6, 15, tzinfo=timezone.utc)
    pre_cutoff_pdf = collect_scores(
        bookings_df.where(parse_instant("date_created") < cutoff)
    )
    assert not pre_cutoff_pdf.returned.any()
    assert list(pre_cutoff_pdf.score) == pytest.approx(list(scored_pdf.score), abs=1e-9)


def test_segments_are_non_empty_and_converged(spark, data_dir):
    segments_df = models.passenger_segments(spark, data_dir)
    statement = f"""
        SELECT id_passenger, avg((hour(session_start) IN (7, 8, 17, 18))::INT) AS rush_share,
            avg((hour(session_start) NOT BETWEEN 4 AND 21)::INT) AS night_share,
            avg((isodow(session_start) > 5)::INT) AS weekend_share
        FROM {sql.sessions(sql.VALID_BOOKINGS)} GROUP BY 1 HAVING count(*) >= 5"""
    assert_matches_sql(segments_df.drop("segment"), statement, data_dir)

    if rows := segments_df.collect():
        features = np.array([row[1:4] for row in rows])
        labels = np.array([row[4] for row in rows])
        assert set(labels) == {0, 1, 2}
        centroids = np.array(
            [features[labels == label].mean(axis=0) for label in range(3)]
        )
        nearest = np.linalg.norm(features[:, None] - centroids, axis=2).argmin(axis=1)
        assert (nearest == labels).mean() >= 0.98
