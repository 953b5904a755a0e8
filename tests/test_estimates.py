"""Tests for jobs with no SQL equivalent: ML models, sketches and row listings."""

import json
from collections import Counter
from datetime import UTC, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from millrace.plans import ads, flights, governance, movies
from millrace.sources.tables import read_table
from tests.support import data_folder, make_df, make_landing_records, rows

CUTOFF = int(datetime(2023, 7, 1, tzinfo=UTC).timestamp())
RATING_SCHEMA = "user_id bigint, movie_id bigint, rating float, rated_at bigint"


def test_booking_model_auc_exceeds_threshold(spark):
    predictions = flights.booking_completion_model(
        spark, data_folder("sf0.1")
    ).toPandas()
    is_complete = predictions.booking_complete == 1
    u_statistic = (
        predictions.probability.rank()[is_complete].sum()
        - is_complete.sum() * (is_complete.sum() + 1) / 2
    )
    assert u_statistic / is_complete.sum() / (~is_complete).sum() > 0.72
    assert predictions.probability.between(0, 1).all()


def test_booking_model_ignores_holdout_labels_and_handles_missing_values(spark, inputs):
    train_lines = [
        "1,Web,5,2,Mon,A,X,0,1.5,1",
        "2,App,90,,Tue,B,X,1,,0",
        ",,,,,,,,,0",
    ] * 10
    holdout_lines = [
        "1,Web,5,2,Mon,A,X,0,1.5,0",
        "1,Web,5,2,Mon,A,X,0,1.5,1",
        ",,,,,,,,,1",
    ]
    holdout_lines += [
        "n/a,New,999999,1,Sun,Z,Z,0,1e308,0",
        "1,Web,5,2,Mon,A,X,0,1.5,2",
        "cut off",
    ]
    lines = [("flights", 1, line) for line in train_lines] + [
        ("flights", 2, line) for line in holdout_lines
    ]

    def predict_probabilities(landing_df):
        predictions_df = flights.booking_completion_model(
            spark, inputs(landing_records=landing_df)
        )
        return [
            probability
            for _, probability in rows(predictions_df, "record_id", "probability")
        ]

    baseline = predict_probabilities(make_landing_records(spark, *lines))
    assert (
        len(baseline) == 4
        and baseline[0] == baseline[1]
        and all(0 <= p <= 1 for p in baseline)
    )
    extra_holdout_df = make_landing_records(
        spark, *[("flights", 2, holdout_lines[0])] * 50, first_id=100
    )
    assert predict_probabilities(extra_holdout_df)[:4] == pytest.approx(baseline)


def test_booking_probability_defaults_to_half_without_training_data(spark, inputs):
    data_dir = inputs(
        landing_records=make_landing_records(spark, ("flights", 1, ",,,,,,,,,1"))
    )
    assert rows(flights.booking_completion_model(spark, data_dir)) == [(1, 1, 0.5)]


def test_rating_model_outperforms_training_mean_baseline(spark):
    data_dir = data_folder("sf0.01")
    ratings = pd.read_parquet(f"{data_dir}/movie_ratings.parquet").dropna()
    is_train = ratings.rated_at < CUTOFF
    actual_ratings = (
        ratings[~is_train].groupby(["user_id", "movie_id"]).rating.mean().to_numpy()
    )

    result = (
        movies.movie_rating_model(spark, data_dir)
        .orderBy("user_id", "movie_id")
        .toPandas()
    )
    assert result.actual_rating.to_numpy() == pytest.approx(actual_ratings)
    error = np.linalg.norm(result.predicted_rating - actual_ratings)
    assert error < 0.8 * np.linalg.norm(
        ratings[is_train].rating.mean() - actual_ratings
    )


def test_cold_start_predictions_fall_back_to_training_mean(spark, inputs):
    train_rows = [
        (1, 1, 5.0, 0),
        (2, 2, 3.0, CUTOFF - 1),
        (None, 1, 0.5, 0),
        (1, 1, 0.5, None),
    ]
    holdout_rows = [(9, 9, 0.5, CUTOFF), (9, 9, 1.5, CUTOFF), (9, 8, None, CUTOFF)]
    data_dir = inputs(
        movie_ratings=make_df(spark, RATING_SCHEMA, train_rows + holdout_rows)
    )
    assert rows(movies.movie_rating_model(spark, data_dir)) == [(9, 9, 1.0, 4.0)]


def test_approx_reach_is_within_tolerance_and_ignores_duplicates(spark, inputs):
    data_dir = data_folder("sf0.01")
    events = pd.read_parquet(f"{data_dir}/ad_events.parquet")
    events = events.dropna(subset=["campaign_id", "user_id", "event_time"])
    users_by_key = {
        (campaign, None): users
        for campaign, users in events.groupby("campaign_id").user_id
    }
    users_by_key.update(
        iter(events.groupby(["campaign_id", events.event_time.dt.date]).user_id)
    )

    estimates = rows(ads.campaign_reach_approx(spark, data_dir))
    assert {row[:2]: row[2] for row in estimates} == {
        key: len(users_by_key[key]) for key in users_by_key
    }
    exact_reach = np.array([users_by_key[row[:2]].nunique() for row in estimates])
    errors = np.abs([row[3] for row in estimates] - exact_reach)
    assert (errors <= np.maximum(2, 0.05 * exact_reach)).mean() >= 0.95
    assert (errors <= np.maximum(3, 0.15 * exact_reach)).all()

    events_df = read_table(spark, data_dir, "ad_events")
    doubled_df = ads.campaign_reach_approx(
        spark, inputs(ad_events=events_df.union(events_df))
    )
    assert rows(doubled_df.withColumn("events", F.col("events") / 2)) == estimates


def test_offending_rows_match_violation_counts(spark):
    data_dir = data_folder("sf0.001")
    offending_rows = rows(governance.constraint_offending_rows(spark, data_dir))
    violation_counts = rows(
        governance.constraint_violations(spark, data_dir),
        "constraint_name",
        "violations",
    )
    assert Counter(name for name, _ in offending_rows) == Counter(
        dict(violation_counts)
    )

    employees = pd.read_parquet(f"{data_dir}/employees.parquet")
    orphans = employees[
        employees.manager_id.notna() & ~employees.manager_id.isin(employees.emp_id)
    ]
    reported_ids = [
        json.loads(row)["emp_id"]
        for name, row in offending_rows
        if name == "employee_manager_fk"
    ]
    assert sorted(reported_ids) == sorted(orphans.emp_id)
