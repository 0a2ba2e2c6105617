"""Tests that evaluate the models on held-out data."""

from __future__ import annotations

import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import at, make_trips_df, make_trip
from tripmill.frames import create_local_df
from tripmill.models import duration, forecast, queries, tips, zone_types
from tripmill.models.anomalies import AnomalyModel
from tripmill.models.regression import least_squares
from tripmill.sources.tables import Tables


def metrics(spark, output_dir) -> dict[str, float]:
    return dict(spark.read.json(str(output_dir / "metrics")).collect())


def generate_trips(count: int, seed: int = 0, **overrides: object) -> list[dict]:
    rng, trips = random.Random(seed), []
    for _ in range(count):
        miles = rng.uniform(0.5, 9)
        minutes = 4 * miles * rng.lognormvariate(0, 0.15)
        meter_fields = {
            "trip_distance": miles,
            "fare_amount": 2.5 + 2 * miles + 0.3 * minutes,
        }
        random_fields = {
            "tip_amount": rng.choice([0.0, 2.0]),
            "pulocationid": rng.randrange(5),
        }
        pickup = at("2021-01-01") + timedelta(hours=rng.randrange(700))
        trips.append(
            make_trip(pickup, minutes, **meter_fields | random_fields | overrides)
        )
    return trips


def test_least_squares_recovers_coefficients_with_all_zero_feature(spark):
    df = create_local_df(
        spark,
        [(x, 0.0, 3 - 2 * x) for x in (1.0, 2.0, 5.0)],
        "x double, never double, y double",
    )
    assert least_squares(df, F.col("y"), [F.col("x"), F.col("never")]) == pytest.approx(
        [3, -2, 0], abs=1e-9
    )


def test_duration_model_halves_baseline_mae(spark, odd_tables, tmp_path):
    scored_pdf = (
        queries.learn_trip_duration(spark, odd_tables, str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    saved_metrics = metrics(spark, tmp_path)
    assert np.isfinite(scored_pdf.predicted_minutes).all()
    mae = (scored_pdf.predicted_minutes - scored_pdf.actual_minutes).abs().mean()
    assert mae == pytest.approx(saved_metrics["mean_absolute_error"])
    assert mae <= 0.5 * saved_metrics["baseline_mean_absolute_error"]


def test_tip_model_meets_auc_threshold_and_is_calibrated(
    spark, medium_tables, tmp_path
):
    scored_pdf = (
        queries.learn_tip_likelihood(spark, medium_tables, str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    n_tipped = scored_pdf.tipped.sum()
    auc = (
        scored_pdf.tip_probability.rank()[scored_pdf.tipped].mean() - (n_tipped + 1) / 2
    ) / (len(scored_pdf) - n_tipped)
    assert auc >= 0.7
    assert auc == pytest.approx(metrics(spark, tmp_path)["area_under_roc"], abs=1e-9)
    assert scored_pdf.tip_probability.between(0, 1).all()
    assert scored_pdf.tip_probability.mean() == pytest.approx(
        scored_pdf.tipped.mean(), abs=0.05
    )


def test_tip_model_distinguishes_zone_ids_and_fares(spark, tmp_path):
    often_tipped = [
        make_trip(pulocationid=1, fare_amount=200.0, tip_amount=float(n % 10))
        for n in range(60)
    ]
    rarely_tipped = [
        make_trip(pulocationid=4097, fare_amount=90.0, tip_amount=float(n % 10 == 0))
        for n in range(60)
    ]
    tips.train(
        tips.prepare_labeled_trips(make_trips_df(spark, often_tipped + rarely_tipped)),
        str(tmp_path),
    )
    cases = [(4097, 100.0), (8193, 100.0), (1, 100.0), (1, 150.0)]
    scored_df = tips.predict(
        make_trips_df(
            spark, [make_trip(pulocationid=z, fare_amount=fare) for z, fare in cases]
        ),
        str(tmp_path),
    )
    probabilities = {
        (row.pulocationid, row.fare_amount): row.tip_probability
        for row in scored_df.collect()
    }
    assert [probabilities[case] for case in cases] == sorted(
        set(probabilities.values())
    )


def test_high_anomaly_scores_identify_inspected_faults(spark, medium_tables):
    pr_curve = (
        queries.anomaly_threshold_audit(spark, medium_tables)
        .orderBy("threshold")
        .collect()
    )
    inspected_df = Tables(spark, medium_tables)["inspected_trips"]
    assert (
        pr_curve[0].flagged
        == inspected_df.filter("finding IN ('ok', 'meter_fault', 'overcharge')").count()
    )
    assert (
        pr_curve[0].meter_faults
        == inspected_df.filter("finding = 'meter_fault'").count()
    )
    assert pr_curve[0].recall == 1
    assert any(
        point.precision >= 3 * pr_curve[0].precision and point.recall >= 0.5
        for point in pr_curve
    )


def test_edge_case_trips_get_valid_tip_probabilities(spark, tmp_path):
    edge_cases = [
        make_trip("9021-01-05 10:00", fare_amount=987654321.01, file_month=12),
        make_trip(pulocationid=None, dolocationid=-7, fare_amount=0.01, file_month=12),
    ]
    ineligible = [
        make_trip(None, file_month=12),
        make_trip(tip_amount=None, file_month=12),
        make_trip(payment_type=2, file_month=12),
    ]
    trips_df = make_trips_df(spark, generate_trips(100) + edge_cases + ineligible)
    predictions = tips.train_and_evaluate(
        trips_df, (2021, 10), str(tmp_path / "model")
    ).predictions.collect()
    assert [0 <= row.tip_probability <= 1 for row in predictions] == [True, True]


@pytest.mark.parametrize("model", [duration, tips])
def test_held_out_labels_do_not_leak_into_predictions(spark, tmp_path, model):
    def train_and_predict(run_name: str, **label_fields: object) -> float:
        holdout_trips = [
            make_trip(
                file_month=10, pulocationid=None, dolocationid=10**12, **label_fields
            )
        ] * 50
        trips_df = make_trips_df(spark, generate_trips(200) + holdout_trips)
        return model.train_and_evaluate(
            trips_df, (2021, 10), str(tmp_path / run_name)
        ).predictions.first()[-1]

    assert train_and_predict("a", minutes=2, tip_amount=0.0) == pytest.approx(
        train_and_predict("b", minutes=170, tip_amount=9.0)
    )


def test_empty_training_set_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="no usable trips"):
        duration.train_and_evaluate(
            make_trips_df(spark, [make_trip(file_month=11)]),
            (2021, 10),
            str(tmp_path / "model"),
        )


@pytest.mark.parametrize(
    ("tables", "allowed"), [("odd_tables", 1.15), ("large_tables", 0.9)]
)
def test_forecast_rmse_is_within_allowed_ratio_of_zone_mean_baseline(
    spark, request, tmp_path, tables, allowed
):
    forecasts = queries.forecast_zone_demand(
        spark, request.getfixturevalue(tables), str(tmp_path)
    ).toArrow()
    saved_metrics = metrics(spark, tmp_path)
    assert (
        saved_metrics["root_mean_squared_error"]
        <= allowed * saved_metrics["baseline_root_mean_squared_error"]
    )
    assert len(forecasts) == 31 * len(forecasts["pulocationid"].unique())
    assert (forecasts["forecast_trips"].to_numpy() >= 0).all()


def test_forecast_captures_weekly_seasonality_without_future_leakage(spark):
    days = [at("2021-03-01") + timedelta(offset) for offset in range(28)]
    history = [
        make_trip(day) for day in days for _ in range(3 if day.weekday() < 5 else 0)
    ]
    future = [make_trip("2021-03-29")] * 40 + [
        make_trip("2021-03-30", pulocationid=9),
        make_trip(None),
        make_trip(pulocationid=None),
    ]
    result = forecast.forecast_and_evaluate(
        make_trips_df(spark, history + future), date(2021, 3, 1), date(2021, 3, 28), 7
    )
    rows = result.predictions.orderBy("pickup_date").collect()
    assert [row.actual_trips for row in rows] == [40, 0, 0, 0, 0, 0, 0]
    assert [row.forecast_trips for row in rows] == pytest.approx([3, 3, 3, 3, 3, 0, 0])


def test_zones_are_assigned_to_nearest_saved_centroid(spark, medium_tables, tmp_path):
    clusters_df = queries.cluster_zones_by_demand(spark, medium_tables, str(tmp_path))
    zones = (
        zone_types.build_hourly_profiles(Tables(spark, medium_tables).trips())
        .join(clusters_df, "pulocationid")
        .collect()
    )
    profiles = np.array([zone.profile for zone in zones])
    labels = np.array([zone.cluster_id for zone in zones])
    centroids = np.array([profiles[labels == label].mean(axis=0) for label in range(4)])
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[range(len(zones)), labels]
    assert (assigned_distances <= distances.min(axis=1) + 0.001).all()
    assert (assigned_distances**2).sum() <= 0.65 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()
    saved_centroids = (
        spark.read.parquet(str(tmp_path / "centres")).orderBy("cluster_id").collect()
    )
    assert np.allclose([row.centre for row in saved_centroids], centroids)


def test_each_distinct_profile_gets_own_cluster_when_fewer_than_k(spark, tmp_path):
    hour_by_zone = {1: "08", 2: "08", 3: "23"}
    busy_zone_trips = [
        make_trip(f"2021-01-05 {hour}:00", pulocationid=zone)
        for zone, hour in hour_by_zone.items()
    ]
    trips = [*busy_zone_trips * 20, make_trip(pulocationid=4)]
    clusters_df = zone_types.cluster_zones(
        zone_types.build_hourly_profiles(make_trips_df(spark, trips)), str(tmp_path)
    )
    assert {row.pulocationid: row.cluster_id for row in clusters_df.collect()} == {
        1: 1,
        2: 1,
        3: 0,
    }


def test_anomaly_model_flags_injected_anomalies_without_false_positives(
    spark, tmp_path
):
    flat_fare = {"fare_amount": 48.0, "ratecodeid": 2}
    contaminated_trips = (
        generate_trips(800)
        + generate_trips(40, **flat_fare)
        + generate_trips(8, fare_amount=90_000.0)
    )
    AnomalyModel.learn(make_trips_df(spark, contaminated_trips)).save(
        spark, str(tmp_path / "model.json")
    )
    model = AnomalyModel.load(spark, str(tmp_path / "model.json"))
    # Synthetic anomalies that do not violate any rule-based check.
    anomalies = {
        "overcharged": make_trip(minutes=8, fare_amount=19.0),
        "undercharged": make_trip(minutes=8, fare_amount=3.0),
        "too_fast": make_trip(minutes=1.5, fare_amount=7.0),
        "too_slow": make_trip(minutes=60, fare_amount=24.5),
    }
    normal_trips = [
        *generate_trips(200, seed=1),
        make_trip(minutes=8, **flat_fare),
        make_trip(minutes=8, fare_amount=48.0, ratecodeid=None),
        make_trip(minutes=8, fare_amount=-9.0),
        make_trip(None, trip_distance=None, fare_amount=None),
    ]
    scored_rows = model.score(
        make_trips_df(spark, [*anomalies.values(), *normal_trips])
    ).collect()
    assert [row.finding for row in scored_rows] == [
        *anomalies,
        *[None] * len(normal_trips),
    ]
    assert min(row.anomaly_score for row in scored_rows[:4]) > max(
        row.anomaly_score for row in scored_rows[4:]
    )


def test_every_trip_gets_a_finite_anomaly_score(spark, odd_tables):
    scores = (
        queries.learn_trip_anomalies(spark, odd_tables)
        .toArrow()["anomaly_score"]
        .to_numpy()
    )
    assert len(scores) == Tables(spark, odd_tables).trips().count()
    assert np.isfinite(scores).all()
