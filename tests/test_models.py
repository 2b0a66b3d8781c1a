"""Learned models: each must beat its baseline on the held-out month."""

from pyspark.sql import functions as F

from meterflow.plans import catalog
from tests.support import data_dir


def test_tip_rate_model_beats_mean(spark):
    r = catalog.tip_rate_model(spark, data_dir("sf0.01")).first()
    assert r["train_rows"] > 0 and r["test_rows"] > 0
    assert r["model_mae"] <= r["baseline_mae"]


def test_duration_model_beats_route_median(spark):
    r = catalog.trip_duration_model(spark, data_dir("sf0.01")).first()
    assert r["train_rows"] > 0 and r["test_rows"] > 0
    assert r["model_mae"] <= r["baseline_mae"]


def test_fare_model_halves_error(spark):
    r = catalog.fare_amount_model(spark, data_dir("sf0.01")).first()
    assert r["model_rmse"] <= 0.5 * r["baseline_rmse"]


def test_payment_classifier_reports_honest_scores(spark):
    folder = data_dir("sf0.01")
    r = catalog.payment_type_classifier(spark, folder).first()
    silver = catalog.silver(spark, folder)
    june = silver.where(
        F.col("payment_type").isin(1, 2)
        & (F.date_format(F.to_date("lpep_pickup_datetime"), "yyyy-MM") == "2026-06")
    )
    counts = {row[0]: row[1] for row in june.groupBy("payment_type").count().collect()}
    assert r["test_rows"] == sum(counts.values())
    assert abs(r["majority_share"] - max(counts.values()) / sum(counts.values())) < 1e-12
    assert 0.0 <= r["model_auc"] <= 1.0


def test_demand_forecast_beats_last_week(spark):
    rows = catalog.zone_demand_forecast(spark, data_dir("sf0.01")).collect()
    assert rows and all(r["zone_hours"] == 720 for r in rows)
    model = sum(r["model_mae"] for r in rows) / len(rows)
    baseline = sum(r["baseline_mae"] for r in rows) / len(rows)
    assert model <= baseline


def test_clusters_cover_every_pickup_zone(spark):
    folder = data_dir("sf0.001")
    got = catalog.zone_demand_clusters(spark, folder).collect()
    zones = {r[0] for r in catalog.silver(spark, folder).select("PULocationID").distinct().collect()}
    assert {r["PULocationID"] for r in got} == zones
    assert len(got) == len(zones)
    assert {r["cluster"] for r in got} <= set(range(5))


def test_anomaly_scores_one_per_trip(spark):
    folder = data_dir("sf0.001")
    scores = catalog.fare_anomaly_scores(spark, folder)
    n = catalog.silver(spark, folder).where(F.col("fare_amount") > 0).count()
    assert scores.count() == n
    assert scores.where(F.col("anomaly_score") < 0).count() == 0
