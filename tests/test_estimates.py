"""Estimating queries against exact answers computed with Spark itself."""

from pyspark.sql import functions as F

from meterflow.operators.enrich import bounded_broadcast
from meterflow.plans import catalog
from meterflow.plans.trips import BUSINESS_KEY
from tests.support import data_dir


def _silver(spark):
    return catalog.silver(spark, data_dir("sf0.01"))


def test_distinct_destinations_within_bound(spark):
    folder = data_dir("sf0.01")
    est = catalog.approx_distinct_destinations(spark, folder)
    exact = _silver(spark).groupBy("PULocationID").agg(
        F.count_distinct("DOLocationID").alias("exact"), F.count(F.lit(1)).alias("n")
    )
    rows = est.join(exact, "PULocationID", "full").collect()
    assert rows
    for r in rows:
        assert r["trips"] == r["n"]
        bound = 1 if r["exact"] < 20 else 0.05 * r["exact"]
        assert abs(r["destinations"] - r["exact"]) <= bound


def test_heavy_routes_guarantees(spark):
    folder = data_dir("sf0.01")
    silver = _silver(spark)
    n = silver.count()
    exact = {
        (r[0], r[1]): r[2]
        for r in silver.groupBy("PULocationID", "DOLocationID").count().collect()
    }
    got = {(r[0], r[1]): r[2] for r in catalog.approx_heavy_routes(spark, folder).collect()}
    for route, count in exact.items():
        if count >= 0.01 * n:
            assert route in got
        if count < 0.005 * n:
            assert route not in got
    for route, est in got.items():
        assert abs(est - exact[route]) <= 0.005 * n


def test_unique_trips_within_two_percent(spark):
    folder = data_dir("sf0.01")
    cand = catalog.candidates(spark, folder)
    month = F.nullif(F.regexp_extract("_source_file", r"^green_tripdata_(\d{4}-\d{2})", 1), F.lit(""))
    exact = {
        r[0]: (r[1], r[2])
        for r in cand.groupBy(month.alias("m"))
        .agg(F.count(F.lit(1)), F.count_distinct(F.struct(*BUSINESS_KEY)))
        .collect()
    }
    for r in catalog.approx_unique_trips_by_month(spark, folder).collect():
        rows, distinct = exact[r["file_month"]]
        assert r["rows"] == rows
        assert abs(r["est_unique"] - distinct) <= 0.02 * distinct


def test_approx_quantiles_rank_error(spark):
    folder = data_dir("sf0.01")
    silver = _silver(spark).where(~F.isnan("total_amount"))
    zones = bounded_broadcast(catalog.zones(spark, folder).select("LocationID", "Borough"))
    named = silver.join(zones, silver.PULocationID == zones.LocationID, "left")
    totals = {}
    for r in named.groupBy("Borough").agg(F.sort_array(F.collect_list("total_amount"))).collect():
        totals[r[0]] = r[1]
    for r in catalog.approx_total_quantiles(spark, folder).collect():
        values = totals[r["borough"]]
        n = len(values)
        assert r["trips"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = r[name]
            assert v in values
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            # the rank of some copy of v lies within 0.01 of q, or v is the
            # exact nearest-rank value (all a small group can offer)
            close = any(abs(k / n - q) <= 0.01 for k in range(lo, hi + 1))
            nearest = values[max(0, -(-int(q * n * 1000) // 1000) - 1)]
            assert close or v == nearest


def test_sample_is_repeatable_and_close(spark):
    folder = data_dir("sf0.1")
    first = sorted(catalog.sampled_revenue_by_borough(spark, folder).collect(), key=str)
    second = sorted(catalog.sampled_revenue_by_borough(spark, folder).collect(), key=str)
    assert first == second
    silver = catalog.silver(spark, folder).where(~F.isnan("total_amount"))
    zones = bounded_broadcast(catalog.zones(spark, folder).select("LocationID", "Borough"))
    named = silver.join(zones, silver.PULocationID == zones.LocationID, "left")
    exact = {r[0]: (r[1], r[2]) for r in named.groupBy("Borough").agg(F.count(F.lit(1)), F.sum("total_amount")).collect()}
    for r in first:
        trips, revenue = exact[r["borough"]]
        if trips >= 50_000:
            # Horvitz-Thompson estimate: allow four standard errors
            sq = named.where(F.col("Borough") == r["borough"]).agg(F.sum(F.col("total_amount") ** 2)).first()[0]
            se = ((1 - 0.01) / 0.01 * sq) ** 0.5
            assert abs(r["est_revenue"] - revenue) <= 4 * se
    assert all(r["sampled_trips"] > 0 for r in first)
