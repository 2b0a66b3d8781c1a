"""Plain SQL statements of what the batch queries return.

They run in any engine with DuckDB's dialect over the input tables
registered as views under their own names, and serve as independent
checks of the DataFrame implementations. Run ids and times equal the
defaults of :mod:`meterflow.plans.catalog`.
"""

from __future__ import annotations

RUN_ID_SQL = "'20260701T020000Z'"
# The run time as a plain timestamp: the instant 2026-07-01 02:00 UTC read in UTC.
RUN_TIME_SQL = "TIMESTAMP '2026-07-01 02:00:00'"

_TRIP_COLUMNS = [
    ("VendorID", "int"),
    ("lpep_pickup_datetime", "ts"),
    ("lpep_dropoff_datetime", "ts"),
    ("store_and_fwd_flag", "str"),
    ("RatecodeID", "int"),
    ("PULocationID", "int"),
    ("DOLocationID", "int"),
    ("passenger_count", "int"),
    ("trip_distance", "dbl"),
    ("fare_amount", "dbl"),
    ("extra", "dbl"),
    ("mta_tax", "dbl"),
    ("tip_amount", "dbl"),
    ("tolls_amount", "dbl"),
    ("ehail_fee", "dbl"),
    ("improvement_surcharge", "dbl"),
    ("total_amount", "dbl"),
    ("payment_type", "int"),
    ("trip_type", "int"),
    ("congestion_surcharge", "dbl"),
    ("cbd_congestion_fee", "dbl"),
]


def _as_text(name: str, kind: str) -> str:
    """Spark's string form of a value (doubles: NaN and Infinity spelled as Spark does;
    magnitudes below 1e7 and at least 1e-3, as in trip data, print alike)."""
    if kind == "dbl":
        return (
            f"CASE WHEN isnan({name}) THEN 'NaN' WHEN isinf({name}) AND {name} > 0 "
            f"THEN 'Infinity' WHEN isinf({name}) THEN '-Infinity' "
            f"ELSE CAST({name} AS VARCHAR) END"
        )
    if kind == "ts":
        return f"strftime({name}, '%Y-%m-%d %H:%M:%S')"
    return f"CAST({name} AS VARCHAR)"


RECORD_HASH_SQL = (
    "sha256(concat_ws('||', "
    + ", ".join(f"coalesce({_as_text(n, k)}, '__NULL__')" for n, k in _TRIP_COLUMNS)
    + "))"
)

RULE_LIST_SQL = """list_filter([
  CASE WHEN lpep_pickup_datetime IS NULL THEN 'NULL_PICKUP_DATETIME' END,
  CASE WHEN lpep_dropoff_datetime IS NULL THEN 'NULL_DROPOFF_DATETIME' END,
  CASE WHEN lpep_pickup_datetime >= lpep_dropoff_datetime THEN 'INVALID_TRIP_DURATION' END,
  CASE WHEN trip_distance IS NULL THEN 'NULL_TRIP_DISTANCE' END,
  CASE WHEN trip_distance < 0 THEN 'NEGATIVE_TRIP_DISTANCE' END,
  CASE WHEN total_amount IS NULL THEN 'NULL_TOTAL_AMOUNT' END,
  CASE WHEN total_amount <= 0 THEN 'INVALID_TOTAL_AMOUNT' END,
  CASE WHEN PULocationID IS NULL THEN 'NULL_PICKUP_LOCATION_ID' END,
  CASE WHEN DOLocationID IS NULL THEN 'NULL_DROPOFF_LOCATION_ID' END
], lambda x: x IS NOT NULL)"""

KEY_SQL = (
    "VendorID, lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID, "
    "DOLocationID, trip_distance, total_amount, payment_type"
)

# Common table expressions: tagged raw rows, valid candidates and silver trips.
SILVER_CTES = f"""tagged AS (
  SELECT *,
         nullif(regexp_extract(_source_file, '^green_tripdata_(\\d{{4}}-\\d{{2}})\\.parquet$', 1), '')
           AS _source_year_month,
         {RECORD_HASH_SQL} AS _record_hash,
         {RULE_LIST_SQL} AS _dq_errors
  FROM trip_records
), candidates AS (
  SELECT * FROM tagged WHERE len(_dq_errors) = 0
), silver AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY {KEY_SQL}
                                 ORDER BY _source_file, _record_hash) AS rn
    FROM candidates) WHERE rn = 1
)"""


def round2(expr: str) -> str:
    """Half-up rounding to 2 decimals of the decimal form of a double, NaN kept."""
    return (
        f"CASE WHEN isnan({expr}) OR isinf({expr}) THEN {expr} "
        f"ELSE CAST(round(CAST({expr} AS DECIMAL(38,12)), 2) AS DOUBLE) END"
    )


def payment_label(expr: str) -> str:
    return (
        f"CASE {expr} WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge' "
        f"WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' "
        f"ELSE 'Unknown' END"
    )


def wall_clock(expr: str) -> str:
    return f"strftime({expr}, '%H:%M:%S')"


GOLD_REVENUE_BY_PICKUP_ZONE_SQL = f"""WITH {SILVER_CTES}
SELECT z.Zone AS zone, z.Borough AS borough, CAST(count(*) AS BIGINT) AS trip_count,
       {round2('sum(s.total_amount)')} AS total_revenue,
       {round2('avg(s.total_amount)')} AS avg_ticket
FROM silver s LEFT JOIN taxi_zones z ON s.PULocationID = z.LocationID
GROUP BY z.Zone, z.Borough
ORDER BY total_revenue DESC, zone ASC NULLS LAST, borough ASC NULLS LAST
LIMIT 10"""

DAILY_WINNERS_CTE = """winners AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, CAST(lpep_pickup_datetime AS DATE) AS trip_date,
           row_number() OVER (PARTITION BY CAST(lpep_pickup_datetime AS DATE)
             ORDER BY total_amount DESC, lpep_pickup_datetime ASC, _record_hash ASC) AS rn
    FROM silver) WHERE rn = 1
)"""

GOLD_TOP_EXPENSIVE_TRIPS_SQL = f"""WITH {SILVER_CTES}, {DAILY_WINNERS_CTE}
SELECT w.trip_date, {wall_clock('w.lpep_pickup_datetime')} AS pickup_time,
       pz.Zone AS pickup_zone, dz.Zone AS dropoff_zone,
       {round2('w.trip_distance')} AS trip_distance,
       {round2('w.total_amount')} AS total_amount,
       {payment_label('w.payment_type')} AS payment_type
FROM winners w
LEFT JOIN taxi_zones pz ON w.PULocationID = pz.LocationID
LEFT JOIN taxi_zones dz ON w.DOLocationID = dz.LocationID
ORDER BY w.total_amount DESC, w.trip_date ASC
LIMIT 5"""

DAILY_TOP_TRIP_SQL = f"""WITH {SILVER_CTES}, {DAILY_WINNERS_CTE}
SELECT w.trip_date, {wall_clock('w.lpep_pickup_datetime')} AS pickup_time,
       pz.Zone AS pickup_zone, dz.Zone AS dropoff_zone, w.total_amount, w._record_hash
FROM winners w
LEFT JOIN taxi_zones pz ON w.PULocationID = pz.LocationID
LEFT JOIN taxi_zones dz ON w.DOLocationID = dz.LocationID"""

GOLD_TIP_BY_DROPOFF_BOROUGH_SQL = f"""WITH {SILVER_CTES}
SELECT z.Borough AS borough, CAST(count(*) AS BIGINT) AS trip_count,
       {round2('avg(s.tip_amount)')} AS avg_tip_amount,
       {round2('avg(s.tip_amount / s.fare_amount) * 100')} AS avg_tip_rate_pct
FROM silver s LEFT JOIN taxi_zones z ON s.DOLocationID = z.LocationID
WHERE s.payment_type = 1 AND s.fare_amount > 0
GROUP BY z.Borough
ORDER BY avg_tip_rate_pct DESC NULLS LAST, borough ASC NULLS LAST"""

TRIP_RECORD_FINGERPRINT_SQL = f"""SELECT _source_file, {RECORD_HASH_SQL} AS _record_hash
FROM trip_records"""

TRIP_RULE_VIOLATIONS_SQL = f"""SELECT _source_file, lpep_pickup_datetime, total_amount,
       {RULE_LIST_SQL} AS _dq_errors
FROM trip_records"""

ZONE_LOOKUP_CHECK_SQL = """SELECT LocationID, CAST(count(*) AS BIGINT) AS row_count
FROM taxi_zones GROUP BY LocationID
HAVING LocationID IS NULL OR count(*) > 1"""

SILVER_VALID_TRIPS_SQL = f"""WITH {SILVER_CTES}
SELECT * EXCLUDE (_dq_errors, _record_hash, _source_year_month),
       'green_taxi_trips' AS _dataset, {RUN_ID_SQL} AS _ingestion_run_id,
       {RUN_TIME_SQL} AS _ingested_at_utc, _source_year_month, _record_hash,
       CAST([] AS VARCHAR[]) AS _dq_errors, {RUN_ID_SQL} AS _quality_run_id,
       {RUN_TIME_SQL} AS _processed_at_utc
FROM silver"""

SILVER_INCREMENTAL_MERGE_SQL = f"""WITH {SILVER_CTES}
SELECT {KEY_SQL}, _source_file, _source_year_month, fare_amount, tip_amount FROM silver"""

SILVER_QUARANTINE_SQL = f"""WITH {SILVER_CTES}
SELECT VendorID, lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID, DOLocationID,
       trip_distance, total_amount, payment_type, tip_amount, _source_file, _source_year_month,
       _record_hash, _dq_errors, {RUN_ID_SQL} AS _quality_run_id,
       {RUN_TIME_SQL} AS _processed_at_utc, unnest(_dq_errors) AS error_type
FROM tagged WHERE len(_dq_errors) > 0"""

SILVER_QUALITY_AUDIT_SQL = f"""WITH {SILVER_CTES}, counts AS (
  SELECT 'TOTAL_RECORDS' AS metric_name, CAST(NULL AS VARCHAR) AS error_type,
         (SELECT count(*) FROM tagged) AS metric_value
  UNION ALL SELECT 'VALID_RECORDS', NULL, (SELECT count(*) FROM silver)
  UNION ALL SELECT 'INVALID_RECORDS', NULL, (SELECT count(*) FROM tagged WHERE len(_dq_errors) > 0)
  UNION ALL SELECT 'DUPLICATES_REMOVED', NULL,
         (SELECT count(*) FROM candidates) - (SELECT count(*) FROM silver)
  UNION ALL SELECT 'ERROR_RECORDS_BY_TYPE', e, count(*)
         FROM (SELECT unnest(_dq_errors) AS e FROM tagged) GROUP BY e
)
SELECT 'green_taxi_trips' AS dataset, 'silver' AS layer, metric_name, error_type,
       CAST(metric_value AS BIGINT) AS metric_value, {RUN_ID_SQL} AS quality_run_id,
       {RUN_TIME_SQL} AS audited_at_utc
FROM counts ORDER BY metric_name, error_type"""


def _over_silver(body: str) -> str:
    return f"WITH {SILVER_CTES}\n{body}"


PICKUP_MONTH_SQL = "strftime(lpep_pickup_datetime, '%Y-%m')"
FILE_MONTH_SQL = "nullif(regexp_extract(_source_file, '^green_tripdata_(\\d{4}-\\d{2})', 1), '')"
MINUTES_SQL = "(epoch_us(lpep_dropoff_datetime) - epoch_us(lpep_pickup_datetime)) / 60000000.0"

REVENUE_ROLLUP_BOROUGH_MONTH_SQL = _over_silver(f"""SELECT CAST(2 - grouping(z.Borough) - grouping({PICKUP_MONTH_SQL}) AS INTEGER) AS level,
       z.Borough AS borough, {PICKUP_MONTH_SQL} AS pickup_month,
       CAST(count(*) AS BIGINT) AS trips, sum(total_amount) AS revenue
FROM silver s LEFT JOIN taxi_zones z ON s.PULocationID = z.LocationID
GROUP BY ROLLUP (z.Borough, {PICKUP_MONTH_SQL})""")

REVENUE_CUBE_VENDOR_PAYMENT_SQL = _over_silver("""SELECT CAST(grouping(VendorID, payment_type) AS INTEGER) AS grouping_id,
       VendorID, payment_type, CAST(count(*) AS BIGINT) AS trips,
       sum(total_amount) AS revenue, sum(fare_amount) AS fare
FROM silver GROUP BY CUBE (VendorID, payment_type)""")

PAYMENT_MIX_BY_BOROUGH_SQL = _over_silver("""SELECT z.Borough AS borough, CAST(count(*) AS BIGINT) AS trips,
       CAST(count(*) FILTER (WHERE payment_type = 1) AS BIGINT) AS credit_card,
       CAST(count(*) FILTER (WHERE payment_type = 2) AS BIGINT) AS cash,
       CAST(count(*) FILTER (WHERE payment_type = 3) AS BIGINT) AS no_charge,
       CAST(count(*) FILTER (WHERE payment_type = 4) AS BIGINT) AS dispute,
       CAST(count(*) FILTER (WHERE payment_type IS NULL OR payment_type NOT IN (1, 2, 3, 4, 6)) AS BIGINT) AS unknown,
       CAST(count(*) FILTER (WHERE payment_type = 6) AS BIGINT) AS voided_trip
FROM silver s LEFT JOIN taxi_zones z ON s.PULocationID = z.LocationID
GROUP BY z.Borough""")

SPEED_BY_HOUR_OF_DAY_SQL = _over_silver(f"""SELECT CAST(isodow(lpep_pickup_datetime) AS INTEGER) AS weekday,
       CAST(hour(lpep_pickup_datetime) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS trips,
       sum(trip_distance) / (sum(epoch_us(lpep_dropoff_datetime) - epoch_us(lpep_pickup_datetime)) / 3600000000.0) AS mph,
       min(minutes) FILTER (WHERE rk * 2 >= n) AS median_minutes
FROM (SELECT *, {MINUTES_SQL} AS minutes,
             row_number() OVER (PARTITION BY isodow(lpep_pickup_datetime), hour(lpep_pickup_datetime)
                                ORDER BY {MINUTES_SQL}) AS rk,
             count(*) OVER (PARTITION BY isodow(lpep_pickup_datetime), hour(lpep_pickup_datetime)) AS n
      FROM silver
      WHERE trip_distance > 0
        AND epoch_us(lpep_dropoff_datetime) - epoch_us(lpep_pickup_datetime) <= CAST(21600000000 AS BIGINT))
GROUP BY 1, 2""")

# Nearest rank: the k-th smallest value with k = ceil(q * n), written out
# rather than left to an engine's own percentile definition.
FARE_PERCENTILES_BY_BOROUGH_SQL = _over_silver("""SELECT borough, CAST(max(n) AS BIGINT) AS trips,
       min(total_amount) FILTER (WHERE rk * 100 >= n * 50) AS p50,
       min(total_amount) FILTER (WHERE rk * 100 >= n * 90) AS p90,
       min(total_amount) FILTER (WHERE rk * 100 >= n * 99) AS p99
FROM (SELECT z.Borough AS borough, s.total_amount,
             row_number() OVER (PARTITION BY z.Borough ORDER BY s.total_amount) AS rk,
             count(*) OVER (PARTITION BY z.Borough) AS n
      FROM silver s LEFT JOIN taxi_zones z ON s.PULocationID = z.LocationID
      WHERE NOT isnan(s.total_amount))
GROUP BY borough""")

AIRPORT_TRIPS_SUMMARY_SQL = _over_silver(f"""SELECT pickup_month, direction, CAST(count(*) AS BIGINT) AS trips,
       sum(total_amount) AS revenue, sum(tolls_amount) AS tolls, avg(fare_amount) AS avg_fare
FROM (SELECT *, {PICKUP_MONTH_SQL} AS pickup_month,
             CASE WHEN pa AND da THEN 'both' WHEN pa THEN 'from' WHEN da THEN 'to' END AS direction
      FROM (SELECT s.*,
                   PULocationID IN (SELECT LocationID FROM taxi_zones WHERE service_zone = 'Airports') AS pa,
                   DOLocationID IN (SELECT LocationID FROM taxi_zones WHERE service_zone = 'Airports') AS da
            FROM silver s))
WHERE direction IS NOT NULL
GROUP BY pickup_month, direction""")

DAILY_KPIS_SQL = _over_silver("""SELECT CAST(lpep_pickup_datetime AS DATE) AS trip_date, CAST(count(*) AS BIGINT) AS trips,
       sum(total_amount) AS revenue, avg(trip_distance) AS avg_distance,
       count(*) FILTER (WHERE payment_type = 1) / count(*) AS card_share,
       avg(tip_amount / fare_amount) FILTER (WHERE payment_type = 1 AND fare_amount > 0 AND tip_amount IS NOT NULL)
         AS card_tip_rate
FROM silver GROUP BY 1""")

ZONE_RANK_WITHIN_BOROUGH_SQL = _over_silver("""SELECT borough, LocationID, zone, revenue, trips,
       CAST(dense_rank() OVER (PARTITION BY borough ORDER BY revenue DESC) AS INTEGER) AS rank
FROM (SELECT z.Borough AS borough, z.LocationID, z.Zone AS zone,
             sum(s.total_amount) AS revenue, CAST(count(*) AS BIGINT) AS trips
      FROM silver s JOIN taxi_zones z ON s.PULocationID = z.LocationID
      GROUP BY z.Borough, z.LocationID, z.Zone)""")

RUNNING_DAILY_REVENUE_SQL = _over_silver("""SELECT trip_date, revenue,
       sum(revenue) OVER (PARTITION BY date_trunc('month', trip_date) ORDER BY trip_date
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS month_to_date,
       sum(revenue) OVER (ORDER BY trip_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
         AS rolling_7d
FROM (SELECT CAST(lpep_pickup_datetime AS DATE) AS trip_date, sum(total_amount) AS revenue
      FROM silver GROUP BY 1)""")

DAY_OVER_DAY_CHANGE_SQL = _over_silver("""SELECT PULocationID, trip_date, trips, revenue,
       lag(trip_date) OVER w AS prev_date,
       CAST(trips - lag(trips) OVER w AS BIGINT) AS trips_change,
       revenue - lag(revenue) OVER w AS revenue_change
FROM (SELECT PULocationID, CAST(lpep_pickup_datetime AS DATE) AS trip_date,
             CAST(count(*) AS BIGINT) AS trips, sum(total_amount) AS revenue
      FROM silver GROUP BY 1, 2)
WINDOW w AS (PARTITION BY PULocationID ORDER BY trip_date)""")

HOURLY_ZONE_DEMAND_SQL = _over_silver("""SELECT PULocationID, date_trunc('hour', lpep_pickup_datetime) AS pickup_hour,
       CAST(count(*) AS BIGINT) AS trips, sum(total_amount) AS revenue, avg(trip_distance) AS avg_distance
FROM silver GROUP BY 1, 2""")

OD_MATRIX_SQL = _over_silver(f"""SELECT PULocationID, DOLocationID, CAST(count(*) AS BIGINT) AS trips,
       sum(total_amount) AS revenue, avg({MINUTES_SQL}) AS avg_minutes, avg(trip_distance) AS avg_distance
FROM silver GROUP BY 1, 2""")

TOP_ROUTES_SQL = _over_silver("""SELECT CAST(row_number() OVER (ORDER BY trips DESC, PULocationID, DOLocationID) AS INTEGER) AS rank,
       r.PULocationID, r.DOLocationID, pz.Zone AS pickup_zone, dz.Zone AS dropoff_zone, trips
FROM (SELECT PULocationID, DOLocationID, CAST(count(*) AS BIGINT) AS trips FROM silver
      WHERE PULocationID <> DOLocationID GROUP BY 1, 2
      ORDER BY trips DESC, PULocationID, DOLocationID LIMIT 20) r
LEFT JOIN taxi_zones pz ON r.PULocationID = pz.LocationID
LEFT JOIN taxi_zones dz ON r.DOLocationID = dz.LocationID
ORDER BY rank""")

UNMATCHED_ZONE_TRIPS_SQL = _over_silver("""SELECT 'pickup' AS role, PULocationID AS location_id, CAST(count(*) AS BIGINT) AS trip_count,
       sum(total_amount) AS revenue
FROM silver WHERE PULocationID NOT IN (SELECT LocationID FROM taxi_zones WHERE LocationID IS NOT NULL)
GROUP BY 2
UNION ALL
SELECT 'dropoff', DOLocationID, CAST(count(*) AS BIGINT), sum(total_amount)
FROM silver WHERE DOLocationID NOT IN (SELECT LocationID FROM taxi_zones WHERE LocationID IS NOT NULL)
GROUP BY 2""")

INACTIVE_ZONES_SQL = _over_silver("""SELECT LocationID, Borough, Zone FROM taxi_zones
WHERE LocationID IS NOT NULL
  AND LocationID NOT IN (SELECT PULocationID FROM silver)
  AND LocationID NOT IN (SELECT DOLocationID FROM silver)""")

PICKUP_ONLY_ZONES_SQL = _over_silver("""SELECT PULocationID AS location_id, 'pickup_only' AS side FROM silver
WHERE PULocationID NOT IN (SELECT DOLocationID FROM silver) GROUP BY 1
UNION ALL
SELECT DOLocationID, 'dropoff_only' FROM silver
WHERE DOLocationID NOT IN (SELECT PULocationID FROM silver) GROUP BY 1""")

SURCHARGE_REVENUE_BY_MONTH_SQL = _over_silver(f"""SELECT {PICKUP_MONTH_SQL} AS pickup_month, z.Borough AS borough,
       CAST(count(*) AS BIGINT) AS trips,
       coalesce(sum(congestion_surcharge), 0) AS congestion,
       coalesce(sum(cbd_congestion_fee), 0) AS cbd_fee,
       coalesce(sum(improvement_surcharge), 0) AS improvement
FROM silver s LEFT JOIN taxi_zones z ON s.PULocationID = z.LocationID
GROUP BY 1, 2""")

TRIPS_IN_PROGRESS_BY_HOUR_SQL = _over_silver("""SELECT h.hour_start, b.borough,
       CAST(count(t.lpep_pickup_datetime) AS BIGINT) AS in_progress
FROM (SELECT DISTINCT z.Borough AS borough
      FROM silver s LEFT JOIN taxi_zones z ON s.PULocationID = z.LocationID
      WHERE epoch_us(lpep_dropoff_datetime) - epoch_us(lpep_pickup_datetime) <= CAST(21600000000 AS BIGINT)) b
CROSS JOIN (SELECT unnest(generate_series(TIMESTAMP '2026-01-01 00:00:00', TIMESTAMP '2026-06-30 23:00:00',
                                          INTERVAL 1 HOUR)) AS hour_start) h
LEFT JOIN (SELECT z.Borough AS borough, lpep_pickup_datetime, lpep_dropoff_datetime
           FROM silver s LEFT JOIN taxi_zones z ON s.PULocationID = z.LocationID
           WHERE epoch_us(lpep_dropoff_datetime) - epoch_us(lpep_pickup_datetime) <= CAST(21600000000 AS BIGINT)) t
  ON t.borough IS NOT DISTINCT FROM b.borough
 AND t.lpep_pickup_datetime <= h.hour_start AND h.hour_start < t.lpep_dropoff_datetime
GROUP BY 1, 2""")

ZONE_ACTIVITY_SESSIONS_SQL = _over_silver("""SELECT PULocationID, min(lpep_pickup_datetime) AS session_start,
       max(lpep_pickup_datetime) + INTERVAL 30 MINUTE AS session_end,
       CAST(count(*) AS BIGINT) AS trips, sum(total_amount) AS revenue
FROM (SELECT *, sum(new) OVER (PARTITION BY PULocationID ORDER BY lpep_pickup_datetime
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
      FROM (SELECT *, CASE WHEN lag(lpep_pickup_datetime) OVER (PARTITION BY PULocationID ORDER BY lpep_pickup_datetime)
                                IS NULL
                             OR lpep_pickup_datetime - lag(lpep_pickup_datetime) OVER (PARTITION BY PULocationID
                                ORDER BY lpep_pickup_datetime) > INTERVAL 30 MINUTE
                           THEN 1 ELSE 0 END AS new
            FROM silver))
GROUP BY PULocationID, sid""")

SHARED_RIDE_POTENTIAL_SQL = _over_silver("""SELECT PULocationID, CAST(sum(n) AS BIGINT) AS trips,
       CAST(sum(n // 2) AS BIGINT) AS shared_pairs, sum(n // 2) / sum(n) AS saved_share
FROM (SELECT PULocationID, DOLocationID, run, count(*) AS n
      FROM (SELECT *, sum(new) OVER (PARTITION BY PULocationID, DOLocationID ORDER BY lpep_pickup_datetime
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
            FROM (SELECT *, CASE WHEN lpep_pickup_datetime - lag(lpep_pickup_datetime) OVER (
                                   PARTITION BY PULocationID, DOLocationID ORDER BY lpep_pickup_datetime)
                                   <= INTERVAL 5 MINUTE THEN 0 ELSE 1 END AS new
                  FROM silver))
      GROUP BY PULocationID, DOLocationID, run)
GROUP BY PULocationID""")

ENRICHED_TRIPS_SQL = _over_silver(f"""SELECT s._record_hash, s._source_file, s.PULocationID, s.DOLocationID,
       pz.Borough AS pickup_borough, pz.Zone AS pickup_zone, pz.service_zone AS pickup_service_zone,
       dz.Borough AS dropoff_borough, dz.Zone AS dropoff_zone, dz.service_zone AS dropoff_service_zone,
       CAST(s.lpep_pickup_datetime AS DATE) AS trip_date, {wall_clock('s.lpep_pickup_datetime')} AS pickup_time,
       {payment_label('s.payment_type')} AS payment_label, s.total_amount
FROM silver s
LEFT JOIN taxi_zones pz ON s.PULocationID = pz.LocationID
LEFT JOIN taxi_zones dz ON s.DOLocationID = dz.LocationID""")

SOURCE_MONTH_MISMATCH_SQL = f"""SELECT _source_file, {FILE_MONTH_SQL} AS file_month, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE lpep_pickup_datetime IS NULL) AS BIGINT) AS null_pickup,
       CAST(count(*) FILTER (WHERE {PICKUP_MONTH_SQL} < {FILE_MONTH_SQL}) AS BIGINT) AS earlier,
       CAST(count(*) FILTER (WHERE {PICKUP_MONTH_SQL} > {FILE_MONTH_SQL}) AS BIGINT) AS later,
       CAST(count(*) FILTER (WHERE {PICKUP_MONTH_SQL} = {FILE_MONTH_SQL}) AS BIGINT) AS in_month
FROM trip_records GROUP BY 1, 2"""

REFUND_DISPUTE_SUMMARY_SQL = f"""SELECT VendorID, {FILE_MONTH_SQL} AS file_month, payment_type,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE total_amount < 0) AS BIGINT) AS negative_rows,
       coalesce(sum(total_amount) FILTER (WHERE total_amount < 0), 0) AS negative_total
FROM trip_records WHERE payment_type IN (3, 4) OR total_amount < 0
GROUP BY 1, 2, 3"""

STORE_AND_FORWARD_SHARE_SQL = """SELECT VendorID, _source_file, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE store_and_fwd_flag = 'Y') AS BIGINT) AS held,
       CAST(count(*) FILTER (WHERE store_and_fwd_flag IS NULL) AS BIGINT) AS missing,
       CASE WHEN count(store_and_fwd_flag) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE store_and_fwd_flag = 'Y') / count(store_and_fwd_flag) END AS held_share
FROM trip_records GROUP BY 1, 2"""

FILE_QUALITY_COUNTS_SQL = _over_silver("""SELECT t._source_file, t.records_read, t.invalid_records,
       t.records_read - t.invalid_records AS valid_candidates,
       CAST(coalesce(k.kept, 0) AS BIGINT) AS valid_kept
FROM (SELECT _source_file, CAST(count(*) AS BIGINT) AS records_read,
             CAST(count(*) FILTER (WHERE len(_dq_errors) > 0) AS BIGINT) AS invalid_records
      FROM tagged GROUP BY 1) t
LEFT JOIN (SELECT _source_file, count(*) AS kept FROM silver GROUP BY 1) k USING (_source_file)""")

VENDOR_MONTHLY_KPIS_SQL = _over_silver(f"""SELECT r.VendorID, r.file_month, r.raw_rows, r.bad / r.raw_rows AS invalid_share,
       CAST(coalesce(k.n, 0) AS BIGINT) AS silver_trips, k.revenue, k.avg_fare
FROM (SELECT VendorID, {FILE_MONTH_SQL} AS file_month, CAST(count(*) AS BIGINT) AS raw_rows,
             count(*) FILTER (WHERE len(_dq_errors) > 0) AS bad
      FROM tagged GROUP BY 1, 2) r
LEFT JOIN (SELECT VendorID, {FILE_MONTH_SQL} AS file_month, count(*) AS n, sum(total_amount) AS revenue,
                  avg(fare_amount) AS avg_fare
           FROM silver GROUP BY 1, 2) k
  ON r.VendorID IS NOT DISTINCT FROM k.VendorID AND r.file_month IS NOT DISTINCT FROM k.file_month""")

DUPLICATE_TRIP_GROUPS_SQL = _over_silver(f"""SELECT {KEY_SQL}, CAST(count(*) AS BIGINT) AS copies,
       CAST(count(DISTINCT _source_file) AS BIGINT) AS files,
       CAST(count(DISTINCT _record_hash) AS BIGINT) AS fingerprints
FROM candidates GROUP BY {KEY_SQL} HAVING count(*) > 1""")

CORRECTED_TIP_DELTAS_SQL = _over_silver(f"""SELECT o._source_file AS original_file, r._source_file AS revision_file,
       o.VendorID, o.lpep_pickup_datetime, o.PULocationID, o.DOLocationID, o.total_amount,
       o.tip AS original_tip, r.tip AS revised_tip, r.tip - o.tip AS tip_delta
FROM (SELECT {KEY_SQL}, _source_file, arg_min(tip_amount, _record_hash) AS tip
      FROM candidates WHERE NOT regexp_matches(_source_file, '_rev\\d+\\.parquet$')
      GROUP BY {KEY_SQL}, _source_file) o
JOIN (SELECT {KEY_SQL}, _source_file, arg_min(tip_amount, _record_hash) AS tip
      FROM candidates WHERE regexp_matches(_source_file, '_rev\\d+\\.parquet$')
      GROUP BY {KEY_SQL}, _source_file) r
  ON regexp_replace(r._source_file, '_rev\\d+\\.parquet$', '.parquet') = o._source_file
 AND o.VendorID IS NOT DISTINCT FROM r.VendorID
 AND o.lpep_pickup_datetime = r.lpep_pickup_datetime AND o.lpep_dropoff_datetime = r.lpep_dropoff_datetime
 AND o.PULocationID = r.PULocationID AND o.DOLocationID = r.DOLocationID
 AND o.trip_distance = r.trip_distance AND o.total_amount = r.total_amount
 AND o.payment_type IS NOT DISTINCT FROM r.payment_type""")

INGEST_UNSEEN_FILES_SQL = """SELECT file_name, arg_max(dataset, landed_at) AS dataset,
       arg_max(declared_month, landed_at) AS declared_month,
       CAST(timezone('UTC', max(landed_at)) AS TIMESTAMP) AS landed_at
FROM landed_files
WHERE (suffix(file_name, '.parquet') OR suffix(file_name, '.csv'))
  AND file_name NOT IN (SELECT file_name FROM load_history WHERE status = 'SUCCEEDED')
GROUP BY file_name"""

RESUME_INTERRUPTED_LOAD_SQL = """SELECT file_name, run_id AS last_run_id, status AS last_status,
       CAST(timezone('UTC', started_at) AS TIMESTAMP) AS last_started_at
FROM (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY started_at DESC, run_id DESC) AS rn
      FROM load_history)
WHERE rn = 1 AND status <> 'SUCCEEDED'"""

RECONCILE_LANDED_FILES_SQL = """SELECT n.file_name, l.file_name IS NOT NULL AS listed,
       CAST(coalesce(l.landings, 0) AS BIGINT) AS landings,
       CAST(coalesce(t.trip_rows, 0) AS BIGINT) AS trip_rows,
       n.file_name IN (SELECT file_name FROM load_history WHERE status = 'SUCCEEDED') AS loaded_ok
FROM (SELECT file_name FROM landed_files WHERE dataset = 'green_taxi_trips'
      UNION SELECT _source_file FROM trip_records) n
LEFT JOIN (SELECT file_name, count(*) AS landings FROM landed_files
           WHERE dataset = 'green_taxi_trips' GROUP BY 1) l USING (file_name)
LEFT JOIN (SELECT _source_file AS file_name, count(*) AS trip_rows FROM trip_records GROUP BY 1) t
  USING (file_name)"""

REPROCESS_MONTH_SQL = """SELECT VendorID, lpep_pickup_datetime, total_amount, tip_amount, _source_file,
       '20260702T020000Z' AS _ingestion_run_id, '2026-03' AS _source_year_month
FROM trip_records
WHERE regexp_extract(_source_file, '^green_tripdata_(\\d{4}-\\d{2})\\.parquet$', 1) = '2026-03'"""

SILVER_BY_PICKUP_DATE_SQL = _over_silver("""SELECT _record_hash, _source_file, lpep_pickup_datetime, total_amount,
       CAST(lpep_pickup_datetime AS DATE) AS pickup_date
FROM silver""")

COMPACT_SILVER_FILES_SQL = _over_silver("""SELECT _record_hash, _source_file, _source_year_month, total_amount
FROM silver""")


QUARANTINE_BY_MONTH_SQL = f"""WITH {SILVER_CTES}
SELECT VendorID, lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID, DOLocationID,
       trip_distance, total_amount, payment_type, tip_amount, _source_file, _source_year_month, _dq_errors,
       CASE WHEN _source_year_month = '2026-03' THEN '20260702T020000Z' ELSE {RUN_ID_SQL} END AS _quality_run_id,
       unnest(_dq_errors) AS error_type
FROM tagged WHERE len(_dq_errors) > 0"""

SILVER_LATEST_DELIVERY_SQL = f"""WITH {SILVER_CTES}, last AS (
  SELECT file_name, max(landed_at) AS landed_at FROM landed_files GROUP BY file_name
), ranked AS (
  SELECT c.*, row_number() OVER (PARTITION BY {KEY_SQL}
           ORDER BY last.landed_at DESC NULLS LAST, _source_file, _record_hash) AS place,
         first_value(_record_hash) OVER (PARTITION BY {KEY_SQL} ORDER BY _source_file, _record_hash) AS usual
  FROM candidates c LEFT JOIN last ON _source_file = last.file_name
)
SELECT {KEY_SQL}, _source_file, fare_amount, tip_amount, _record_hash <> usual AS corrected
FROM ranked WHERE place = 1"""

REVENUE_RESTATEMENT_SQL = f"""WITH {SILVER_CTES}, first AS (
  SELECT file_name, min(landed_at) AS first_landed_at FROM landed_files GROUP BY file_name
), delivered AS (
  SELECT strftime(lpep_pickup_datetime, '%Y-%m') AS pickup_month, _source_file, count(*) AS trips,
         coalesce(sum(total_amount) FILTER (NOT isnan(total_amount)), 0) AS revenue
  FROM silver GROUP BY 1, 2
)
SELECT pickup_month, _source_file, first_landed_at, trips, revenue,
       sum(revenue) OVER (PARTITION BY pickup_month ORDER BY first_landed_at NULLS LAST, _source_file)
         AS revenue_to_date
FROM delivered LEFT JOIN first ON _source_file = file_name"""

QUARANTINE_RELEASE_SQL = f"""WITH {SILVER_CTES}
SELECT {KEY_SQL}, _source_file, fare_amount, tip_amount FROM (
  SELECT *, row_number() OVER (PARTITION BY {KEY_SQL} ORDER BY _source_file, _record_hash) AS rn
  FROM tagged WHERE _dq_errors = ['INVALID_TOTAL_AMOUNT']) WHERE rn = 1"""

LAST_DROPOFF_BEFORE_PICKUP_SQL = f"""WITH {SILVER_CTES}, arrivals AS (
  SELECT DOLocationID AS zone, lpep_dropoff_datetime AS previous_dropoff, min(PULocationID) AS came_from
  FROM silver GROUP BY 1, 2
)
SELECT {KEY_SQL}, previous_dropoff, came_from,
       (epoch_us(lpep_pickup_datetime) - epoch_us(previous_dropoff)) / 60000000.0 AS minutes_since
FROM silver ASOF LEFT JOIN arrivals ON PULocationID = zone AND lpep_pickup_datetime >= previous_dropoff"""

ZONE_RETURN_GROUPS_SQL = f"""WITH RECURSIVE {SILVER_CTES}, routes AS (
  SELECT PULocationID AS a, DOLocationID AS b, count(*) * 100 >= sum(count(*)) OVER (PARTITION BY PULocationID) AS usual
  FROM silver GROUP BY 1, 2
), reach AS (
  SELECT a, a AS b FROM routes UNION SELECT b, b FROM routes
  UNION
  SELECT reach.a, routes.b FROM reach JOIN routes ON reach.b = routes.a AND usual
)
SELECT one.a AS location_id, min(one.b) AS group_id, count(*) AS group_size
FROM reach one JOIN reach other ON one.a = other.b AND one.b = other.a
GROUP BY one.a"""

# The state after every landing, from the start on; each begins a version if another row holds than before.
TRIP_VERSION_HISTORY_SQL = f"""WITH {SILVER_CTES}, moments AS (
  SELECT DISTINCT landed_at AS moment FROM landed_files WHERE landed_at IS NOT NULL UNION ALL SELECT NULL
), known AS (
  SELECT moment, file_name, max(landed_at) AS landed_at
  FROM moments JOIN landed_files ON landed_at <= moment GROUP BY 1, 2
  UNION ALL
  SELECT moment, _source_file, NULL FROM moments, (SELECT DISTINCT _source_file FROM candidates)
  WHERE _source_file NOT IN (SELECT file_name FROM landed_files WHERE landed_at IS NOT NULL)
), states AS (
  SELECT c.*, moment FROM candidates c JOIN known ON _source_file = file_name
  QUALIFY row_number() OVER (PARTITION BY {KEY_SQL}, moment
                             ORDER BY landed_at DESC NULLS LAST, _source_file, _record_hash) = 1
), versions AS (
  SELECT *, moment AS valid_from FROM states
  QUALIFY (_source_file, _record_hash) IS DISTINCT FROM
          lag((_source_file, _record_hash)) OVER (PARTITION BY {KEY_SQL} ORDER BY moment NULLS FIRST)
)
SELECT {KEY_SQL}, _source_file, fare_amount, tip_amount, valid_from,
       lead(valid_from) OVER (PARTITION BY {KEY_SQL} ORDER BY valid_from NULLS FIRST) AS valid_to
FROM versions"""

# Both parts of every split are measured from the days themselves.
REVENUE_LEVEL_SHIFTS_SQL = f"""WITH {SILVER_CTES}, days AS (
  SELECT CAST(unnest(generate_series(DATE '2026-01-01', DATE '2026-06-30', INTERVAL 1 DAY)) AS DATE) AS day
), daily AS (
  SELECT PULocationID, CAST(lpep_pickup_datetime AS DATE) AS day,
         coalesce(sum(total_amount) FILTER (NOT isnan(total_amount)), 0) AS revenue
  FROM silver WHERE CAST(lpep_pickup_datetime AS DATE) BETWEEN DATE '2026-01-01' AND DATE '2026-06-30' GROUP BY 1, 2
), series AS (
  SELECT z.PULocationID, days.day, coalesce(revenue, 0) AS revenue
  FROM (SELECT DISTINCT PULocationID FROM daily) z CROSS JOIN days
  LEFT JOIN daily ON daily.PULocationID = z.PULocationID AND daily.day = days.day
), splits AS (
  SELECT PULocationID, days.day AS shift_date,
         avg(revenue) FILTER (series.day < days.day) AS mean_before,
         avg(revenue) FILTER (series.day >= days.day) AS mean_after,
         1 - (var_pop(revenue) FILTER (series.day < days.day) * count(*) FILTER (series.day < days.day)
              + var_pop(revenue) FILTER (series.day >= days.day) * count(*) FILTER (series.day >= days.day))
             / nullif(var_pop(revenue) * count(*), 0) AS share
  FROM series CROSS JOIN days
  WHERE days.day BETWEEN DATE '2026-01-15' AND DATE '2026-06-17'
  GROUP BY 1, 2
), best AS (
  SELECT * FROM (SELECT *, max(share) OVER (PARTITION BY PULocationID) AS most FROM splits)
  WHERE share >= most - 1e-9
  QUALIFY row_number() OVER (PARTITION BY PULocationID ORDER BY shift_date) = 1
)
SELECT z.PULocationID, shift_date, coalesce(share, 0) AS explained_share, mean_before, mean_after,
       coalesce(share, 0) >= 0.5 AS is_shift
FROM (SELECT DISTINCT PULocationID FROM daily) z LEFT JOIN best ON z.PULocationID = best.PULocationID"""

ZONES_SURGING_TOGETHER_SQL = f"""WITH {SILVER_CTES}, pickups AS (
  SELECT PULocationID AS zone, CAST(lpep_pickup_datetime AS DATE) AS day, hour(lpep_pickup_datetime) AS hour, count(*) AS n
  FROM silver GROUP BY 1, 2, 3
), span AS (
  SELECT count(DISTINCT day) AS days, count(DISTINCT (day, hour)) AS hours FROM pickups
), surges AS (
  SELECT zone, day, hour FROM pickups one, span
  WHERE 100 * (SELECT count(*) FROM pickups other
               WHERE other.zone = one.zone AND other.hour = one.hour AND other.n >= one.n) <= 5 * days
), single AS (SELECT zone, count(*) / any_value(hours) AS share FROM surges, span GROUP BY zone),
sets AS (
  SELECT zone AS a, NULL AS b, NULL AS c, count(*) AS n FROM surges GROUP BY zone
  UNION ALL
  SELECT one.zone, two.zone, NULL, count(*)
  FROM surges one JOIN surges two ON one.day = two.day AND one.hour = two.hour AND one.zone < two.zone GROUP BY 1, 2
  UNION ALL
  SELECT one.zone, two.zone, three.zone, count(*)
  FROM surges one JOIN surges two ON one.day = two.day AND one.hour = two.hour AND one.zone < two.zone
  JOIN surges three ON one.day = three.day AND one.hour = three.hour AND two.zone < three.zone GROUP BY 1, 2, 3
)
SELECT concat_ws(',', a, b, c) AS zones, n AS surge_hours,
       n / hours / (sa.share * coalesce(sb.share, 1) * coalesce(sc.share, 1)) AS lift
FROM sets CROSS JOIN span JOIN single sa ON sa.zone = a LEFT JOIN single sb ON sb.zone = b LEFT JOIN single sc ON sc.zone = c
WHERE n >= 5"""

_NUMBERS_SQL = " UNION ALL ".join(
    f"SELECT {FILE_MONTH_SQL} AS month, '{name}' AS column_name, CAST({name} AS DOUBLE) AS value FROM trip_records"
    for name, kind in _TRIP_COLUMNS
    if kind in ("int", "dbl")
)

DELIVERY_DRIFT_SQL = f"""WITH numbers AS (
  SELECT month, column_name, CASE WHEN NOT isnan(value) THEN value END AS value FROM ({_NUMBERS_SQL}) WHERE month IS NOT NULL
), months AS (
  SELECT month, lag(month) OVER (ORDER BY month) AS previous_month FROM (SELECT DISTINCT month FROM numbers)
), sides AS (
  SELECT months.month, previous_month, column_name, value, numbers.month = months.month AS own
  FROM numbers JOIN months ON numbers.month IN (months.month, previous_month) WHERE previous_month IS NOT NULL
), counted AS (
  SELECT *, count(value) FILTER (own) OVER every AS n, count(value) FILTER (NOT own) OVER every AS m,
         count(value) FILTER (own) OVER below AS i, count(value) FILTER (NOT own) OVER below AS j
  FROM sides
  WINDOW every AS (PARTITION BY month, column_name), below AS (PARTITION BY month, column_name ORDER BY value NULLS FIRST)
)
SELECT month AS file_month, column_name, previous_month, n AS value_count, m AS previous_count,
       max(abs(i / nullif(n, 0) - j / nullif(m, 0))) AS distance
FROM counted GROUP BY ALL"""
