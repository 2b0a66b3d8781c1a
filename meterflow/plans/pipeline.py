"""Layer jobs chained over stored tables: gold refresh and the landing-to-gold run."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from meterflow.plans import bronze as bronze_layer
from meterflow.plans import gold as gold_layer
from meterflow.plans import silver as silver_layer
from meterflow.plans.trips import BRONZE_TRIP_SCHEMA, BRONZE_ZONE_SCHEMA
from meterflow.sources.sinks import read_layer

SUMMARY_SCHEMA = StructType(
    [
        StructField("layer", StringType()),
        StructField("table_name", StringType()),
        StructField("rows", LongType()),
    ]
)


@dataclass
class Layout:
    """Where each table of the pipeline lives below one root folder."""

    root: str

    def __getattr__(self, name: str) -> str:
        folders = {
            "bronze_trips": "bronze/green_taxi_trips",
            "bronze_zones": "bronze/taxi_zone_lookup",
            "ingestion_audit": "audit/ingestion_counts",
            "silver_valid": "silver/green_taxi_trips_valid",
            "silver_quarantine": "silver/green_taxi_trips_invalid",
            "quality_audit": "audit/quality_metrics",
            "gold": "gold",
        }
        if name not in folders:
            raise AttributeError(name)
        return f"{self.root}/{folders[name]}"


def _summary(spark: SparkSession, entries: list[tuple[str, str, str, DataFrame]]) -> DataFrame:
    """Row counts of written tables (their locations are run-specific and left out)."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(layer).alias("layer"),
            F.lit(name).alias("table_name"),
            F.col("rows").cast("bigint"),
        )
        for layer, name, _location, df in entries
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def refresh_gold(spark: SparkSession, silver: DataFrame, zones: DataFrame, gold_dir: str) -> DataFrame:
    """Rebuild the three gold reports and return their row counts."""
    run = gold_layer.build_gold(spark, silver, zones, gold_dir)
    return _summary(
        spark,
        [
            ("gold", "revenue_by_pickup_zone", run.revenue_dir, spark.read.parquet(run.revenue_dir)),
            ("gold", "top_expensive_trips", run.expensive_dir, spark.read.parquet(run.expensive_dir)),
            ("gold", "avg_tip_by_dropoff_borough", run.tips_dir, spark.read.parquet(run.tips_dir)),
        ],
    )


def landing_to_gold(
    spark: SparkSession,
    landed_trips: DataFrame,
    landed_zones: DataFrame,
    layout: Layout,
    ingest_run_id: str,
    quality_run_id: str,
    run_time: datetime,
) -> DataFrame:
    """Ingest, silver and gold in sequence, each layer read back from storage.

    Returns the row count of every table the run wrote.
    """
    bronze_layer.ingest_run(
        spark,
        landed_trips,
        landed_zones,
        layout.bronze_trips,
        layout.bronze_zones,
        layout.ingestion_audit,
        ingest_run_id,
        run_time,
    )
    bronze_trips = read_layer(spark, layout.bronze_trips, BRONZE_TRIP_SCHEMA)
    silver_layer.build_silver(
        spark,
        bronze_trips,
        layout.silver_valid,
        layout.silver_quarantine,
        layout.quality_audit,
        quality_run_id,
        run_time,
    )
    silver = silver_layer.read_valid(spark, layout.silver_valid)
    zones = read_layer(spark, layout.bronze_zones, BRONZE_ZONE_SCHEMA)
    gold = refresh_gold(spark, silver, zones, layout.gold)
    stored = _summary(
        spark,
        [
            ("bronze", "green_taxi_trips", layout.bronze_trips, bronze_trips),
            ("bronze", "taxi_zone_lookup", layout.bronze_zones, zones),
            ("audit", "ingestion_counts", layout.ingestion_audit, spark.read.parquet(layout.ingestion_audit)),
            ("silver", "green_taxi_trips_valid", layout.silver_valid, silver),
            (
                "silver",
                "green_taxi_trips_invalid",
                layout.silver_quarantine,
                silver_layer.read_quarantine(spark, layout.silver_quarantine),
            ),
            ("audit", "quality_metrics", layout.quality_audit, spark.read.parquet(layout.quality_audit)),
        ],
    )
    return stored.unionByName(gold)
