"""meterflow: a Spark-native batch pipeline for taxi trip records.

Raw monthly trip files and a zone lookup are loaded into a bronze layer with
lineage columns, validated and deduplicated into a silver layer with a
quarantine and a quality audit, and summarised into gold reports. Every step
is a DataFrame transformation that Catalyst plans; only small, bounded
results ever reach the driver.
"""

__version__ = "0.1.0"
