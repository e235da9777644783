"""The cleaned flight table, written beside its quarantine table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightstats.operators import curation as ops
from flightstats.schema import DELIVERY_COLUMNS, NATURAL_KEY
from flightstats.sources.files import read_table
from flightstats.sources.scratch import scratch_path

_CLEAN = "upper(trim(OP_UNIQUE_CARRIER, ' ' || chr(9) || chr(160)))"

CURATED_FLIGHTS_SQL = f"""
WITH clean AS (SELECT * REPLACE ({_CLEAN} AS OP_UNIQUE_CARRIER), TRY(make_date(YEAR, MONTH, DAY_OF_MONTH)) AS flight_date FROM flights),
good AS (
  SELECT DISTINCT {", ".join("c." + n for n in DELIVERY_COLUMNS)}, c.source_file, c.landed_at, c.flight_date,
         carrier_name, o.airport_code AS origin_code, d.airport_code AS dest_code
  FROM clean c JOIN carriers ON carrier_code = c.OP_UNIQUE_CARRIER
  JOIN airports o ON o.airport_id = c.ORIGIN_AIRPORT_ID JOIN airports d ON d.airport_id = c.DEST_AIRPORT_ID
  WHERE c.flight_date IS NOT NULL AND OP_CARRIER_FL_NUM IS NOT NULL AND CANCELLED IN (0, 1) AND DIVERTED IN (0, 1))
SELECT * FROM good QUALIFY landed_at = max(landed_at) OVER (PARTITION BY {", ".join(NATURAL_KEY)})
"""


def write_curated(flights: DataFrame, carriers: DataFrame, airports: DataFrame, curated_path: str, quarantine_path: str) -> None:
    """Write the curated flights and, with their reasons, the rows kept out of them."""
    checked = ops.checked_flights(flights, carriers, airports)
    ops.quarantined_flights(checked).write.mode("overwrite").parquet(quarantine_path)
    ops.curated_flights(checked).write.mode("overwrite").parquet(curated_path)


def curated_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The curated flight table as written: codes repaired, unusable rows set aside, latest versions, names attached."""
    curated = scratch_path(spark, "curated")
    tables = [read_table(spark, tables_dir, name) for name in ("flights", "carriers", "airports")]
    write_curated(*tables, curated, scratch_path(spark, "quarantine"))
    return spark.read.parquet(curated)
