"""Schemas and column names of the flight tables and reports.

The delivery files carry 27 columns in a fixed order; the stored table adds the
name of the delivery file and the time it landed.  Columns bind by position in
the CSV loaders, so the order below is part of the file format.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 27 delivery columns in file order, with their loader types.
DELIVERY_FIELDS: list[tuple[str, T.DataType]] = [
    ("YEAR", T.IntegerType()),
    ("MONTH", T.IntegerType()),
    ("DAY_OF_MONTH", T.IntegerType()),
    ("OP_UNIQUE_CARRIER", T.StringType()),
    ("OP_CARRIER_FL_NUM", T.IntegerType()),
    ("ORIGIN_AIRPORT_ID", T.IntegerType()),
    ("ORIGIN_CITY_MARKET_ID", T.IntegerType()),
    ("ORIGIN_STATE_ABR", T.StringType()),
    ("DEST_AIRPORT_ID", T.IntegerType()),
    ("DEST_CITY_MARKET_ID", T.IntegerType()),
    ("DEST_STATE_ABR", T.StringType()),
    ("CRS_DEP_TIME", T.IntegerType()),
    ("DEP_TIME", T.DoubleType()),
    ("DEP_DELAY", T.DoubleType()),
    ("CRS_ARR_TIME", T.IntegerType()),
    ("ARR_TIME", T.DoubleType()),
    ("ARR_DELAY", T.DoubleType()),
    ("CANCELLED", T.DoubleType()),
    ("CANCELLATION_CODE", T.StringType()),
    ("DIVERTED", T.DoubleType()),
    ("ACTUAL_ELAPSED_TIME", T.DoubleType()),
    ("DISTANCE", T.DoubleType()),
    ("CARRIER_DELAY", T.DoubleType()),
    ("WEATHER_DELAY", T.DoubleType()),
    ("NAS_DELAY", T.DoubleType()),
    ("SECURITY_DELAY", T.DoubleType()),
    ("LATE_AIRCRAFT_DELAY", T.DoubleType()),
]

DELIVERY_COLUMNS: list[str] = [name for name, _ in DELIVERY_FIELDS]

FLIGHT_CSV_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in DELIVERY_FIELDS])

# Stored flight records: the delivery columns plus their provenance.
STORED_COLUMNS: list[str] = DELIVERY_COLUMNS + ["source_file", "landed_at"]
STORED_SCHEMA = T.StructType(
    list(FLIGHT_CSV_SCHEMA.fields)
    + [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("landed_at", T.TimestampType(), True),
    ]
)

# The five delay-cause columns, in the order reports and charts present them.
CAUSE_COLUMNS: list[str] = [
    "CARRIER_DELAY",
    "WEATHER_DELAY",
    "NAS_DELAY",
    "SECURITY_DELAY",
    "LATE_AIRCRAFT_DELAY",
]
# Chart labels of the five causes, same order.
CAUSE_LABELS: list[str] = ["Carrier", "Weather", "NAS", "Security", "Late Aircraft"]

# Columns the two headline reports work with (the loader's working projection).
ANALYSIS_COLUMNS: list[str] = [
    "YEAR",
    "MONTH",
    "DAY_OF_MONTH",
    "OP_UNIQUE_CARRIER",
    "CRS_DEP_TIME",
    "DEP_DELAY",
    "ARR_DELAY",
    "CANCELLED",
    "DIVERTED",
] + CAUSE_COLUMNS

# The natural key of a flight: date, carrier, flight number and origin.
NATURAL_KEY: list[str] = [
    "YEAR",
    "MONTH",
    "DAY_OF_MONTH",
    "OP_UNIQUE_CARRIER",
    "OP_CARRIER_FL_NUM",
    "ORIGIN_AIRPORT_ID",
]

INT_COLUMNS = {n for n, t in DELIVERY_FIELDS if isinstance(t, T.IntegerType)}
DOUBLE_COLUMNS = {n for n, t in DELIVERY_FIELDS if isinstance(t, T.DoubleType)}

MONTHLY_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("month", T.IntegerType(), True),
        T.StructField("airline", T.StringType(), True),
        T.StructField("dep_delay_mean", T.DoubleType(), True),
        T.StructField("dep_delay_min", T.DoubleType(), True),
        T.StructField("dep_delay_max", T.DoubleType(), True),
        T.StructField("cancellation_rate", T.DoubleType(), True),
    ]
)

CARRIER_RANKING_SCHEMA = T.StructType(
    [
        T.StructField("carrier", T.StringType(), True),
        T.StructField("num_flights", T.LongType(), True),
        T.StructField("arrdelay_mean", T.DoubleType(), True),
    ]
    + [T.StructField(f"{c.lower()}_mean", T.DoubleType(), True) for c in CAUSE_COLUMNS]
)

# Stages a benchmark attempt is timed in, in execution order.
RUN_STAGES: list[str] = ["loading", "preprocessing", "computation", "output"]

RUN_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType(), True),
        T.StructField("query", T.StringType(), True),
        T.StructField("iteration", T.IntegerType(), True),
    ]
    + [T.StructField(s, T.DoubleType(), True) for s in RUN_STAGES + ["end_to_end"]]
)
