"""Readers and writers of flight files and report folders.

* ``read_flights``: headed delivery CSVs (file, folder or glob, any Hadoop
  filesystem URI) with the fixed 27-column schema, no inference pass.
* ``read_stored_flights``: the stored Parquet flight table.
* ``write_report`` / ``read_report``: a small report as one headed CSV in a
  folder, and back with its declared schema from every part file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import types as T

from flightstats.schema import FLIGHT_CSV_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_flights(spark: SparkSession, path: str | Sequence[str], check_header: bool = False) -> DataFrame:
    """Delivery CSVs with a header, bound to the 27 columns by position.

    With ``check_header=False`` (the permissive loader) a file whose header lists
    the columns in another order loads its values under the wrong names; with
    ``True`` Spark compares the header with the schema and fails on a mismatch.
    Unparsable fields become NULL, short rows are padded and long ones cut.
    """
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.csv(
        paths,
        schema=FLIGHT_CSV_SCHEMA,
        header=True,
        enforceSchema=not check_header,
        mode="PERMISSIVE",
    )


def read_stored_flights(spark: SparkSession, path: str) -> DataFrame:
    """The stored flight table (Parquet, possibly partitioned by YEAR and MONTH)."""
    return spark.read.parquet(path)


def write_report(df: DataFrame, path: str, order_by: Sequence[str | Column] = ()) -> None:
    """Replace ``path`` with one headed CSV file holding the report, rows in ``order_by`` order.

    Only for reports, whose size is bounded by their groups: the single output
    file is written by one task.
    """
    out = df.coalesce(1)
    if order_by:
        # A global sort into one partition keeps the rows ordered inside the file.
        out = df.repartition(1).sortWithinPartitions(*order_by)
    out.write.mode("overwrite").option("header", True).csv(path)


def read_report(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reload a written report from all of its part files; fail when there is none."""
    try:
        return spark.read.csv(f"{path.rstrip('/')}/part-*", schema=schema, header=True, enforceSchema=True)
    except AnalysisException as err:
        raise FileNotFoundError(f"no part file in report folder {path}") from err
