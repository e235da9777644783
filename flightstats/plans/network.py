"""Route-network analyses and approximate aggregates read from a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightstats.operators import network, sketches
from flightstats.plans.sqltext import COMPLETED
from flightstats.sources.files import read_table

ROUTE_COMPONENTS_SQL = """
WITH RECURSIVE und AS (
  SELECT ORIGIN_AIRPORT_ID AS a, DEST_AIRPORT_ID AS b FROM flights
  WHERE ORIGIN_AIRPORT_ID IS NOT NULL AND DEST_AIRPORT_ID IS NOT NULL
  UNION
  SELECT DEST_AIRPORT_ID, ORIGIN_AIRPORT_ID FROM flights
  WHERE ORIGIN_AIRPORT_ID IS NOT NULL AND DEST_AIRPORT_ID IS NOT NULL),
reach(a, b) AS (
  SELECT a, a FROM und
  UNION
  SELECT r.a, u.b FROM reach r JOIN und u ON u.a = r.b),
comp AS (SELECT a AS airport_id, min(b) AS component_id FROM reach GROUP BY a)
SELECT airport_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size FROM comp
"""

HOPS_FROM_HUB_SQL = """
WITH RECURSIVE src AS (
  SELECT ORIGIN_AIRPORT_ID AS id FROM flights WHERE ORIGIN_AIRPORT_ID IS NOT NULL
  GROUP BY 1 ORDER BY count(*) DESC, 1 ASC LIMIT 1),
edges AS (
  SELECT DISTINCT ORIGIN_AIRPORT_ID AS s, DEST_AIRPORT_ID AS d FROM flights
  WHERE CANCELLED = 0 AND ORIGIN_AIRPORT_ID IS NOT NULL AND DEST_AIRPORT_ID IS NOT NULL),
bfs(id, hops) AS (
  SELECT id, 0 FROM src
  UNION
  SELECT e.d, b.hops + 1 FROM bfs b JOIN edges e ON e.s = b.id
  WHERE b.hops < (SELECT count(*) FROM (SELECT s FROM edges UNION SELECT d FROM edges)))
SELECT id AS airport_id, CAST(min(hops) AS INTEGER) AS hops FROM bfs GROUP BY id
"""

APPROX_HEAVY_ROUTES_SQL = f"""
WITH p AS (
  SELECT ORIGIN_AIRPORT_ID AS origin_airport_id, DEST_AIRPORT_ID AS dest_airport_id, count(*) AS flights
  FROM flights
  WHERE {COMPLETED} AND ORIGIN_AIRPORT_ID IS NOT NULL AND DEST_AIRPORT_ID IS NOT NULL
  GROUP BY 1, 2)
SELECT * FROM p WHERE flights * 100 >= (SELECT sum(flights) FROM p)
"""


def _flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "flights")


def airport_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted PageRank of airports in the network of completed flights."""
    return network.airport_rank(_flights(spark, tables_dir))


def route_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected components of the route network, direction ignored."""
    return network.route_components(_flights(spark, tables_dir))


def hops_from_hub(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fewest legs from the busiest departure airport over operated routes."""
    return network.hops_from_hub(_flights(spark, tables_dir))


def approx_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate arrival-delay percentiles per carrier within a stated rank error."""
    return sketches.approx_delay_quantiles(_flights(spark, tables_dir))


def approx_distinct_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of distinct airport pairs per carrier."""
    return sketches.approx_distinct_routes(_flights(spark, tables_dir))


def approx_heavy_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airport pairs carrying at least one percent of completed flights."""
    return sketches.approx_heavy_routes(_flights(spark, tables_dir))
