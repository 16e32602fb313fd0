"""Route-network queries: connected airport networks and hops from a hub."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.cleaning import normalized_code
from tarmac.operators.graph import connected_components, hops_from
from tarmac.plans.layers import FeedLayers


def airports(flights: DataFrame) -> DataFrame:
    """Every non-empty airport code (column ``v``) appearing as a source or destination."""
    codes = flights.select(normalized_code("source_airport_code").alias("v")).unionByName(
        flights.select(normalized_code("destination_airport_code").alias("v"))
    )
    return codes.where(F.col("v") != "").distinct()


def route_links(flights: DataFrame) -> DataFrame:
    """Distinct (src, dst) airport links of flight rows with two non-empty codes."""
    return flights.select(
        normalized_code("source_airport_code").alias("src"),
        normalized_code("destination_airport_code").alias("dst"),
    ).where((F.col("src") != "") & (F.col("dst") != "")).distinct()


def airport_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each airport with its connected network (smallest member code) and the network's size."""
    flights = FeedLayers(spark, tables_dir).flights
    labels = connected_components(airports(flights), route_links(flights))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(
        F.col("v").alias("airport"), F.col("label").alias("component"), F.col("size").cast("long")
    )


def route_hops_from_hub(spark: SparkSession, tables_dir: str, hub: str = "AP001") -> DataFrame:
    """Fewest flights from ``hub`` to each reachable airport along scheduled routes."""
    flights = FeedLayers(spark, tables_dir).flights
    start = airports(flights).where(F.col("v") == hub.strip().upper())
    reached = hops_from(start, route_links(flights))
    return reached.select(F.col("v").alias("airport"), F.col("hops").cast("int"))


# Reference SQL (DuckDB) for the network queries, used by the tests.
def _sql(body: str) -> str:
    from tarmac.plans.layers_sql import FLIGHT_LAYERS, with_layers

    return with_layers(FLIGHT_LAYERS) + r""",
codes AS (
  SELECT upper(regexp_replace(source_airport_code, '^\s+|\s+$', '', 'g')) AS s,
         upper(regexp_replace(destination_airport_code, '^\s+|\s+$', '', 'g')) AS d FROM flights
),
airports AS (SELECT DISTINCT v FROM (SELECT s AS v FROM codes UNION ALL SELECT d FROM codes) WHERE v <> ''),
links AS (SELECT DISTINCT s, d FROM codes WHERE s <> '' AND d <> '' AND s <> d)
""" + body


AIRPORT_COMPONENTS_SQL = _sql("""
, undirected AS (SELECT s, d FROM links UNION SELECT d, s FROM links),
reach AS (
  WITH RECURSIVE r(v, w) AS (
    SELECT v, v FROM airports
    UNION SELECT r.v, u.d FROM r JOIN undirected u ON r.w = u.s
  ) SELECT v, min(w) AS component FROM r GROUP BY v
)
SELECT v AS airport, component, count(*) OVER (PARTITION BY component) AS size FROM reach""")

ROUTE_HOPS_FROM_HUB_SQL = _sql("""
, bfs AS (
  WITH RECURSIVE b(v, h) AS (
    SELECT v, 0 FROM airports WHERE v = 'AP001'
    UNION SELECT l.d, b.h + 1 FROM b JOIN links l ON b.v = l.s WHERE b.h < (SELECT count(*) FROM airports)
  ) SELECT v, min(h) AS h FROM b GROUP BY v
)
SELECT v AS airport, CAST(h AS INTEGER) AS hops FROM bfs""")
