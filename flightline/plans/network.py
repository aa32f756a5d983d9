"""The flight network: airport connectivity, reachability, distances and importance.

Each function takes a Spark session and a data folder and returns a DataFrame.
Flights are aggregated to routes before any iteration, so the graph work is
bounded by the airport lookup; iterations checkpoint into the session's
checkpoint directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightline.operators import network as NET
from flightline.plans.tables import enrich_flights, with_cleaning


def _route_summary(enriched: DataFrame) -> DataFrame:
    """One pass over the flights: per directed route, all flights, operated flights and the
    shortest flown distance of an operated flight (positive distances only)."""
    operated = F.col("CANCELLED") == 0
    return enriched.groupBy(F.col("ORIGIN_AIRPORT").alias("src"), F.col("DESTINATION_AIRPORT").alias("dst")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(operated).alias("operated"),
        F.min(F.when(operated & (F.col("DISTANCE") > 0), F.col("DISTANCE"))).alias("length"))


def _source_frame(spark: SparkSession, routes: DataFrame, source: str | None) -> DataFrame:
    """The given source, or the origin with most flights (ties to the smaller code)."""
    if source is not None:
        return spark.range(1).select(F.lit(source).alias("source"))
    return NET.busiest_source(routes)


def airline_network_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per airline: airports served and directed routes flown."""
    return NET.airline_network_size(enrich_flights(spark, data_dir))


def airport_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airports grouped into connected networks, direction ignored."""
    routes = NET.route_counts(enrich_flights(spark, data_dir))
    return NET.connected_components(spark, routes)


def hub_hop_distance(spark: SparkSession, data_dir: str, source: str | None = None) -> DataFrame:
    """Fewest legs from a source airport (default: the busiest origin) over operated routes."""
    routes = NET.checkpoint_frame(_route_summary(enrich_flights(spark, data_dir)), spark)
    edges = routes.where(F.col("operated") > 0).select("src", "dst")
    return NET.hop_distances(spark, edges, _source_frame(spark, routes, source))


def shortest_route_miles(spark: SparkSession, data_dir: str, source: str | None = None) -> DataFrame:
    """Shortest flown distance from a source airport (default: the busiest origin)."""
    routes = NET.checkpoint_frame(_route_summary(enrich_flights(spark, data_dir)), spark)
    edges = routes.where(F.col("length").isNotNull()).select("src", "dst", "length")
    return NET.shortest_distances(spark, edges, _source_frame(spark, routes, source))


def airport_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank importance of each airport over flight counts."""
    return NET.pagerank(spark, NET.route_counts(enrich_flights(spark, data_dir)))


def route_heavy_hitters_approx(spark: SparkSession, data_dir: str, share: float = 0.003) -> DataFrame:
    """Directed routes carrying at least ``share`` of all enriched flights."""
    return NET.heavy_hitter_routes(enrich_flights(spark, data_dir), share)


AIRLINE_NETWORK_SIZE_SQL = with_cleaning("""
, ends AS (SELECT Airline_Name, ORIGIN_AIRPORT AS a FROM enriched UNION SELECT Airline_Name, DESTINATION_AIRPORT FROM enriched)
SELECT r.Airline_Name, CAST(e.airports AS BIGINT) AS airports, CAST(r.routes AS BIGINT) AS routes
FROM (SELECT Airline_Name, count(*) AS routes FROM (SELECT DISTINCT Airline_Name, ORIGIN_AIRPORT, DESTINATION_AIRPORT FROM enriched) GROUP BY 1) r
JOIN (SELECT Airline_Name, count(*) AS airports FROM ends GROUP BY 1) e ON r.Airline_Name = e.Airline_Name""")

_BUSIEST = ("(SELECT ORIGIN_AIRPORT FROM enriched GROUP BY 1 ORDER BY count(*) DESC, ORIGIN_AIRPORT ASC LIMIT 1)")

AIRPORT_COMPONENTS_SQL = with_cleaning("""
, e AS (SELECT DISTINCT ORIGIN_AIRPORT AS s, DESTINATION_AIRPORT AS d FROM enriched
        UNION SELECT DISTINCT DESTINATION_AIRPORT, ORIGIN_AIRPORT FROM enriched),
reach(a, b) AS (SELECT s, s FROM e UNION SELECT r.a, e.d FROM reach r JOIN e ON r.b = e.s)
SELECT a AS airport, min(b) AS component_id, CAST(count(DISTINCT b) AS BIGINT) AS component_size
FROM reach GROUP BY a""").replace("WITH ", "WITH RECURSIVE ", 1)

HUB_HOP_DISTANCE_SQL = with_cleaning(f"""
, e AS (SELECT DISTINCT ORIGIN_AIRPORT AS s, DESTINATION_AIRPORT AS d FROM enriched WHERE CANCELLED = 0),
bfs(airport, hops) AS (SELECT {_BUSIEST}, 0 UNION SELECT e.d, b.hops + 1 FROM bfs b JOIN e ON b.airport = e.s
                       WHERE b.hops < (SELECT count(*) FROM (SELECT s FROM e UNION SELECT d FROM e)))
SELECT airport, CAST(min(hops) AS INTEGER) AS hops FROM bfs GROUP BY airport""").replace("WITH ", "WITH RECURSIVE ", 1)
