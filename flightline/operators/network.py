"""The flight network: airports as nodes, flights as edges.

Flights are first aggregated to distinct routes (a map-side combined
group-by), so the iterative algorithms below work on the route graph, whose
size is bounded by the airport lookup, never on the flight rows.  Each
algorithm is an iteration of joins and group-bys over DataFrames; each round's
state is cut from its lineage with a reliable ``checkpoint()`` into the
session's checkpoint directory, so a lost executor recomputes at most one round.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightline.session import checkpoint_root


def checkpoint_frame(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Materialise ``df`` into the session's shared checkpoint folder, cutting its lineage."""
    checkpoint_root(spark)
    return df.checkpoint(eager=True)


def route_counts(enriched: DataFrame) -> DataFrame:
    """Flights per directed route ``(src, dst, flights)``."""
    return enriched.groupBy(F.col("ORIGIN_AIRPORT").alias("src"), F.col("DESTINATION_AIRPORT").alias("dst")) \
        .agg(F.count(F.lit(1)).alias("flights"))


def airport_nodes(routes: DataFrame) -> DataFrame:
    """Every code appearing at either end of a route, once: ``(airport)``."""
    return routes.select(F.col("src").alias("airport")).union(routes.select(F.col("dst").alias("airport"))) \
        .where(F.col("airport").isNotNull()).distinct()


def busiest_source(routes: DataFrame) -> DataFrame:
    """One-row frame ``(source)``: the origin with most flights over ``(src, dst, flights)`` routes,
    ties to the smaller code."""
    per_origin = routes.groupBy("src").agg(F.sum("flights").alias("n"))
    return per_origin.agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col("src").alias("code"))).alias("best")) \
        .select(F.col("best.code").alias("source"))


def airline_network_size(enriched: DataFrame) -> DataFrame:
    """Per airline: distinct airports served and distinct directed routes flown.

    One chain: distinct (airline, route) rows, each emitting its two end
    airports with the origin end marked; per airline the marks count the
    routes and an exact distinct count gives the airports.
    """
    routes = enriched.select("Airline_Name", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT").distinct()
    ends = routes.select("Airline_Name", F.explode(F.array(
        F.struct(F.col("ORIGIN_AIRPORT").alias("a"), F.lit(1).alias("r")),
        F.struct(F.col("DESTINATION_AIRPORT").alias("a"), F.lit(0).alias("r")))).alias("e")).select(
        "Airline_Name", "e.a", "e.r")
    return ends.groupBy("Airline_Name").agg(
        F.count_distinct("a").alias("airports"), F.sum("r").cast("bigint").alias("routes"))


def connected_components(spark: SparkSession, routes: DataFrame) -> DataFrame:
    """Label each airport with the smallest code reachable from it, ignoring direction.

    Min-label propagation: each round every node takes the smallest label among
    itself and its neighbours; it stops when no label changes.  Rounds are
    bounded by the graph's diameter.
    """
    routes = checkpoint_frame(routes, spark)  # used several times; the flights behind it are read once
    pairs = routes.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    edges = pairs.select("src", "dst").union(pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst"))) \
        .distinct()
    edges = checkpoint_frame(edges, spark)
    labels = checkpoint_frame(airport_nodes(routes).select("airport", F.col("airport").alias("label")), spark)
    while True:
        offers = edges.join(labels, edges.src == labels.airport).select(
            F.col("dst").alias("airport"), F.col("label").alias("offer"))
        best = offers.groupBy("airport").agg(F.min("offer").alias("offer"))
        updated = labels.join(best, "airport", "left").select(
            "airport", F.least("label", F.coalesce("offer", "label")).alias("label"),
            (F.coalesce(F.col("offer") < F.col("label"), F.lit(False))).alias("_changed"))
        updated = checkpoint_frame(updated, spark)
        changed = updated.where("_changed").limit(1).count()
        labels = updated.drop("_changed")
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select("airport", F.col("label").alias("component_id"), "component_size")


def hop_distances(spark: SparkSession, edges: DataFrame, source: DataFrame) -> DataFrame:
    """Breadth-first search: least number of edges from ``source`` to every reachable node.

    ``edges`` has ``(src, dst)``; ``source`` is a one-row frame ``(source)``.
    Each round expands the frontier by one hop and keeps nodes not yet seen.
    """
    edges = checkpoint_frame(edges.select("src", "dst").where(F.col("src").isNotNull() & F.col("dst").isNotNull())
                 .distinct(), spark)
    seen = source.select(F.col("source").alias("airport"), F.lit(0).alias("hops"))
    seen = checkpoint_frame(seen, spark)
    frontier = seen
    for hop in itertools.count(1):
        nxt = frontier.join(edges, frontier.airport == edges.src).select(F.col("dst").alias("airport")).distinct()
        nxt = nxt.join(seen, "airport", "left_anti").select("airport", F.lit(hop).alias("hops"))
        nxt = checkpoint_frame(nxt, spark)
        if nxt.limit(1).count() == 0:
            break
        seen = checkpoint_frame(seen.unionByName(nxt), spark)
        frontier = nxt
    return seen


def shortest_distances(spark: SparkSession, edges: DataFrame, source: DataFrame) -> DataFrame:
    """Least total edge length from ``source`` to every reachable node (Bellman-Ford rounds).

    ``edges`` has ``(src, dst, length)`` with positive lengths.  Each round relaxes
    the edges leaving nodes whose distance improved in the previous round.
    """
    edges = checkpoint_frame(edges.select("src", "dst", "length"), spark)
    dist = checkpoint_frame(source.select(F.col("source").alias("airport"), F.lit(0.0).alias("miles")), spark)
    active = dist
    while True:
        cand = active.join(edges, active.airport == edges.src).select(
            F.col("dst").alias("airport"), (F.col("miles") + F.col("length")).alias("cand"))
        best = cand.groupBy("airport").agg(F.min("cand").alias("cand"))
        improved = best.join(dist, "airport", "left").where(
            F.col("miles").isNull() | (F.col("cand") < F.col("miles"))) \
            .select("airport", F.col("cand").alias("miles"))
        improved = checkpoint_frame(improved, spark)
        if improved.limit(1).count() == 0:
            break
        dist = dist.join(improved.withColumnRenamed("miles", "_new"), "airport", "full") \
            .select("airport", F.coalesce("_new", "miles").alias("miles"))
        dist = checkpoint_frame(dist, spark)
        active = improved
    return dist


def pagerank(spark: SparkSession, routes: DataFrame, damping: float = 0.85, rel_tol: float = 1e-10) -> DataFrame:
    """PageRank of airports over flight counts, dangling mass spread evenly.

    r(v) = (1-d)/M + d * (sum_u r(u) w(u,v)/W(u) + sum_{W(u)=0} r(u)/M).  Power
    iteration on DataFrames; each round's single aggregate returns the largest
    relative change and the next round's dangling mass, and the loop stops when
    the change falls below ``rel_tol``.  Scores are positive and sum to 1.
    """
    routes = checkpoint_frame(routes, spark)  # used several times; the flights behind it are read once
    nodes = checkpoint_frame(airport_nodes(routes), spark)
    m = nodes.count()
    valid = routes.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    out_w = valid.groupBy("src").agg(F.sum("flights").alias("W"))
    trans = valid.join(out_w, "src").select("src", "dst", (F.col("flights") / F.col("W")).alias("p"))
    trans = checkpoint_frame(trans, spark)
    has_out = out_w.select(F.col("src").alias("airport"), F.lit(True).alias("has_out"))
    ranks = nodes.join(has_out, "airport", "left").select(
        "airport", F.coalesce("has_out", F.lit(False)).alias("has_out"), F.lit(1.0 / m).alias("r"))
    ranks = checkpoint_frame(ranks, spark)
    dangling = ranks.agg(F.sum(F.when(~F.col("has_out"), F.col("r")).otherwise(0.0))).first()[0] or 0.0
    while True:
        flow = ranks.join(trans, ranks.airport == trans.src).groupBy(F.col("dst").alias("airport")) \
            .agg(F.sum(F.col("r") * F.col("p")).alias("flow"))
        base = (1.0 - damping) / m + damping * dangling / m
        new_r = F.lit(base) + F.lit(damping) * F.coalesce("flow", F.lit(0.0))
        new = ranks.join(flow, "airport", "left").select(
            "airport", "has_out", new_r.alias("r"), (F.abs(new_r - F.col("r")) / new_r).alias("_delta"))
        new = checkpoint_frame(new, spark)
        stats = new.agg(F.max("_delta"), F.sum(F.when(~F.col("has_out"), F.col("r")).otherwise(0.0))).first()
        ranks = new.drop("_delta")
        dangling = stats[1] or 0.0
        if stats[0] is None or stats[0] < rel_tol:
            break
    return ranks.select("airport", F.col("r").alias("rank_score"))


def heavy_hitter_routes(enriched: DataFrame, share: float = 0.003) -> DataFrame:
    """Directed routes carrying at least ``share`` of all flights, with their counts.

    Counts per route are exact and cheap: the grouped count is combined map-side
    and the number of routes is bounded by airport pairs, so no sketch is
    needed to bound memory.  The total is a window sum over the route counts,
    one row per route, so the flights are scanned once.
    """
    counts = enriched.groupBy("ORIGIN_AIRPORT", "DESTINATION_AIRPORT").agg(
        F.count(F.lit(1)).alias("flights_estimate"))
    total = F.sum("flights_estimate").over(Window.partitionBy())
    return counts.withColumn("_n", total).where(
        F.col("flights_estimate") >= F.lit(share) * F.col("_n")).drop("_n")
