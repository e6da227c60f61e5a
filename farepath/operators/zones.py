"""Importance of grid zones in the network of trips, as a damped random walk's visit distribution.

Nodes are the cells where trips begin or end; an edge u -> v carries the
number of trips from u to v.  The rank vector solves
``r(v) = (1 - d)/N + d * (sum_u r(u) w(u,v)/W(u) + sum_{W(u)=0} r(u)/N)`` and
is found by power iteration: each step is a join of ranks with edges and a
grouped sum, checkpointed so lineage stays one step long.  The mass on cells
without outgoing trips is a single number carried from step to step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farepath.functions.geo import grid_cell
from farepath.session import shared_dir


def trip_edges(trips: DataFrame) -> DataFrame:
    """Edges (src cell -> dst cell) with trip counts, from first and last stops."""
    first, last = F.get(F.col("stops"), 0), F.get(F.col("stops"), F.size("stops") - 1)
    e = trips.select(grid_cell(first["lat"]).alias("src_lat"), grid_cell(first["lon"]).alias("src_lon"),
                     grid_cell(last["lat"]).alias("dst_lat"), grid_cell(last["lon"]).alias("dst_lon"))
    return e.groupBy("src_lat", "src_lon", "dst_lat", "dst_lon").agg(F.count(F.lit(1)).cast("double").alias("w"))


def zone_transition_rank(trips: DataFrame, damping: float = 0.85, max_iter: int = 300, tol: float = 1e-12) -> DataFrame:
    """One row per cell: ``lat_cell``, ``lon_cell``, ``rank`` (ranks sum to 1)."""
    spark = trips.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    edges = trip_edges(trips)
    out_w = edges.groupBy("src_lat", "src_lon").agg(F.sum("w").alias("out_weight"))
    probs = edges.join(out_w, ["src_lat", "src_lon"]).select(
        "src_lat", "src_lon", "dst_lat", "dst_lon", (F.col("w") / F.col("out_weight")).alias("p")).checkpoint()
    nodes = (edges.select(F.col("src_lat").alias("lat_cell"), F.col("src_lon").alias("lon_cell"))
             .union(edges.select("dst_lat", "dst_lon")).distinct())
    sinks = nodes.join(out_w.withColumnRenamed("src_lat", "lat_cell").withColumnRenamed("src_lon", "lon_cell"),
                       ["lat_cell", "lon_cell"], "left_anti").withColumn("_sink", F.lit(True))
    nodes = nodes.join(sinks, ["lat_cell", "lon_cell"], "left").select(
        "lat_cell", "lon_cell", F.coalesce("_sink", F.lit(False)).alias("sink")).checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.select("lat_cell", "lon_cell", F.lit(0.0).alias("rank"))
    ranks = nodes.withColumn("rank", F.lit(1.0 / n)).checkpoint()
    d = float(damping)
    sink_mass = ranks.filter("sink").agg(F.sum("rank")).first()[0] or 0.0
    for _ in range(max_iter):
        flow = (ranks.join(probs, (ranks.lat_cell == probs.src_lat) & (ranks.lon_cell == probs.src_lon))
                .groupBy(F.col("dst_lat").alias("lat_cell"), F.col("dst_lon").alias("lon_cell"))
                .agg(F.sum(F.col("rank") * F.col("p")).alias("_in")))
        spread = (1 - d) / n + d * sink_mass / n
        new = (nodes.join(flow, ["lat_cell", "lon_cell"], "left")
               .select("lat_cell", "lon_cell", "sink",
                       (F.lit(spread) + F.lit(d) * F.coalesce("_in", F.lit(0.0))).alias("rank"))
               .checkpoint())
        # One small action per step: the change of the vector and the new mass on sink cells.
        step = (new.alias("a").join(ranks.alias("b"), ["lat_cell", "lon_cell"])
                .agg(F.sum(F.abs(F.col("a.rank") - F.col("b.rank"))).alias("delta"),
                     F.coalesce(F.sum(F.when(F.col("a.sink"), F.col("a.rank"))), F.lit(0.0)).alias("mass"))
                .first())
        ranks, sink_mass = new, step.mass
        if step.delta < tol:
            break
    return ranks.select("lat_cell", "lon_cell", "rank")
