"""Learned models over trips and segments, trained and scored with Spark MLlib.

* Pickup clusters: k-means over trip start positions, for taxi stand placement.
* Trip duration: gradient-boosted trees on pickup cell, local hour and
  straight-line distance; trips are split into training and held-out sets by
  a hash of their key, so the split is stable and needs no shuffle.
* Occupancy imputation: a classifier per occupancy flag from position, speed
  and the neighbouring segments' flags, trained on rows whose flags are known.
* Demand forecast: pickups per cell and local hour for the day after the data,
  as the seasonal (hour-of-day) mean over the preceding days.
* GPS outliers: robust z-scores of speed, jump from the previous segment and
  frozen fixes against the fleet's learned quantiles, plus sign flips.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farepath.functions.geo import grid_cell, haversine_km
from farepath.functions.localtime import local_date, local_hour
from farepath.operators.segments import fill_defaults, speed_kmh
from farepath.operators.tracks import DEFAULT_CHUNK_ROWS, track_states
from farepath.schemas import DEFAULTS, SEGMENT_COLUMNS
from farepath.tables import stored


def _finite(c) -> Column:
    return ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


def holdout_flag(cols: tuple[str, ...], share: float = 0.2, seed: int = 7) -> F.Column:
    """True for the held-out share of rows, by a hash of ``cols``."""
    h = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]), F.lit(1000))
    return h < F.lit(int(share * 1000))


def pickup_clusters(trips: DataFrame, k: int = 8, seed: int = 11, max_iter: int = 40) -> DataFrame:
    """k clusters of trip start positions: ``cluster_id``, centre, ``pickups``, mean distance to the centre."""
    first = F.get(F.col("stops"), 0)
    pts = trips.select(first["lat"].alias("lat"), first["lon"].alias("lon")).filter(
        _finite(F.col("lat")) & _finite(F.col("lon")))
    features = VectorAssembler(inputCols=["lat", "lon"], outputCol="features").transform(pts)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster_id").fit(features)
    centres = trips.sparkSession.createDataFrame(
        [(i, float(c[0]), float(c[1])) for i, c in enumerate(model.clusterCenters())],
        "cluster_id int, center_lat double, center_lon double")
    assigned = model.transform(features).join(centres, "cluster_id")
    return assigned.groupBy("cluster_id", "center_lat", "center_lon").agg(
        F.count(F.lit(1)).alias("pickups"),
        F.avg(haversine_km("center_lat", "center_lon", "lat", "lon")).alias("mean_distance_km"))


def trip_features(trips: DataFrame, tz: str = DEFAULTS.tz) -> DataFrame:
    """Per trip: pickup cell, local start hour, straight-line km and duration."""
    first, last = F.get(F.col("stops"), 0), F.get(F.col("stops"), F.size("stops") - 1)
    return trips.select(
        "taxi_id", "trip_seq",
        grid_cell(first["lat"]).cast("double").alias("pickup_lat_cell"),
        grid_cell(first["lon"]).cast("double").alias("pickup_lon_cell"),
        local_hour(F.col("start_ms"), tz).cast("double").alias("local_hour"),
        haversine_km(first["lat"], first["lon"], last["lat"], last["lon"]).alias("straight_km"),
        (F.col("end_ms") - F.col("start_ms")).cast("double").alias("duration_ms"),
    ).filter(_finite(F.col("straight_km")) & _finite(F.col("pickup_lat_cell")) & _finite(F.col("pickup_lon_cell")))


def trip_duration_model(trips: DataFrame, max_iter: int = 30, seed: int = 5,
                        max_duration_ms: int = 4 * 3_600_000) -> DataFrame:
    """Held-out trips with their actual and predicted durations.

    Trips with clock errors (non-positive or longer than ``max_duration_ms``)
    are not learned from; every held-out trip is scored.  The model fits log duration, which
    keeps long trips from dominating the loss.  Columns: taxi_id, trip_seq,
    duration_ms, predicted_ms, abs_error_ms, baseline_error_ms (error of
    predicting the training median).
    """
    f = trip_features(trips)
    plausible = (F.col("duration_ms") > 0) & (F.col("duration_ms") <= F.lit(float(max_duration_ms)))
    f = f.withColumn("_log", F.log1p("duration_ms")).withColumn("_test", holdout_flag(("taxi_id", "trip_seq")))
    train, test = f.filter(~F.col("_test") & plausible), f.filter(F.col("_test"))
    cols = ["pickup_lat_cell", "pickup_lon_cell", "local_hour", "straight_km"]
    pipe = Pipeline(stages=[VectorAssembler(inputCols=cols, outputCol="features"),
                            GBTRegressor(featuresCol="features", labelCol="_log", maxIter=max_iter,
                                         maxDepth=4, seed=seed)])
    model = pipe.fit(train)
    median = train.agg(F.percentile_approx("duration_ms", 0.5, 10_000)).first()[0] or 0.0
    scored = model.transform(test).withColumn("predicted_ms", F.expm1("prediction"))
    return scored.select(
        "taxi_id", "trip_seq", F.col("duration_ms").cast("bigint").alias("duration_ms"), "predicted_ms",
        F.abs(F.col("predicted_ms") - F.col("duration_ms")).alias("abs_error_ms"),
        F.abs(F.lit(float(median)) - F.col("duration_ms")).alias("baseline_error_ms"))


def _segment_context(segments: DataFrame, bucket_ms: int = 600_000) -> DataFrame:
    """Segments with features and the flags of the same taxi's previous and next segment, where that starts within ``bucket_ms``.

    Neighbours are looked up within (taxi, start bucket) windows, so no taxi's
    track is gathered in one task. The first and last segment of each bucket
    are carried to the adjoining buckets, for the rows at their edges.
    """
    d = segments.select(*SEGMENT_COLUMNS, F.col("start_occupied").alias("so_raw"),
                        F.col("end_occupied").alias("eo_raw"))
    filled = d.select(
        "taxi_id", "so_raw", "eo_raw",
        F.coalesce("start_ms", F.lit(0).cast("bigint")).alias("start_ms"),
        F.coalesce("end_ms", F.lit(0).cast("bigint")).alias("end_ms"),
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("start_lat", "start_lon", "end_lat", "end_lon")])
    filled = filled.withColumn("_bucket", F.floor(F.col("start_ms") / F.lit(bucket_ms)))
    order = ("start_ms", "end_ms", "so_raw", "eo_raw")
    row = F.struct(*order)
    w = Window.partitionBy("taxi_id", "_bucket").orderBy(*order)

    none = F.lit(None).cast("struct<start_ms: bigint, end_ms: bigint, so_raw: boolean, eo_raw: boolean>")
    ends = filled.groupBy("taxi_id", "_bucket").agg(F.min(row).alias("first"), F.max(row).alias("last"))
    carried = ends.select("taxi_id", F.inline(F.array(
        F.struct((F.col("_bucket") + 1).alias("to"), F.col("last").alias("before"), none.alias("after")),
        F.struct((F.col("_bucket") - 1).alias("to"), none.alias("before"), F.col("first").alias("after")))))
    edges = carried.groupBy(F.col("taxi_id").alias("_taxi"), "to").agg(F.max("before").alias("_before"), F.max("after").alias("_after"))

    def flag(neighbour, name):
        near = F.abs(neighbour["start_ms"] - F.col("start_ms")) < F.lit(bucket_ms)
        return F.coalesce(F.when(near, neighbour[name]).cast("double"), F.lit(-1.0))

    placed = filled.withColumns({"_prev": F.lag(row).over(w), "_next": F.lead(row).over(w)})
    joined = placed.join(edges, F.col("taxi_id").eqNullSafe(F.col("_taxi")) & (F.col("_bucket") == F.col("to")), "left")
    # Training reads the rows many times, so the neighbours are looked up once and
    # stored; what follows from a row alone is cheaper to compute again than to keep.
    found = stored(joined.select(
        *[c for c in filled.columns if c != "_bucket"],
        flag(F.coalesce("_prev", "_before"), "eo_raw").alias("prev_end_flag"),
        flag(F.coalesce("_next", "_after"), "so_raw").alias("next_start_flag")), "segment-context")
    dist = haversine_km("start_lat", "start_lon", "end_lat", "end_lon")
    return found.withColumn("distance_km", dist).withColumn(
        "speed_kmh", speed_kmh(F.col("distance_km"), F.col("start_ms"), F.col("end_ms")))


def occupancy_imputation(segments: DataFrame, num_trees: int = 30, seed: int = 3) -> DataFrame:
    """Rows with a missing occupancy flag, with both flags filled in (known ones kept).

    Columns: taxi_id, start_ms, end_ms, start_occupied, end_occupied,
    start_imputed, end_imputed.
    """
    ctx = _segment_context(segments)
    feats = ["start_lat", "start_lon", "end_lat", "end_lon", "distance_km", "speed_feature",
             "duration_s", "prev_end_flag", "next_start_flag"]
    ctx = ctx.withColumn("speed_feature", F.when(_finite(F.col("speed_kmh")), F.col("speed_kmh")).otherwise(F.lit(-1.0))) \
        .withColumn("duration_s", ((F.col("end_ms") - F.col("start_ms")) / 1000.0).cast("double"))
    for c in ("start_lat", "start_lon", "end_lat", "end_lon", "distance_km"):
        ctx = ctx.withColumn(c, F.when(_finite(F.col(c)), F.col(c)).otherwise(F.lit(0.0)))
    assembler = VectorAssembler(inputCols=feats, outputCol="features")
    known = assembler.transform(ctx.filter(F.col("so_raw").isNotNull() & F.col("eo_raw").isNotNull()))
    missing = assembler.transform(ctx.filter(F.col("so_raw").isNull() | F.col("eo_raw").isNull()))
    out = missing
    for raw, name in (("so_raw", "start"), ("eo_raw", "end")):
        clf = RandomForestClassifier(featuresCol="features", labelCol="_label", numTrees=num_trees, seed=seed,
                                     predictionCol=f"_{name}_pred", probabilityCol=f"_{name}_prob",
                                     rawPredictionCol=f"_{name}_raw")
        model = clf.fit(known.withColumn("_label", F.col(raw).cast("double")))
        out = model.transform(out)
    return out.select(
        "taxi_id", "start_ms", "end_ms",
        F.coalesce(F.col("so_raw"), F.col("_start_pred") == 1.0).alias("start_occupied"),
        F.coalesce(F.col("eo_raw"), F.col("_end_pred") == 1.0).alias("end_occupied"),
        F.col("so_raw").isNull().alias("start_imputed"), F.col("eo_raw").isNull().alias("end_imputed"))


def hourly_pickup_counts(trips: DataFrame, tz: str = DEFAULTS.tz) -> DataFrame:
    """Trips started per (local date, local hour, pickup cell)."""
    first = F.get(F.col("stops"), 0)
    return trips.groupBy(local_date(F.col("start_ms"), tz).alias("local_date"),
                         local_hour(F.col("start_ms"), tz).alias("local_hour"),
                         grid_cell(first["lat"]).alias("lat_cell"), grid_cell(first["lon"]).alias("lon_cell")) \
        .agg(F.count(F.lit(1)).alias("pickups"))


def demand_forecast(trips: DataFrame, history_days: int | None = None, tz: str = DEFAULTS.tz) -> DataFrame:
    """Forecast pickups per cell and local hour for the day after the last trip date.

    The forecast is the mean over all days, or the last ``history_days`` (days without
    pickups count as zero) of that cell's pickups in that hour.
    """
    counts = hourly_pickup_counts(trips, tz)
    last = counts.agg(F.max("local_date")).first()[0]
    if last is None:
        return counts.select(F.col("local_date").alias("forecast_date"), "lat_cell", "lon_cell", "local_hour",
                             F.col("pickups").cast("double").alias("expected_pickups"))
    scoped = counts if history_days is None else counts.filter(F.col("local_date") > F.date_sub(F.lit(last), history_days))
    days = scoped.agg(F.countDistinct("local_date")).first()[0]
    per = scoped.groupBy("lat_cell", "lon_cell", "local_hour").agg(F.sum("pickups").alias("_sum"))
    return per.select(
        F.date_add(F.lit(last), 1).alias("forecast_date"), "lat_cell", "lon_cell", "local_hour",
        (F.col("_sum") / F.lit(float(days))).alias("expected_pickups"))


def gps_outlier_detection(segments: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS,
                          threshold: float = 6.0) -> DataFrame:
    """Per segment: robust scores of speed and jump, frozen and sign-flip flags, and the verdict.

    Quantiles of log speed and log jump distance are learned over the whole
    fleet (``percentile_approx``); a segment's score is its largest robust
    z-score.  Columns: taxi_id, pos, start_ms, end_ms, speed_kmh, jump_km,
    speed_score, jump_score, frozen, sign_flip, score, kind.
    """
    t = track_states(fill_defaults(segments.select(*SEGMENT_COLUMNS)), chunk_rows=chunk_rows, validate=False)
    jump = haversine_km("prev_end_lat", "prev_end_lon", "start_lat", "start_lon")
    t = t.select("taxi_id", "pos", "start_ms", "end_ms", "start_lat", "start_lon", "end_lat", "end_lon",
                 "distance_km", "speed_kmh", jump.alias("jump_km"))
    logv = F.log1p(F.when(_finite(F.col("speed_kmh")) & (F.col("speed_kmh") >= 0), F.col("speed_kmh")))
    logj = F.log1p(F.when(_finite(F.col("jump_km")), F.col("jump_km")))
    t = t.withColumn("_lv", logv).withColumn("_lj", logj)
    # The learned normal pattern: fleet-wide quartiles of the two log measures.
    stats = t.agg(F.percentile_approx("_lv", [0.25, 0.5, 0.75], 1000).alias("v"),
                  F.percentile_approx("_lj", [0.25, 0.5, 0.75], 1000).alias("j")).first()

    def robust(c, q):
        if q is None or any(x is None for x in q):
            return F.lit(0.0)
        spread = max((q[2] - q[0]) / 1.349, 1e-6)
        return F.abs(F.col(c) - F.lit(q[1])) / F.lit(spread)

    scored = t
    sign_flip = (F.col("start_lat") < 0) | (F.col("end_lat") < 0) | (F.col("start_lon") > 0) | (F.col("end_lon") > 0)
    zero = (F.col("start_lat") == 0) & (F.col("start_lon") == 0) | (F.col("end_lat") == 0) & (F.col("end_lon") == 0)
    frozen = (F.col("distance_km") == 0) & ((F.col("end_ms") - F.col("start_ms")) > F.lit(30 * 60_000))
    scored = scored.select(
        "taxi_id", "pos", "start_ms", "end_ms", "speed_kmh", "jump_km",
        F.coalesce(robust("_lv", stats.v), F.lit(0.0)).alias("speed_score"),
        F.coalesce(robust("_lj", stats.j), F.lit(0.0)).alias("jump_score"),
        frozen.alias("frozen"), (sign_flip & ~zero).alias("sign_flip"))
    score = F.greatest("speed_score", "jump_score")
    kind = (F.when(F.col("sign_flip"), F.lit("sign_flip")).when(F.col("frozen"), F.lit("frozen"))
            .when(F.col("jump_score") >= F.lit(threshold), F.lit("jump"))
            .when(F.col("speed_score") >= F.lit(threshold), F.lit("speed")).otherwise(F.lit("normal")))
    return scored.withColumn("score", score).withColumn("kind", kind)
