"""Ready-to-run jobs over a folder of input tables.

Each job takes a session and the folder holding ``gps_segments``,
``segment_lines``, ``trip_lines`` and ``places`` (Parquet) and returns its
result as a lazy DataFrame.  They compose the operators of
:mod:`farepath.operators` and the text formats of :mod:`farepath.sources`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farepath.operators import approx, fleet, models, revenue, roads, segments, sharing, tracks, trips, vehicles, waits, zones
from farepath.plans import pipeline, storage
from farepath.session import new_output_dir
from farepath.sources import arrivals
from farepath.sources import segment_lines as seglines
from farepath.sources import trip_lines as triplines
from farepath.sources.revenue_lines import daily_revenue_line, read_daily_revenue
from farepath.sources.text_files import write_text
from farepath.tables import read_table


def _gps(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "gps_segments")


def _trip_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trip_lines")


def _read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return triplines.read_trips(_trip_text(spark, data_dir))


def _built_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.build_trips(_gps(spark, data_dir))


# Segment cleaning and measures.

def filter_occupied(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.filter_occupied(_gps(spark, data_dir))


def filter_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.filter_bounds(_gps(spark, data_dir))


def filter_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.filter_duration(_gps(spark, data_dir))


def valid_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.valid_segments(_gps(spark, data_dir))


def with_segment_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.with_segment_distance(segments.fill_defaults(_gps(spark, data_dir)).drop("received_at"))


def with_segment_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.with_segment_speed(segments.fill_defaults(_gps(spark, data_dir)).drop("received_at"))


def classify_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.classify_transitions(_gps(spark, data_dir))


def dedupe_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.dedupe_segments(_gps(spark, data_dir))


def duplicate_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.duplicate_segments(_gps(spark, data_dir))


def late_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.late_segments(_gps(spark, data_dir))


def segment_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.segment_quality_report(_gps(spark, data_dir))


def taxi_segment_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.taxi_segment_stats(_gps(spark, data_dir))


def taxi_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.taxi_utilization(_gps(spark, data_dir))


# Tracks and trip reconstruction.

def order_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.order_tracks(_gps(spark, data_dir))


def sessionize_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.sessionize_trips(_gps(spark, data_dir))


def void_speeding_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.void_speeding_trips(_gps(spark, data_dir))


def number_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.number_trips(_gps(spark, data_dir))


def build_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return _built_trips(spark, data_dir)


def attempt_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.attempt_outcomes(_gps(spark, data_dir))


def track_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.track_gaps(_gps(spark, data_dir))


def bridged_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.bridged_trips(_gps(spark, data_dir))


def driver_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.driver_shifts(_gps(spark, data_dir))


def idle_time_between_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.idle_time_between_trips(_built_trips(spark, data_dir))


def unknown_taxi_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips of the single vehicles behind device number 0."""
    return vehicles.unknown_taxi_trips(_gps(spark, data_dir))


def airport_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long taxis waited at the airport for the passengers that they picked up there."""
    return waits.waits_near(_gps(spark, data_dir))


def traffic_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic speed by area and hour of day."""
    return roads.traffic_speeds(_gps(spark, data_dir))


# Revenue from typed segments.

def airport_revenue_from_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.airport_revenue(_built_trips(spark, data_dir))


def airport_revenue_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.airport_revenue(tracks.build_trips(segments.dedupe_segments(_gps(spark, data_dir))))


def write_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips rendered as trip text, written to a new folder and read back as (taxi_id, trip_seq, line)."""
    path = new_output_dir(spark, "trip-text")
    write_text(triplines.with_trip_line(_built_trips(spark, data_dir)), "line", path)
    back = spark.read.text(path).withColumn("line", F.col("value"))
    return triplines.read_trips(back, keep=("line",)).select("taxi_id", "trip_seq", "line")


def trips_near_places(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.trips_near_places(_built_trips(spark, data_dir), read_table(spark, data_dir, "places"))


def stop_dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time that each trip spent inside each place of interest."""
    return trips.dwell_times(tracks.timed_stops(_gps(spark, data_dir)), read_table(spark, data_dir, "places"))


def shared_ride_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips that could have shared a taxi with others."""
    return sharing.shared_ride_matches(_built_trips(spark, data_dir))


def detour_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips driven much further than usual between the same areas."""
    return roads.detour_trips(_built_trips(spark, data_dir))


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily airport revenue as first reported and as it is now known."""
    return revenue.revenue_restatements(_gps(spark, data_dir))


def place_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.place_daily_revenue(_built_trips(spark, data_dir), read_table(spark, data_dir, "places"))


def fleet_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.fleet_daily_summary(_built_trips(spark, data_dir))


def taxi_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.taxi_daily_revenue(_built_trips(spark, data_dir))


def top_taxis_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.top_taxis_by_revenue(_built_trips(spark, data_dir))


def hourly_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.hourly_pickups(_built_trips(spark, data_dir))


def airport_trip_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.airport_trip_share(_built_trips(spark, data_dir))


def airport_pickups_dropoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.airport_pickups_dropoffs(_built_trips(spark, data_dir))


def longest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.longest_trips(_built_trips(spark, data_dir))


def od_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.od_matrix(_built_trips(spark, data_dir))


def pickup_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.pickup_hotspots(_built_trips(spark, data_dir))


def trip_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.trip_length_histogram(_built_trips(spark, data_dir))


def trip_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.trip_duration_quantiles(_built_trips(spark, data_dir))


# Trip text lines.

def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_trips(spark, data_dir)


def malformed_trip_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return triplines.malformed_trip_lines(_trip_text(spark, data_dir))


def filter_trips_near(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.filter_trips_near(_read_trips(spark, data_dir))


def with_trip_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    t = trips.with_trip_distance(_read_trips(spark, data_dir))
    return t.select("file_name", "line_no", "taxi_id", "trip_seq", "start_ms", "num_stops", "distance_km")


def with_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    t = trips.with_fare(_read_trips(spark, data_dir))
    return t.select("file_name", "line_no", "taxi_id", "trip_seq", "distance_km", "fare")


def with_service_date(spark: SparkSession, data_dir: str) -> DataFrame:
    t = trips.with_service_date(_read_trips(spark, data_dir))
    return t.select("file_name", "line_no", "start_ms", "service_date")


def trip_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.trip_stops(_read_trips(spark, data_dir), keys=("file_name", "line_no", "taxi_id", "trip_seq"))


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.daily_revenue(_read_trips(spark, data_dir))


def _written_airport_revenue(spark: SparkSession, data_dir: str) -> str:
    path = new_output_dir(spark, "daily-revenue")
    write_text(daily_revenue_line(revenue.airport_revenue(_read_trips(spark, data_dir))), "line", path)
    return path


def airport_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second stage over the trip lines table: daily airport revenue written as text, read back."""
    return read_daily_revenue(spark, _written_airport_revenue(spark, data_dir))


def write_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily airport revenue lines written to a new folder, read back with their date."""
    back = spark.read.text(_written_airport_revenue(spark, data_dir))
    return back.select(F.to_date(F.substring_index("value", "\t", 1)).alias("service_date"),
                       F.col("value").alias("line"))


def revenue_by_local_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.revenue_by_local_hour(_read_trips(spark, data_dir))


# Segment text lines.

def parse_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return seglines.parse_segments(read_table(spark, data_dir, "segment_lines"))


def malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return seglines.malformed_lines(read_table(spark, data_dir, "segment_lines"))


def normalize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    return seglines.normalize_timestamps(read_table(spark, data_dir, "segment_lines"))


def segment_lines_with_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines stored in the order of arrival, for streams to replay, and read back with their number in it."""
    path = new_output_dir(spark, "arrivals")
    arrivals.store_arrivals(read_table(spark, data_dir, "segment_lines"), read_table(spark, data_dir, "feed_deliveries"), path)
    return arrivals.read_arrivals(spark, path)


def trips_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """First stage alone over the segment lines table: trips written as trip text, read back with ``line``."""
    lines = read_table(spark, data_dir, "segment_lines")
    return pipeline.trips_from_lines(spark, lines, new_output_dir(spark, "trips"), new_output_dir(spark, "parsed"))


def store_trips_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstructed trips written partitioned by local service date, read back."""
    path = new_output_dir(spark, "trips-by-date")
    storage.store_trips_by_date(_built_trips(spark, data_dir), path)
    return storage.read_stored_trips(spark, path).select(
        "taxi_id", "trip_seq", "start_ms", "end_ms", "num_stops", "stops", "service_date")


def daily_revenue_range(spark: SparkSession, data_dir: str, from_date: str = "2026-10-19",
                        to_date: str = "2026-10-25") -> DataFrame:
    """Store trips by date, then total airport revenue reading only the requested dates."""
    path = new_output_dir(spark, "trips-by-date")
    storage.store_trips_by_date(_built_trips(spark, data_dir), path)
    return storage.daily_revenue_range(spark, path, from_date, to_date)


def fleet_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.fleet_activity(_gps(spark, data_dir))


def airport_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.airport_arrivals(_built_trips(spark, data_dir))


# Approximate answers, zones and learned models.

def approx_distinct_taxis_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_taxis_per_day(_gps(spark, data_dir))


def approx_trip_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_trip_distance_quantiles(_built_trips(spark, data_dir))


def approx_top_pickup_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_top_pickup_cells(_gps(spark, data_dir))


def approx_daily_airport_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_daily_airport_revenue(_read_trips(spark, data_dir))


def zone_transition_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.zone_transition_rank(_built_trips(spark, data_dir))


def pickup_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.pickup_clusters(_built_trips(spark, data_dir))


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.trip_duration_model(_built_trips(spark, data_dir))


def occupancy_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.occupancy_imputation(_gps(spark, data_dir))


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.demand_forecast(_built_trips(spark, data_dir))


def gps_outlier_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.gps_outlier_detection(_gps(spark, data_dir))


__all__ = [n for n in dir() if not n.startswith("_") and n not in ("DataFrame", "SparkSession", "F", "annotations")]
