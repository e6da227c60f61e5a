"""The two-stage application: segment text files -> trip text files -> daily airport revenue text.

Stage one parses every feed line once into ``<out>/parsed`` (Parquet,
partitioned into well-formed segments and malformed lines, counted in the
same pass), drops invalid segments, reconstructs trips and writes them to
``<out>/pass1``.  Stage two reads only ``pass1``, keeps the
trips passing near the airport, prices them and writes per-day totals to
``<out>/pass2``.  Each step reads only what the previous one wrote, so a
stopped run resumes from the last completed folder; output folders must not
exist yet.
"""

from __future__ import annotations

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farepath.operators.revenue import airport_revenue
from farepath.operators.tracks import DEFAULT_CHUNK_ROWS, build_trips
from farepath.schemas import DEFAULTS, SEGMENT_COLUMNS, SEGMENTS
from farepath.sources import segment_lines as seglines
from farepath.sources.revenue_lines import daily_revenue_line, read_daily_revenue
from farepath.sources.text_files import scan_lines, write_text
from farepath.sources.trip_lines import malformed_trip_lines, read_trips, with_trip_line


@dataclass
class PipelineResult:
    """Outputs of a pipeline run: the daily revenue rows and what was written."""

    daily: DataFrame
    trips_path: str
    revenue_path: str
    parsed_path: str
    lines: int
    malformed_lines: int

    @property
    def malformed_trip_lines(self) -> int:
        """How many lines of trip text the revenue stage skipped; read anew from the trip folder."""
        return skipped_trip_lines(self.daily.sparkSession, self.trips_path)

    @property
    def malformed_path(self) -> str:
        return f"{self.parsed_path}/kind={seglines.MALFORMED}"


def parse_stage(spark: SparkSession, lines: DataFrame, parsed_path: str, tz: str = DEFAULTS.tz) -> tuple[int, int]:
    """Parse every line once into Parquet at ``parsed_path``, partitioned by ``kind``.

    Returns (lines read, malformed lines), counted during the same write.
    """
    obs = Observation("lines")
    parsed = seglines.parse_all(lines, tz, keep=tuple(c for c in ("file_name", "line_no") if c in lines.columns))
    counted = parsed.observe(obs, F.count(F.lit(1)).alias("lines"),
                             F.sum(F.when(F.col("kind") == seglines.MALFORMED, 1).otherwise(0)).alias("malformed"))
    counted.write.mode("errorifexists").partitionBy("kind").parquet(parsed_path)
    metrics = obs.get
    return int(metrics.get("lines") or 0), int(metrics.get("malformed") or 0)


def parsed_segments(spark: SparkSession, parsed_path: str) -> DataFrame:
    """The well-formed segments of a parsed feed (only that partition is read)."""
    schema = T.StructType(SEGMENTS.fields + [T.StructField("kind", T.StringType())])
    return (spark.read.schema(schema).parquet(parsed_path).filter(F.col("kind") == seglines.SEGMENT)
            .select(*SEGMENT_COLUMNS))


def trips_stage(spark: SparkSession, segments: DataFrame, trips_path: str,
                max_speed_kmh: float = DEFAULTS.max_speed_kmh, min_lat: float = DEFAULTS.min_lat,
                max_lon: float = DEFAULTS.max_lon, max_duration_ms: int = DEFAULTS.max_duration_ms,
                chunk_rows: int = DEFAULT_CHUNK_ROWS) -> None:
    """Build trips from typed segments and write them as trip text to ``trips_path``."""
    trips = build_trips(segments, max_speed_kmh, min_lat, max_lon, max_duration_ms, chunk_rows)
    write_text(with_trip_line(trips), "line", trips_path)


def skipped_trip_lines(spark: SparkSession, trips_path: str) -> int:
    """How many lines of the trip text under ``trips_path`` are malformed, and so earn nothing."""
    lines = spark.read.option("recursiveFileLookup", "true").text(trips_path)
    return malformed_trip_lines(lines.select(F.lit(None).alias("file_name"), F.lit(None).alias("line_no"), "value")).count()


def revenue_stage(spark: SparkSession, trips_path: str, revenue_path: str,
                  center_lat: float = DEFAULTS.center_lat, center_lon: float = DEFAULTS.center_lon,
                  radius_km: float = DEFAULTS.radius_km, base_fare: float = DEFAULTS.base_fare,
                  per_km: float = DEFAULTS.per_km, tz: str = DEFAULTS.tz) -> DataFrame:
    """Read trip text under ``trips_path`` and write daily airport revenue text to ``revenue_path``.

    Returns the written rows, read back.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(trips_path)
    trips = read_trips(lines, keep=())
    daily = airport_revenue(trips, center_lat, center_lon, radius_km, base_fare, per_km, tz)
    write_text(daily_revenue_line(daily), "line", revenue_path)
    return read_daily_revenue(spark, revenue_path)


def run_pipeline(spark: SparkSession, input_path: str, out_root: str, tz: str = DEFAULTS.tz,
                 max_speed_kmh: float = DEFAULTS.max_speed_kmh, min_lat: float = DEFAULTS.min_lat,
                 max_lon: float = DEFAULTS.max_lon, max_duration_ms: int = DEFAULTS.max_duration_ms,
                 center_lat: float = DEFAULTS.center_lat, center_lon: float = DEFAULTS.center_lon,
                 radius_km: float = DEFAULTS.radius_km, base_fare: float = DEFAULTS.base_fare,
                 per_km: float = DEFAULTS.per_km, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> PipelineResult:
    """Raw segment text files under ``input_path`` to ``<out_root>/pass1`` and ``<out_root>/pass2``.

    Parsed segments go to a new folder of ``out_root`` for each run, so what a
    stopped run left behind blocks no later one.
    """
    root = out_root.rstrip("/")
    trips_path, revenue_path, parsed_path = f"{root}/pass1", f"{root}/pass2", f"{root}/parsed-{uuid4().hex}"
    n_lines, n_bad = parse_stage(spark, scan_lines(spark, input_path, line_numbers=False, keep_bom=False), parsed_path, tz)
    trips_stage(spark, parsed_segments(spark, parsed_path), trips_path, max_speed_kmh, min_lat, max_lon,
                max_duration_ms, chunk_rows)
    daily = revenue_stage(spark, trips_path, revenue_path, center_lat, center_lon, radius_km, base_fare,
                          per_km, tz)
    return PipelineResult(daily, trips_path, revenue_path, parsed_path, n_lines, n_bad)


def trips_from_lines(spark: SparkSession, lines: DataFrame, trips_path: str, parsed_path: str,
                     tz: str = DEFAULTS.tz, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """The first stage alone: write trip text for ``lines`` and return the trips with their ``line``.

    Lines are parsed once into ``parsed_path`` (malformed ones land in its
    ``kind=malformed`` partition).  The returned rows are read back from the
    written trip folder, so they are exactly what a later revenue stage sees.
    """
    parse_stage(spark, lines, parsed_path, tz)
    trips_stage(spark, parsed_segments(spark, parsed_path), trips_path, chunk_rows=chunk_rows)
    written = spark.read.option("recursiveFileLookup", "true").text(trips_path)
    return read_trips(written.withColumn("line", F.col("value")), keep=("line",)).select(
        "taxi_id", "trip_seq", "start_ms", "end_ms", "num_stops", "stops", "line")
