"""Jobs over the raw topic messages: decoding, summaries and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadpulse.operators import aliases, decode, health, sketches, summaries
from roadpulse.schemas import QUARANTINE
from roadpulse.session import ensure_utc, run_folder
from roadpulse.sources.tables import read_messages


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_messages(spark, tables_dir)


def decode_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message as msg_id and the four decoded reading fields."""
    return decode.decode_readings(_messages(spark, tables_dir))


def sensor_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded messages whose sensor type is exactly 'traffic'."""
    return decode.traffic_readings(_messages(spark, tables_dir))


def malformed_messages(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Write messages whose payload is not a JSON object to a quarantine table; return it."""
    quarantine = quarantine or run_folder(spark, "quarantine")
    decode.write_quarantine(_messages(spark, tables_dir), quarantine)
    return spark.read.schema(QUARANTINE).parquet(quarantine)


def decode_quality_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row validation report of the message stream."""
    return decode.decode_quality_counts(_messages(spark, tables_dir))


def duplicate_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads that were sent more than once (producer retries)."""
    return decode.duplicate_payloads(_messages(spark, tables_dir))


def realtime_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """5-minute mean, max, min and count per location, over all messages."""
    return summaries.realtime_summary(decode.traffic_readings(_messages(spark, tables_dir)))


def hourly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly mean per location, over all messages."""
    return summaries.hourly_summary(decode.traffic_readings(_messages(spark, tables_dir)))


def daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily mean, max, min and count per location, over all messages."""
    return summaries.daily_summary(decode.traffic_readings(_messages(spark, tables_dir)))


def ingest_rate_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages and payload bytes per topic partition and broker hour."""
    return health.ingest_rate_by_hour(_messages(spark, tables_dir))


def arrival_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate arrival-lag percentiles per location."""
    usable = decode.usable_readings(_messages(spark, tables_dir), keep=("broker_ts",))
    return health.arrival_lag_quantiles(usable)


def approx_active_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct reporting locations per UTC day."""
    return health.approx_active_locations(decode.usable_readings(_messages(spark, tables_dir), keep=()))


def _usable_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit's four narrow columns, decoded once and stored, so no payload is shuffled."""
    usable = decode.usable_readings(_messages(spark, tables_dir), keep=("msg_id", "broker_ts"))
    path = f"{run_folder(spark, 'arrivals')}/rows"
    usable.select("msg_id", "broker_ts", "timestamp", "location").write.parquet(path)
    return spark.read.parquet(path)


def late_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each usable reading that arrives after its window would close."""
    return health.late_readings(_usable_arrivals(spark, tables_dir))


def location_load_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each location's share of the day's usable traffic readings."""
    return health.location_load_share(decode.usable_readings(_messages(spark, tables_dir), keep=()))


def sensor_type_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per broker day and decoded sensor type."""
    return health.sensor_type_mix(decode.decode_readings(_messages(spark, tables_dir), keep=("broker_ts",)))


def late_data_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per location, readings that would miss their window under each watermark."""
    return health.late_data_audit(_usable_arrivals(spark, tables_dir))


def fast_clock_losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Locations whose fast clocks close everyone's windows early, and the readings lost to each."""
    return health.fast_clock_losses(_usable_arrivals(spark, tables_dir))


def location_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spellings of location names that differ from the usual one in case or outer spaces."""
    return aliases.location_aliases(decode.usable_readings(_messages(spark, tables_dir), keep=()))


def activity_sketch_job(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Store a sketch of every day's messages; return the figures of each 7 days from the sketches alone."""
    path = path or f"{run_folder(spark, 'day-sketches')}/days"
    sketches.store_day_sketches(decode.usable_readings(_messages(spark, tables_dir), keep=("broker_ts",)), path)
    return sketches.range_figures(sketches.read_day_sketches(spark, path))


def payload_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which fields and value types producers really send, and since when."""
    # A nested object that repeats a field is still a JSON object.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return decode.payload_fields(_messages(spark, tables_dir))
