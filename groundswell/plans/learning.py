"""Queries that fit a model and return its per-row output."""

from pyspark.sql import DataFrame, SparkSession

from groundswell.models.forecast import forecast_last_hours
from groundswell.models.persistence import predict_persistence
from groundswell.models.rhythms import cluster_rhythms
from groundswell.models.shrinkage import fit_prior, shrink_rates
from groundswell.models.topics import describe_surges
from groundswell.sources.tables import load_table, repartition_if_small


def forecast_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return next-hour forecasts for the export's last day, with actual counts and the flat average."""
    return forecast_last_hours(load_table(spark, data_dir, "raw_comments"))


def predict_trend_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each trend in the last hour lasts another window, with the actual outcome."""
    events = load_table(spark, data_dir, "live_events")
    return predict_persistence(events, load_table(spark, data_dir, "stored_baseline"))


def cluster_daily_rhythms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the export's subreddits into four clusters by time-of-day activity."""
    return cluster_rhythms(load_table(spark, data_dir, "raw_comments"))


def shrunk_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shrink baseline rates toward a fitted prior so that subreddits with little history get a usable rate."""
    baseline = load_table(spark, data_dir, "stored_baseline")
    return shrink_rates(baseline, fit_prior(baseline))


def surge_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each surge with its key terms and dominant topic from the topic model."""
    events = repartition_if_small(load_table(spark, data_dir, "live_events"), "seq_no")
    return describe_surges(events, load_table(spark, data_dir, "stored_baseline"))
