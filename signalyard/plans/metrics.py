"""Jobs over the archive's raw metric series: selection, alignment and reports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from signalyard.functions.severity import IS_ERROR
from signalyard.functions.sql import extend, is_in, select
from signalyard.instants import HOUR, MINUTE
from signalyard.operators import alignment, filters, metrics, series_reports
from signalyard.operators.joins import as_of_join
from signalyard.operators.logs import entry_fields
from signalyard.operators.records import resource_key
from signalyard.plans.settings import (
    CPU_METRIC,
    DISK_METRIC,
    LAST_DAY_START,
    NOW,
    REQUEST_METRIC,
)
from signalyard.sources.files import Archive


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return Archive(spark, folder).table("metric_series")


def _read_samples(spark: SparkSession, folder: str, metric_type: str) -> DataFrame:
    return metrics.extract_samples(_records(spark, folder), metric_type)


def _filter_counters(samples: DataFrame) -> DataFrame:
    return samples.where(is_in("metric_kind", alignment.COUNTER_KINDS))


def metric_series_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each record's service labels and resource and metric attributes, even if its points are invalid."""
    fields = (*metrics.SERVICE_LABELS, "resource_attributes", "metric_attributes")
    return metrics.parse_series_fields(_records(spark, folder), *fields).selectExpr(
        "record_id", *fields
    )


def invalid_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return the records that fail validation, each with its first rejection reason."""
    validated_df = metrics.validate_series(_records(spark, folder))
    return validated_df.where("reason IS NOT NULL").selectExpr(
        "record_id", "project", "name", "reason"
    )


def select_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return the last 15 minutes of points from the series that count 5xx responses."""
    points_df = filters.select_series(
        _records(spark, folder), REQUEST_METRIC, {"response_class": "5xx"}, now=NOW
    )
    return points_df.selectExpr(
        *("record_id", "position", "project", "service_name"),
        *("start_time_unix_nano", "time_unix_nano", "int_value", "double_value"),
    )


def align_series(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the hourly mean, sum, minimum, maximum, count and last value of each series."""
    return metrics.summarize_samples(
        _records(spark, folder), partial(alignment.align_series, period=HOUR)
    )


def align_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the hourly increase and rate of each counter, accounting for resets."""
    records_df = _records(spark, folder)
    return metrics.summarize_samples(
        records_df,
        lambda samples: alignment.align_counters(_filter_counters(samples), HOUR),
    )


def reduce_series(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate hourly means across instances, grouped by project, metric and service."""
    aligned_df = extend(align_series(spark, folder), value="mean_value")
    return alignment.reduce_series(
        aligned_df, ["metric.labels.service.name"]
    ).selectExpr(
        *(
            "project",
            "name",
            f"{metrics.label_map('metric_labels')}['service.name'] AS service_label",
        ),
        *(
            "time_unix_nano",
            "mean_value",
            "sum_value",
            "min_value",
            "max_value",
            "series_count",
        ),
    )


def request_rate_points(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hourly request rates by service and response class, in the same point schema as a live read."""
    group_by_fields = ["metric.labels.service.name", "metric.labels.response_class"]
    counters_df = _filter_counters(_read_samples(spark, folder, REQUEST_METRIC))
    return alignment.aggregate_points(
        counters_df, "3600s", "ALIGN_RATE", "REDUCE_SUM", group_by_fields
    )


def metric_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find reporting gaps longer than 15 minutes in each series, up to ``NOW``."""
    return metrics.summarize_samples(
        _records(spark, folder), partial(series_reports.gaps, now=NOW)
    )


def threshold_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the alert condition "CPU above 80% for ten minutes"."""
    find_episodes = partial(
        series_reports.threshold_episodes, threshold=0.8, lasting=10 * MINUTE
    )
    return metrics.summarize_samples(
        metrics.filter_by_metric(_records(spark, folder), CPU_METRIC), find_episodes
    )


def metric_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the last day's gauge samples that are outliers against their series' historical baseline."""

    def detect_gauge_anomalies(samples: DataFrame) -> DataFrame:
        return series_reports.detect_anomalies(
            samples.where("metric_kind = 'GAUGE'"), LAST_DAY_START
        )

    return metrics.summarize_samples(_records(spark, folder), detect_gauge_anomalies)


def disk_fill_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each disk's usage trend and the hours until it is full."""
    disk_records_df = metrics.filter_by_metric(_records(spark, folder), DISK_METRIC)
    return metrics.summarize_samples(
        disk_records_df, partial(series_reports.fill_forecast, now=NOW)
    )


def errors_with_cpu(spark: SparkSession, folder: str) -> DataFrame:
    """As-of join each error entry to its resource's latest CPU sample, with a 15-minute tolerance."""
    fields = ("severity_number", "time_unix_nano", "service_name", "resource_key")
    raw_df = Archive(spark, folder).table("log_entries").select("entry_id", "entry")
    errors_df = entry_fields(raw_df, *fields, where=IS_ERROR).where(
        "time_unix_nano IS NOT NULL"
    )
    cpu_df = extend(
        _read_samples(spark, folder, CPU_METRIC),
        resource_key=resource_key("resource_type", "resource_labels"),
    )
    return select(
        as_of_join(errors_df, cpu_df, ["resource_key"], tolerance=15 * MINUTE),
        *("entry_id", "time_unix_nano", "service_name"),
        cpu_time_unix_nano="reading_time",
        cpu_utilization="reading",
    )
