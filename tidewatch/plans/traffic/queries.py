"""Access log queries over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewatch.operators.ranking import find_rank_changes
from tidewatch.operators.reports import publish_reports
from tidewatch.plans.defaults import RANKINGS_TABLE, SLIDING_MINUTE
from tidewatch.plans.inputs import screen_access_lines
from tidewatch.plans.traffic import lateness, live, navigation, ranking
from tidewatch.sources.folders import new_workspace
from tidewatch.sources.tables import ACCESS_LINES
from tidewatch.sources.text import read_lines, restore_files
from tidewatch.streaming.jobs import StreamJob
from tidewatch.streaming.replay import TableReplay, replay_table


def hot_urls_topn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five URLs in the log files per one-minute window, sliding every five seconds."""
    log_dir = restore_files(ACCESS_LINES.load(spark, data_dir))
    return ranking.run_hot_urls(
        read_lines(spark, log_dir), new_workspace(spark, "hot-urls")
    )


def hot_urls_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the URL ranking of each one-minute sliding window as a text report."""
    url_rankings = ranking.rank_urls(_load_access_log(spark, data_dir))
    return publish_reports(
        url_rankings, "url", ranking.URL_REPORT, new_workspace(spark, "url-reports")
    )


def hot_pages_topn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most requested pages per one-minute sliding window."""
    return ranking.rank_pages(_load_access_log(spark, data_dir))


def hot_url_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URLs that enter, change rank or drop out between consecutive rankings."""
    return find_rank_changes(
        ranking.rank_urls(_load_access_log(spark, data_dir)), "url", SLIDING_MINUTE
    )


def url_traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minutes in which a URL's request count far exceeds its average over the preceding hour."""
    return ranking.find_spikes(_load_access_log(spark, data_dir))


def approx_heavy_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which URLs account for at least 1% of an hour's requests, using bounded memory."""
    return ranking.estimate_heavy_urls(_load_access_log(spark, data_dir))


def url_window_counts_with_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted and dropped requests per URL and one-minute sliding window, allowing ten seconds of lateness."""
    return lateness.count_with_lateness(_load_access_log(spark, data_dir))


def disorder_allowance_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests the URL ranking would drop at each of several allowed lateness settings."""
    return lateness.sweep_allowed_lateness(_load_access_log(spark, data_dir))


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score pages by PageRank over visitor navigation."""
    return navigation.compute_page_importance(_load_access_log(spark, data_dir))


def stream_hot_urls_topn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log in arrival order and return the streaming job's rankings, allowing ten seconds of lateness."""
    replay = TableReplay(spark, data_dir, ACCESS_LINES)
    job = StreamJob.in_workspace(spark, "live-hot-urls", replay.layout)
    live.start_hot_urls(job, replay.deliver_and_close())
    return job.result(RANKINGS_TABLE)


def stream_request_floods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaming alerts for IP addresses with 30 or more requests in a one-minute sliding window."""
    replay = replay_table(spark, data_dir, ACCESS_LINES, screen_access_lines)
    job = StreamJob.in_workspace(spark, "request-floods", replay.layout)
    live.start_flood_alerts(job, replay.feed, replay.delay)
    return job.result(live.FLOODS_TABLE)


def stream_late_request_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log in hourly deliveries and return both on-time and late lines."""
    job = StreamJob.in_workspace(spark, "late-routing")
    live.start_late_routing(job, TableReplay(spark, data_dir, ACCESS_LINES).deliver())
    return job.result(live.ON_TIME, live.LATE).select(
        "line_id", "ts", "url", "watermark_ts", "route"
    )


def _load_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return screen_access_lines(ACCESS_LINES.load(spark, data_dir)).accepted
