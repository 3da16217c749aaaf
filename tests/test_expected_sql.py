"""Queries against their expected-result SQL, run in DuckDB over the same tables."""

import os

import pytest

from rowtide.plans import folder_jobs as J
from rowtide.plans import history, source_jobs, topic_reports
from rowtide.sources import topics
from sql_compare import same_rows

CASES = [
    (J.topic_partition_stats, topic_reports.TOPIC_PARTITION_STATS_SQL),
    (J.exact_repeat_rows, topic_reports.EXACT_REPEAT_ROWS_SQL),
    (J.compact_topic_latest, topic_reports.COMPACT_TOPIC_LATEST_SQL),
    (J.key_partition_spread, topic_reports.KEY_PARTITION_SPREAD_SQL),
    (J.redelivered_records, topic_reports.REDELIVERED_RECORDS_SQL),
    (J.offset_gap_report, topic_reports.OFFSET_GAP_REPORT_SQL),
    (J.password_exposure_scan, topic_reports.PASSWORD_EXPOSURE_SCAN_SQL),
    (J.consumer_lag, topics.CONSUMER_LAG_SQL),
    (J.replay_from_timestamp, topics.REPLAY_FROM_TIMESTAMP_SQL),
    (J.drop_null_values, topics.DROP_NULL_VALUES_SQL),
    (J.query_scan_users, source_jobs.QUERY_SCAN_USERS_SQL),
    (J.format_timestamps, source_jobs.FORMAT_TIMESTAMPS_SQL),
    (J.numeric_best_fit, source_jobs.NUMERIC_BEST_FIT_SQL),
    (J.assign_partition, source_jobs.ASSIGN_PARTITION_SQL),
    (J.bulk_snapshot, source_jobs.BULK_SNAPSHOT_SQL),
    (J.incremental_extract, source_jobs.INCREMENTAL_EXTRACT_SQL),
    (J.user_scd2_history, history.USER_SCD2_HISTORY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_expected_sql(spark, data_dir, folder, job, sql):
    path = os.path.join(data_dir, folder)
    ok, extra, missing = same_rows(job(spark, path), path, sql)
    assert ok, (list(extra.items())[:3], list(missing.items())[:3])
