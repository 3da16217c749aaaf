"""Plan shapes: pushdown, pruning, and Python only where the logic needs it."""

import contextlib
import io
import os

from rowtide.plans import folder_jobs as J


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def test_reshaping_chain_stays_in_the_jvm(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    for job in (J.transform_chain_active, J.transform_chain_scrubbed, J.json_encode_records,
                J.format_timestamps, J.numeric_best_fit, J.route_by_initial, J.route_by_hash,
                J.json_field_text, J.extract_event_time, J.json_decode_records):
        text = plan(job(spark, folder))
        assert not any(node in text for node in PYTHON_NODES), job.__name__


def test_cursor_predicate_reaches_the_scan(spark, data_dir):
    text = plan(J.incremental_extract(spark, os.path.join(data_dir, "sf0.001")))
    pushed = [line for line in text.splitlines() if "PushedFilters" in line]
    assert any("MODIFIED" in line and "ID" in line for line in pushed)


def test_views_read_only_needed_columns(spark, data_dir):
    text = plan(J.extract_event_time(spark, os.path.join(data_dir, "sf0.001")))
    schemas = [line for line in text.splitlines() if "ReadSchema" in line]
    assert schemas and all("key" not in s and "timestamp" not in s for s in schemas)


def test_compaction_needs_one_shuffle(spark, data_dir):
    text = plan(J.compact_topic_latest(spark, os.path.join(data_dir, "sf0.001")))
    assert text.count("Exchange hashpartitioning") + text.count("Exchange (") <= 2
    assert text.count("hashpartitioning(") == 1


def test_decision_reports_do_not_join_the_records_back(spark, data_dir):
    # The ordered scan reads and checkpoints the narrow rows up front; reports
    # built on the decisions alone must not scan the table again for key and
    # value bytes, and the radius sweep must fold every radius over one copy.
    folder = os.path.join(data_dir, "sf0.001")
    for job in (J.dedup_rate_by_user, J.suppression_by_hour, J.route_partition_counts,
                J.dedup_state_export):
        text = plan(job(spark, folder))
        assert "Scan parquet" not in text, job.__name__
    sweep = plan(J.dedup_radius_sweep(spark, folder))
    assert "Scan parquet" not in sweep
    scanned = {line.split("], ")[1].split(" at ")[0] for line in sweep.splitlines()
               if line.startswith("Arguments:") and "ExistingRDD" in line}
    assert len(scanned) == 1, scanned


def test_views_without_values_do_not_shuffle_them(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    for job in (J.json_field_text, J.extract_event_time, J.route_by_initial, J.route_by_hash,
                J.topic_to_flat_table, J.topic_partition_stats, J.late_arrivals_report,
                J.value_schema_drift, J.hot_key_report, J.approx_event_lag_quantiles):
        text = plan(job(spark, folder))
        for part in text.split("\n\n"):
            if ") Exchange" in part:
                assert "value#" not in part, (job.__name__, part)


def test_decision_reports_sort_rows_without_values(spark, data_dir, monkeypatch):
    # The input of the chunked scan: its plan must not shuffle key or value bytes.
    from rowtide.operators import suppress

    seen = []
    monkeypatch.setattr(suppress, "sorted_chunks", lambda df, *rest: seen.append(df) or 1 / 0)
    folder = os.path.join(data_dir, "sf0.001")
    for job in (J.dedup_batch, J.dedup_audit, J.dedup_rate_by_user, J.suppression_by_hour):
        with contextlib.suppress(ZeroDivisionError):
            job(spark, folder)
        assert "Exchange" not in plan(seen.pop()), job.__name__
