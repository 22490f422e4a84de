"""Tables that merge by key: reruns, later saves, and a stop midway."""

import os
import tempfile

from hiermatch import jobs


def _record(spark, run_id, day, status):
    # a made-up run record
    return spark.sql(f"""SELECT '{run_id}' AS run_id, TIMESTAMP '2025-01-{day:02d}' AS created_at, 'q' AS request_text,
        '{status}' AS overall_status, 'account' AS dimensions, 'j' AS json_report_path, 'm' AS markdown_report_path,
        '' AS summary_json, '' AS agent_explanation""")


def test_exception_log_of_a_repeated_run(spark, small_dir):
    out = tempfile.mkdtemp(prefix="log-")
    for _ in range(2):
        rows = jobs.exception_log_rows(spark, small_dir, run_id="r 1", out_dir=out)
    other = jobs.exception_log_rows(spark, small_dir, run_id="r2", out_dir=out)
    assert spark.read.parquet(f"{out}/exception_log").count() == rows.count() + other.count() > 0
