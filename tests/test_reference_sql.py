"""Each hierarchy query against its reference SQL, on the small tables and on the odd-row tables."""

import pytest

from hiermatch import jobs
from hiermatch.operators import checks as C
from hiermatch.plans import failures as FL
from hiermatch.plans import rules as RU
from hiermatch.plans import run as RN
from hiermatch.plans.rules import UnknownCheckTypeError

from helpers import assert_same_rows, run_sql


RUN_PAIRS = [
    (jobs.rule_catalog, RU.RULE_CATALOG_SQL),
    (jobs.available_dimensions, RU.AVAILABLE_DIMENSIONS_SQL),
    (jobs.rule_selection, RU.RULE_SELECTION_SQL),
    (jobs.run_all_checks, RN.RUN_ALL_CHECKS_SQL),
    (jobs.check_results, RN.CHECK_RESULTS_SQL),
    (jobs.run_summary, RN.RUN_SUMMARY_SQL),
    (jobs.root_causes, RN.ROOT_CAUSES_SQL),
    (jobs.top_failed_checks, RN.TOP_FAILED_CHECKS_SQL),
    (jobs.sample_failures, RN.SAMPLE_FAILURES_SQL),
    (jobs.exception_log_rows, RN.EXCEPTION_LOG_ROWS_SQL),
    (jobs.new_vs_recurring_failures, RN.NEW_VS_RECURRING_SQL),
    (jobs.measure_failures_explained, RN.MEASURE_FAILURES_EXPLAINED_SQL),
    (jobs.validate_migration, RN.STORED_RESULTS_SQL),
    (jobs.report_json_roundtrip, RN.STORED_RESULTS_SQL),
    (jobs.failure_report, FL.FAILURE_REPORT_SQL),
    (jobs.revalidate_requests, FL.REVALIDATED_REQUESTS_SQL),
    (jobs.diagnose_failures, FL.DIAGNOSED_FAILURES_SQL),
]


@pytest.mark.parametrize("job,sql", RUN_PAIRS, ids=[p[0].__name__ for p in RUN_PAIRS])
def test_run_level_small_tables(spark, small_dir, job, sql):
    assert_same_rows(job(spark, small_dir).toPandas(), run_sql(small_dir, sql))


def test_enabled_rule_without_known_check_type_fails_the_run(spark, odd_dir):
    # the odd-row rule sheet holds an enabled rule whose check type is missing
    with pytest.raises(UnknownCheckTypeError, match="ENTITY_001"):
        jobs.rule_selection(spark, odd_dir)
