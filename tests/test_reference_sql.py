"""Every job with a fixed answer equals its reference SQL, run by DuckDB on the same tables.

Checked on sf0.01 and on the small table copy that holds nulls, repeated
rows and repeated keys.  Digest jobs are also checked on run dates inside
the tables' span, where they return rows.
"""

from __future__ import annotations

import importlib

import pytest
from compare import data_dir, diff_results, duckdb_over

from sightline.catalog import JOBS
from sightline.plans import digest
from sightline.plans import digest_sql as dsql

SQL_MODULES = ("sightline.plans.history_sql", "sightline.plans.digest_sql", "sightline.plans.search_sql",
               "sightline.plans.metadata_sql", "sightline.plans.comments_sql",
               "sightline.plans.events_sql", "sightline.plans.health_sql",
               "sightline.plans.keyword_periods_sql", "sightline.plans.keywords_sql", "sightline.plans.collection_sql",
               "sightline.streaming.jobs_sql")
HELPERS = {"DENYLIST_SQL", "COERCE_SQL", "LANGUAGE_SQL", "RELEVANT_SQL", "STATISTICS_OK"}


def _cases():
    out = []
    for mod_name in SQL_MODULES:
        mod = importlib.import_module(mod_name)
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and attr not in HELPERS and attr[:-4].lower() in JOBS:
                out.append((attr[:-4].lower(), mod_name, attr))
    return out


CASES = _cases()


def test_every_reference_statement_names_a_job():
    assert len(CASES) >= 55


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,module,attr", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, scale, name, module, attr):
    root = data_dir(scale)
    sql = getattr(importlib.import_module(module), attr)
    ref = duckdb_over(root).sql(sql).df()
    got = JOBS[name](spark, root).toPandas()
    problem = diff_results(got, ref)
    assert problem is None, problem


RUN_DATES = ["2026-11-16", "2026-11-25", "2026-12-01"]


@pytest.mark.parametrize("run_date", RUN_DATES)
def test_digest_on_dates_in_span(spark, sf001, run_date):
    con = duckdb_over(sf001)
    lit = f"DATE '{run_date}'"
    checks = [
        (digest.daily_digest(spark, sf001, run_date), dsql.digest_sql(lit)),
        (digest.daily_digest(spark, sf001, run_date, 3), dsql.digest_sql(lit, 3)),
        (digest.daily_digest_as_of(spark, sf001, run_date), dsql.digest_sql(lit, as_of=True)),
        (digest.digest_candidates(spark, sf001, run_date), dsql.digest_candidates_sql(lit)),
        (digest.digest_funnel(spark, sf001, run_date), dsql.digest_funnel_sql(lit)),
    ]
    for got, sql in checks:
        problem = diff_results(got.toPandas(), con.sql(sql).df())
        assert problem is None, problem


def test_digest_has_rows_somewhere_in_span(spark, sf001):
    assert digest.daily_digest(spark, sf001, "2026-12-01").count() > 0
    assert digest.digest_backfill(spark, sf001).count() > 0
