"""Run parameters reach the jobs, also from the command line."""

from __future__ import annotations

import pytest

from sightline.__main__ import main
from sightline.plans import digest, history

#: A day on which the digest has rows in these tables.
RUN_DATE = "2026-12-01"


def test_top_n_limits_the_digest(spark, sf001):
    assert digest.daily_digest(spark, sf001, run_date=RUN_DATE, top_n=3).count() == 3


def test_command_line_refuses_parameters_a_job_lacks(sf001):
    with pytest.raises(SystemExit):
        main(["last_seen", sf001, "--top-n", "2"])


def test_empty_history_has_no_rows_before(spark, sf001, tmp_path):
    for name in history.HISTORIES:
        spark.read.parquet(f"{sf001}/{name}.parquet").where("false").write.parquet(str(tmp_path / f"{name}.parquet"))
    rows = history.history_compaction(spark, str(tmp_path)).collect()
    assert {(r.rows_before, r.rows_after) for r in rows} == {(0, 0)}
