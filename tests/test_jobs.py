"""Restartable jobs end as an uninterrupted run leaves them."""

from __future__ import annotations

import pytest

from tilescope.plans import jobs
from tilescope.plans.jobs import run_refresh
from tilescope.session import work_dir


def _counts(df):
    return {r.stage: r.row_count for r in df.collect()}


STEPS = {"raw": "run_landing_job", "trusted": "resume_trusted", "quality": "publish_results",
         "delivery": "run_delivery_job"}


class Stopped(Exception):
    pass


@pytest.fixture(scope="module")
def whole(spark, data_dir):
    counts = _counts(run_refresh(spark, f"{data_dir}/sf0.001", work_dir(spark, "refresh_whole")))
    assert counts["dim_Periodo"] == 5 and counts["dim_Tipo"] == 2
    return counts


@pytest.mark.parametrize("stage", list(STEPS))
def test_refresh_resumes_after_a_stop_at_any_stage(spark, data_dir, monkeypatch, whole, stage):
    base, root = f"{data_dir}/sf0.001", work_dir(spark, "refresh_resumed")
    step = getattr(jobs, STEPS[stage])

    def stop_afterwards(*args, **kwargs):
        step(*args, **kwargs)
        raise Stopped  # written, but not yet marked done

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(jobs, STEPS[stage], stop_afterwards)
        run_refresh(spark, base, root)
    assert _counts(run_refresh(spark, base, root)) == whole


def test_refresh_picks_up_new_input_and_other_run_ids(spark, data_dir, whole):
    root = work_dir(spark, "refresh_again")
    assert _counts(run_refresh(spark, f"{data_dir}/sf0.001", root, "0001")) == whole
    assert _counts(run_refresh(spark, f"{data_dir}/sf0.001", root, "0002")) == whole
    larger = _counts(run_refresh(spark, f"{data_dir}/sf0.01", root, "0001"))
    assert larger["raw"] > whole["raw"] and larger["fato"] > whole["fato"]
