"""Jobs and settings as the command line names them."""

from __future__ import annotations

from datetime import date

import pytest

from demandcast.__main__ import changed_spec, find_job, main
from demandcast.spec import DEFAULT_SPEC


def test_settings_keep_their_types():
    spec = changed_spec(["pair_limit=7", "horizon_start=2023-02-06", "lags=1,2", "model.trials=3", "model.subsample=0.5,0.7"])
    assert (spec.pair_limit, spec.horizon_start, spec.lags) == (7, date(2023, 2, 6), (1, 2))
    assert (spec.model.trials, spec.model.subsample, spec.model.seed) == (3, (0.5, 0.7), DEFAULT_SPEC.model.seed)
    for wrong in ("pairs=7", "pair_limit", "model=3", "model.depth=3"):
        with pytest.raises(SystemExit, match="no setting"):
            changed_spec([wrong])


@pytest.mark.parametrize("name", ["feature_table", "inflated_weeks"])
def test_jobs_are_found(name):
    assert find_job(name).__name__ == name


def test_options_that_a_job_does_not_take_are_refused():
    with pytest.raises(SystemExit, match="takes no model"):
        main(["feature_table", "nowhere", "--model", "x"])
