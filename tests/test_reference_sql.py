"""Every job with reference SQL beside it returns what that SQL states, also on odd rows."""

from __future__ import annotations

import os

import pytest

from reference_sql import compare, duck
from tidewater.plans import events, lakehouse, shop, trip_jobs, trip_reports

JOBS = [
    (module, name) for module in (events, lakehouse, shop, trip_jobs, trip_reports) for name, job in sorted(vars(module).items())
    if callable(job) and f"{name.upper()}_SQL" in vars(module)
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("module, name", JOBS, ids=[name for _, name in JOBS])
def test_job_equals_its_sql(spark, module, name, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    same, message = compare(spark, getattr(module, name), getattr(module, f"{name.upper()}_SQL"), data_dir, duck(data_dir))
    assert same, message
