"""Plan checks: no row-at-a-time Python, no cartesian products, filters at the scan."""

from __future__ import annotations

import pytest

from emberline.operators.marts import mart_from_raw
from emberline.plans import facilities, sectors
from emberline.sources.catalog import RawTables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    lambda s, f: mart_from_raw(RawTables(s, f)),
    sectors.stg_ct_power,
    sectors.stg_ct_transportation,
    facilities.owner_emissions,
    facilities.top_facilities_per_country,
])
def test_plan_shape(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "BatchEvalPython" not in plan
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "PushedFilters" in plan


def test_power_filter_reaches_scan(spark, sf001):
    plan = _plan(sectors.stg_ct_power(spark, sf001))
    assert "EqualTo(sector,power)" in plan
