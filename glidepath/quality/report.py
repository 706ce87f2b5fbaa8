"""Run data quality checks on all models built from a raw table, without publishing them."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from glidepath.models import ACTIVE, RAW, STAGED
from glidepath.models.active import active_aircraft
from glidepath.models.daily import build_daily_models, compute_daily_totals
from glidepath.models.staging import stage
from glidepath.quality.checks import DECLARED_CHECKS, Check, CheckResult, Gate
from glidepath.settings import DEFAULTS, Settings
from glidepath.storage.scratch import spilled


def check_models(
    raw_df: DataFrame,
    as_of: datetime,
    settings: Settings = DEFAULTS,
    checks: Sequence[Check] = DECLARED_CHECKS,
) -> list[CheckResult]:
    """Run all checks on the raw data and the five models, and return the results. Failed checks do not raise."""
    quality_gate = Gate(checks)
    staged_df = stage(raw_df, settings)
    active_df = active_aircraft(raw_df, as_of, settings)
    with spilled(
        compute_daily_totals(quality_gate.watch(STAGED, staged_df), settings)
    ) as totals_df:
        quality_gate.test(
            {
                RAW: raw_df,
                STAGED: staged_df,
                **build_daily_models(totals_df, settings),
                ACTIVE: active_df,
            }
        )
    return quality_gate.results
