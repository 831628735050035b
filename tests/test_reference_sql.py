"""Each report dataset equals its DuckDB reference SQL, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from compare import compare, duck
from fleetpulse.plans import analytics as X
from fleetpulse.plans import maintenance as M
from fleetpulse.plans import publish as P
from fleetpulse.plans import report as R
from fleetpulse.plans.reference_sql import REFERENCE_SQL

JOBS = {
    "fleet_roster_load": R.fleet_roster_load,
    "car_week_activity": R.car_week_activity,
    "car_week_peak": R.car_week_peak,
    "car_month_activity": R.car_month_activity,
    "driver_month_activity": R.driver_month_activity,
    "driver_month_peak": R.driver_month_peak,
    "previous_month_totals": R.previous_month_totals,
    "branding_enrollments": R.branding_enrollments,
    "campaign_conditions": R.campaign_conditions,
    "campaign_car_week": R.campaign_car_week,
    "agreement_scorecard": R.agreement_scorecard,
    "fleet_week_bonus": R.fleet_week_bonus,
    "freshness_gate": R.freshness_gate,
    "report_coverage": R.report_coverage,
    "campaign_metrics_extract": R.campaign_metrics_extract,
    "trip_price_total": R.trip_price_total,
    "payable_bonus_amounts": R.payable_bonus_amounts,
    "peak_hour_flags": R.peak_hour_flags,
    "enrollment_local_week": R.enrollment_local_week,
    "driver_display_names": R.driver_display_names,
    "active_cars_month": R.active_cars_month,
    "roster_fleet_activity": R.roster_fleet_activity,
    "car_week_trend": X.car_week_trend,
    "fleet_week_summary": X.fleet_week_summary,
    "fleet_top_cars_month": X.fleet_top_cars_month,
    "fleet_top_drivers_month": X.fleet_top_drivers_month,
    "peak_hour_heatmap": X.peak_hour_heatmap,
    "peak_schedule_fit": X.peak_schedule_fit,
    "driver_car_sharing": X.driver_car_sharing,
    "fleet_month_share": X.fleet_month_share,
    "driver_cancellation_rates": X.driver_cancellation_rates,
    "unknown_cars": X.unknown_cars,
    "unknown_drivers": X.unknown_drivers,
    "car_fleet_moves": X.car_fleet_moves,
    "late_arrival_profile": X.late_arrival_profile,
    "driver_shifts": X.driver_shifts,
    "heavy_driver_months_approx": X.heavy_driver_months_approx,
    "enrollment_start_audit": X.enrollment_start_audit,
    "daily_hourly_reconcile": X.daily_hourly_reconcile,
    "fleet_week_rollup": X.fleet_week_rollup,
    "calculation_latest_state": X.calculation_latest_state,
    "fleet_gmv_anomalies": X.fleet_gmv_anomalies,
    "bonus_state_audit": X.bonus_state_audit,
    "campaign_calculation_backlog": X.campaign_calculation_backlog,
    "branding_validity_report": X.branding_validity_report,
    "campaign_vs_activity_gap": X.campaign_vs_activity_gap,
    "car_tier_streaks": X.car_tier_streaks,
    "late_row_restatement": M.late_row_restatement,
}


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
@pytest.mark.parametrize("name", sorted(set(JOBS) & set(REFERENCE_SQL)))
def test_matches_reference_sql(spark, name, which, request):
    data_dir = request.getfixturevalue(which)
    compare(JOBS[name](spark, data_dir), duck(data_dir), REFERENCE_SQL[name], tol=1e-9)
