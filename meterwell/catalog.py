"""Registry of all reports, jobs and streams, keyed by CLI command name."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from meterwell.plans.cleaning import run_cleaning
from meterwell.plans.flow import analysis, cleaning, features, volumes, weather
from meterwell.plans.forecasts import automatic, backtest, demand, diagnostics, objects
from meterwell.plans.panel import dataset, fits, mixed, scenarios, targets, trends
from meterwell.plans.readings import (
    allocation,
    anonymisation,
    audits,
    daily,
    drift,
    incremental,
    ingest,
    lateness,
    profiles,
    region_totals,
    register,
    segments,
    settlement,
    yearly,
)
from meterwell.plans.regional import (
    boundaries,
    hotels,
    indicators,
    model_table,
    placement,
    postcodes,
    rentals,
)
from meterwell.plans.supply import accuracy, baseline, growth, sheets
from meterwell.sources.store import superseded_folders
from meterwell.streaming.consumption import follow_readings
from meterwell.streaming.flow import follow_flow, follow_flow_alerts
from meterwell.streaming.reviews import follow_reviews

_REPORTS = (
    ingest.classified_readings,
    yearly.yearly_object_consumption,
    yearly.region_year_consumption,
    yearly.anonymised_mean_consumption,
    allocation.monthly_reading_allocation,
    allocation.conserving_allocation,
    allocation.allocation_reconciliation,
    settlement.estimated_reading_settlement,
    anonymisation.readings_anonymisation,
    lateness.consumption_restatements,
    lateness.unreported_consumption,
    daily.daily_postcode_consumption,
    daily.daily_region_demand,
    daily.interval_endpoints,
    segments.segment_yearly_consumption,
    segments.cluster_year_crosstab,
    audits.overlap_audit,
    audits.overlap_reading_trace,
    audits.reading_gaps,
    audits.covered_days_frequency,
    audits.object_reading_history,
    audits.unmapped_postcodes,
    audits.extreme_readings,
    profiles.readings_completeness,
    profiles.measure_summary,
    profiles.readings_value_counts,
    profiles.approx_rate_quartiles,
    profiles.approx_object_counts,
    register.snapshot_cleaning,
    register.snapshot_completeness,
    register.snapshot_volume_box_stats,
    postcodes.postcode_lookup_build,
    rentals.daily_reviews_by_region,
    rentals.unmatched_rental_keys,
    hotels.hotel_capacity,
    hotels.hotel_code_coverage,
    indicators.regional_features,
    model_table.dimension_grid,
    model_table.region_year_model_table,
    boundaries.boundary_read,
    boundaries.boundary_reproject,
    boundaries.boundary_centroids,
    boundaries.region_catalog,
    placement.listing_map_placement,
    volumes.typed_flow_samples,
    volumes.flow_daily_volume,
    volumes.flow_monthly_volume,
    volumes.flow_calendar_features,
    cleaning.flow_gap_fill,
    cleaning.seasonal_outlier_fences,
    cleaning.trim_interpolate,
    cleaning.trim_mask,
    cleaning.cleaned_demand_fences,
    weather.weather_monthly,
    features.monthly_features,
    analysis.seasonal_profiles,
    analysis.month_box_stats,
    analysis.rolling_demand_stats,
    analysis.demand_trend,
    analysis.demand_differencing,
    analysis.decompose_classical,
    analysis.decompose_cleaned,
    analysis.demand_acf,
    analysis.demand_pacf,
    analysis.demand_adf_test,
    analysis.demand_distribution,
    demand.demand_forecast,
    demand.demand_forecast_exog,
    demand.forecast_yearly_error,
    automatic.demand_forecast_searched,
    backtest.forecast_backtest,
    diagnostics.decompose_stl,
    diagnostics.training_adf_test,
    diagnostics.training_correlogram,
    diagnostics.correlogram_bands,
    diagnostics.training_rolling_stats,
    diagnostics.training_distribution,
    diagnostics.training_change_profile,
    diagnostics.seasonal_unit_root_test,
    diagnostics.differencing_order_choice,
    diagnostics.sarima_order_search,
    diagnostics.sarimax_coefficients,
    diagnostics.sarimax_term_tests,
    diagnostics.sarimax_joint_errors,
    diagnostics.sarimax_fit_summary,
    diagnostics.station_fit_summary,
    diagnostics.one_step_predictions,
    diagnostics.residual_diagnostics,
    diagnostics.residual_tests,
    diagnostics.residual_distribution,
    objects.expanding_folds,
    objects.forest_grid_search,
    objects.forest_feature_search,
    objects.object_consumption_prediction,
    sheets.supply_sheet_read,
    baseline.baseline_forecast,
    baseline.baseline_residual_distribution,
    baseline.supply_ols_summary,
    baseline.supply_ols_bounds,
    baseline.supply_ols_fit,
    baseline.supply_ols_inference,
    baseline.supply_ols_residual_tests,
    accuracy.prior_forecast_accuracy,
    growth.supply_population_growth,
    targets.class_targets,
    targets.consumption_per_person,
    targets.per_person_trend,
    targets.region_consumption_trend,
    trends.trend_confidence_bands,
    dataset.panel_dataset,
    fits.variance_components,
    fits.random_effects_fit,
    fits.random_effects_r_squared,
    fits.random_effects_inference,
    fits.panel_term_tests,
    fits.panel_holdout_errors,
    fits.panel_holdout_metrics,
    mixed.mixed_effects_fit,
    mixed.mixed_effects_inference,
    mixed.mixed_effects_covariance_errors,
    mixed.mixed_effects_holdout,
    scenarios.metered_share_trend,
    scenarios.scenario_features,
    scenarios.scenario_region_forecast,
    scenarios.scenario_forecast,
)

REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    report.__name__: report for report in _REPORTS
}

# Reports that read from a store rather than from the input tables.
STORE_REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "superseded_folders": superseded_folders
}

JOBS: dict[str, Callable] = {
    "clean": run_cleaning,
    "check-store": drift.run_drift_check,
    "repair-store": drift.run_store_repair,
    "region-totals": region_totals.run_region_totals,
    "reset-ledger": incremental.reset_ledger,
    "build-postcodes": postcodes.run_postcode_lookup,
    "import-postcodes": postcodes.run_postcode_import,
    "build-neighbourhoods": rentals.run_neighbourhood_lookup,
    "ingest-readings": ingest.run_readings_ingest,
    "ingest-flow": volumes.run_flow_ingest,
    "ingest-sheets": sheets.run_sheet_ingest,
    "ingest-boundaries": boundaries.run_boundary_ingest,
    "yearly": yearly.run_yearly_consumption,
    "daily-rates": daily.run_daily_rates,
    "segments": segments.run_segment_consumption,
    "snapshot": register.run_snapshot_cleaning,
    "reviews": rentals.run_daily_reviews,
    "indicators": indicators.run_regional_features,
    "region-catalog": boundaries.run_region_catalog,
    "place-listings": placement.run_listing_placement,
    "score-forecasts": accuracy.run_forecast_scoring,
    "weather": weather.run_weather_monthly,
    "forecast": demand.run_demand_forecast,
}

STREAMS: dict[str, Callable] = {
    "readings": follow_readings,
    "reviews": follow_reviews,
    "flow": follow_flow,
    "alerts": follow_flow_alerts,
}
