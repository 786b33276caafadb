"""Every job by name, for the command line and for tests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from deflator.plans import (
    rate_reports,
    series_reports,
    sheet_reports,
)

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    "parse_sheet_months": sheet_reports.parse_sheet_months,
    "impute_periods": sheet_reports.impute_periods,
    "forward_fill_prices": sheet_reports.forward_fill_prices,
    "clean_prices": sheet_reports.clean_prices,
    "any_missing_periods": sheet_reports.any_missing_periods,
    "previous_row": sheet_reports.previous_row,
    "validate_sheet_rows": sheet_reports.validate_sheet_rows,
    "workbook_quality": sheet_reports.workbook_quality,
    "imputed_month_collisions": sheet_reports.imputed_month_collisions,
    "monthly_series_count_approx": sheet_reports.monthly_series_count_approx,
    "route_failed_fetches": rate_reports.route_failed_fetches,
    "quarantine_rate_bodies": rate_reports.quarantine_rate_bodies,
    "rate_records": rate_reports.rate_records,
    "latest_rates": rate_reports.latest_rates,
    "rate_revisions": rate_reports.rate_revisions,
    "rate_coverage_gaps": rate_reports.rate_coverage_gaps,
    "fetch_failure_summary": rate_reports.fetch_failure_summary,
    "price_index_rebased": rate_reports.price_index_rebased,
    "inflation_12m": rate_reports.inflation_12m,
    "inflation_annual": rate_reports.inflation_annual,
    "rate_series_coverage": rate_reports.rate_series_coverage,
    "plan_rate_requests": rate_reports.plan_rate_requests,
    "latest_workbook_per_series": series_reports.latest_workbook_per_series,
    "series_consensus_price": series_reports.series_consensus_price,
    "price_revisions": series_reports.price_revisions,
    "duplicate_workbook_loads": series_reports.duplicate_workbook_loads,
    "late_workbook_loads": series_reports.late_workbook_loads,
    "monthly_price_change": series_reports.monthly_price_change,
    "rolling_price_12m": series_reports.rolling_price_12m,
    "price_volatility_12m": series_reports.price_volatility_12m,
    "seasonal_price_profile": series_reports.seasonal_price_profile,
    "series_summary": series_reports.series_summary,
    "top_monthly_moves": series_reports.top_monthly_moves,
    "annual_average_price": series_reports.annual_average_price,
    "correlation_to_series": series_reports.correlation_to_series,
    "price_quantiles_approx": series_reports.price_quantiles_approx,
    "forecast_price": series_reports.forecast_price,
    "price_versions": series_reports.price_versions,
    "forecast_backtest": series_reports.forecast_backtest,
    "indicator_price_index": series_reports.indicator_price_index,
    "terms_of_trade": series_reports.terms_of_trade,
    "real_price_position": series_reports.real_price_position,
}
