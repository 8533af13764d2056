"""Query name to reference SQL (DuckDB dialect) for the jobs a plain SQL query can state.

The SQL reads the raw tables registered as views under their table names.
"""

from __future__ import annotations

from casemart.plans import flat_sql, star_sql, surveillance_sql

REFERENCE_SQL: dict[str, str] = {
    "flat_years": flat_sql.FLAT_YEARS_SQL,
    "flat_kpis": flat_sql.FLAT_KPIS_SQL,
    "flat_kpis_by_year": flat_sql.FLAT_KPIS_BY_YEAR_SQL,
    "flat_monthly": flat_sql.FLAT_MONTHLY_SQL,
    "municipality_value_counts": flat_sql.MUNICIPALITY_VALUE_COUNTS_SQL,
    "flat_top_municipalities": flat_sql.FLAT_TOP_MUNICIPALITIES_SQL,
    "flat_death_pyramid": flat_sql.FLAT_DEATH_PYRAMID_SQL,
    "flat_comorbidities": flat_sql.FLAT_COMORBIDITIES_SQL,
    "flat_legacy_comorbidities": flat_sql.FLAT_LEGACY_COMORBIDITIES_SQL,
    "combined_flat_monthly": flat_sql.COMBINED_FLAT_MONTHLY_SQL,
    "take_first_rows": flat_sql.TAKE_FIRST_ROWS_SQL,
    "duplicate_notification_report": flat_sql.DUPLICATE_NOTIFICATION_REPORT_SQL,
    "build_location_dimension": star_sql.BUILD_LOCATION_DIMENSION_SQL,
    "build_comorbidity_dimension": star_sql.BUILD_COMORBIDITY_DIMENSION_SQL,
    "build_profile_dimension": star_sql.BUILD_PROFILE_DIMENSION_SQL,
    "load_fact": star_sql.LOAD_FACT_SQL,
    "load_warehouse": star_sql.LOAD_FACT_SQL,
    "dw_years": star_sql.DW_YEARS_SQL,
    "dw_kpis": star_sql.DW_KPIS_SQL,
    "dw_kpis_by_year": star_sql.DW_KPIS_BY_YEAR_SQL,
    "dw_monthly": star_sql.DW_MONTHLY_SQL,
    "dw_monthly_outcomes": star_sql.DW_MONTHLY_OUTCOMES_SQL,
    "dw_monthly_by_municipality": star_sql.DW_MONTHLY_BY_MUNICIPALITY_SQL,
    "dw_top_municipality_years": star_sql.DW_TOP_MUNICIPALITY_YEARS_SQL,
    "top_municipalities_per_year": star_sql.TOP_MUNICIPALITIES_PER_YEAR_SQL,
    "dw_deaths_by_profile": star_sql.DW_DEATHS_BY_PROFILE_SQL,
    "dw_death_pyramid": star_sql.DW_DEATH_PYRAMID_SQL,
    "dw_death_pyramid_mirrored": star_sql.DW_DEATH_PYRAMID_MIRRORED_SQL,
    "dw_comorbidity_totals": star_sql.DW_COMORBIDITY_TOTALS_SQL,
    "dw_comorbidities": star_sql.DW_COMORBIDITIES_SQL,
    "unknown_key_counts": star_sql.UNKNOWN_KEY_COUNTS_SQL,
    "dimension_sizes": star_sql.DIMENSION_SIZES_SQL,
    "load_reconciliation": star_sql.LOAD_RECONCILIATION_SQL,
    "staged_value_counts": star_sql.STAGED_VALUE_COUNTS_SQL,
    "new_location_members": star_sql.NEW_LOCATION_MEMBERS_SQL,
    "age_band_audit": star_sql.AGE_BAND_AUDIT_SQL,
    "date_parse_audit": star_sql.DATE_PARSE_AUDIT_SQL,
    "path_disagreement_report": star_sql.PATH_DISAGREEMENT_REPORT_SQL,
    "dw_daily_moving_average": surveillance_sql.DW_DAILY_MOVING_AVERAGE_SQL,
    "dw_dashboard_cube": surveillance_sql.DW_DASHBOARD_CUBE_SQL,
    "dw_expected_deaths": surveillance_sql.DW_EXPECTED_DEATHS_SQL,
    "expected_monthly_totals": surveillance_sql.EXPECTED_MONTHLY_TOTALS_SQL,
    "monthly_series_vintages": surveillance_sql.MONTHLY_SERIES_VINTAGES_SQL,
    "conform_municipality_names": surveillance_sql.CONFORM_MUNICIPALITY_NAMES_SQL,
}
