"""Job registry. Each job takes a SparkSession and a source folder and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillhouse.plans import board, dashboard, incremental, rebuild, store_audit, study
from tillhouse.reports import anomalies, cohorts, regions, stores
from tillhouse.streaming import ingest, monitors, upserts
from tillhouse.study import (
    demand,
    differences,
    extracts,
    growth,
    income,
    revenue_model,
    scoring,
)
from tillhouse.warehouse import (
    cleaning,
    delivery_audits,
    load_audits,
    loads,
    marts,
    staging,
    validation,
)

Job = Callable[..., DataFrame]

SECTIONS: dict[str, tuple[Job, ...]] = {
    "Whole runs": (
        rebuild.warehouse_rebuild,
        rebuild.warehouse_rebuild_from_exports,
        incremental.warehouse_incremental_load,
        incremental.warehouse_refresh,
        study.statistical_study_run,
        store_audit.store_audit_run,
        board.board_report,
        dashboard.dashboard_refresh,
    ),
    "Warehouse steps": (
        validation.staging_constraint_report,
        staging.staging_load_regions,
        staging.staging_load_stores,
        staging.staging_load_store_days,
        cleaning.clean_regions,
        cleaning.clean_stores,
        cleaning.clean_store_days,
        loads.dim_regions_upsert,
        loads.dim_stores_upsert,
        loads.calendar_load,
        loads.fact_load,
        loads.fact_upsert,
        marts.mart_region_month,
        marts.mart_aov_ci,
        marts.mart_cohort_revenue,
        marts.mart_revenue_decomposition,
        marts.star_export,
    ),
    "Audits": (
        load_audits.duplicate_key_report,
        load_audits.orphan_key_report,
        load_audits.load_loss_report,
        load_audits.reporting_gaps,
        delivery_audits.fact_upsert_audit,
        delivery_audits.mart_restatement,
    ),
    "Statistical study": (
        extracts.aov_observations,
        extracts.revenue_observations,
        extracts.regression_cells,
        differences.aov_anova,
        differences.aov_oneway_fit,
        differences.aov_tukey_hsd,
        differences.aov_region_standing,
        differences.anova_by_month,
        differences.within_region_store_anova,
        differences.bootstrap_aov_ci,
        differences.region_permutation_test,
        income.ols_levels,
        income.ols_loglog,
        income.income_elasticity,
        income.ols_fit_stats,
        income.ols_diagnostics,
        income.ols_residuals,
        income.store_day_elasticity,
        income.robust_income_elasticity,
        income.screened_income_elasticity,
        revenue_model.mixed_fixed_effects,
        revenue_model.mixed_variance,
        revenue_model.mixed_region_effects,
        revenue_model.mixed_likelihood_ratio,
        revenue_model.nested_variance_components,
        revenue_model.nested_store_effects,
        scoring.mixed_score_new_days,
        demand.pca_components,
        demand.pca_scores,
        demand.pca_extremes,
        demand.market_type,
        demand.pca_revenue_share,
        demand.store_market_type,
        demand.store_segments,
        growth.store_growth_models,
        growth.income_segment_growth,
        growth.store_maturity_curve,
    ),
    "Reports": (
        regions.kpi_totals,
        regions.aov_top_bottom_regions,
        regions.region_scorecard,
        regions.region_month_bridge,
        regions.like_for_like_growth,
        regions.approx_active_stores,
        regions.approx_aov_quantiles,
        stores.stores_below_ci,
        stores.persistent_underperformers,
        stores.store_gap_attribution,
        stores.store_drag_on_region,
        cohorts.cohort_curves,
        cohorts.cohort_growth,
        cohorts.cohort_ramp,
        cohorts.new_store_benchmarks,
        anomalies.anomalous_day_causes,
        anomalies.aov_ci_without_outliers,
    ),
    "Streams": (
        ingest.stream_line_ingest,
        ingest.stream_daily_totals,
        upserts.stream_fact_upsert,
        upserts.stream_region_month,
        upserts.stream_aov_ci,
        monitors.stream_low_aov_alerts,
        monitors.stream_delivery_lag,
    ),
}

JOBS: dict[str, Job] = {job.__name__: job for jobs in SECTIONS.values() for job in jobs}
