"""Run the full statistical study on a stored warehouse."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.sources.warehouse import Warehouse
from tillhouse.study import demand, differences, income
from tillhouse.study.extracts import OLD_STORE
from tillhouse.study.revenue_model import build_revenue_model, variance_summary
from tillhouse.warehouse.star import open_stored_star

_ANALYSES = (
    differences.aov_anova,
    differences.aov_tukey_hsd,
    income.ols_levels,
    income.ols_loglog,
    income.income_elasticity,
    demand.pca_components,
    demand.pca_scores,
)


def statistical_study_run(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Run the study on a warehouse, publish its nine result tables and return the key findings.

    The fact table is scanned once; all analyses share the same per-store summary. The results at
    ``target`` are replaced atomically, so nothing is published if any analysis fails.
    """
    star = open_stored_star(spark, source)
    star.keep_store_summary()
    mixed_fit = build_revenue_model(star).fit()
    analyses = {
        analysis.__name__: partial(analysis, spark, star) for analysis in _ANALYSES
    }
    analyses["mixed_fixed_effects"] = mixed_fit.coefficients
    analyses["mixed_variance"] = partial(variance_summary, mixed_fit)

    results = Warehouse(spark, target)
    results.replace_results("study", analyses)
    results.publish()
    return _summarize_findings(results, star.anchor)


def _summarize_findings(results: Warehouse, anchor_date: date) -> DataFrame:
    def select_scalar(table: str, expr: str, condition: str = "true") -> Column:
        return results.read(table).filter(condition).selectExpr(expr).scalar()

    return results.read("income_elasticity").select(
        F.lit(anchor_date).alias("anchor_date"),
        select_scalar("aov_anova", "f", "term = 'region'").alias("anova_f"),
        select_scalar("aov_tukey_hsd", "count(*)", "reject").alias("pairs_rejected"),
        select_scalar("ols_levels", "coef", "term = 'avg_income'").alias("income_coef"),
        "elasticity",
        "percent_change",
        select_scalar("mixed_fixed_effects", "coef", f"term = '{OLD_STORE}'").alias(
            "old_store_effect"
        ),
        select_scalar("mixed_variance", "region_variance").alias("region_variance"),
        select_scalar("pca_components", "variance_ratio", "component = 'PC1'").alias(
            "pc1_ratio"
        ),
    )
