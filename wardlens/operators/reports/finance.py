"""Billing, collections and denials."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, when

from wardlens.functions.columns import null_to_zero
from wardlens.functions.dates import month_label
from wardlens.functions.exact import CENTS, to_cents, percent, divide_or_zero
from wardlens.operators.grouping import OVERALL, aggregate_grouping_sets
from wardlens.operators.measures import measure
from wardlens.operators.ordering import running_totals
from wardlens.session import materialize

# Maps each payer type to its column in the collection matrix.
PAYER_TYPE_COLUMNS = {
    "Medicare": "medicare",
    "Medicaid": "medicaid",
    "Commercial": "commercial",
    "Self-Pay": "self_pay",
}
PAID_STATUSES = ("Paid", "Paid on Appeal")


def payer_report(claims: DataFrame) -> DataFrame:
    """Aggregate claims, denials, billing and collections by payer, plus an ``is_total`` row."""
    metrics = [
        measure("total_claims"),
        measure("denied_claims"),
        null_to_zero(percent(count_if("is_denied"), count("*"))).alias(
            "denial_rate_pct"
        ),
        measure("total_billed"),
        measure("total_revenue").alias("total_collected"),
        null_to_zero(
            percent(_sum_cents("paid_amount"), _sum_cents("claim_amount"))
        ).alias("collection_rate_pct"),
        measure("revenue_lost_to_denials"),
    ]
    report = aggregate_grouping_sets(claims, {"payer": ["payer"]}, metrics)
    return report.select((col("breakdown") == OVERALL).alias("is_total"), "*").drop(
        "breakdown"
    )


def collection_matrix(
    financial: DataFrame, columns: Mapping[str, str] = PAYER_TYPE_COLUMNS
) -> DataFrame:
    """Return the collection rate (paid / billed) per facility, pivoted by payer type."""

    def rate_where(condition: Column) -> Column:
        paid, billed = (
            when(condition, col(name)) for name in ("paid_amount", "claim_amount")
        )
        return divide_or_zero(_sum_cents(paid), _sum_cents(billed))

    return financial.groupBy("facility_name").agg(
        *(
            rate_where(col("payer_type") == value).alias(name)
            for value, name in columns.items()
        ),
        measure("collection_rate").alias("all_payers"),
    )


def revenue_cycle(claims: DataFrame) -> DataFrame:
    """Return billed, paid and outstanding amounts and days to payment by payer and claim month.

    ``avg_days_to_payment`` uses only paid claims, because denied claims are recorded with 0 days.
    """
    is_paid = col("claim_status").isin(*PAID_STATUSES)
    return claims.groupBy("payer", month_label("claim_date").alias("claim_month")).agg(
        measure("total_claims"),
        measure("total_billed"),
        measure("total_revenue").alias("total_paid"),
        ((_sum_cents("claim_amount") - _sum_cents("paid_amount")) / CENTS).alias(
            "payment_gap"
        ),
        count_if(is_paid).alias("paid_claims"),
        avg(when(is_paid, col("days_to_payment"))).alias("avg_days_to_payment"),
    )


def charge_outliers(encounters: DataFrame, iqr_multiplier: float = 1.5) -> DataFrame:
    """Return patients whose total charges exceed the upper fence, ``Q3 + iqr_multiplier * IQR``.

    Quartiles are exact nearest-rank values, computed from cumulative counts per distinct total.
    """
    totals = materialize(
        encounters.groupBy("patient_id")
        .agg(
            count("*").alias("total_encounters"),
            F.sum(to_cents("total_charges")).alias("cents"),
            F.max("total_charges").alias("largest_charge"),
        )
        .dropna(subset=["patient_id", "cents"])
    )
    distribution = running_totals(
        totals.groupBy("cents").count(), {"at_or_below": col("count")}, order=["cents"]
    ).withColumn("patients", totals.agg(count("*")).scalar())

    def quartile(n: int) -> Column:
        return F.min(when(col("at_or_below") * 4 >= col("patients") * n, col("cents")))

    upper_fence = distribution.agg(
        quartile(3) + (quartile(3) - quartile(1)) * iqr_multiplier
    )
    return (
        totals.withColumn("fence", upper_fence.scalar())
        .where(col("cents") > col("fence"))
        .select(
            "patient_id",
            "total_encounters",
            (col("cents") / CENTS).alias("total_charges"),
            "largest_charge",
            (col("fence") / CENTS).alias("upper_fence"),
        )
    )


def _sum_cents(amount: Column | str) -> Column:
    """Sum ``amount`` in cents, returning 0 if there are no non-null values."""
    return null_to_zero(F.sum(to_cents(amount)))
