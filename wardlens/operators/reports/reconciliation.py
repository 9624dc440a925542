"""Reconcile charges against claims and payments to find revenue leakage. Sums are in cents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    isnull,
    lit,
    min_by,
    nanvl,
    rank,
    when,
)

from wardlens.functions.columns import alias_columns, null_to_zero
from wardlens.functions.exact import CENTS, MAX_EXACT_CENTS, to_cents
from wardlens.operators.joins import lookup, stack

UNBILLED = "no_claim"
ORPHANED = "unknown_encounter"

_GROUP = ("facility_name", "department", "payer")
_LOSSES = ("unbilled_charges", "billing_difference", "denied_balance", "other_balance")


class ReconciliationError(RuntimeError):
    """Raised when reconciled totals do not match the source tables."""


def reconcile(encounters: DataFrame, claims: DataFrame) -> DataFrame:
    """Return the revenue loss breakdown, with one row per encounter and per orphaned claim.

    ``status`` is ``billed``, ``no_claim`` or ``unknown_encounter``. An encounter takes its
    ``claim_id`` and payer from the claim with the lowest ID. Charges minus payments are split into
    unbilled charges, billing differences, and unpaid balances on denied and on all other claims.
    """
    billed = null_to_zero(to_cents("claim_amount"))
    paid = null_to_zero(to_cents("paid_amount"))
    amounts = {
        "billed": billed,
        "paid": paid,
        "denied": when(col("is_denied"), billed - paid),
    }
    claim_rows = claims.select(
        "encounter_id", "claim_id", "payer", *alias_columns(amounts)
    )
    claim_totals = claim_rows.groupBy("encounter_id").agg(
        F.min("claim_id").alias("claim_id"),
        min_by("payer", "claim_id").alias("payer"),
        *(F.sum(name).alias(name) for name in amounts),
    )
    visits = encounters.select(
        "encounter_id",
        "facility_name",
        "department",
        null_to_zero(to_cents("total_charges")).alias("due"),
    )
    orphans = lookup(
        claim_rows, visits.select("encounter_id"), "encounter_id", how="left_anti"
    )
    combined = stack([visits.join(claim_totals, "encounter_id", "left"), orphans])

    charged, billed, paid, denied = (null_to_zero(name) for name in ("due", *amounts))
    unbilled = when(isnull("claim_id"), charged).otherwise(0)
    losses = (unbilled, charged - unbilled - billed, denied, billed - paid - denied)
    totals = {
        "total_charges": charged,
        "total_paid": paid,
        **dict(zip(_LOSSES, losses, strict=True)),
    }
    status = when(isnull("due"), ORPHANED).when(isnull("claim_id"), UNBILLED)
    return combined.select(
        "encounter_id",
        "claim_id",
        status.otherwise("billed").alias("status"),
        *_GROUP,
        *((amount / CENTS).alias(name) for name, amount in totals.items()),
    )


def check_balance(
    reconciled: DataFrame, encounters: DataFrame, claims: DataFrame
) -> None:
    """Raise :class:`ReconciliationError` if charge or payment totals differ from the sources.

    Totals must match to the cent, or to a relative tolerance of 1e-12 when they are too large to
    sum exactly.
    """
    charges = to_cents("total_charges")
    payments = to_cents("total_paid")
    entries = [
        reconciled.select((-charges).alias("charges"), (-payments).alias("payments")),
        encounters.select(charges.alias("charges")),
        claims.select(to_cents("paid_amount").alias("payments")),
    ]

    def compute_diff(name: str) -> Column:
        diff, abs_sum = F.sum(name), F.sum(F.abs(name))
        is_rounding = (abs_sum >= MAX_EXACT_CENTS) & (
            F.abs(nanvl(diff, lit(0.0))) <= abs_sum * 1e-12
        )
        return when(is_rounding, 0.0).otherwise(null_to_zero(diff))

    diffs = (
        stack(entries).agg(compute_diff("charges"), compute_diff("payments")).first()
    )
    if any(diffs):
        raise ReconciliationError(
            f"charges are off by {diffs[0]:.0f} cents and payments by {diffs[1]:.0f}"
        )


def leakage(reconciled: DataFrame) -> DataFrame:
    """Aggregate leakage by facility, department and payer, ranked highest first per facility."""

    def sum_cents(name: str) -> Column:
        return F.sum(to_cents(name))

    charged = sum_cents("total_charges")
    paid = sum_cents("total_paid")
    totals = {"total_charges": charged, "total_paid": paid, "leakage": charged - paid}
    totals |= {name: sum_cents(name) for name in _LOSSES}
    aggregated = reconciled.groupBy(*_GROUP).agg(
        count_if(col("status") != ORPHANED).alias("encounter_count"),
        *((amount / CENTS).alias(name) for name, amount in totals.items()),
    )
    rank_window = Window.partitionBy("facility_name").orderBy(desc("leakage"))
    return aggregated.withColumn("leakage_rank", rank().over(rank_window))
