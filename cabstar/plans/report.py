"""The fifty declared data checks of the star schema and their graded report."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cabstar.operators.quality import (
    WARN,
    CheckSpec,
    evaluate_checks,
    negative_distance,
    negative_duration,
    non_positive_total,
)
from cabstar.sources.code_lists import KNOWN_PAYMENT_TYPES, KNOWN_RATECODE_IDS, KNOWN_VENDOR_IDS

FACT_REFERENCES = [
    ("vendor_id", "dim_vendor", "vendor_id"),
    ("ratecode_id", "dim_ratecode", "ratecode_id"),
    ("payment_type", "dim_payment_type", "payment_type_id"),
    ("pu_location_id", "dim_location", "location_id"),
    ("do_location_id", "dim_location", "location_id"),
]


def layer_checks(prefix: str, with_references: bool) -> list[CheckSpec]:
    """The error-level checks of one layer (base tables, or 'stg_' views)."""
    def r(table: str) -> str:
        return f"{prefix}{table}"

    specs = [
        CheckSpec(r("dim_vendor"), "unique", "vendor_id"),
        CheckSpec(r("dim_vendor"), "not_null", "vendor_id"),
        CheckSpec(r("dim_vendor"), "accepted_values", "vendor_id", values=tuple(KNOWN_VENDOR_IDS)),
        CheckSpec(r("dim_vendor"), "not_null", "vendor_name"),
        CheckSpec(r("dim_ratecode"), "unique", "ratecode_id"),
        CheckSpec(r("dim_ratecode"), "not_null", "ratecode_id"),
        CheckSpec(r("dim_ratecode"), "accepted_values", "ratecode_id",
                  values=tuple(KNOWN_RATECODE_IDS)),
        CheckSpec(r("dim_ratecode"), "not_null", "ratecode_desc"),
        CheckSpec(r("dim_payment_type"), "unique", "payment_type_id"),
        CheckSpec(r("dim_payment_type"), "not_null", "payment_type_id"),
        CheckSpec(r("dim_payment_type"), "accepted_values", "payment_type_id",
                  values=tuple(KNOWN_PAYMENT_TYPES)),
        CheckSpec(r("dim_payment_type"), "not_null", "payment_desc"),
        CheckSpec(r("dim_location"), "unique", "location_id"),
        CheckSpec(r("dim_location"), "not_null", "location_id"),
        CheckSpec(r("fact_trip"), "unique", "trip_id"),
        CheckSpec(r("fact_trip"), "not_null", "trip_id"),
    ]
    for col, _, _ in FACT_REFERENCES:
        specs.append(CheckSpec(r("fact_trip"), "not_null", col))
    if with_references:
        for col, parent, key in FACT_REFERENCES:
            specs.append(CheckSpec(r("fact_trip"), "relationships", col,
                                   parent=r(parent), parent_key=key))
    return specs


def declared_checks() -> list[CheckSpec]:
    """All fifty checks: 21 on the base tables, 26 on staging, 3 warnings."""
    warn = [
        CheckSpec("stg_fact_trip", "negative_distance", "trip_distance", WARN),
        CheckSpec("stg_fact_trip", "negative_duration", "tpep_dropoff_datetime", WARN),
        CheckSpec("stg_fact_trip", "total_sum", "total_amount", WARN),
    ]
    return layer_checks("", False) + layer_checks("stg_", True) + warn


def warn_rules() -> dict:
    """The three warning rules as column predicates, by check name."""
    return {
        "negative_distance": negative_distance(),
        "negative_duration": negative_duration(),
        "total_sum": non_positive_total(),
    }


def quality_report(relations: dict[str, DataFrame],
                   same_rows: dict[str, str] | None = None) -> DataFrame:
    """Evaluates the fifty checks over base tables and staging relations.

    ``relations`` maps each base table name and each 'stg_' name to a
    DataFrame. ``same_rows`` may map a 'stg_' name to its base table when
    the view passes the table's rows through unchanged, so both layers
    share one pass. Returns relation, check_name, column_name, severity,
    failures and status, one row per check.
    """
    return evaluate_checks(relations, declared_checks(), warn_rules(), same_rows).orderBy(
        "relation", "check_name", "column_name"
    )
