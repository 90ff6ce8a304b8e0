"""Declarative data-quality rules: not-null, unique and accepted values.

A check returns its offending rows (or values) and passes when it returns
none. ``quality_report`` runs every declared rule and reports one row per
rule. It reads each model once for all of its not-null and accepted-value
rules (one aggregate of conditional counts), and once more per uniqueness
rule, whose group-by on the key is the only full shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import DELAY_CATEGORIES, DELIVERY_STATUSES
from .staging import ORDER_STATUSES, PAYMENT_TYPES


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL (an empty string is not NULL)."""
    return df.filter(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """One row per non-NULL value held by more than one row, with its row count."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("n_records"))
        .filter(F.col("n_records") > 1)
    )


def check_accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """One row per non-NULL value outside ``values`` (exact match), with its row count."""
    return (
        df.filter(F.col(column).isNotNull() & ~F.col(column).isin(*values))
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


@dataclass(frozen=True)
class Rule:
    model: str
    column: str
    rule: str  # not_null | unique | accepted_values
    values: tuple = ()


# The declared rules of the six models.
RULES: tuple[Rule, ...] = (
    Rule("stg_orders", "order_id", "not_null"),
    Rule("stg_orders", "order_id", "unique"),
    Rule("stg_orders", "customer_id", "not_null"),
    Rule("stg_orders", "order_status", "not_null"),
    Rule("stg_orders", "order_status", "accepted_values", ORDER_STATUSES),
    Rule("stg_payments", "order_id", "not_null"),
    Rule("stg_payments", "payment_amount", "not_null"),
    Rule("stg_payments", "payment_type", "not_null"),
    Rule("stg_payments", "payment_type", "accepted_values", PAYMENT_TYPES),
    Rule("stg_fraud", "transaction_id", "not_null"),
    Rule("stg_fraud", "transaction_id", "unique"),
    Rule("stg_fraud", "is_fraud", "not_null"),
    Rule("mart_order_fulfillment", "order_id", "not_null"),
    Rule("mart_order_fulfillment", "delivery_status", "not_null"),
    Rule("mart_order_fulfillment", "delivery_status", "accepted_values", DELIVERY_STATUSES),
    Rule("mart_order_fulfillment", "days_late", "not_null"),
    Rule("mart_shipment_delays", "order_id", "not_null"),
    Rule("mart_shipment_delays", "delay_category", "not_null"),
    Rule("mart_shipment_delays", "delay_category", "accepted_values", DELAY_CATEGORIES),
    Rule("mart_fraud_signals", "fraud_rate_pct", "not_null"),
)

REPORT_COLUMNS = ["model", "column_name", "rule", "failures", "passed"]


def _failure_count(rule: Rule):
    c = F.col(rule.column)
    if rule.rule == "not_null":
        return F.count_if(c.isNull())
    if rule.rule == "accepted_values":
        # Distinct failing values; the when() maps every passing row to NULL,
        # so the distinct step sees only the few failing values.
        return F.count_distinct(F.when(c.isNotNull() & ~c.isin(*rule.values), c))
    raise ValueError(rule.rule)


def _rule_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One aggregate over ``df`` for its row-level rules, unpivoted with ``stack``; one more per unique rule."""
    one_pass = [r for r in rules if r.rule != "unique"]
    parts = []
    if one_pass:
        wide = df.agg(*[_failure_count(r).cast("bigint").alias(f"r{i}") for i, r in enumerate(one_pass)])
        triples = ", ".join(f"'{r.model}', '{r.column}', '{r.rule}', r{i}" for i, r in enumerate(one_pass))
        parts.append(wide.select(
            F.expr(f"stack({len(one_pass)}, {triples}) AS (model, column_name, rule, failures)")
        ))
    for r in rules:
        if r.rule == "unique":
            dup = check_unique(df, r.column).agg(F.count(F.lit(1)).cast("bigint").alias("failures"))
            parts.append(
                dup.select(
                    F.lit(r.model).alias("model"),
                    F.lit(r.column).alias("column_name"),
                    F.lit(r.rule).alias("rule"),
                    "failures",
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quality_report(models: Mapping[str, DataFrame], rules: Sequence[Rule] = RULES) -> DataFrame:
    """Run ``rules`` over the named models: one row per rule with failures and pass flag.

    Each model is aggregated once for all of its not-null and accepted-value
    rules, plus one group-by per uniqueness rule.
    """
    by_model: dict[str, list[Rule]] = {}
    for r in rules:
        by_model.setdefault(r.model, []).append(r)
    out = None
    for model, model_rules in by_model.items():
        part = _rule_rows(models[model], model_rules)
        out = part if out is None else out.unionByName(part)
    return out.select(*REPORT_COLUMNS[:-1], (F.col("failures") == 0).alias("passed"))
