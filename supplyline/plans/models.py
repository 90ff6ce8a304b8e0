"""The model graph: raw tables -> staging models -> marts, built lazily.

Nothing here runs a job. Each accessor returns a DataFrame whose plan Catalyst
optimizes as a whole, so the staging filters and column pruning reach the
Parquet scans of the raw tables.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..operators import marts, staging
from ..sources.tables import RAW_TABLES, read_table


@dataclass
class Models:
    """Lazy access to the raw tables, staging models and marts of one data folder.

    Each table is read once per instance and each model built once, so a job
    that uses a model twice hands Spark one shared subplan (whose exchanges
    the planner can reuse) instead of two copies.
    """

    spark: SparkSession
    folder: str
    _raw: dict = field(default_factory=dict, repr=False)

    def raw(self, source: str, with_position: bool = False) -> DataFrame:
        """Raw rows of a source by pipeline name (orders, payments, items, fraud, ...)."""
        key = (source, with_position)
        if key not in self._raw:
            self._raw[key] = read_table(self.spark, self.folder, RAW_TABLES[source], with_position)
        return self._raw[key]

    @cached_property
    def stg_orders(self) -> DataFrame:
        return staging.stg_orders(self.raw("orders"))

    @cached_property
    def stg_payments(self) -> DataFrame:
        return staging.stg_payments(self.raw("payments"))

    @cached_property
    def stg_fraud(self) -> DataFrame:
        return staging.stg_fraud(self.raw("fraud"))

    @cached_property
    def fulfillment(self) -> DataFrame:
        return marts.mart_order_fulfillment(self.stg_orders, self.stg_payments)

    @cached_property
    def delays(self) -> DataFrame:
        """Late rows with categories, unsorted (for aggregates)."""
        return marts.late_rows(self.fulfillment)

    @cached_property
    def mart_shipment_delays(self) -> DataFrame:
        return marts.mart_shipment_delays(self.fulfillment)

    @cached_property
    def signals(self) -> DataFrame:
        """Fraud signals, unsorted (for aggregates)."""
        return marts.fraud_signals(self.stg_fraud, ["product_code", "card_type"])

    @cached_property
    def mart_fraud_signals(self) -> DataFrame:
        return marts.mart_fraud_signals(self.stg_fraud)

    def model(self, name: str) -> DataFrame:
        """A staging model or mart by its published name."""
        return {
            "stg_orders": lambda: self.stg_orders,
            "stg_payments": lambda: self.stg_payments,
            "stg_fraud": lambda: self.stg_fraud,
            "mart_order_fulfillment": lambda: self.fulfillment,
            "mart_shipment_delays": lambda: self.mart_shipment_delays,
            "mart_fraud_signals": lambda: self.mart_fraud_signals,
        }[name]()
