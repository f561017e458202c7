"""Publish the table behind the KPI dashboard after loading all feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ringledger.operators.published import NAMES, current_interactions
from ringledger.plans.record_loads import DEFAULT_LOAD_TIME, all_feeds_fact_load
from ringledger.plans.warehouse import Warehouse
from ringledger.session import scratch_path
from ringledger.sources.tables import publish, read_published


def dashboard_refresh(spark: SparkSession, tables: str, run_id: str = "manual__dashboard", load_time: str = DEFAULT_LOAD_TIME,
                      warehouse_root: str | None = None) -> DataFrame:
    """Load all feeds and replace the published table of current interactions; returns the new table.

    When a feed can't be loaded, the earlier table stays published.
    """
    root = warehouse_root or scratch_path(spark, "warehouse")
    facts = all_feeds_fact_load(spark, tables, run_id, load_time, root)
    wh = Warehouse(spark, tables, root)
    publish(current_interactions(facts, wh.sources(), {t: wh.dimension(t) for _, t, _, _ in NAMES}), f"{root}/dashboard")
    return read_published(spark, f"{root}/dashboard")
