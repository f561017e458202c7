"""Warehouse queries over a folder of tables: history, KPIs, audit steps and load jobs.

Each function takes (spark, tables) and returns a DataFrame. Jobs that write (loads, backfill,
retry drills) keep their warehouse log in a fresh folder under the shared checkpoint area.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.operators import audit, history, kpis
from ringledger.plans import ticket_reports
from ringledger.plans.ticket_load import InterruptedLoad, run_backfill, run_ticket_load
from ringledger.plans.warehouse import Warehouse
from ringledger.schemas import LOAD_RUN_COLUMNS
from ringledger.session import scratch_path
from ringledger.sources.tables import read_table

DEFAULT_AS_OF = "2025-01-01 00:00:00"
DEFAULT_NOW = "2026-01-01 00:00:00"
DEFAULT_LOAD_TIME = ticket_reports.DEFAULT_LOAD_TIME
DEFAULT_RUN_ID = "manual__2026-01-01T00:00:00+00:00"

# The fact table after one load at 2026-01-01 00:00:00, in DuckDB SQL, without csd_id (which new
# versions get which new key is open): stored versions with the updated keys' active versions
# closed at the load time, plus one open version per changed ticket under the next load id.
FACTS_AFTER_LOAD_WITHOUT_KEYS_SQL = """-- uses: _ticket_batch
WITH closed AS (
    SELECT v.* REPLACE (
        CASE WHEN v.source_id = 3 AND v.active_flag = 1 AND v.source_system_identifier IN
                  (SELECT source_system_identifier FROM routed WHERE router_group = 'UPDATE') THEN 0
             ELSE v.active_flag END AS active_flag,
        CASE WHEN v.source_id = 3 AND v.active_flag = 1 AND v.source_system_identifier IN
                  (SELECT source_system_identifier FROM routed WHERE router_group = 'UPDATE')
             THEN TIMESTAMP '2026-01-01 00:00:00' ELSE v.end_date END AS end_date)
    FROM interaction_versions v
),
added AS (
    SELECT source_id, source_system_identifier, agent_id, interaction_date, support_area_id,
           interaction_status, interaction_type, customer_type_id, handle_time, work_time,
           first_contact_resolution, query_status, solution_type, customer_rating, source_hash_key,
           (SELECT coalesce(max(data_load_id), 0) + 1 FROM load_runs) AS data_load_id, is_valid_data,
           1 AS active_flag, TIMESTAMP '2026-01-01 00:00:00' AS start_date,
           TIMESTAMP '2099-12-31 00:00:00' AS end_date
    FROM conformed
)
SELECT * EXCLUDE (csd_id) FROM closed
UNION ALL
SELECT * FROM added
"""


def _facts(spark, tables):
    return read_table(spark, tables, "interaction_versions")


def fact_snapshot_as_of(spark: SparkSession, tables: str, at: str = DEFAULT_AS_OF) -> DataFrame:
    """The fact table as it stood at a moment: per key the version valid then."""
    return history.snapshot_as_of(_facts(spark, tables), at)


def ticket_version_history(spark: SparkSession, tables: str) -> DataFrame:
    """Each key's versions numbered in order, with how long each was valid and whether its content changed."""
    return history.version_history(_facts(spark, tables))


def agent_kpis(spark: SparkSession, tables: str) -> DataFrame:
    """Dashboard KPIs per agent over current valid interactions."""
    return kpis.dimension_kpis(_facts(spark, tables), read_table(spark, tables, "agents"),
                               "agent_id", "pseudo_code")


def support_area_kpis(spark: SparkSession, tables: str) -> DataFrame:
    """Dashboard KPIs per support area over current valid interactions."""
    return kpis.dimension_kpis(_facts(spark, tables), read_table(spark, tables, "support_areas"),
                               "support_area_id", "support_area_name")


def customer_type_kpis(spark: SparkSession, tables: str) -> DataFrame:
    """Dashboard KPIs per customer type over current valid interactions."""
    return kpis.dimension_kpis(_facts(spark, tables), read_table(spark, tables, "customer_types"),
                               "customer_type_id", "customer_type_name")


def ticket_resolution_kpis(spark: SparkSession, tables: str) -> DataFrame:
    """Per support area: how many tickets get resolved, how long that takes and how many reopen."""
    return kpis.resolution_kpis(_facts(spark, tables), read_table(spark, tables, "support_areas"))


def daily_interaction_volume(spark: SparkSession, tables: str) -> DataFrame:
    """Current interactions per day and channel with dropped, transferred and invalid counts."""
    return kpis.daily_interaction_volume(_facts(spark, tables))


def invalid_reason_breakdown(spark: SparkSession, tables: str) -> DataFrame:
    """How often each checked attribute is missing among current invalid versions."""
    return kpis.invalid_reason_breakdown(_facts(spark, tables))


def handle_time_quantiles_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile handle time per support area."""
    return kpis.handle_time_quantiles(_facts(spark, tables))


def fact_history_integrity(spark: SparkSession, tables: str) -> DataFrame:
    """Keys whose type-2 history breaks a rule: several or no active versions, overlaps, gaps, bad open
    ends, backwards intervals.
    """
    return history.history_integrity(_facts(spark, tables))


def peak_contact_load(spark: SparkSession, tables: str) -> DataFrame:
    """The most contacts each source handled at once on each day, and when, for staffing."""
    return kpis.peak_contact_load(_facts(spark, tables))


def repair_fact_history(spark: SparkSession, tables: str, warehouse_root: str | None = None) -> DataFrame:
    """Mend versions that were left open or don't meet, replacing the stored fact table; returns the new table."""
    wh = Warehouse(spark, tables, warehouse_root or scratch_path(spark, "warehouse"))
    wh.replace_facts(history.repaired_history(wh.facts()))
    return wh.facts()


def load_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Each successful load's recorded insert and update counts against the versions it left."""
    return history.load_reconciliation(read_table(spark, tables, "load_runs"), _facts(spark, tables))


def stuck_load_runs(spark: SparkSession, tables: str, now: str = DEFAULT_NOW) -> DataFrame:
    """Runs left RUNNING beyond the task timeout, to be failed before a retry."""
    return audit.stuck_load_runs(read_table(spark, tables, "load_runs"), now)


def audit_open(spark: SparkSession, tables: str, run_id: str = DEFAULT_RUN_ID,
               start_time: str = DEFAULT_LOAD_TIME) -> DataFrame:
    """The audit table after opening (or reopening) a run as RUNNING."""
    return audit.audit_open(read_table(spark, tables, "load_runs", LOAD_RUN_COLUMNS), run_id, start_time)


def audit_close(spark: SparkSession, tables: str, run_id: str = DEFAULT_RUN_ID,
                start_time: str = DEFAULT_LOAD_TIME, end_time: str = "2026-01-01 00:01:02.857571",
                outcome: str = "SUCCESS") -> DataFrame:
    """A run's audit row after closing it with its outcome, end time, duration and the load counts."""
    opened = audit.audit_open(read_table(spark, tables, "load_runs", LOAD_RUN_COLUMNS), run_id, start_time)
    row = opened.where(F.col("dag_id") == run_id)
    metrics = None
    if outcome == "SUCCESS":
        metrics = ticket_reports.load_metrics(spark, tables).first().asDict()
    return audit.audit_close(row, metrics, end_time, outcome)


def advance_watermark(spark: SparkSession, tables: str) -> DataFrame:
    """The source registry after storing the highest loaded file number as the source's mark."""
    files = ticket_reports.new_ticket_files(spark, tables).agg(F.max("file_number").alias("m")).first()["m"]
    return audit.advance_watermark(read_table(spark, tables, "feed_sources"),
                                   ticket_reports.FEED.source_name, files)


def incremental_ticket_load(spark: SparkSession, tables: str, run_id: str = DEFAULT_RUN_ID,
                            load_time: str = DEFAULT_LOAD_TIME, warehouse_root: str | None = None) -> DataFrame:
    """The scheduled load into a fresh warehouse log; returns the fact table after the load."""
    root = warehouse_root or scratch_path(spark, "warehouse")
    run_ticket_load(spark, tables, root, run_id, load_time,
                    clock=lambda: _ts(load_time))
    return Warehouse(spark, tables, root).facts()


def ticket_backfill(spark: SparkSession, tables: str, warehouse_root: str | None = None) -> DataFrame:
    """Every new file replayed as its own load in file-number order; returns the fact table afterwards."""
    root = warehouse_root or scratch_path(spark, "warehouse")
    run_backfill(spark, tables, root)
    return Warehouse(spark, tables, root).facts()


def load_audit_history(spark: SparkSession, tables: str, warehouse_root: str | None = None) -> DataFrame:
    """The audit table after replaying every new file as its own load: one row per run.

    Operations dashboards read this view: earlier runs as stored, then each replayed step with its
    status, times, duration and counts, and the source and file number it committed.
    """
    root = warehouse_root or scratch_path(spark, "warehouse")
    run_backfill(spark, tables, root)
    return Warehouse(spark, tables, root).load_runs().drop("event_seq")


def load_retry_after_failure(spark: SparkSession, tables: str, run_id: str = DEFAULT_RUN_ID,
                             load_time: str = DEFAULT_LOAD_TIME, stop_at: str = "fact_write",
                             warehouse_root: str | None = None) -> DataFrame:
    """Recovery drill: stop a load after its fact write, then rerun it with the same run id."""
    root = warehouse_root or scratch_path(spark, "warehouse")
    try:
        run_ticket_load(spark, tables, root, run_id, load_time, clock=lambda: _ts(load_time),
                        interrupt_after=stop_at)
    except InterruptedLoad:
        pass
    run_ticket_load(spark, tables, root, run_id, load_time, clock=lambda: _ts(load_time))
    return Warehouse(spark, tables, root).facts()


def _ts(text: str):
    import datetime as dt
    return dt.datetime.fromisoformat(text)
