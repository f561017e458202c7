"""Keep the dimension tables complete, and repair facts that were loaded before a dimension row existed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.functions.text import business_key
from ringledger.operators import dimensions, tickets
from ringledger.operators.common import latest_per_key
from ringledger.operators.loading import validity_flag
from ringledger.plans.ticket_load import DIMENSION_TABLES, TicketFeed, run_ticket_load
from ringledger.plans.warehouse import REPAIRED, Warehouse
from ringledger.schemas import LOAD_COUNT_COLUMNS
from ringledger.session import checkpoint_root, scratch_path
from ringledger.sources.tables import read_table

SEED_START = "2024-01-01 00:00:00"
DEFAULT_RUN_ID, DEFAULT_LOAD_TIME = "manual__2026-01-01T00:00:00+00:00", "2026-01-01 00:00:00"
IDS = {"agent_id": "agent_name", "support_area_id": "support_category", "customer_type_id": "type_of_customer"}


def seed_dimensions(spark: SparkSession, tables: str, root: str, start_date: str = SEED_START) -> dict[str, DataFrame]:
    """Add the listed reference rows that the dimension tables lack; returns the added rows of each dimension.

    A second run finds all of them and adds nothing.
    """
    wh, added = Warehouse(spark, tables, root), {}
    seeds, sources = read_table(spark, tables, "dimension_seeds"), read_table(spark, tables, "feed_sources")
    for name, (table, _, _) in dimensions.DIMENSIONS.items():
        added[name] = dimensions.seed_rows(seeds, sources, wh.dimension(table), name, start_date)
        wh.add_dimension_rows(table, added[name])
    return added


def seed_dimension_load(spark: SparkSession, tables: str, start_date: str = SEED_START, warehouse_root: str | None = None) -> DataFrame:
    """The rows that the list of reference values adds to the three dimensions, with their new ids."""
    added = seed_dimensions(spark, tables, warehouse_root or scratch_path(spark, "warehouse"), start_date)
    parts = [added[name].select(F.lit(name).alias("dimension"), F.col(id_col).alias("id"), F.col(name_col).alias("name"),
                                "source_id", "active_flag", "start_date", "end_date")
             for name, (_, id_col, name_col) in dimensions.DIMENSIONS.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def missed_dimensions(facts: DataFrame, lines: DataFrame, lookups: dict, source_id: int, feed: TicketFeed) -> DataFrame:
    """Active versions whose missing dimension ids can be found now: csd_id, the found ids and the new validity.

    A version's names are those of the delivered lines with its ticket id and content hash. Repeated lines are
    reduced to one in each task before they are joined, so a ticket that is sent very often is no burden.
    """
    absent = F.greatest(*[F.col(c).isNull() for c in IDS])
    broken = facts.where((F.col("source_id") == source_id) & (F.col("active_flag") == 1) & absent)
    key = ["source_system_identifier", "source_hash_key"]
    scan = tickets.feed_lines_with_copies(lines, feed.source_name).withColumn("ticket_identifier", tickets.strict_int("ticket_identifier"))
    cleaned = tickets.clean_tickets(scan).where("ticket_identifier is not null")
    named = tickets.ticket_row_hash(cleaned.withColumn(key[0], business_key(feed.key_prefix, F.col("ticket_identifier"))))
    named = latest_per_key(named, key, ["file_number"], ["file_number", *IDS.values()])
    found = {f"found_{c}": lookup for c, lookup in lookups.items()}
    resolved = dimensions.resolve_names(broken.join(named, key), found).where(
        F.greatest(*[F.col(c).isNull() & F.col(f"found_{c}").isNotNull() for c in IDS]))
    filled = resolved.withColumns({c: F.coalesce(c, f"found_{c}") for c in IDS})
    return filled.withColumn("is_valid_data", validity_flag()).select("csd_id", *REPAIRED)


def run_repair(spark: SparkSession, tables: str, root: str, run_id: str, repair_time: str, feed: TicketFeed | None = None) -> int:
    """Fill the dimension ids that loads left NULL, where the dimensions have a row for them by now.

    No version is added or closed. The repair has an audit row of its own if it changes anything; returns
    how many versions it changed. Ids that are set stay, so a second repair changes nothing.
    """
    feed, wh = feed or TicketFeed(), Warehouse(spark, tables, root)
    runs = wh.load_runs().collect()
    source_id = dimensions.source_id_of(read_table(spark, tables, "feed_sources"), feed.source_name)
    lookups = dimensions.ticket_lookups(*map(wh.dimension, DIMENSION_TABLES), source_id)
    load_id = max((r["data_load_id"] for r in runs), default=0) + 1
    checkpoint_root(spark)
    repairs = missed_dimensions(wh.facts(runs), read_table(spark, tables, "ticket_lines"), lookups, source_id, feed).checkpoint()
    changed = repairs.count()
    if changed:
        wh.write_changes(repairs.select("*", F.lit("repair").alias("change"), F.lit(load_id).cast("bigint").alias("load")))
        at = dt.datetime.fromisoformat(repair_time)
        wh.write_event(dict.fromkeys(LOAD_COUNT_COLUMNS, 0) | {
            "data_load_id": load_id, "dag_id": run_id, "load_status": "SUCCESS", "load_start_date": at, "load_end_date": at,
            "load_duration": "0.00 seconds", "update_count": changed, "upsert_count": changed, "source_id": source_id})
    return changed


def repair_missed_dimensions(spark: SparkSession, tables: str, run_id: str = DEFAULT_RUN_ID, load_time: str = DEFAULT_LOAD_TIME,
                             start_date: str = SEED_START, warehouse_root: str | None = None) -> DataFrame:
    """The fact table after a ticket load, a load of reference rows, and the repair of facts that missed them."""
    root = warehouse_root or scratch_path(spark, "warehouse")
    run_ticket_load(spark, tables, root, run_id, load_time, clock=lambda: dt.datetime.fromisoformat(load_time))
    seed_dimensions(spark, tables, root, start_date)
    run_repair(spark, tables, root, f"{run_id}__repair", load_time)
    return Warehouse(spark, tables, root).facts()
