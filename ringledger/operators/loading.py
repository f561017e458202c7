"""Change detection and conforming of a ticket batch: history join, routing, facts, metrics.

The order of a load is: clean -> dedup -> hash -> join the active history -> route ->
resolve dimensions -> conform -> validity flag -> metrics -> drop unchanged rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.operators.common import latest_per_key
from ringledger.operators.dimensions import resolve_names
from ringledger.schemas import FACT_ATTRIBUTES


def active_history(facts: DataFrame, source_id: int) -> DataFrame:
    """Active versions of one source, with only the columns change detection needs."""
    return (facts.where((F.col("source_id") == F.lit(source_id)) & (F.col("active_flag") == 1))
            .select("csd_id", "source_system_identifier", "source_hash_key"))


def newest_history(facts: DataFrame, source_id: int) -> DataFrame:
    """Of each key, the active version with the highest csd_id, as historic_csd_id and historic_hash.

    A key may have many active versions. Joined to a batch as they are, they would repeat each of its rows.
    """
    newest = latest_per_key(active_history(facts, source_id), ["source_system_identifier"], ["csd_id"])
    return newest.select("source_system_identifier", F.col("csd_id").alias("historic_csd_id"),
                         F.col("source_hash_key").alias("historic_hash"))


def route_changes(hashed: DataFrame, facts: DataFrame, source_id: int) -> DataFrame:
    """Label each ticket INSERT (no active version), DUPLICATE (same hash) or UPDATE.

    A ticket batch arrives partitioned by business key (its dedup reduction), so it is joined to the newest
    active version of each key without being shuffled again, and the delivery lines are read only once. Rows
    leave in the order of their keys, from which new versions get their numbers.
    """
    group = (F.when(F.col("historic_csd_id").isNull(), "INSERT")
             .when(F.col("source_hash_key") == F.col("historic_hash"), "DUPLICATE")
             .otherwise("UPDATE"))
    joined = hashed.join(newest_history(facts, source_id), "source_system_identifier", "left")
    payload = [c for c in hashed.columns if c != "source_system_identifier"] + ["historic_csd_id", "historic_hash"]
    newest = latest_per_key(joined, ["source_system_identifier"], ["historic_csd_id"], payload)
    return newest.select(*hashed.columns, "historic_csd_id", "historic_hash").withColumn("router_group", group)


def validity_flag() -> F.Column:
    ok = F.lit(True)
    for c in FACT_ATTRIBUTES:
        ok = ok & F.col(c).isNotNull()
    return ok.cast("int")


def conform_tickets(routed: DataFrame, lookups: dict, source_id: int, keep: list[str] = ()) -> DataFrame:
    """Fact rows of every routed ticket (duplicates included, for counting) with the validity flag.

    ``keep`` names extra columns of ``routed`` to carry through (such as a load step).
    """
    resolved = resolve_names(routed, lookups)
    conformed = resolved.select(
        F.lit(source_id).cast("bigint").alias("source_id"),
        "source_system_identifier",
        F.col("agent_id").cast("bigint").alias("agent_id"),
        "interaction_date",
        F.col("support_area_id").cast("bigint").alias("support_area_id"),
        F.col("call_status").alias("interaction_status"),
        F.col("call_type").alias("interaction_type"),
        F.col("customer_type_id").cast("bigint").alias("customer_type_id"),
        F.col("duration").alias("handle_time"),
        "work_time",
        F.col("resolved_in_first_contact").alias("first_contact_resolution"),
        F.col("ticket_status").alias("query_status"),
        F.col("resolution_category").alias("solution_type"),
        "customer_rating",
        "source_hash_key",
        "router_group",
        "historic_csd_id",
        *keep,
    )
    return conformed.withColumn("is_valid_data", validity_flag())


CONFORMED_COLUMNS = ["source_id", "source_system_identifier", "agent_id", "interaction_date",
                     "support_area_id", "interaction_status", "interaction_type", "customer_type_id",
                     "handle_time", "work_time", "first_contact_resolution", "query_status",
                     "solution_type", "customer_rating", "source_hash_key", "is_valid_data",
                     "router_group", "historic_csd_id"]


def changed_facts(conformed_all: DataFrame) -> DataFrame:
    """Drop unchanged (DUPLICATE) tickets; done after they are counted."""
    return conformed_all.where(F.col("router_group") != "DUPLICATE").select(*CONFORMED_COLUMNS)


def load_metrics(conformed_all: DataFrame) -> DataFrame:
    """One row of load counts; duplicates count in the batch, validity counts only changes."""
    group = F.col("router_group")
    change = group != "DUPLICATE"
    m = conformed_all.agg(
        F.count(F.lit(1)).alias("batch_count"),
        F.count_if(group == "INSERT").alias("insert_count"),
        F.count_if(group == "UPDATE").alias("update_count"),
        F.count_if(group == "DUPLICATE").alias("duplicate_count"),
        F.count_if(change).alias("upsert_count"),
        F.count_if(change & (F.col("is_valid_data") == 1)).alias("valid_count"),
        F.count_if(change & (F.col("is_valid_data") == 0)).alias("invalid_count"),
    )
    pct = F.when(F.col("upsert_count") == 0, F.lit(0)).otherwise(
        F.round(F.col("valid_count").cast("decimal(20,0)") * 100 / F.col("upsert_count"), 0))
    cols = ["batch_count", "insert_count", "update_count", "duplicate_count", "upsert_count",
            "valid_count", "invalid_count"]
    return m.select(*[F.col(c).cast("bigint").alias(c) for c in cols],
                    pct.cast("int").alias("data_valid_percentage"))


def conform_records(routed: DataFrame, lookups: dict, source_id: int, keep: list[str] = ("router_group", "historic_csd_id")) -> DataFrame:
    """Fact rows of records that already carry fact attributes and lookup names; ``keep`` names more columns to carry through."""
    resolved = resolve_names(routed, lookups)
    conformed = resolved.select(
        F.lit(source_id).cast("bigint").alias("source_id"), "source_system_identifier",
        F.col("agent_id").cast("bigint").alias("agent_id"), "interaction_date",
        F.col("support_area_id").cast("bigint").alias("support_area_id"),
        "interaction_status", "interaction_type",
        F.col("customer_type_id").cast("bigint").alias("customer_type_id"),
        F.col("handle_time").cast("int").alias("handle_time"), F.col("work_time").cast("int").alias("work_time"),
        F.col("first_contact_resolution").cast("int").alias("first_contact_resolution"),
        "query_status", "solution_type", F.col("customer_rating").cast("int").alias("customer_rating"),
        "source_hash_key", *keep)
    return conformed.withColumn("is_valid_data", validity_flag())
