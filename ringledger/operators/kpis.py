"""Dashboard aggregates over the current fact versions.

All of these are hash aggregations with map-side partial aggregation, so a hot agent or area is
reduced in every task before the shuffle. The dimension names are attached after aggregating,
joining one row per group to a small dimension table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringledger.operators.common import lookup_side
from ringledger.operators.history import current_versions
from ringledger.schemas import FACT_ATTRIBUTES

KPI_COLUMNS = ["agent_id", "support_area_id", "customer_type_id", "handle_time", "work_time",
               "first_contact_resolution", "customer_rating", "is_valid_data"]


def _valid_current(facts: DataFrame, extra: list[str] | None = None) -> DataFrame:
    cols = ["source_id", "source_system_identifier"] + KPI_COLUMNS + (extra or [])
    current = current_versions(facts.select(*set(cols + ["csd_id", "active_flag"])), ["csd_id"] + cols)
    return current


def dimension_kpis(facts: DataFrame, dim: DataFrame, id_col: str, name_col: str) -> DataFrame:
    """Contacts, mean handle and work time, first-contact resolution rate and mean rating per id."""
    current = _valid_current(facts).where(F.col("is_valid_data") == 1)
    agg = current.groupBy(id_col).agg(
        F.count(F.lit(1)).cast("bigint").alias("contacts"),
        F.avg("handle_time").cast("double").alias("avg_handle_time"),
        F.avg("work_time").cast("double").alias("avg_work_time"),
        F.avg("first_contact_resolution").cast("double").alias("fcr_rate"),
        F.avg("customer_rating").cast("double").alias("avg_rating"))
    names = dim.groupBy(F.col(id_col).alias("_id")).agg(F.max(name_col).alias(name_col))
    joined = agg.join(lookup_side(names), agg[id_col].eqNullSafe(names["_id"]), "left")
    return joined.select(id_col, name_col, "contacts", "avg_handle_time", "avg_work_time",
                         "fcr_rate", "avg_rating")


def daily_interaction_volume(facts: DataFrame) -> DataFrame:
    current = _valid_current(facts, ["interaction_date", "interaction_type", "interaction_status"])
    return current.groupBy(F.to_date("interaction_date").alias("interaction_day"), "interaction_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("contacts"),
        F.count_if(F.col("interaction_status") == "DROPPED").cast("bigint").alias("dropped"),
        F.count_if(F.col("interaction_status") == "TRANSFERRED").cast("bigint").alias("transferred"),
        F.count_if(F.col("is_valid_data") == 0).cast("bigint").alias("invalid"))


def invalid_reason_breakdown(facts: DataFrame) -> DataFrame:
    current = _valid_current(facts, [c for c in FACT_ATTRIBUTES if c not in KPI_COLUMNS])
    invalid = current.where(F.col("is_valid_data") == 0)
    counts = invalid.agg(F.count(F.lit(1)).alias("_n"),
                         *[F.count_if(F.col(c).isNull()).alias(c) for c in FACT_ATTRIBUTES])
    pairs = F.array(*[F.struct(F.lit(c).alias("attribute"), F.col(c).cast("bigint").alias("missing"))
                      for c in FACT_ATTRIBUTES])
    rows = counts.select("_n", F.explode(pairs).alias("p"))
    return rows.where(F.col("p.missing") > 0).select(
        "p.attribute", "p.missing", (F.col("p.missing") / F.col("_n")).cast("double").alias("share"))


def handle_time_quantiles(facts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 handle time per support area (rank error well under 1%)."""
    current = _valid_current(facts).where((F.col("is_valid_data") == 1) & F.col("handle_time").isNotNull())
    q = F.percentile_approx("handle_time", [0.5, 0.9, 0.99], accuracy)
    agg = current.groupBy("support_area_id").agg(F.count(F.lit(1)).cast("bigint").alias("contacts"),
                                                  q.alias("_q"))
    return agg.select("support_area_id", "contacts", F.col("_q")[0].cast("int").alias("p50"),
                      F.col("_q")[1].cast("int").alias("p90"), F.col("_q")[2].cast("int").alias("p99"))


def resolution_kpis(facts: DataFrame, support_areas: DataFrame) -> DataFrame:
    """Per support area: tickets, how many were resolved and reopened, and the mean seconds until resolved.

    A ticket's versions are ordered by start date, then csd_id, and it belongs to the area of its last one. It is
    resolved at its first version with the status RESOLVED, and reopened if a later one has another status.
    First, resolving and last version are found by minima and maxima, which every task computes over its own
    rows first, so a ticket with very many versions never stands whole in one task.
    """
    at = F.struct("start_date", "csd_id")
    other = F.col("query_status") != "RESOLVED"
    found = facts.groupBy("source_id", "source_system_identifier").agg(
        F.min(at).alias("first"), F.min(F.when(~other, at)).alias("resolved"), F.max(F.when(other, at)).alias("unresolved"),
        F.max(F.struct("start_date", "csd_id", "support_area_id"))["support_area_id"].alias("support_area_id"))
    seconds = F.timestamp_diff("MICROSECOND", F.col("first.start_date"), F.col("resolved.start_date")) / 1e6
    areas = found.groupBy("support_area_id").agg(
        F.count("*").alias("tickets"), F.count("resolved").alias("resolved_tickets"),
        F.count_if(F.col("unresolved") > F.col("resolved")).alias("reopened_tickets"), F.avg(seconds).alias("avg_seconds_to_resolve"))
    names = support_areas.groupBy("support_area_id").agg(F.max("support_area_name").alias("support_area_name"))
    return areas.join(lookup_side(names), "support_area_id", "left").select(
        "support_area_id", "support_area_name", "tickets", "resolved_tickets", "reopened_tickets", "avg_seconds_to_resolve")


def peak_contact_load(facts: DataFrame) -> DataFrame:
    """Per source and day: contacts that begin, the most in progress at the start of one, and when that was first.

    A current contact runs from its interaction date for its handle and work time; the end is excluded.
    Starts count +1 and ends -1 at their moment, and a running sum gives the contacts in progress. It is cut by
    hours: sums of all earlier hours come from a table with a row per source and hour, so that no task needs more
    than the moments of one hour, whatever a source's share of all contacts.
    """
    current = current_versions(facts, ["source_id", "source_system_identifier", "csd_id", "interaction_date", "handle_time", "work_time"])
    busy = current.withColumn("seconds", F.col("handle_time").cast("bigint") + F.coalesce("work_time", F.lit(0))).where(
        "interaction_date is not null and seconds > 0")
    ends = F.expr("timestampadd(SECOND, seconds, interaction_date)")
    edges = F.array(F.struct(F.col("interaction_date").alias("moment"), F.lit(1).alias("change"), F.lit(1).alias("begins")),
                    F.struct(ends.alias("moment"), F.lit(-1).alias("change"), F.lit(0).alias("begins")))
    moments = busy.select("source_id", F.inline(edges)).groupBy("source_id", "moment").agg(
        F.sum("change").alias("change"), F.sum("begins").alias("begins")).withColumn(
        "hour", F.expr("timestampdiff(HOUR, timestamp_ntz'1970-01-01 00:00:00', moment)"))
    by_hour = moments.groupBy("source_id", "hour").agg(F.sum("change").alias("change"))
    before = Window.partitionBy("source_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    earlier = by_hour.select("source_id", "hour", F.coalesce(F.sum("change").over(before), F.lit(0)).alias("earlier"))
    within = F.sum("change").over(Window.partitionBy("source_id", "hour").orderBy("moment"))
    running = moments.withColumn("within", within).join(earlier, ["source_id", "hour"]).where("begins > 0")
    days = running.groupBy("source_id", F.to_date("moment").alias("contact_day")).agg(
        F.sum("begins").alias("contacts"), F.min(F.struct((-F.col("earlier") - F.col("within")).alias("load"), "moment")).alias("peak"))
    return days.select("source_id", "contact_day", "contacts", (-F.col("peak.load")).alias("peak_contacts"), F.col("peak.moment").alias("peak_time"))
