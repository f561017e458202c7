"""The scheduled ticket load: new delivery files into the type-2 fact table, audited.

One run: read the source's mark, take the delivery files numbered above it, set aside lines
without an integer ticket id, clean, deduplicate (last arrival wins), hash, compare with the
active history, conform, count, then commit new and closed versions in one write and close the
audit row with the counts and the new mark. With no new file nothing at all is written.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ringledger.operators import dimensions, keys, loading, tickets
from ringledger.operators.history import close_versions, open_end
from ringledger.plans.warehouse import Warehouse
from ringledger.schemas import FACT_COLUMNS, LOAD_COUNT_COLUMNS, LOAD_RUN_COLUMNS
from ringledger.session import checkpoint_root
from ringledger.sources.tables import read_table

DIMENSION_TABLES = ("support_areas", "customer_types", "agents")


@dataclass
class TicketFeed:
    """What differs between ticket feeds: the registry name and the business-key prefix."""
    source_name: str = "TELVANA"

    @property
    def key_prefix(self) -> str:
        return f"{self.source_name} - "


class InterruptedLoad(RuntimeError):
    """Raised by a drill that stops a load at a chosen step, as a crash would."""


@dataclass
class LoadResult:
    status: str
    data_load_id: int | None = None
    highest_file: int | None = None
    metrics: dict = field(default_factory=dict)


def _utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def source_mark(sources: DataFrame, source_name: str) -> int:
    """The source's file mark (NULL counts as 0); one value from the small registry table."""
    row = (sources.where(F.upper("source_name") == F.lit(source_name.upper()))
           .agg(F.max(F.coalesce("last_loaded_record_id", F.lit(0))).alias("m")).first())
    return int(row["m"] or 0)


@dataclass
class Batch:
    """The lazily planned DataFrames of one load over a set of lines."""
    feed_lines: DataFrame
    rejects: DataFrame
    deduped: DataFrame
    hashed: DataFrame
    routed: DataFrame
    conformed_all: DataFrame


def plan_batch(lines: DataFrame, facts: DataFrame, support_areas: DataFrame, customer_types: DataFrame,
               agents: DataFrame, feed: TicketFeed, source_id: int, mark: int) -> Batch:
    """Plan every step of a load over the delivery lines above ``mark`` (nothing runs yet)."""
    all_lines = tickets.feed_lines_with_copies(lines, feed.source_name).where(F.col("file_number") > F.lit(mark))
    feed_lines = all_lines.dropDuplicates(["file_name", "row_pos"])
    # Copies are identical rows, so picking the rejects before removing copies gives the same
    # rows while only the (few) rejected lines go through the distinct.
    rejects = tickets.quarantine_rejects(
        all_lines.where(tickets.strict_int("ticket_identifier").isNull()).dropDuplicates(["file_name", "row_pos"]))
    scan = all_lines.select("file_number", "file_name", "row_pos",
                             tickets.strict_int("ticket_identifier").alias("ticket_identifier"),
                             *tickets.TICKET_ATTRIBUTES)
    deduped = tickets.dedup_latest(scan, feed.key_prefix)
    hashed = tickets.ticket_row_hash(deduped)
    routed = loading.route_changes(hashed, facts, source_id)
    lookups = dimensions.ticket_lookups(support_areas, customer_types, agents, source_id)
    conformed_all = loading.conform_tickets(routed, lookups, source_id)
    return Batch(feed_lines, rejects, deduped, hashed, routed, conformed_all)


def new_versions(changed_with_ids: DataFrame, load_id: int, load_time) -> DataFrame:
    start = F.lit(load_time).cast("timestamp_ntz")
    return changed_with_ids.select(*[
        F.lit(load_id).cast("bigint").alias(c) if c == "data_load_id"
        else F.lit(1).alias(c) if c == "active_flag"
        else start.alias(c) if c == "start_date"
        else open_end().alias(c) if c == "end_date"
        else F.col(c) for c in FACT_COLUMNS])


def run_load(spark: SparkSession, tables: str, warehouse_root: str, run_id: str, load_time, source_name: str,
             new_mark, build_batch, clock=_utc_now, interrupt_after: str | None = None,
             rejects_path: str | None = None) -> LoadResult:
    """The audited, retry-safe frame of one incremental load of any feed.

    ``new_mark(mark)`` returns the highest new mark value above ``mark`` (None when there is
    nothing new); ``build_batch(facts, source_id, mark)`` returns the planned conformed rows of
    every routed record (duplicates included) and optionally the rejected input rows.
    The audit table and the source registry are small control tables: they are read once into
    the driver, and every decision about the run is taken from those rows.
    ``interrupt_after`` ("audit_open" or "fact_write") stops the run there, as a crash would.
    """
    wh = Warehouse(spark, tables, warehouse_root)
    runs = wh.load_runs().collect()
    for r in runs:
        if r["dag_id"] == run_id and r["load_status"] == "SUCCESS":
            return LoadResult("already_loaded", int(r["data_load_id"]))
    source_rows = wh.sources(runs).collect()
    matches = [r for r in source_rows if r["source_name"] is not None
               and r["source_name"].upper() == source_name.upper()]
    active = sorted((r for r in matches if r["active_flag"] == 1), key=lambda r: r["source_id"])
    if not active:
        raise LookupError(f"no active source named {source_name!r}")
    source_id = int(active[0]["source_id"])
    mark = max((int(r["last_loaded_record_id"] or 0) for r in matches), default=0)
    known = next((r.asDict() for r in runs if r["dag_id"] == run_id), None)
    event = (known or {"data_load_id": max((r["data_load_id"] for r in runs), default=0) + 1, "dag_id": run_id}) | {
        "load_status": "RUNNING", "load_start_date": clock(), "source_id": source_id, "highest_file_id": None}
    load_id = event["data_load_id"]

    def close(outcome: str, **facts) -> None:
        end = clock()
        seconds = (end - event["load_start_date"]).total_seconds()
        wh.write_event(event | facts | {"load_status": outcome, "load_end_date": end, "load_duration": f"{seconds:.2f} seconds"})

    try:
        highest = new_mark(mark)
        if highest is None:
            return LoadResult("no_new_files")
        # Loads of other sources don't matter; runs from before the log name no source and may be this one's.
        if any(r["data_load_id"] > load_id and r["load_status"] == "SUCCESS" and r["source_id"] in (None, source_id) for r in runs):
            raise RuntimeError(f"run {run_id!r} is no longer the newest load; retry it under a new run id")
        wh.write_event(event)
        if interrupt_after == "audit_open":
            raise InterruptedLoad("stopped after opening the audit row")
        facts = wh.facts(runs)
        conformed_all, rejects = build_batch(facts, source_id, mark)
        if rejects_path and rejects is not None:
            rejects.write.mode("overwrite").parquet(f"{rejects_path}/load={load_id}")
        # One checkpoint serves the counts, the closings and the surrogate keys: unchanged rows
        # sort after changed ones inside each partition, so changed rows number densely.
        staged = keys.stage_positions(
            conformed_all.withColumn("_unchanged", F.col("router_group") == "DUPLICATE"), "_unchanged")
        metrics = loading.load_metrics(staged).first().asDict()
        top = facts.agg(F.coalesce(F.max("csd_id"), F.lit(0)).alias("m")).first()["m"]
        changed = staged.where(~F.col("_unchanged"))
        with_ids = keys.ids_from_positions(changed, int(top), "csd_id", "_unchanged")
        versions = new_versions(with_ids, load_id, load_time).withColumn("change", F.lit("version"))
        closings = close_versions(staged, facts, source_id, load_time)
        changes = versions.unionByName(closings.drop("start_date").withColumn("change", F.lit("closure")), allowMissingColumns=True)
        wh.write_changes(changes.withColumn("load", F.lit(load_id).cast("bigint")))
        if interrupt_after == "fact_write":
            raise InterruptedLoad("stopped after the fact write")
        close("SUCCESS", highest_file_id=highest, **{c: metrics[c] for c in LOAD_COUNT_COLUMNS})
    except InterruptedLoad:
        raise
    except Exception:
        close("FAILED")
        raise
    return LoadResult("SUCCESS", load_id, highest, {c: metrics[c] for c in LOAD_COUNT_COLUMNS})


def run_ticket_load(spark: SparkSession, tables: str, warehouse_root: str, run_id: str, load_time,
                    feed: TicketFeed | None = None, lines: DataFrame | None = None,
                    rejects_path: str | None = None, clock=_utc_now,
                    interrupt_after: str | None = None, only_files: list[str] | None = None) -> LoadResult:
    """Run one incremental ticket load. ``lines`` defaults to the ``ticket_lines`` table of ``tables``.

    The mark is the highest delivery file number loaded; ``only_files`` restricts the load to the
    named new files (one backfill step).
    """
    feed = feed or TicketFeed()
    rejects_path = rejects_path or f"{warehouse_root.rstrip('/')}/ticket_rejects"
    lines = lines if lines is not None else read_table(spark, tables, "ticket_lines")
    if only_files is not None:
        lines = lines.where(F.col("file_name").isin(*only_files))

    def new_mark(mark):
        return tickets.highest_file_number(lines, feed.source_name, mark)

    def build_batch(facts, source_id, mark):
        batch = plan_batch(lines, facts, *map(Warehouse(spark, tables, warehouse_root).dimension, DIMENSION_TABLES),
                           feed, source_id, mark)
        return batch.conformed_all, batch.rejects

    return run_load(spark, tables, warehouse_root, run_id, load_time, feed.source_name, new_mark, build_batch,
                    clock, interrupt_after, rejects_path)


def run_backfill(spark: SparkSession, tables: str, warehouse_root: str, feed: TicketFeed | None = None,
                 lines: DataFrame | None = None, clock=None) -> list[LoadResult]:
    """Replay every new file as its own load, in file-number order, computed in one pass.

    Step k loads the k-th new file as run ``backfill__<file number>`` with load id ``highest + k``
    and load time the latest modification time of the files so far, so validity intervals never
    run backwards. The result equals running the loads one after another, because a ticket's
    active hash after any step is the hash it had in that step: a ticket's step is an INSERT
    when it had no active version and no earlier step, a DUPLICATE when its hash equals the one
    before (its previous step's, or the active history's for its first step), else an UPDATE.
    That is a lag over the ticket's steps - a window bounded by the number of files - so the
    whole backfill is a handful of shuffles instead of one full load per file.

    All steps' new versions and closings are written at once, each step's into its own partition. Then
    the steps succeed in one write with an audit row for each, which makes its versions visible and advances
    the mark to its file. A backfill that stops before that write starts again from the same mark.
    """
    feed = feed or TicketFeed()
    wh = Warehouse(spark, tables, warehouse_root)
    runs = wh.load_runs().collect()
    source_rows = wh.sources(runs).collect()
    matches = [r for r in source_rows if r["source_name"] is not None
               and r["source_name"].upper() == feed.source_name.upper()]
    active_src = sorted((r for r in matches if r["active_flag"] == 1), key=lambda r: r["source_id"])
    if not active_src:
        raise LookupError(f"no active source named {feed.source_name!r}")
    source_id = int(active_src[0]["source_id"])
    mark = max((int(r["last_loaded_record_id"] or 0) for r in matches), default=0)
    lines = lines if lines is not None else read_table(spark, tables, "ticket_lines")
    plan = tickets.new_ticket_files(lines, feed.source_name, mark).drop("line_count").orderBy("load_order").collect()
    if not plan:
        return []
    top_load = max((int(r["data_load_id"]) for r in runs), default=0)
    steps, load_time = [], None
    for k, f in enumerate(plan, start=1):
        modified = f["file_modified"]
        load_time = modified if load_time is None or modified > load_time else load_time
        steps.append((k, f["file_name"], int(f["file_number"]), top_load + k, load_time,
                      f"backfill__{f['file_number']}"))
    # One row per delivery file: a small table, safe to broadcast.
    step_df = spark.createDataFrame(
        steps, "_step int, file_name string, _file_number long, _load_id long, _load_time timestamp_ntz, _run string")

    facts = wh.facts(runs)
    all_lines = tickets.feed_lines_with_copies(lines, feed.source_name).where(F.col("file_number") > F.lit(mark))
    scan = all_lines.select("file_number", "file_name", "row_pos",
                            tickets.strict_int("ticket_identifier").alias("ticket_identifier"),
                            *tickets.TICKET_ATTRIBUTES)
    stepped = scan.join(F.broadcast(step_df.select("file_name", "_step")), "file_name")
    hashed = tickets.ticket_row_hash(tickets.dedup_latest(stepped, feed.key_prefix, ["_step"]))

    # Each ticket's steps meet one row of the history; the join and the per-key window below reuse the
    # partitioning by key, and the delivery lines are read once.
    joined = hashed.join(loading.newest_history(facts, source_id), "source_system_identifier", "left")
    w = Window.partitionBy("source_system_identifier").orderBy("_step")
    first = F.row_number().over(w) == 1
    prior_hash = F.when(first, F.col("historic_hash")).otherwise(F.lag("source_hash_key").over(w))
    had_prior = F.when(first, F.col("historic_csd_id").isNotNull()).otherwise(F.lit(True))
    routed = joined.withColumn("router_group", F.when(~had_prior, "INSERT")
                               .when(F.col("source_hash_key") == prior_hash, "DUPLICATE").otherwise("UPDATE"))
    lookups = dimensions.ticket_lookups(*map(wh.dimension, DIMENSION_TABLES), source_id)
    checkpoint_root(spark)
    staged = loading.conform_tickets(routed, lookups, source_id, keep=["_step"]).checkpoint(eager=True)

    per_step_metrics = {r["_step"]: r.asDict() for r in _metrics_by_step(staged).collect()}
    top = facts.agg(F.coalesce(F.max("csd_id"), F.lit(0)).alias("m")).first()["m"]
    changed = staged.where(F.col("router_group") != "DUPLICATE")
    with_ids = keys.assign_dense_ids(changed, int(top), "csd_id", group="_step").join(
        F.broadcast(step_df.select("_step", "_load_id", "_load_time")), "_step")
    versions = with_ids.select(*[
        F.col("_load_id").alias(c) if c == "data_load_id"
        else F.lit(1).alias(c) if c == "active_flag"
        else F.col("_load_time").alias(c) if c == "start_date"
        else open_end().alias(c) if c == "end_date"
        else F.col(c) for c in FACT_COLUMNS], "_step").withColumn("change", F.lit("version"))
    # A step's update closes the key's version from its previous change, or, for the key's
    # first change, every active version the history had.
    vw = Window.partitionBy("source_system_identifier").orderBy("_step")
    chain = with_ids.select("source_system_identifier", "_step", "_load_time", "router_group",
                            F.lag("csd_id").over(vw).alias("_prev_id"))
    later = chain.where(F.col("_prev_id").isNotNull()).select(
        F.col("_prev_id").alias("csd_id"), "source_system_identifier", "_step", "_load_time")
    firsts = chain.where(F.col("_prev_id").isNull() & (F.col("router_group") == "UPDATE"))
    base_active = facts.where((F.col("source_id") == F.lit(source_id)) & (F.col("active_flag") == 1)) \
        .select("csd_id", "source_system_identifier")
    from_history = base_active.join(firsts.select("source_system_identifier", "_step", "_load_time"),
                                    "source_system_identifier")
    closing_keys = later.unionByName(from_history.select("csd_id", "source_system_identifier", "_step", "_load_time"))
    closings = closing_keys.select(*[
        F.col(c) if c in ("csd_id", "source_system_identifier")
        else F.lit(0).alias(c) if c == "active_flag"
        else F.col("_load_time").alias(c) if c == "end_date"
        else F.lit(None).cast(versions.schema[c].dataType).alias(c) for c in FACT_COLUMNS],
        "_step").withColumn("change", F.lit("closure"))
    wh.write_changes(versions.unionByName(closings).join(
        F.broadcast(step_df.select("_step", F.col("_load_id").alias("load"))), "_step"))
    rejects = tickets.quarantine_rejects(all_lines.where(tickets.strict_int("ticket_identifier").isNull())
                                         .dropDuplicates(["file_name", "row_pos"]))
    (rejects.join(F.broadcast(step_df.select("file_name", F.col("_load_id").alias("load"))), "file_name").hint("rebalance", "load")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("load").parquet(f"{wh.root}/ticket_rejects"))

    results, events = [], []
    stamp = clock or (lambda: None)
    for k, file_name, file_no, load_id, step_time, run_id in steps:
        m = per_step_metrics.get(k) or {c: 0 for c in LOAD_COUNT_COLUMNS}
        end = stamp() or step_time
        opened = {c: None for c in LOAD_RUN_COLUMNS}
        opened.update(data_load_id=load_id, dag_id=run_id, load_status="SUCCESS", load_start_date=step_time,
                      load_end_date=end, load_duration=f"{(end - step_time).total_seconds():.2f} seconds")
        opened.update({c: m[c] for c in LOAD_COUNT_COLUMNS})
        opened.update(source_id=source_id, highest_file_id=file_no)
        events.append(opened)
        results.append(LoadResult("SUCCESS", load_id, file_no, {c: m[c] for c in LOAD_COUNT_COLUMNS}))
    wh.write_events(events)
    return results


def _metrics_by_step(staged: DataFrame) -> DataFrame:
    group = F.col("router_group")
    change = group != "DUPLICATE"
    m = staged.groupBy("_step").agg(
        F.count(F.lit(1)).alias("batch_count"),
        F.count_if(group == "INSERT").alias("insert_count"),
        F.count_if(group == "UPDATE").alias("update_count"),
        F.count_if(group == "DUPLICATE").alias("duplicate_count"),
        F.count_if(change).alias("upsert_count"),
        F.count_if(change & (F.col("is_valid_data") == 1)).alias("valid_count"),
        F.count_if(change & (F.col("is_valid_data") == 0)).alias("invalid_count"))
    pct = F.when(F.col("upsert_count") == 0, F.lit(0)).otherwise(
        F.round(F.col("valid_count").cast("decimal(20,0)") * 100 / F.col("upsert_count"), 0))
    return m.withColumn("data_valid_percentage", pct.cast("int"))
