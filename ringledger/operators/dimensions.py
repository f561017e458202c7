"""Dimension and source-registry operators: active lookups, resolution, allowed values, seeding.

Dimension tables are small reference tables (hundreds of rows per source). Lookups are made
unique by name first (the highest id wins), then joined as the small side of a join that the
planner broadcasts while it stays under the size threshold, so a hot agent code never
concentrates a shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.operators.common import latest_per_key, lookup_side
from ringledger.operators.keys import assign_dense_ids
from ringledger.schemas import DIMENSION_OPEN_END

# Each dimension: table name, id column, name column (the value the feeds carry).
DIMENSIONS = {
    "support_area": ("support_areas", "support_area_id", "support_area_name"),
    "customer_type": ("customer_types", "customer_type_id", "customer_type_name"),
    "agent": ("agents", "agent_id", "pseudo_code"),
}


def active_dimension(dim: DataFrame, id_col: str, name_col: str, source_id: int | None = None) -> DataFrame:
    """(id, name) of active rows, optionally of one source; validity dates are ignored."""
    cond = F.col("active_flag") == 1
    if source_id is not None:
        cond = cond & (F.col("source_id") == F.lit(source_id))
    return dim.where(cond).select(F.col(id_col).alias("id"), F.col(name_col).alias("name"), "source_id")


def active_dimensions(support_areas: DataFrame, customer_types: DataFrame, agents: DataFrame) -> DataFrame:
    """All active (id, name) pairs of the three dimensions, per source."""
    tables = {"support_area": support_areas, "customer_type": customer_types, "agent": agents}
    parts = []
    for dim_name, (_, id_col, name_col) in DIMENSIONS.items():
        rows = active_dimension(tables[dim_name], id_col, name_col)
        parts.append(rows.select(F.lit(dim_name).alias("dimension"), "source_id", "id", "name"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def name_lookup(dim: DataFrame, id_col: str, name_col: str, source_id: int) -> DataFrame:
    """Unique name -> id map of one source's active rows; a repeated name keeps the highest id."""
    rows = active_dimension(dim, id_col, name_col, source_id)
    return rows.groupBy("name").agg(F.max("id").alias("id"))


def resolve_names(df: DataFrame, lookups: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Left-join name columns to ids; exact, case-sensitive matches; never adds or drops rows.

    ``lookups`` maps an output id column to (name -> id lookup, name column of ``df``).
    """
    out = df
    for id_out, (lookup, name_col) in lookups.items():
        side = lookup_side(lookup.select(F.col("name").alias(f"_{id_out}_name"),
                                               F.col("id").alias(id_out)))
        out = out.join(side, out[name_col] == side[f"_{id_out}_name"], "left").drop(f"_{id_out}_name")
    return out


def ticket_lookups(support_areas: DataFrame, customer_types: DataFrame, agents: DataFrame,
                   source_id: int) -> dict[str, tuple[DataFrame, str]]:
    """The three lookups of a ticket feed, keyed by the fact's id column."""
    return {
        "agent_id": (name_lookup(agents, "agent_id", "pseudo_code", source_id), "agent_name"),
        "support_area_id": (name_lookup(support_areas, "support_area_id", "support_area_name", source_id),
                            "support_category"),
        "customer_type_id": (name_lookup(customer_types, "customer_type_id", "customer_type_name", source_id),
                             "type_of_customer"),
    }


def resolve_source(sources: DataFrame, name: str) -> DataFrame:
    """The active source whose name equals ``name`` ignoring case; the lowest id when several."""
    match = sources.where((F.upper("source_name") == F.lit(name.upper())) & (F.col("active_flag") == 1))
    return match.orderBy("source_id").limit(1).select("source_id", "source_name")


def source_id_of(sources: DataFrame, name: str) -> int:
    """Resolve a source name to its id on the driver (one row), failing when none is active."""
    rows = resolve_source(sources, name).collect()
    if not rows:
        raise LookupError(f"no active source named {name!r}")
    return int(rows[0]["source_id"])


def allowed_values(sources: DataFrame, support_areas: DataFrame, customer_types: DataFrame,
                   agents: DataFrame, source_name: str | None = None) -> DataFrame:
    """Distinct dimension values each source may emit, from active rows of its dimensions."""
    dims = active_dimensions(support_areas, customer_types, agents).select(
        "source_id", "dimension", F.col("name").alias("value")).distinct()
    srcs = sources.select("source_id", "source_name")
    if source_name is not None:
        srcs = srcs.where(F.upper("source_name") == F.lit(source_name.upper()))
    return (dims.join(F.broadcast(srcs), "source_id")
            .select("source_name", "dimension", "value").distinct())


def dimension_miss_report(feed_lines: DataFrame, support_areas: DataFrame, customer_types: DataFrame,
                          agents: DataFrame, source_id: int) -> DataFrame:
    """Names sent in feed lines that find no active row of the source, with where else they exist."""
    tables = {"support_area": support_areas, "customer_type": customer_types, "agent": agents}
    feed_cols = {"agent": "agent_name", "support_area": "support_category",
                 "customer_type": "type_of_customer"}
    parts = []
    for dim_name, (_, id_col, name_col) in DIMENSIONS.items():
        dim = tables[dim_name]
        values = (feed_lines.where(F.col(feed_cols[dim_name]).isNotNull())
                  .groupBy(F.col(feed_cols[dim_name]).alias("value"))
                  .agg(F.count(F.lit(1)).alias("line_count")))
        here = dim.where((F.col("active_flag") == 1) & (F.col("source_id") == source_id)) \
            .select(F.col(name_col).alias("value")).distinct()
        elsewhere = dim.where((F.col("active_flag") == 1) & (F.col("source_id") != source_id)
                              | (F.col("active_flag") != 1) & (F.col("source_id") == source_id)) \
            .select(F.col(name_col).alias("value"), F.lit(True).alias("known_elsewhere")).distinct()
        missed = values.join(lookup_side(here), "value", "left_anti")
        parts.append(missed.join(lookup_side(elsewhere), "value", "left").select(
            F.lit(dim_name).alias("dimension"), "value",
            F.col("line_count").cast("bigint").alias("line_count"),
            F.coalesce("known_elsewhere", F.lit(False)).alias("known_elsewhere")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def seed_rows(seeds: DataFrame, sources: DataFrame, existing: DataFrame, dimension: str, start_date: str,
              end_date: str = DIMENSION_OPEN_END) -> DataFrame:
    """The rows that a list of reference values adds to a dimension table, in that table's columns.

    ``seeds``: seed_id (list order), dimension, source_name, name, first_name, middle_name, last_name and
    description. What is there first stays: a name that the table has already, active or not, adds nothing,
    and of a name listed twice the first row counts. Agent codes are unique over all sources, other names
    within their source. Rows are left out that name no known source (in any case of letters), have no name,
    or are agents without first or last name. New ids follow the highest one in the order of the list.
    """
    _, id_col, name_col = DIMENSIONS[dimension]
    needed = ["name", "first_name", "last_name"] if dimension == "agent" else ["name"]
    unique = ["name"] if dimension == "agent" else ["source_id", "name"]
    known = sources.groupBy(F.upper("source_name").alias("_source")).agg(F.min("source_id").alias("source_id"))
    listed = seeds.where(F.col("dimension") == dimension).dropna(subset=needed)
    listed = listed.join(known, F.upper("source_name") == F.col("_source"))
    listed = latest_per_key(listed.withColumn("_turn", -F.col("seed_id")), unique, ["_turn"])
    new = listed.join(existing.withColumnRenamed(name_col, "name").select(unique), unique, "left_anti")
    top = existing.agg(F.coalesce(F.max(id_col), F.lit(0))).first()[0]
    values = {name_col: F.col("name"), "active_flag": F.lit(1), "start_date": F.lit(start_date), "end_date": F.lit(end_date)}
    return assign_dense_ids(new.orderBy("seed_id"), top, id_col).select(
        *[values.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name) for f in existing.schema])
