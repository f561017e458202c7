"""The flat table that dashboards read: every source's current interactions, with names instead of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.operators.history import KEY

#: Names in the published table: column, dimension table, its id column, its name column.
NAMES = [("agent_code", "agents", "agent_id", "pseudo_code"),
         ("support_area_name", "support_areas", "support_area_id", "support_area_name"),
         ("customer_type_name", "customer_types", "customer_type_id", "customer_type_name")]
ATTRIBUTES = ["interaction_status", "interaction_type", "handle_time", "work_time", "first_contact_resolution",
              "query_status", "solution_type", "customer_rating", "is_valid_data"]


def current_interactions(facts: DataFrame, sources: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """One row per interaction with an active version: the newest such version, and how many versions there are.

    Ids get the names of their dimension rows, active or not; an id without a row has a NULL name. ``dims``
    maps table names to dimension tables. One aggregation, combined in each task first, finds the current
    version and counts all of them.
    """
    columns = ["csd_id", "interaction_date", *[i for _, _, i, _ in NAMES], *ATTRIBUTES]
    newest = F.max(F.when(F.col("active_flag") == 1, F.struct(*columns)))
    found = facts.groupBy(*KEY).agg(newest.alias("now"), F.count("*").alias("versions")).where("now is not null").select(*KEY, "now.*", "versions")
    lookups = [("source_name", sources, "source_id", "source_name"), *[(c, dims[t], i, n) for c, t, i, n in NAMES]]
    for column, table, id_col, name_col in lookups:
        found = found.join(table.groupBy(id_col).agg(F.max(name_col).alias(column)), id_col, "left")
    return found.select("source_id", "source_name", "source_system_identifier", "interaction_date", *[c for c, *_ in NAMES], *ATTRIBUTES, "versions")
