"""Small hand-built warehouse tables for tests, written as Parquet into a fresh folder."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import SparkSession

from ringledger.schemas import FACT_SCHEMA, LOAD_RUN_SCHEMA, TICKET_FIELDS

T0 = dt.datetime(2024, 1, 1)
OPEN = dt.datetime(2999, 12, 31)

SOURCES_DDL = ("source_id long, source_name string, source_file_type string, dataload_strategy string, "
               "last_loaded_record_id long, description string, active_flag int, start_date timestamp_ntz, "
               "end_date timestamp_ntz")
AGENTS_DDL = ("agent_id long, first_name string, middle_name string, last_name string, pseudo_code string, "
              "source_id long, active_flag int, start_date timestamp_ntz, end_date timestamp_ntz")
AREAS_DDL = ("support_area_id long, support_area_name string, source_id long, description string, "
             "active_flag int, start_date timestamp_ntz, end_date timestamp_ntz")
CUSTOMERS_DDL = ("customer_type_id long, customer_type_name string, source_id long, description string, "
                 "active_flag int, start_date timestamp_ntz, end_date timestamp_ntz")
LINES_DDL = "file_name string, row_pos long, file_modified timestamp_ntz, " + ", ".join(
    f"{f} string" for f in TICKET_FIELDS)


def new_folder() -> str:
    return tempfile.mkdtemp(prefix="run-")


def write(spark: SparkSession, folder: str, name: str, rows: list, schema) -> None:
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")


def call_centre(spark: SparkSession, lines: list, mark=None, facts: list | None = None,
                runs: list | None = None) -> str:
    """A folder with one CSV source (TELVANA, id 3), its dimensions and the given delivery lines."""
    folder = new_folder()
    write(spark, folder, "feed_sources", [
        (1, "ORBITA", "JSON", "INCREMENTAL", None, None, 1, T0, OPEN),
        (3, "TELVANA", "CSV", "INCREMENTAL", mark, None, 1, T0, OPEN),
        (4, "HALCYON", "CSV", "FULL", 12, None, 0, T0, dt.datetime(2024, 9, 30)),
    ], SOURCES_DDL)
    write(spark, folder, "agents", [
        (1, "ADA", None, "LOVE", "ADA", 3, 1, T0, OPEN),
        (2, "BO", None, "DIDDLEY", "BO", 3, 0, T0, OPEN),
        (3, "CY", None, "OTHER", "CY", 1, 1, T0, OPEN),
    ], AGENTS_DDL)
    write(spark, folder, "support_areas", [
        (10, "BILLING", 3, None, 1, T0, OPEN),
        (11, "BILLING", 1, None, 1, T0, OPEN),
    ], AREAS_DDL)
    write(spark, folder, "customer_types", [(20, "NEW", 3, None, 1, T0, OPEN)], CUSTOMERS_DDL)
    write(spark, folder, "load_runs", runs or [], LOAD_RUN_SCHEMA)
    write(spark, folder, "interaction_versions", facts or [], FACT_SCHEMA)
    write(spark, folder, "ticket_lines", lines, LINES_DDL)
    return folder


BASE = ["BILLING", "ADA", "01152025093000", "COMPLETED", "CALL", "NEW", "120", "30", "RESOLVED", "1",
        "SELF-HELP OPTION", "GOOD"]


def line(file_name: str, pos: int, ticket, modified: dt.datetime, **changes) -> tuple:
    """A delivery line: the base ticket values with some fields changed (None for an empty field)."""
    values = dict(zip(TICKET_FIELDS[1:], BASE))
    values.update(changes)
    return (file_name, pos, modified, ticket, *[values[f] for f in TICKET_FIELDS[1:]])
