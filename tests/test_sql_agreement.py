"""Each query that has a SQL statement must return the same rows as that statement in DuckDB."""

from __future__ import annotations

import pytest

from ringledger.plans import feed_reports, synthesis, ticket_reports, warehouse_reports
from ringledger.plans.sql import statements
from tests.conftest import data_dir, duck_rows, normalized

PLAN_MODULES = [ticket_reports, warehouse_reports, feed_reports, synthesis]
SQL = statements()


def plan_function(name):
    for module in PLAN_MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_sql(spark, name, scale):
    tables = data_dir(scale)
    df = plan_function(name)(spark, tables)
    cols, expected = duck_rows(SQL[name], tables)
    assert [c.lower() for c in cols] == df.columns, "column names and order"
    got = normalized(df.collect())
    want = normalized(expected)
    assert len(got) == len(want)
    assert got == want


def test_constraint_rules_on_broken_tables(spark):
    """Made-up tables breaking every rule once: both implementations must report the same rows."""
    import datetime as dt

    from tests.builders import call_centre

    t = dt.datetime(2025, 1, 1)
    open_end = dt.datetime(2099, 12, 31)
    fact = lambda csd, ssi, agent, load: (csd, 3, ssi, agent, t, 10, "COMPLETED", "CALL", 20, 1, 1, 1, "R", "S",
                                          3, "h" * 32, load, 1, 1, t, open_end)
    facts = [fact(1, "TELVANA - 1", 1, 1), fact(1, "TELVANA - 2", 99, 1), fact(2, "x" * 300, 1, 7),
             fact(3, None, None, 1)]
    runs = [(1, "run-a", "SUCCESS", t, t, 1, 1, 0, 0, 1, 1, 0, 100, "1.00 seconds"),
            (2, "run-a", None, t, None, None, None, None, None, None, None, None, None, None)]
    tables = call_centre(spark, [], facts=facts, runs=runs)
    df = feed_reports.constraint_violations(spark, tables)
    cols, expected = duck_rows(SQL["constraint_violations"], tables)
    got = normalized(df.collect())
    assert got == normalized(expected)
    rules = {(r[0], r[1], r[2]) for r in got}
    assert {("interaction_versions", "pk", "csd_id"), ("interaction_versions", "fk", "agent_id"),
            ("interaction_versions", "fk", "data_load_id"), ("interaction_versions", "length", "source_system_identifier"),
            ("interaction_versions", "not_null", "source_system_identifier"), ("load_runs", "unique", "dag_id"),
            ("load_runs", "not_null", "load_status")} <= rules
