"""Reference rows are added once, and facts that missed them get their ids."""

from __future__ import annotations

from ringledger.plans.dimension_upkeep import run_repair, seed_dimensions
from ringledger.plans.ticket_load import run_ticket_load
from ringledger.plans.warehouse import Warehouse
from tests.builders import call_centre, line, new_folder, write
from tests.test_ticket_load import F1, F2, LOAD1, LOAD2, M1, M2

SEEDS = "seed_id long, dimension string, source_name string, name string, first_name string, middle_name string, last_name string, description string"


def agent(seed_id, source, code, first="Di", last="Lee"):
    return (seed_id, "agent", source, code, first, None, last, None)


def test_seeding_and_repair(spark):
    """Made-up lines: one ticket of a missing agent, one of an inactive agent, one of a missing agent and area."""
    lines = [line(F1, 1, "1", M1, agent_name="DI"), line(F1, 2, "2", M1, agent_name="BO"), line(F1, 3, "3", M1, agent_name="DI", support_category="PARTS"),
             line(F1, 4, "4", M1, agent_name="EVE", duration=None), line(F1, 5, "5", M1, agent_name="DI"), line(F2, 1, "5", M2, agent_name="CY")]
    tables, root = call_centre(spark, lines), new_folder()
    write(spark, tables, "dimension_seeds", [
        agent(9, "ORBITA", "DI"), agent(3, "Telvana", "DI"), agent(4, "TELVANA", "DI", last="Other"), agent(5, "TELVANA", "BO"),
        agent(6, "NIMBUS", "ZOE"), agent(7, None, "ZOE"), agent(8, "TELVANA", "ZOE", last=None), agent(2, "TELVANA", "EVE"), agent(1, "TELVANA", None),
        (10, "support_area", "ORBITA", "PARTS", None, None, None, "spare"), (11, "customer_type", "TELVANA", "NEW", None, None, None, None)], SEEDS)
    run_ticket_load(spark, tables, root, "run-1", LOAD1, clock=lambda: LOAD1, only_files=[F1])
    run_ticket_load(spark, tables, root, "run-2", LOAD2, clock=lambda: LOAD2)
    wh = Warehouse(spark, tables, root)
    before = {r.csd_id: r for r in wh.facts().collect()}

    added = seed_dimensions(spark, tables, root)
    assert [(r.agent_id, r.pseudo_code, r.last_name, r.source_id) for r in added["agent"].collect()] == [(4, "EVE", "Lee", 3), (5, "DI", "Lee", 3)]
    assert [(r.support_area_id, r.source_id, r.description, r.active_flag) for r in wh.dimension("support_areas").where("support_area_name = 'PARTS'").collect()] \
        == [(12, 1, "spare", 1)]
    assert [rows.count() for rows in seed_dimensions(spark, tables, root).values()] == [0, 0, 0]

    assert run_repair(spark, tables, root, "repair", "2025-02-01 00:00:00") == 3
    after = {r.csd_id: r for r in wh.facts().collect()}
    found = {r.source_system_identifier[-1]: (r.agent_id, r.support_area_id, r.is_valid_data) for r in after.values() if r.active_flag == 1}
    # Ticket 5 now names another source's agent; its closed version stays as it was loaded.
    assert found == {"1": (5, 10, 1), "2": (None, 10, 0), "3": (5, None, 0), "4": (4, 10, 0), "5": (None, 10, 0)}
    changed = {"agent_id", "is_valid_data"}
    assert {k: {c: v for c, v in r.asDict().items() if c not in changed} for k, r in after.items()} \
        == {k: {c: v for c, v in r.asDict().items() if c not in changed} for k, r in before.items()}
    assert run_repair(spark, tables, root, "again", "2025-02-02 00:00:00") == 0
