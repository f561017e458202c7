"""One run over all feeds, with a feed that fails at first, and the table that dashboards read afterwards."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from ringledger.operators.published import current_interactions
from ringledger.plans import dashboard, record_loads
from ringledger.plans.record_loads import DEFAULT_LOAD_TIME, run_all_feeds
from ringledger.plans.warehouse import Warehouse
from tests.builders import new_folder
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def loaded(spark):
    """All feeds loaded by two attempts of one run: the message table was missing at first."""
    tables, root, stored = new_folder(), new_folder(), data_dir("odd")
    names = [n for n in os.listdir(stored) if n != "xml_messages.parquet"]
    for name in names:
        os.symlink(f"{stored}/{name}", f"{tables}/{name}")
    first = run_all_feeds(spark, tables, root, "run", DEFAULT_LOAD_TIME)
    state = {r.dag_id: r.load_status for r in Warehouse(spark, tables, root).load_runs().where("source_id is not null").collect()}
    os.symlink(f"{stored}/xml_messages.parquet", f"{tables}/xml_messages.parquet")
    second = run_all_feeds(spark, tables, root, "run", DEFAULT_LOAD_TIME)
    return tables, root, first, state, second


def test_a_failed_feed_does_not_stop_the_others(loaded):
    _, _, first, state, second = loaded
    assert {k: r.status for k, r in first.items()} == {"TELVANA": "SUCCESS", "ORBITA": "SUCCESS", "KESTREL": "FAILED"}
    assert state == {"run__TELVANA": "SUCCESS", "run__ORBITA": "SUCCESS", "run__KESTREL": "FAILED"}
    assert {k: r.status for k, r in second.items()} == {"TELVANA": "already_loaded", "ORBITA": "already_loaded", "KESTREL": "SUCCESS"}
    assert len({r.data_load_id for r in second.values()}) == 3


def test_ids_are_new_and_each_source_is_as_if_loaded_alone(spark, loaded):
    tables, root, _, _, _ = loaded
    facts = Warehouse(spark, tables, root).facts()
    rows = facts.collect()
    stored = {r[0] for r in spark.read.parquet(f"{tables}/interaction_versions.parquet").select("csd_id").collect()}
    new = {r.csd_id for r in rows} - stored
    assert len({r.csd_id for r in rows}) == len(rows) and min(new) == max(stored) + 1
    alone = record_loads.xml_feed_fact_load(spark, tables)
    for source_id, other in ((2, alone), (1, record_loads.json_feed_fact_load(spark, tables))):
        a, b = (df.where(f"source_id = {source_id}").drop("csd_id", "data_load_id").collect() for df in (facts, other))
        assert a and sorted(map(repr, a)) == sorted(map(repr, b))


def test_published_table(spark, loaded):
    """Loading again finds nothing new, and each active interaction stands once with the names of its ids."""
    tables, root, _, _, _ = loaded
    before = Warehouse(spark, tables, root).facts().collect()
    found = {(r.source_id, r.source_system_identifier): r for r in dashboard.dashboard_refresh(spark, tables, "later", warehouse_root=root).collect()}
    facts = Warehouse(spark, tables, root).facts().collect()
    assert sorted(map(repr, facts)) == sorted(map(repr, before))
    versions = defaultdict(list)
    for r in facts:
        versions[r.source_id, r.source_system_identifier].append(r)
    current = {k: max((r for r in v if r.active_flag == 1), key=lambda r: r.csd_id, default=None) for k, v in versions.items()}
    current = {k: r for k, r in current.items() if r}
    codes = {r.agent_id: r.pseudo_code for r in spark.read.parquet(f"{tables}/agents.parquet").collect()}
    assert set(found) == set(current)
    for key, row in found.items():
        now = current[key]
        assert (row.versions, row.agent_code) == (len(versions[key]), codes.get(now.agent_id))
        assert (row.handle_time, row.interaction_date, row.is_valid_data) == (now.handle_time, now.interaction_date, now.is_valid_data)


def test_names_of_unknown_ids_are_null(spark, loaded):
    tables, root, _, _, _ = loaded
    wh = Warehouse(spark, tables, root)
    none = {t: wh.dimension(t).where("false") for t in ("agents", "support_areas", "customer_types")}
    facts = wh.facts()
    rows = current_interactions(facts, wh.sources().where("false"), none)
    assert rows.where("coalesce(source_name, agent_code, support_area_name, customer_type_name) is not null").count() == 0
    assert rows.count() == facts.where("active_flag = 1").select("source_id", "source_system_identifier").distinct().count()
