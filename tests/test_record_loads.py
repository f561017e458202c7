"""Document and message feeds loaded as type-2 facts: one active version per key, marks advance."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ringledger.operators import documents, messages
from ringledger.plans import record_loads
from ringledger.plans.warehouse import Warehouse
from tests.builders import new_folder
from tests.conftest import data_dir


@pytest.mark.parametrize("kind", ["json", "xml"])
def test_feed_load_laws(spark, kind):
    tables = data_dir("odd")
    root = new_folder()
    load = record_loads.json_feed_fact_load if kind == "json" else record_loads.xml_feed_fact_load
    facts = load(spark, tables, warehouse_root=root)
    source_id = 1 if kind == "json" else 2
    mine = facts.where(F.col("source_id") == source_id)
    if kind == "json":
        ids = documents.apply_writes(spark.read.parquet(f"{tables}/contact_documents.parquet")) \
            .select("record_id").distinct().count()
    else:
        archive = messages.archive_from(messages.archivable(spark.read.parquet(f"{tables}/xml_messages.parquet")))
        ids = archive.where("stream_record_id <> 0").select("stream_record_id").distinct().count()
    assert mine.count() == ids
    per_key = mine.groupBy("source_system_identifier").agg(F.sum("active_flag").alias("a"))
    assert per_key.where("a <> 1").count() == 0
    base = spark.read.parquet(f"{tables}/interaction_versions.parquet")
    assert facts.where(F.col("source_id") != source_id).count() == base.where(F.col("source_id") != source_id).count()
    again = load(spark, tables, run_id="manual__again", warehouse_root=root)
    assert again.count() == facts.count()
    runs = Warehouse(spark, tables, root).load_runs().where(F.col("source_id") == source_id).collect()
    assert [r.load_status for r in runs] == ["SUCCESS"]
