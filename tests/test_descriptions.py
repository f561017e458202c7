"""Column descriptions stay with the columns."""

import pytest

from ringledger.operators import descriptions
from ringledger.plans.feed_reports import described_feed_columns
from tests.builders import new_folder
from tests.conftest import data_dir


def test_descriptions_survive_a_write(spark):
    lines = descriptions.described(spark.read.parquet(f"{data_dir('odd')}/ticket_lines.parquet"), descriptions.TICKETS)
    path = f"{new_folder()}/lines"
    lines.limit(5).write.parquet(path)
    assert {f.name: f.metadata["comment"] for f in spark.read.parquet(path).schema} == descriptions.TICKETS
    with pytest.raises(KeyError, match="agent_name"):
        descriptions.described(lines, {c: "" for c in lines.columns if c != "agent_name"})


def test_dictionary_covers_all_columns(spark):
    rows = described_feed_columns(spark, data_dir("odd")).collect()
    assert len(rows) == len(descriptions.TICKETS) + len(descriptions.DOCUMENTS) + len(descriptions.MESSAGES)
    assert all(r.description and r.data_type for r in rows)
    documents = spark.read.parquet(f"{data_dir('odd')}/contact_documents.parquet")
    assert {r.column_name: r.filled_rows for r in rows if r.feed == "ORBITA"}["rating"] == documents.where("rating is not null").count()
