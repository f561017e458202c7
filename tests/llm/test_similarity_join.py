"""The similarity join against a comparison of all pairs."""

import random

from pyspark.sql import functions as F

from ringledger.llm.components import connected_components
from ringledger.llm.similarity_join import similar_documents


def groups_by_all_pairs(rows):
    sets = {}
    for doc, text in rows:
        words = (text or "").lower().split()
        sets[doc] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    label = {d: d for d in sets}
    changed = True
    while changed:
        changed = False
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 75 * len(x | y) and label[a] != label[b]:
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return {d: (len(sets[d]), label[d]) for d in sets}


def test_groups_equal_those_of_all_pairs(spark):
    draw = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    rows, shared = [], draw.choices(words, k=30)
    for group in range(12):
        original = shared + draw.choices(words, k=draw.choice([3, 20, 90]))
        for copy in range(draw.choice([1, 2, 9])):
            text = list(original)
            for _ in range(draw.choice([0, 1, 2, 4])):
                text[draw.randrange(len(text))] = draw.choice(words)
            rows.append((len(rows) + 10, " ".join(text)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs).collect()}
    assert found == groups_by_all_pairs(rows)


def test_many_distant_copies_of_one_text(spark):
    draw = random.Random(8)
    original = [f"w{draw.randrange(5000)}" for _ in range(120)]
    rows = []
    for doc in range(90):
        text = original[:draw.randrange(90, 121)]
        for _ in range(draw.randrange(6)):
            text[draw.randrange(len(text))] = f"x{draw.randrange(3)}"
        rows.append((doc, " ".join(text)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs).collect()}
    expected = groups_by_all_pairs(rows)
    assert 1 < len({component for _, component in expected.values()}) < 80
    assert found == expected


def test_odd_and_empty_tables(odd_docs, no_docs):
    found = sorted(map(tuple, similar_documents(odd_docs).collect()), key=str)
    assert found == sorted([(1, 0, 1), (2, 0, 2), (3, 0, 3), (4, 1, 4), (4, 1, 4), (None, 1, None), (5, 1, 5),
                            (6, 2, 6), (7, 2, 7)], key=str)
    assert similar_documents(no_docs).count() == 0


def test_components_of_chains(spark):
    links = spark.range(1, 40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).union(
        spark.createDataFrame([(100, 101), (103, 101)], "a long, b long"))
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 1 for i in range(1, 41)} | {100: 100, 101: 100, 103: 100}
