"""Edited copies of benchmark items, made up from numbered words."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from ringledger.llm import decontamination
from ringledger.llm.decontamination import align, contaminated_passages
from ringledger.llm.words import ALPHANUMERIC, word_hashes

ITEM = [f"w{i}" for i in range(24)]


def test_evenly_edited_copies_are_found(spark):
    fourth, fifth = ([f"x{i}" if i % n == n - 1 else w for i, w in enumerate(ITEM)] for n in (4, 5))
    longer = [w for i, w in enumerate(ITEM) for w in ([w, f"x{i}"] if i % 2 else [w])]
    half = ITEM[:11]
    rows = [(i, " ".join(["before", *t, "after"])) for i, t in enumerate([fourth, fifth, longer, half])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(ITEM))], "item_id long, text string")
    assert sorted(r.doc_id for r in contaminated_passages(docs, items).collect()) == [0, 1, 2]


@pytest.mark.parametrize("common", [0, 100])
def test_search_equals_alignment_of_whole_texts(monkeypatch, common):
    monkeypatch.setattr(decontamination, "COMMON", common)
    draw = random.Random(5)
    items = [[f"w{draw.randrange(30)}" for _ in range(draw.randint(1, 25))] for _ in range(40)]
    texts = []
    for _ in range(300):
        copy = [w for w in draw.choice(items) for w in draw.choice([[w]] * 6 + [[], ["x"], [w, "y"]])]
        texts.append(" ".join([f"w{draw.randrange(30)}" for _ in range(draw.randrange(40))] + copy + ["z"] * draw.randrange(9)))
    words = word_hashes(pa.array([" ".join(i) for i in items]), ALPHANUMERIC)
    bounds = np.append(0, np.cumsum(words.counts))
    wanted = np.maximum(-(-words.counts // 2), 3)
    values, item, _ = decontamination._pairs(words.hashes, words.counts)
    chosen, enough = decontamination.choose_seeds(values, item, wanted)
    order = np.flatnonzero(chosen)[np.argsort(values[chosen], kind="stable")]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(len(texts))), "text": texts})
    found = pa.Table.from_batches(decontamination._matches(
        [batch], list(range(len(items))), words.hashes, bounds, values[order], item[order], wanted, enough)).to_pylist()
    hashes = [word_hashes(pa.array([t]), ALPHANUMERIC).hashes for t in texts]
    scores = {(d, str(i)): align(words.hashes[bounds[i]:bounds[i + 1]], h)[0] for d, h in enumerate(hashes) for i in range(len(items))}
    expected = {k: s / len(items[int(k[1])]) for k, s in scores.items() if s >= wanted[int(k[1])]}
    assert len(expected) > 100 and {(r["doc_id"], r["item_id"]): r["score"] for r in found} == expected


def test_search_takes_little_memory_at_a_time():
    words = word_hashes(pa.array([" ".join(ITEM)]), ALPHANUMERIC)
    values, item, _ = decontamination._pairs(words.hashes, words.counts)
    order = np.argsort(values)
    text = " ".join(f"v{i}" for i in range(1000))
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(2500)), "text": [text] * 2500})
    tracemalloc.start()
    try:
        found = decontamination._matches([batch], [1], words.hashes, np.array([0, 24]), values[order], item[order],
                                         np.array([12]), np.array([11]))
        assert sum(b.num_rows for b in found) == 0
        assert tracemalloc.get_traced_memory()[1] < 120 << 20
    finally:
        tracemalloc.stop()
