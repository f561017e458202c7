"""Packing and sharding: round trips, capacities and small plans worked out by hand."""

import os
import random
from collections import Counter
from zlib import crc32

import numpy as np
from tokenizers import Tokenizer

from ringledger.llm.packing import pack_documents, plan_sequences, sequence_ids
from ringledger.llm.sharding import best_fit_decreasing, even_bins, shard_documents

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_two_pieces_replace_the_smallest_where_they_fit_more_tightly():
    plan = plan_sequences({6: 1, 3: 1, 2: 2}, 10)
    first = Counter({n: uses for n, _, uses, _, sequence in plan if sequence == 0})
    assert first == {6: 1, 2: 2}


def test_every_piece_has_one_place():
    draw = random.Random(1)
    counts = Counter(draw.randint(1, 64) for _ in range(3000))
    filled, used = Counter(), Counter()
    rows = sorted(plan_sequences(counts, 64))
    for i, (n, first, uses, offset, sequence) in enumerate(rows):
        last = rows[i + 1][1] if i + 1 < len(rows) and rows[i + 1][0] == n else counts[n]
        used[n] += last - first
        for nth in range((last - first) // uses):
            filled[sequence + nth] += n * uses
    assert used == counts and max(filled.values()) <= 64
    assert len(filled) <= 1.01 * sum(n * c for n, c in counts.items()) / 64 + 1


def test_documents_come_back_from_their_sequences(spark, odd_docs, no_docs):
    docs = odd_docs.union(spark.createDataFrame([(9, "It's <|endoftext|> Don't... STOP!!! 3.5 (x).", "")], odd_docs.schema))
    packed = pack_documents(docs, TOKENIZER, 512, keep_ids=True)
    pieces, sequences = packed.collect(), {r.sequence_id: r.ids for r in sequence_ids(packed).collect()}
    assert all(len(ids) <= 4 * 512 for ids in sequences.values())
    tokenizer = Tokenizer.from_file(TOKENIZER)
    expected, found = Counter(), Counter()
    for row in docs.collect():
        ids = np.array([*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 0], "<u4")
        expected.update((row.doc_id, at, crc32(ids[at:at + 512].tobytes())) for at in range(0, len(ids), 512))
    for p in pieces:
        assert sequences[p.sequence_id][4 * p.offset:4 * (p.offset + p.length)] == bytes(p.ids)
        found[p.doc_id, p.start, crc32(p.ids)] += 1
    assert found == expected
    assert pack_documents(no_docs, TOKENIZER).count() == 0


def test_best_fit_takes_the_tightest_bin():
    assert best_fit_decreasing([7, 6, 3, 4], 10) == [0, 1, 0, 1]
    assert best_fit_decreasing([12, 1], 10) == [0, 1]
    draw = random.Random(2)
    sizes = [draw.randint(1, 99) for _ in range(500)]
    placed = best_fit_decreasing(sizes, 100)
    filled = Counter()
    for size, shard in zip(sizes, placed, strict=True):
        filled[shard] += size
    assert max(filled.values()) <= 100 and len(filled) <= 1.05 * sum(sizes) / 100 + 1
    even = Counter()
    for size, shard in zip(sizes, even_bins(sizes, 7), strict=True):
        even[shard] += size
    assert max(even.values()) - min(even.values()) <= 20


def test_shards_keep_equal_texts_together(odd_docs, no_docs):
    rows = shard_documents(odd_docs, shards=3).collect()
    assert len(rows) == odd_docs.count()
    shards = {}
    for r in rows:
        shards.setdefault(r.text_crc32, set()).add(r.shard)
        assert r.size >= 8
    assert all(len(s) == 1 for s in shards.values())
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert shard_documents(odd_docs, capacity=1 << 20).select("shard").distinct().count() == 1
    assert shard_documents(no_docs, shards=3).count() == 0
