"""Word hashes and shingles against plain Python."""

import re

import pyarrow as pa

from ringledger.llm.words import ALPHANUMERIC, distinct_by_text, shingles, word_hashes

TEXTS = ["The cat  THE\tcat", None, "", "a" * 3_000_000 + " b", "naïve Œuvre, x-1 2", "one", "a b c d e a b c d e"]


def plain(pattern, text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(pattern, lower)


def test_words_are_found_and_hashed_alike():
    for pattern, kind in ((r"[^\x20\x09-\x0D]+", None), (r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ALPHANUMERIC)):
        expected = [plain(pattern, t) for t in TEXTS]
        got = word_hashes(pa.array(TEXTS), *([kind] if kind is not None else []))
        assert got.counts.tolist() == [len(w) for w in expected]
        flat = [w for words in expected for w in words]
        assert len(set(zip(flat, got.hashes.tolist()))) == len(set(flat)) == len(set(got.hashes.tolist()))


def test_shingles_count_distinct_runs_and_short_texts():
    values, counts = distinct_by_text(*shingles(word_hashes(pa.array(TEXTS))))
    assert counts.tolist() == [1, 0, 0, 1, 1, 1, 5]
    assert len(values) == sum(counts)
