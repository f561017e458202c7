"""Find short licence notices in documents, also where they are misspelled or reworded a little.

A notice may hold a few character errors. It is split into one more run of words than that, so in any
copy some run is still exact (pigeonhole principle). Only a blank that is missing or replaced by a letter
can break two runs at once, so the words joined that way between runs are looked for too. Word hashes find these seeds; the regex library then matches the whole notice around each seed with
bounded errors and reports where it stands.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.llm.words import ALPHANUMERIC, flat_text, sequence_hashes, text_slices, word_hashes


class Notice(NamedTuple):
    label: str
    words: str
    errors: int


#: Notices in lower-case words, and the character errors allowed in each.
NOTICES = (
    Notice("mit", "under the mit license", 1),
    Notice("apache-2", "apache license version 2", 1),
    Notice("cc-by-nc", "cc by nc", 0),
    Notice("gpl", "gnu general public license", 2),
    Notice("mpl", "mozilla public license", 2),
    Notice("cc-by", "creative commons attribution", 2),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy", 4),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted", 5),
)
_LETTER = rb"[0-9A-Za-z\x80-\xff]"
_GAP = rb"[^0-9A-Za-z\x80-\xff]+"


def _joined(words: list[str], cuts: list[int]) -> Iterator[tuple[str, int]]:
    """Words that arise where the blanks between runs are lost or replaced, with the place of their first part."""
    fillings = ["", *"0123456789abcdefghijklmnopqrstuvwxyz"]
    for i in range(1, len(cuts) - 1):
        for j in range(i, len(cuts) - 1):
            if cuts[j] - cuts[i] > j - i:
                break  # a run of several words ends the chain
            first, *others = words[cuts[i] - 1:cuts[j] + 1]
            for letters in product(fillings, repeat=len(others)):
                yield first + "".join(a + b for a, b in zip(letters, others, strict=True)), cuts[i] - 1


@cache
def _seeds(notices: tuple[Notice, ...]) -> dict[int, dict[int, list[tuple[int, int]]]]:
    """For each length in words: hash of a run of words -> notices that have it and where."""
    seeds: dict[int, dict[int, list[tuple[int, int]]]] = {}
    for i, notice in enumerate(notices):
        hashes = word_hashes(pa.array([notice.words]), ALPHANUMERIC).hashes
        cuts = np.linspace(0, len(hashes), notice.errors + 2).astype(int)
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
            seeds.setdefault(b - a, {}).setdefault(int(sequence_hashes(hashes[a:b], b - a)[0]), []).append((i, a))
        joined = list(_joined(notice.words.split(), cuts.tolist()))
        hashes = word_hashes(pa.array([w for w, _ in joined], pa.string()), ALPHANUMERIC).hashes
        for value, (_, a) in zip(sequence_hashes(hashes, 1).tolist(), joined, strict=True):
            seeds.setdefault(1, {}).setdefault(value, []).append((i, a))
    return seeds


@cache
def _pattern(notice: Notice):
    import regex
    body = _GAP.join(notice.words.encode().split())
    return regex.compile(rb"(?b)(?<!%b)(?:%b){e<=%d}(?!%b)" % (_LETTER, body, notice.errors, _LETTER), regex.IGNORECASE)


def find_notices(texts: pa.Array, notices: tuple[Notice, ...] = NOTICES) -> tuple[np.ndarray, list[tuple]]:
    """The words of each text, and all notices: (text, notice, errors, first word, start byte, end byte)."""
    words = word_hashes(texts, ALPHANUMERIC)
    data, offsets = flat_text(texts)
    ends = np.cumsum(words.counts)
    found, tried = {}, set()
    for length, seeds in _seeds(notices).items():
        runs = sequence_hashes(words.hashes, length)
        for at in np.flatnonzero(np.isin(runs, np.fromiter(seeds, np.uint64, len(seeds)))).tolist():
            text = int(np.searchsorted(ends, at, "right"))
            first, last = int(ends[text] - words.counts[text]), int(ends[text])
            if at + length > last:
                continue
            for which, place in seeds[int(runs[at])]:
                notice, begin = notices[which], at - place
                if (which, begin) in tried:
                    continue
                tried.add((which, begin))
                size = notice.words.count(" ") + 1
                a, b = max(first, begin - notice.errors), min(last, begin + size + notice.errors)
                base = int(offsets[text])
                left, right = int(words.starts[a]), int(words.ends[b - 1])
                exact = _phrase(notice, words.hashes[begin:begin + size]) if begin >= first and begin + size <= last else False
                if exact:
                    found[text, which, begin] = (0, int(words.starts[begin]), int(words.ends[begin + size - 1]))
                elif notice.errors and (m := _pattern(notice).search(data[base + left:base + right].tobytes())):
                    word = first + int(np.searchsorted(words.ends[first:last], left + m.start(), "right"))
                    found.setdefault((text, which, word), (sum(m.fuzzy_counts), left + m.start(), left + m.end()))
    rows = [(t, w, e, n - int(ends[t] - words.counts[t]), a, b) for (t, w, n), (e, a, b) in sorted(found.items())]
    return words.counts, rows


def _phrase(notice: Notice, hashes: np.ndarray) -> bool:
    """Whether these words are the notice's own, without any error."""
    return np.array_equal(hashes, _hashes(notice.words))


@cache
def _hashes(phrase: str) -> np.ndarray:
    return word_hashes(pa.array([phrase]), ALPHANUMERIC).hashes


_FOUND = pa.list_(pa.struct([("label", pa.string()), ("notice", pa.string()), ("errors", pa.int32()), ("word", pa.int64()),
                             ("start", pa.int64()), ("end", pa.int64()), ("matched", pa.string())]))


def _scan(batches, keep: list[str], notices: tuple[Notice, ...]):
    for batch in text_slices(batches, "_text"):
        counts, rows = find_notices(batch.column("_text"), notices)
        found: list[list[dict]] = [[] for _ in range(batch.num_rows)]
        for text, which, errors, word, a, b in rows:
            raw = batch.column("_text")[text].as_buffer().to_pybytes()
            start = len(raw[:a].decode())
            matched = raw[a:b].decode(errors="replace")
            found[text].append({"label": notices[which].label, "notice": notices[which].words, "errors": errors,
                                "word": word, "start": start, "end": start + len(matched), "matched": matched})
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), pa.array(counts), pa.array(found, _FOUND)],
                                         [*keep, "n_words", "notices"])


def license_notices(docs: DataFrame, text_column: str = "text", notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """Add n_words and notices, an array of what was found in the whole text, to every row.

    A word is a run of letters, digits and characters beyond ASCII, in any case. Each entry has the label, the
    notice, its character errors, the number of its first word (from 0), its span in characters (end exclusive)
    and the matched text. Null and empty texts have no words and an empty array. Columns of ``docs`` that are
    called n_words or notices are replaced.
    """
    keep = [c for c in docs.columns if c not in ("n_words", "notices")]
    schema = ", ".join(f"`{n}` {t}" for n, t in docs.select(*keep).dtypes)
    return docs.select(*keep, F.col(text_column).alias("_text")).mapInArrow(
        partial(_scan, keep=keep, notices=notices),
        f"{schema}, n_words long, notices array<struct<label string, notice string, errors int, word long, "
        "start long, end long, matched string>>")
