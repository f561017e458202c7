"""Tokenize documents and pack them into training sequences of a fixed length, by best-two-fit.

A sequence is filled greedily: the longest unpacked piece first, then the longest that still fits.
Then its smallest piece gives way to two unpacked pieces, if together they fill the widened gap more
tightly. Which pieces go together depends on their lengths alone, so the plan is made from the number
of pieces of each length, a table no longer than the sequence length however large the corpus is. A
sequence's pattern is applied as often as the counts allow. Tasks then look up the place of every
piece by its length and its number among the pieces of that length.
"""

from __future__ import annotations

import os
from bisect import bisect_right
from collections import Counter
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.llm.components import staged
from ringledger.llm.numbering import numbered
from ringledger.llm.words import text_slices

#: Characters of distinct words whose ids a worker remembers; it forgets them all beyond that.
REMEMBERED_CHARACTERS = 8_000_000
#: A control character that stands between words which are encoded together, and how many those are.
SEPARATOR, TOGETHER = "\x01", 50


class WordIds:
    """Token ids of blank-separated words as little-endian 32-bit integers, remembered by word.

    Right for tokenizers that drop white space, never join words across blanks, and give a control character an
    id of its own.
    """

    def __init__(self, tokenizer: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.separator, = self.tokenizer.encode(SEPARATOR, add_special_tokens=False).ids
        self.known: dict[str, bytes] = {}
        self.characters = 0

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text; words that are new to the worker are encoded once for all texts."""
        split = [text.replace("\n", " ").split(" ") for text in texts]
        new = set().union(*split).difference(self.known)
        if self.characters > REMEMBERED_CHARACTERS:
            self.known.clear()
            self.characters, new = 0, set().union(*split)
        self._learn([w for w in new if SEPARATOR not in w], TOGETHER)
        self._learn([w for w in new if SEPARATOR in w], 1)
        self.characters += sum(map(len, new))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def _learn(self, words: list[str], together: int) -> None:
        lines = [words[i:i + together] for i in range(0, len(words), together)]
        found = self.tokenizer.encode_batch_fast([f" {SEPARATOR} ".join(line) for line in lines], add_special_tokens=False)
        for line, encoding in zip(lines, found, strict=True):
            ids = np.array(encoding.ids, "<u4")
            cuts = np.flatnonzero(ids == self.separator).tolist() if together > 1 else []
            data = ids.tobytes()
            self.known.update((w, data[4 * a + 4:4 * b]) for w, a, b in zip(line, [-1, *cuts], [*cuts, len(ids)], strict=True))


_READY: dict[int, WordIds] = {}


def _pieces(batches, tokenizer: str, capacity: int, end_id: int, keep_ids: bool):
    key = hash(tokenizer)
    if key not in _READY:
        _READY.clear()
        _READY[key] = WordIds(tokenizer)
    encode, end = _READY[key].encode, np.array([end_id], "<u4").tobytes()
    for batch in text_slices(batches, "text", 4 << 20):
        rows = []
        texts = [text or "" for text in batch.column("text").to_pylist()]
        for doc, ids in zip(batch.column("doc_id").to_pylist(), encode(texts), strict=True):
            ids += end
            for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                part = ids[at:at + 4 * capacity]
                rows.append((doc, piece, at // 4, len(part) // 4, crc32(part), part if keep_ids else None))
        columns = list(zip(*rows, strict=True))
        types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
        names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
        yield pa.RecordBatch.from_arrays(arrays[:5 + keep_ids], names[:5 + keep_ids])


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0,
                 keep_ids: bool = False) -> DataFrame:
    """Token ids of every whole text and an end id, cut into pieces only where longer than ``capacity``.

    Returns doc_id, piece (from 0), start (ids of the document before it), length and ids_crc32 (of the
    ids as little-endian 32-bit integers); with ``keep_ids`` also these bytes. A null text counts as empty
    and has the end id alone. ``tokenizer_file`` is read here and sent to the tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * keep_ids
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        partial(_pieces, tokenizer=tokenizer, capacity=capacity, end_id=end_id, keep_ids=keep_ids), schema)


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Pack pieces, given as how many there are of each length.

    Returns rows (length, first, uses, offset, sequence): the pieces of this length numbered from
    ``first`` on, up to the next row's, go into the sequences from ``sequence`` on, ``uses`` into each,
    side by side from ``offset``.
    """
    left = {n: c for n, c in counts.items() if c > 0}
    lengths = sorted(left)
    taken: Counter[int] = Counter()
    rows, sequence = [], 0
    while lengths:
        used: Counter[int] = Counter()
        gap, limit = capacity, len(lengths)
        while limit := bisect_right(lengths, gap, 0, limit):
            n = lengths[limit - 1]
            used[n] = min(left[n], gap // n)
            gap -= n * used[n]
            limit -= 1
        smallest = min(used)
        if gap and (pair := _tighter_pair(lengths, left, used, smallest + gap, smallest)):
            used[smallest] -= 1
            used.update(pair)
        used = +used
        times = min(left[n] // k for n, k in used.items())
        offset = 0
        for n, k in used.items():
            rows.append((n, taken[n], k, offset, sequence))
            offset += n * k
            taken[n] += k * times
            left[n] -= k * times
            if not left[n]:
                lengths.remove(n)
        sequence += times
    return rows


def _tighter_pair(lengths: list[int], left: dict, used: Counter, room: int, least: int) -> tuple[int, int] | None:
    """Two unpacked lengths with the largest sum that fits ``room`` and is above ``least``."""
    best, pair = least, None
    free = [n for n in lengths[:bisect_right(lengths, room)] if left[n] > used[n]]
    low, high = 0, len(free) - 1
    while low <= high:
        x, y = free[low], free[high]
        if x + y > room:
            high -= 1
            continue
        if x + y > best and (low < high or left[x] - used[x] > 1):
            best, pair = x + y, (x, y)
        low += 1
    return pair


def _places(batches, plan: np.ndarray):
    """Look up each piece's sequence and offset. plan: rows sorted by length and first number."""
    keys = (plan[:, 0] << 44) + plan[:, 1]
    for batch in batches:
        length, number = (batch.column(c).to_numpy() for c in ("length", "_number"))
        row = plan[np.searchsorted(keys, (length << 44) + number, side="right") - 1]
        nth = number - row[:, 1]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in batch.schema.names if c != "_number"),
             pa.array(row[:, 4] + nth // row[:, 2]), pa.array(row[:, 3] + nth % row[:, 2] * length)],
            [*(c for c in batch.schema.names if c != "_number"), "sequence_id", "offset"])


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add sequence_id and offset to a table of pieces (doc_id, piece, start, length, ... ).

    Every piece is placed, whole and once; a sequence's pieces lie side by side from offset 0 and hold
    ``capacity`` ids at most. ``pieces`` is read twice, so pass a stored table.
    """
    counts = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}
    if not counts:
        return pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")})
    plan = np.array(sorted(plan_sequences(counts, capacity)), np.int64)
    order = [c for c in ("doc_id", "piece", "start", "ids_crc32") if c in pieces.columns]
    dealt = numbered(pieces, "length", order, sum(counts.values()), "_number").select(*pieces.columns, "_number")
    schema = ", ".join(f"`{n}` {t}" for n, t in pieces.dtypes) + ", sequence_id long, offset long"
    return dealt.mapInArrow(partial(_places, plan=plan), schema)


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, keep_ids: bool = False) -> DataFrame:
    """Tokenize and pack a corpus: its pieces with the sequence and offset of each.

    Needs the columns doc_id and text; repeated rows are packed as often as they come, a null doc_id stays
    null, and an empty table gives an empty one.
    """
    return pack_pieces(staged(token_pieces(docs, tokenizer_file, capacity, keep_ids=keep_ids), "pieces"), capacity)


def sequence_ids(packed: DataFrame) -> DataFrame:
    """The token ids of each sequence, from pieces packed with ``keep_ids``: sequence_id, length, ids binary."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b"").cast("binary"), lambda x, y: F.concat(x, y["ids"]))
    return packed.groupBy("sequence_id").agg(F.sum("length").alias("length"), joined.alias("ids"))
