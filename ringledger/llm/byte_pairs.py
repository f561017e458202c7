"""Encode texts with a byte-level BPE vocabulary, and decode token ids back to text.

A word starts as a doubly linked list of its bytes. A priority queue holds the rank and place of every
neighbouring pair that the vocabulary can merge; the lowest rank goes first, and entries whose pair has
changed since are skipped when they come up. Words repeat, so a worker remembers the ids of those it met.
Ids are decoded by joining their vocabulary strings.
"""

from __future__ import annotations

import json
import unicodedata
from functools import partial
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from ringledger.llm.words import text_slices

#: How byte-level vocabularies split a text: clitics, letters, digits and marks with one blank before, blanks.
WORDS = regex.compile(r"'(?:[stmd]|re|ve|ll)| ?(?:\p{L}+|\p{N}+|[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+")
#: Characters of distinct words whose ids a worker remembers; it forgets them all beyond that.
REMEMBERED_CHARACTERS = 2_000_000
_PLACE = (1 << 40) - 1


def byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in the vocabulary: printable Latin-1 for itself, then U+0100 and on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairs:
    """A byte-level BPE vocabulary from the text of a tokenizer's JSON file."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        model, splitter = parts["model"], parts["pre_tokenizer"]
        marks = parts.get("added_tokens") or []
        if (model["type"], splitter["type"], splitter["add_prefix_space"], parts["normalizer"]) != ("BPE", "ByteLevel", False, None):
            raise ValueError("needs a byte-level BPE vocabulary without normalizer and prefix space")
        if model.get("ignore_merges") or any(m["single_word"] or m["lstrip"] or m["rstrip"] for m in marks):
            raise ValueError("words taken whole and added tokens that take in their surroundings are not supported")
        letters, ids = byte_letters(), model["vocab"]
        self.strings = {i: bytes(map(letters.__getitem__, s)) for s, i in ids.items()}
        self.bytes = [ids[letter] for letter, _ in sorted(letters.items(), key=lambda x: x[1])]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.ranks = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(merges)}
        self.merged = [ids[a + b] for a, b in merges]
        self.marks = {m["content"]: m["id"] for m in marks}
        self.strings |= {i: s.encode() for s, i in self.marks.items()}
        found = "|".join(map(regex.escape, sorted(self.marks, key=len, reverse=True)))
        self.mark = regex.compile(f"({found})") if found else None
        self.definition, self.splitter = definition, None
        self.known: dict[str, bytes] = {}
        self.characters = 0

    def merge(self, word: bytes) -> list[int]:
        """The token ids of one word."""
        ids = [self.bytes[b] for b in word]
        ranks, merged, end = self.ranks, self.merged, len(ids)
        after, before = list(range(1, end + 1)), list(range(-1, end))
        queue = [rank << 40 | i for i, pair in enumerate(zip(ids, ids[1:])) if (rank := ranks.get(pair)) is not None]
        heapify(queue)
        while queue:
            entry = heappop(queue)
            left, rank = entry & _PLACE, entry >> 40
            right = after[left]
            if right >= end or ranks.get((ids[left], ids[right])) != rank:
                continue
            ids[left], ids[right] = merged[rank], -1
            after[left] = right = after[right]
            if right < end:
                before[right] = left
                if (rank := ranks.get((ids[left], ids[right]))) is not None:
                    heappush(queue, rank << 40 | left)
            if (first := before[left]) >= 0 and (rank := ranks.get((ids[first], ids[left]))) is not None:
                heappush(queue, rank << 40 | first)
        return [i for i in ids if i >= 0]

    def _split(self, text: str) -> list[str]:
        """Words of a text. Characters newer than Python's tables may be classed otherwise by the vocabulary's library."""
        if text.isascii() or all(unicodedata.category(c) != "Cn" for c in set(text)):
            return WORDS.findall(text)
        if self.splitter is None:
            from tokenizers import Tokenizer
            self.splitter = Tokenizer.from_str(self.definition).pre_tokenizer
        return [text[a:b] for _, (a, b) in self.splitter.pre_tokenize_str(text)]

    def encode(self, text: str) -> bytes:
        """Token ids of a text as 32-bit integers. An added token's string counts as that token."""
        if self.mark and len(parts := self.mark.split(text)) > 1:
            return b"".join(np.int32(self.marks[p]).tobytes() if i % 2 else self.encode(p) for i, p in enumerate(parts))
        words = self._split(text)
        if self.characters > REMEMBERED_CHARACTERS:
            self.known.clear()
            self.characters = 0
        for word in set(words).difference(self.known):
            self.known[word] = np.array(self.merge(word.encode()), np.int32).tobytes()
            self.characters += len(word)
        return b"".join(map(self.known.__getitem__, words))

    def decode(self, ids: list[int]) -> str:
        """The text of token ids. Unknown ids are skipped; bytes that form no character become U+FFFD."""
        return b"".join([self.strings.get(i, b"") for i in ids]).decode(errors="replace")


_READY: dict[str, BytePairs] = {}


def _vocabulary(definition: str) -> BytePairs:
    """The vocabulary with this worker's remembered words."""
    if definition not in _READY:
        _READY.clear()
        _READY[definition] = BytePairs(definition)
    return _READY[definition]


def _encoded(batches, definition: str):
    encode = _vocabulary(definition).encode
    for batch in text_slices(batches, "text", 4 << 20):
        found = [encode(text.as_py() or "") for text in batch.column("text")]
        offsets = np.cumsum([0, *map(len, found)]) // 4
        ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids], ["doc_id", "ids"])


def _decoded(batches, definition: str):
    decode = _vocabulary(definition).decode
    for batch in batches:
        texts = pa.array([decode(ids.values.to_numpy().tolist() if ids.is_valid else []) for ids in batch.column("ids")], pa.string())
        yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, "text"])


def _read(vocabulary_file: str) -> str:
    with open(vocabulary_file, encoding="utf-8") as file:
        return file.read()


def encode_texts(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """Token ids of every whole text: doc_id and ids, an array of integers.

    A null or empty text has no ids. Rows stay as often as they come, with null ids of documents; columns
    but doc_id and text are left out. The file is read here and sent to the tasks.
    """
    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, ids array<int>"
    return docs.select("doc_id", "text").mapInArrow(partial(_encoded, definition=_read(vocabulary_file)), schema)


def decode_ids(encoded: DataFrame, vocabulary_file: str) -> DataFrame:
    """Add the text that the ids stand for to a table with doc_id and ids. No ids give an empty text."""
    schema = f"doc_id {dict(encoded.dtypes)['doc_id']}, ids array<int>, text string"
    return encoded.select("doc_id", "ids").mapInArrow(partial(_decoded, definition=_read(vocabulary_file)), schema)
