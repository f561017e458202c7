"""Find documents that hold test items of benchmarks, also as edited or paraphrased copies.

Smith-Waterman alignment of words scores how much of an item a passage holds. Pairs of neighbouring
words tell where to align: every error parts at most one pair run from the next, so an alignment that
scores n has n - 1 pairs of the item at least, and a passage with fewer can be left out unseen.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.llm.words import ALPHANUMERIC, sequence_hashes, text_slices, word_hashes

#: The least score of a passage in words, however short the item.
LEAST_WORDS = 3
#: Pairs that more places of the items share than this are looked up only where an item needs them.
COMMON = 100
#: Words of test items that one pass over the corpus looks for; more items take more passes.
PASS_WORDS = 2_000_000


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Smith-Waterman alignment of words: 1 for a match, -1 for another word, one left out or put in.

    Returns the best score and the span of ``passage`` from the first aligned word to the last.
    """
    n = len(passage)
    steps = np.arange(n + 1)
    score, begin = np.zeros(n + 1, np.int64), steps.copy()
    best = (0, 0, 0)
    for word in item:
        match = np.where(passage == word, 1, -1)
        diagonal, above = score[:-1] + match, score[1:] - 1
        row, origin = np.zeros(n + 1, np.int64), steps.copy()
        row[1:] = np.maximum(np.maximum(diagonal, above), 0)
        origin[1:] = np.where(row[1:] == 0, steps[1:], np.where(diagonal >= above, begin[:-1], begin[1:]))
        lifted = row + steps  # leaving out words of the passage costs one each
        source = np.maximum.accumulate(np.where(lifted == np.maximum.accumulate(lifted), steps, 0))
        moved = lifted[source] - steps
        origin = np.where(moved > row, origin[source], origin)
        score, begin = np.maximum(moved, row), origin
        top = int(score.argmax())
        if score[top] > best[0]:
            best = (int(score[top]), int(begin[top]), top)
    return best


def _pairs(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of neighbouring words within texts, with their text and place in it."""
    values = sequence_hashes(hashes, 2)
    ends = np.cumsum(counts)
    text = np.searchsorted(ends, np.arange(len(values)), "right")
    at = np.flatnonzero(np.arange(len(values)) + 2 <= ends[text])
    return values[at], text[at], at - (ends - counts)[text[at]]


def choose_seeds(values: np.ndarray, item: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mark the pairs to look up, and tell how many of them a passage with each item's wanted score has at least.

    An item may do without its most common pairs, up to half of those that a passage must have: each one
    left out lowers the number by one, so no passage is lost.
    """
    _, kind, copies = np.unique(values, return_inverse=True, return_counts=True)
    shared = copies[kind]
    order = np.lexsort((-shared, item))
    rank = np.arange(len(order)) - np.searchsorted(item[order], item[order])
    chosen = np.ones(len(values), bool)
    chosen[order] = (shared[order] <= COMMON) | (rank >= (wanted[item[order]] - 1) // 2)
    return chosen, wanted - 1 - np.bincount(item[~chosen], minlength=len(wanted))


def _matches(batches, items: list, hashes: np.ndarray, bounds: np.ndarray, seeds: np.ndarray,
             seed_item: np.ndarray, wanted: np.ndarray, enough: np.ndarray):
    """seeds: sorted, with the item of each; wanted and enough: the least score and number of seeds by item."""
    reach = 2 * np.diff(bounds) - wanted  # words of the longest passage with that score
    for batch in text_slices(batches, "text", 4 << 20):
        words = word_hashes(batch.column("text"), ALPHANUMERIC)
        values, text, place = _pairs(words.hashes, words.counts)
        low, high = np.searchsorted(seeds, values, "left"), np.searchsorted(seeds, values, "right")
        hit = np.flatnonzero(high > low)
        several = (high - low)[hit]
        which = np.arange(several.sum()) + np.repeat(low[hit] - np.cumsum(several) + several, several)
        hit = np.repeat(hit, several)
        text, item, place = text[hit], seed_item[which], place[hit]
        order = np.lexsort((place, item, text))
        text, item, place = text[order], item[order], place[order]
        new = np.ones(len(text), bool)  # a pair may stand in an item twice
        new[1:] = (np.diff(text) != 0) | (np.diff(item) != 0) | (np.diff(place) != 0)
        text, item, place = text[new], item[new], place[new]
        last = np.arange(len(text)) + enough[item] - 1
        first = np.flatnonzero(last < len(text))
        last = last[first]
        near = ((text[first] == text[last]) & (item[first] == item[last])
                & (place[last] - place[first] + 2 <= reach[item[first]]))
        first, last = first[near], last[near]
        text, item = text[first], item[first]
        left = np.maximum(place[last] + 2 - reach[item], 0)
        right = np.minimum(place[first] + reach[item], words.counts[text])
        new = np.ones(len(text), bool)
        new[1:] = (np.diff(text) != 0) | (np.diff(item) != 0) | (left[1:] > right[:-1])
        starts = np.flatnonzero(new)
        ends = np.append(starts[1:], len(text))[:len(starts)]
        begins = np.cumsum(words.counts) - words.counts
        best: dict[tuple[int, int], tuple] = {}
        for a, b in zip(starts.tolist(), ends.tolist(), strict=True):
            t, i, begin = int(text[a]), int(item[a]), int(left[a])
            target = hashes[bounds[i]:bounds[i + 1]]
            score, x, y = align(target, words.hashes[begins[t] + begin:begins[t] + int(right[b - 1])])
            if score >= wanted[i] and score / len(target) > best.get((t, i), (0,))[0]:
                best[t, i] = (score / len(target), begin + x, begin + y)
        rows = sorted(best.items())
        starts_of, ends_of = words.starts, words.ends
        doc, raw = batch.column("doc_id"), batch.column("text")
        passages = [raw[t].as_buffer()[int(starts_of[begins[t] + x]):int(ends_of[begins[t] + y - 1])].to_pybytes().decode()
                    for (t, _), (_, x, y) in rows]
        yield pa.RecordBatch.from_pydict({
            "doc_id": pa.array([doc[t].as_py() for (t, _), _ in rows], pa.int64()),
            "item_id": pa.array([str(items[i]) for (_, i), _ in rows], pa.string()),
            "score": pa.array([s for _, (s, _, _) in rows], pa.float64()),
            "first_word": pa.array([x for _, (_, x, _) in rows], pa.int64()),
            "n_words": pa.array([y - x for _, (_, x, y) in rows], pa.int64()),
            "passage": pa.array(passages, pa.string())})


def contaminated_passages(docs: DataFrame, benchmark: DataFrame, least: float = 0.5) -> DataFrame:
    """Passages of ``docs`` (doc_id, text) that copy items of ``benchmark`` (item_id, text).

    Returns doc_id, item_id (as text), score (1 for a whole exact copy; every word changed, left out or put in
    costs), first_word and n_words of the passage in the document, and the passage. One row for each document
    and item with a score of ``least`` or more, and of three words or more. Words are letters and digits in any
    case. Null and empty texts, and items of fewer than three words, match nothing; repeated rows of ``docs`` are reported each.

    The items are a stated set that every document is held against: they are taken in passes of a bounded
    number of words, so only that much is sent to the tasks.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("text is not null")
    schema = "doc_id long, item_id string, score double, first_word long, n_words long, passage string"
    items = benchmark.where("text is not null").select("item_id", "text").distinct()
    size = items.agg(F.coalesce(F.sum(F.size(F.split("text", r"\s+"))), F.lit(0))).first()[0]
    passes = -(-size // PASS_WORDS)
    result = spark.createDataFrame([], schema)
    for i in range(passes):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == i).orderBy("item_id", "text").collect()
        words = word_hashes(pa.array([r.text for r in part], pa.string()), ALPHANUMERIC)
        values, item, _ = _pairs(words.hashes, words.counts)
        if not len(values):
            continue
        wanted = np.maximum(np.ceil(least * words.counts - 1e-9).astype(np.int64), LEAST_WORDS)
        chosen, enough = choose_seeds(values, item, wanted)
        order = np.flatnonzero(chosen)[np.argsort(values[chosen], kind="stable")]
        found = texts.mapInArrow(partial(
            _matches, items=[r.item_id for r in part], hashes=words.hashes, bounds=np.append(0, np.cumsum(words.counts)),
            seeds=values[order], seed_item=item[order], wanted=wanted, enough=enough), schema)
        result = found if passes == 1 else result.unionAll(found)
    return result
