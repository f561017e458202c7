"""An interpolated modified Kneser-Ney model of word trigrams, and the probabilities it gives to texts.

Counting: words are counted first and numbered by falling frequency, so that numbers are short. Then each task
merges the trigrams of its texts and Spark exchanges them by their middle word. A bucket so holds all that is known
of a pair of words as the end of trigrams, and of most pairs as the start of trigrams. Trigrams of very frequent
middle words are dealt out by their last two words instead, and what they say about the first two is summed up in
a second exchange, along with the facts of single words.
Scoring: workers map the model's files into memory and search them, so a worker reads only the pages that its texts
need, and the model may be larger than its memory. Nothing is pruned or capped; the model grows with the corpus.

Files lie in a folder that all workers share. A file is complete once it has its final name, and a task that
runs again writes the same content, so executors may be lost at any time.
"""

from __future__ import annotations

import tempfile
import uuid
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.llm import exchange
from ringledger.llm.words import mix, text_slices, word_hashes
from ringledger.session import scratch_path

#: Stand for the start and the end of a text.
BEGIN, END = (mix(np.array([n], np.uint64))[0] for n in (0xB0, 0xE0))
#: Of single words: different words before them. Of words and pairs as contexts: how often something follows, and the
#: longer n-grams they start that occur once, twice, and more often. Pairs count by the different words before them.
FACTS = ("before", "followed", "once", "twice", "often")
HALF, LOW = np.uint64(32), np.uint64(0xFFFFFFFF)


class NgramModel(NamedTuple):
    folder: str
    buckets: int
    frequent: tuple[int, ...]        #: numbers of the words whose trigrams are spread over all buckets
    tokens: int                      #: in the training texts, ends included
    words: int                       #: distinct ones
    bigrams: int
    trigrams: int
    discounts: tuple[float, ...]     #: for trigrams that occur once, twice, more often
    pair_discounts: tuple[float, ...]
    word_discounts: tuple[float, ...]
    spare: float                     #: share of all bigrams that the word discounts take


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words and the end of every text, and how many each text has."""
    words = word_hashes(texts)
    counts = words.counts + 1
    tokens = np.full(int(counts.sum()), END)
    inner = np.ones(len(tokens), bool)
    inner[np.cumsum(counts) - 1] = False
    tokens[inner] = words.hashes
    return tokens, counts


def _joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Two numbers below 2 ** 32 as one."""
    return first.astype(np.uint64) << HALF | second.astype(np.uint64)


def _places_of_pairs(pairs: np.ndarray, frequent: tuple[int, ...]) -> np.ndarray:
    """Hashes that deal out pairs by their first word, or as a whole where that is frequent."""
    return mix(np.where(np.isin(pairs >> HALF, np.array(frequent, np.uint64)), pairs, pairs >> HALF))


def _count_words(batches, buckets: int):
    for batch in text_slices(batches, "text"):
        tokens, counts = _tokens(batch.column("text"))
        words, copies = np.unique(np.append(tokens, np.full(len(counts), BEGIN)), return_counts=True)
        yield from exchange.to_buckets(words, buckets, {"word": words, "copies": copies.astype(np.uint32)}, exchange.packed)


def _number_words(table: pa.Table, folder: str, buckets: int, most: int) -> pa.Table:
    """Write a bucket's words with their numbers; return its sums, and the numbers of words that occur more than ``most`` times."""
    bucket = table.column("bucket")[0].as_py()
    words, group = np.unique(exchange.unpacked(table, "word", np.uint64), return_inverse=True)
    counts = np.bincount(group, exchange.unpacked(table, "copies", np.uint32)).astype(np.int64)
    numbers = np.empty(len(words), np.int64)
    numbers[np.argsort(-counts, kind="stable")] = np.arange(len(words)) * buckets + bucket + 1
    _write(folder, f"words-{bucket}", {"keys": words, "numbers": numbers.astype(np.uint32)} | _short("counts", counts))
    real = words != BEGIN
    return pa.table({"totals": pa.array([[int(counts[real].sum()), int(real.sum())]], pa.list_(pa.int64())),
                     "frequent": pa.array([numbers[counts > most]], pa.list_(pa.int64()))})


def _count(batches, folder: str, buckets: int, frequent: tuple[int, ...]):
    for batch in text_slices(batches, "text"):
        tokens, counts = _tokens(batch.column("text"))
        words, which = np.unique(np.append(tokens, BEGIN), return_inverse=True)
        numbers = _look_up(folder, buckets, "words", words, ["numbers"])[0][which]
        begins = np.cumsum(counts) - counts
        word, before = numbers[:-1], np.roll(numbers[:-1], 1)
        before[begins] = numbers[-1]
        first = np.roll(before, 1)
        first[begins] = numbers[-1]
        pairs, pair = np.unique(_joined(before, word), return_inverse=True)
        keys, copies = np.unique(_joined(pair, first), return_counts=True)
        pairs = pairs[keys >> HALF]
        yield from exchange.to_buckets(_places_of_pairs(pairs, frequent), buckets, {
            "before": (pairs >> HALF).astype(np.uint32), "word": pairs.astype(np.uint32), "first": keys.astype(np.uint32),
            "copies": copies.astype(np.uint32)}, exchange.packed)


def _counts_of_counts(values: np.ndarray) -> list[int]:
    return np.bincount(np.minimum(values, 5), minlength=6)[1:5].tolist()


def _short(name: str, counts: np.ndarray) -> dict[str, np.ndarray]:
    """Columns that hold counts in a byte each, and the few large ones apart."""
    large = np.flatnonzero(counts >= 255)
    return {name: np.minimum(counts, 255).astype(np.uint8), f"{name}_at": large, f"{name}_large": counts[large].astype(np.int64)}


def _narrow(values: np.ndarray) -> np.ndarray:
    """Numbers below 2 ** 32 in as few bytes each as the largest needs; the first byte tells how many."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    data = np.ascontiguousarray(values.astype("<u4")).view(np.uint8).reshape(-1, 4)[:, :width].ravel()
    return np.concatenate([np.array([width], np.uint8), data, np.zeros(4, np.uint8)])


def _take(column: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Values of a narrow column."""
    width = int(column[0])
    values = np.ndarray(((len(column) - 5) // width,), "<u4", column, 1, (width,))
    return (values[places] & np.uint32((1 << 8 * width) - 1)).astype(np.int64)


def _write(folder: str, name: str, arrays: dict[str, np.ndarray]) -> None:
    """Write arrays of any lengths as the one row of an Arrow file."""
    system, path = fs.FileSystem.from_uri(folder)
    row = pa.table({n: pa.LargeListArray.from_arrays(pa.array([0, len(a)], pa.int64()), pa.array(a)) for n, a in arrays.items()})
    with system.open_output_stream(part := f"{path}/{name}.{uuid.uuid4().hex}") as out, pa.ipc.new_file(out, row.schema) as file:
        file.write_table(row)
    system.move(part, f"{path}/{name}")


def _context_facts(context: np.ndarray, n: int, counts: np.ndarray) -> list[np.ndarray]:
    """All FACTS but the first of ``n`` contexts, from the one and the count of each longer n-gram."""
    return [np.bincount(context, counts, n), *(np.bincount(context[kind], minlength=n) for kind in (counts == 1, counts == 2, counts > 2))]


def _merge_trigrams(table: pa.Table, folder: str, buckets: int, frequent: tuple[int, ...]) -> pa.Table:
    """Write a bucket's trigrams below the pairs that end them; return what they say about words and contexts."""
    before, word, first, copies = (exchange.unpacked(table, n, np.uint32) for n in ("before", "word", "first", "copies"))
    pairs, pair = np.unique(_joined(before, word), return_inverse=True)
    keys, group = np.unique(_joined(pair, first), return_inverse=True)
    counts = np.bincount(group, copies).astype(np.int64)
    pair, first = (keys >> HALF).astype(np.int64), keys & LOW
    starts = np.searchsorted(pair, np.arange(len(pairs) + 1))
    middles, runs = np.unique(pairs >> HALF, return_index=True)
    _write(folder, f"trigrams-{table.column('bucket')[0].as_py()}", {
        "middles": middles.astype(np.uint32), "runs": np.append(runs, len(pairs)).astype(np.uint32),
        "words": _narrow(pairs & LOW), "starts": _narrow(starts), "firsts": _narrow(first)} | _short("counts", counts))

    contexts, context = np.unique(_joined(first, pairs[pair] >> HALF), return_inverse=True)
    of_contexts = np.stack([np.zeros(len(contexts)), *_context_facts(context, len(contexts), counts)])
    sent = _worth_storing(contexts, of_contexts[1]) | np.isin(contexts & LOW, np.array(frequent, np.uint64))
    different = np.diff(starts)  # words before each pair
    words, which = np.unique(np.concatenate([pairs & LOW, pairs >> HALF]), return_inverse=True)
    last, context = which[:len(pairs)], which[len(pairs):]
    of_words = np.stack([np.bincount(last, minlength=len(words)), *_context_facts(context, len(words), different)])
    names = np.concatenate([words, contexts[sent]])
    facts = np.concatenate([of_words, of_contexts[:, sent]], axis=1).astype(np.uint32)
    rows = pa.Table.from_batches(exchange.to_buckets(
        mix(names), buckets, {"name": names} | dict(zip(FACTS, facts, strict=True)), exchange.packed))
    summary = np.array([*_counts_of_counts(counts), len(keys), *_counts_of_counts(different), len(pairs)], np.int64)
    return rows.append_column("summary", pa.array([summary.tobytes()] + [b""] * (rows.num_rows - 1), pa.binary()))


def _worth_storing(names: np.ndarray, followed: np.ndarray) -> np.ndarray:
    """Words, and pairs that something follows more than once.

    Any other pair that ends a trigram is followed once. Only the two marks before a text end none; they are equal.
    """
    return (followed > 1) | (names >> HALF == 0) | (names >> HALF == names & LOW)


def _merge_facts(table: pa.Table, folder: str) -> pa.Table:
    """Write the facts of a bucket's words and contexts; return its sums."""
    names, group = np.unique(exchange.unpacked(table, "name", np.uint64), return_inverse=True)
    facts = {f: np.bincount(group, exchange.unpacked(table, f, np.uint32)).astype(np.int64) for f in FACTS}
    before = facts["before"]
    stored = np.flatnonzero(_worth_storing(names, facts["followed"]))
    keys = mix(names[stored])
    order = np.argsort(keys)
    columns = {"keys": keys[order]}
    for f in FACTS:
        columns |= _short(f, facts[f][stored][order])
    _write(folder, f"facts-{table.column('bucket')[0].as_py()}", columns)
    summaries = [np.frombuffer(v, np.int64) for v in table.column("summary").to_pylist() if v]
    totals = [*_counts_of_counts(before), int((before > 2).sum()), *np.sum([np.zeros(10, np.int64), *summaries], axis=0).tolist()]
    return pa.table({"totals": pa.array([totals], pa.list_(pa.int64()))})


def _discounts(n: list[int]) -> tuple[float, ...]:
    """Modified Kneser-Ney discounts from how many n-grams occur one to four times."""
    if min(n[:3]) == 0:
        return 0.5, 1.0, 1.5
    y = n[0] / (n[0] + 2 * n[1])
    return tuple(min(max(i - (i + 1) * y * n[i] / n[i - 1], 0.0), float(i)) for i in (1, 2, 3))


def train_ngram_model(docs: DataFrame, text_column: str = "text") -> NgramModel:
    """Count the trigrams of every whole text. Null texts are left out; an empty one is an end alone.

    The model's files go into a new folder under the one named by spark.checkpoint.dir.
    """
    spark = docs.sparkSession
    folder = scratch_path(spark, "ngram-model")
    folder = folder if ":/" in folder else f"file://{folder}"
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path)
    texts = docs.where(F.col(text_column).isNotNull()).select(F.col(text_column).alias("text"))
    bytes_of_text = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    buckets = exchange.bucket_count(bytes_of_text // 3, int(spark.conf.get("spark.sql.shuffle.partitions")))
    most = bytes_of_text // (16 * buckets)  # about a third of a bucket's share
    words = texts.mapInArrow(partial(_count_words, buckets=buckets), exchange.schema_of(["word", "copies"]))
    numbered = words.groupBy("bucket").applyInArrow(
        lambda table: _number_words(table, folder, buckets, most), "totals array<bigint>, frequent array<bigint>").collect()
    tokens, distinct = np.sum([np.zeros(2, np.int64), *(r["totals"] for r in numbered)], axis=0).tolist()
    frequent = tuple(sorted(n for r in numbered for n in r["frequent"]))
    counted = texts.mapInArrow(partial(_count, folder=folder, buckets=buckets, frequent=frequent),
                               exchange.schema_of(["before", "word", "first", "copies"]))
    facts = counted.groupBy("bucket").applyInArrow(
        lambda table: _merge_trigrams(table, folder, buckets, frequent), exchange.schema_of(["name", *FACTS, "summary"]))
    totals = [r[0] for r in facts.groupBy("bucket").applyInArrow(
        lambda table: _merge_facts(table, folder), "totals array<bigint>").collect()]
    sums = np.sum([np.zeros(15, np.int64), *totals], axis=0).tolist()
    word_discounts, bigrams = _discounts(sums[:4]), sums[14]
    taken = sum(d * n for d, n in zip(word_discounts, (sums[0], sums[1], sums[4]), strict=True))
    return NgramModel(folder, buckets, frequent, tokens=tokens, words=distinct, bigrams=bigrams, trigrams=sums[9],
                      discounts=_discounts(sums[5:9]), pair_discounts=_discounts(sums[10:14]), word_discounts=word_discounts,
                      spare=taken / bigrams if bigrams else 1.0)


@cache
def _mapped(folder: str, name: str) -> dict[str, np.ndarray]:
    """The arrays of a file, mapped into memory; a file in a remote store is copied to a nameless local one first."""
    system, path = fs.FileSystem.from_uri(folder)
    if not system.get_file_info(f"{path}/{name}").size:
        return {}
    if isinstance(system, fs.LocalFileSystem):
        data = np.memmap(f"{path}/{name}", np.uint8, "r")
    else:
        with tempfile.TemporaryFile() as copy, system.open_input_stream(f"{path}/{name}") as source:
            while part := source.read(1 << 24):
                copy.write(part)
            copy.flush()
            data = np.memmap(copy, np.uint8, "r")
    row = pa.ipc.open_file(pa.py_buffer(data)).get_batch(0)
    return {n: row.column(n).values.to_numpy() for n in row.schema.names}


def _values(file: dict[str, np.ndarray], name: str, places: np.ndarray) -> np.ndarray:
    """Values of a column, with the large ones where it is short."""
    found = file[name][places].astype(np.int64)
    if f"{name}_at" in file:
        large = np.flatnonzero(found == 255)
        found[large] = file[f"{name}_large"][np.searchsorted(file[f"{name}_at"], places[large])]
    return found


def _by_bucket(keys: np.ndarray, buckets: int):
    """Each bucket with the places of its keys."""
    bucket = (keys >> HALF) * np.uint64(buckets) >> HALF
    order = np.argsort(bucket, kind="stable")
    bounds = np.searchsorted(bucket[order], np.arange(buckets + 1))
    for i in np.flatnonzero(np.diff(bounds)).tolist():
        yield i, order[bounds[i]:bounds[i + 1]]


def _look_up(folder: str, buckets: int, kind: str, keys: np.ndarray, columns: list[str]) -> np.ndarray:
    """A row of values for each column; 0 for a key that the model doesn't have."""
    found = np.zeros((len(columns), len(keys)), np.int64)
    for i, part in _by_bucket(keys, buckets):
        if file := _mapped(folder, f"{kind}-{i}"):
            part = part[np.argsort(keys[part])]  # neighbours share pages
            place = np.minimum(np.searchsorted(file["keys"], keys[part]), len(file["keys"]) - 1)
            known = file["keys"][place] == keys[part]
            for values, column in zip(found, columns, strict=True):
                values[part[known]] = _values(file, column, place[known])
    return found


def _find(column: np.ndarray, low: np.ndarray, high: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Search each wanted value in its own sorted run of a narrow column: which are there, and their places."""
    at, end = low.astype(np.int64), high.astype(np.int64)
    left = np.flatnonzero(at < end)
    while len(left):
        middle = (at[left] + end[left]) // 2
        less = _take(column, middle) < wanted[left]
        at[left[less]], end[left[~less]] = middle[less] + 1, middle[~less]
        left = left[at[left] < end[left]]
    there = np.flatnonzero(at < high)
    there = there[_take(column, at[there]) == wanted[there]]
    return there, at[there]


def _ends(model: NgramModel, pairs: np.ndarray, pair: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many different words stand before each pair, and how often ``first`` before ``pair`` (a place in ``pairs``)."""
    different, together = np.zeros(len(pairs), np.int64), np.zeros(len(pair), np.int64)
    start = np.zeros(len(pairs), np.int64)
    keys = _places_of_pairs(pairs, model.frequent)
    for i, part in _by_bucket(keys, model.buckets):
        if file := _mapped(model.folder, f"trigrams-{i}"):
            middle = pairs[part] >> HALF
            run = np.minimum(np.searchsorted(file["middles"], middle.astype(np.uint32)), len(file["middles"]) - 1)
            known = file["middles"][run] == middle
            part, run = part[known], run[known]
            there, at = _find(file["words"], file["runs"][run], file["runs"][run + 1], (pairs[part] & LOW).astype(np.int64))
            start[part[there]] = _take(file["starts"], at)
            different[part[there]] = _take(file["starts"], at + 1) - start[part[there]]
    for i, part in _by_bucket(keys[pair], model.buckets):
        if file := _mapped(model.folder, f"trigrams-{i}"):
            low = start[pair[part]]
            there, at = _find(file["firsts"], low, low + different[pair[part]], first[part])
            together[part[there]] = _values(file, "counts", at)
    return different, together


def _interpolated(n: np.ndarray, facts: dict[str, np.ndarray], context: np.ndarray, discounts: tuple[float, ...],
                  shorter: np.ndarray) -> np.ndarray:
    """Chances of n-grams counted ``n`` times after their contexts, interpolated with those of the shorter ones."""
    followed = facts["followed"][context]
    left = sum(d * facts[f][context] for d, f in zip(discounts, ("once", "twice", "often"), strict=True))
    total = np.maximum(followed, 1)
    return (n - np.array([0.0, *discounts])[np.minimum(n, 3)]) / total + np.where(followed > 0, left / total, 1.0) * shorter


def _score(batches, model: NgramModel, keep: list[str]):
    word_discount = np.array([0.0, *model.word_discounts])
    for batch in text_slices(batches, "_text", 8 << 20):
        tokens, counts = _tokens(batch.column("_text"))
        words, which = np.unique(np.append(tokens, BEGIN), return_inverse=True)
        numbers, known = _look_up(model.folder, model.buckets, "words", words, ["numbers", "counts"])
        facts = dict(zip(FACTS, _look_up(model.folder, model.buckets, "facts", mix(numbers.astype(np.uint64)), FACTS), strict=True))
        ends = np.cumsum(counts)
        begins = ends - counts
        word, before = which[:-1], np.roll(which[:-1], 1)
        before[begins] = which[-1]
        # Every pair of neighbours, and the two marks before a text; each is the context of the next word.
        pairs, pair = np.unique(_joined(np.append(before, which[-1]), which), return_inverse=True)
        context = np.roll(pair[:-1], 1)
        context[begins] = pair[-1]
        triples, triple = np.unique(_joined(context, pair[:-1]), return_inverse=True)
        context, pair = (triples >> HALF).astype(np.int64), (triples & LOW).astype(np.int64)
        before, word = (pairs >> HALF).astype(np.int64), (pairs & LOW).astype(np.int64)
        names = _joined(numbers[before], numbers[word])
        different, together = _ends(model, names, pair, numbers[before[context]])
        stored = mix(np.where(numbers[before] > 0, names, 0))  # a pair after an unknown word would look like a word
        pair_facts = dict(zip(FACTS, _look_up(model.folder, model.buckets, "facts", stored, FACTS), strict=True))
        once = (pair_facts["followed"] == 0) & (different > 0)
        pair_facts["followed"][once] = pair_facts["once"][once] = 1
        # Single words by the number of different words before them, interpolated with an even distribution
        # over all words and one unknown word.
        n = facts["before"]
        single = (n - word_discount[np.minimum(n, 3)]) / max(model.bigrams, 1) + model.spare / (model.words + 1)
        chance = _interpolated(different, facts, before, model.pair_discounts, single[word])
        chance = _interpolated(together, pair_facts, context, model.discounts, chance[pair])
        seen = known[which[:-1]]
        base = np.log10((seen + 1) / (model.tokens + model.words + 1))
        columns = [pa.array(counts), pa.array(np.add.reduceat((seen > 0).astype(np.int64), begins)),
                   pa.array(np.add.reduceat(base, begins)), pa.array(np.add.reduceat(np.log10(chance)[triple], begins))]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), *columns],
                                         [*keep, "n_tokens", "n_known", "base_score", "score"])


def score_texts(docs: DataFrame, model: NgramModel, text_column: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Score every whole text. Adds to the columns ``keep`` (default: all):

    n_tokens (words in lower case, and one end), n_known (those seen in training), base_score (log10
    probability by single words with one added to each count) and score (by the model). The perplexity is
    10 ** (-score / n_tokens). A null text counts as empty.
    """
    added = ("n_tokens", "n_known", "base_score", "score")
    keep = [c for c in (docs.columns if keep is None else keep) if c not in added]
    schema = "".join(f"`{n}` {t}, " for n, t in docs.select(*keep).dtypes)
    return docs.select(*keep, F.col(text_column).alias("_text")).mapInArrow(
        partial(_score, model=model, keep=keep), f"{schema}n_tokens long, n_known long, base_score double, score double")
