"""Exact join of documents whose sets of word shingles are alike, by parity sketches.

A set's sketch is a row of parity words. Every shingle belongs to one word, chosen by its hash, and
toggles a fixed half of that word's 64 bits, so a shingle that only one of two sets holds changes one
word at most: the number of words that differ is never above the sets' symmetric difference. Sets
with a Jaccard similarity of t differ in at most (1 - t) / (1 + t) * (|A| + |B|) shingles. By the
pigeonhole principle two such sets agree on one of their first d + 1 words, d being that bound, and
a join on those words finds every pair. Candidates are then verified on the whole shingle sets.

- Size bands: the sketch's width follows the set's size in powers of two. A set that a partner of the
  next band can match is sketched for that band too.
- Words that hold a frequent shingle (found by counting the whole corpus) come last in the order of
  words, so passages that many documents share do not make candidates of them all. The order does not
  affect which pairs are found.
- Documents with equal sets count as one. Groups of copies are first compared with their most central
  member; only members that this leaves in different components are compared with each other, in tiles.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.llm import exchange
from ringledger.llm.components import connected_components, staged
from ringledger.llm.words import distinct_by_text, mix, shingles, text_slices, word_hashes

#: A shingle is frequent if so many documents of some slice of the corpus hold it.
FREQUENT_COPIES = 3
#: So many frequent shingles, the most frequent ones, are sent to the tasks (8 bytes each).
FREQUENT_KEPT = 1 << 18
#: Bytes of text that a task works on at once; its arrays take some twenty times as much.
SLICE = 5 << 20


def _sets(batch: pa.RecordBatch, length: int):
    """Shingle sets of a batch: sorted hashes, set sizes and a hash that names each set."""
    values, sizes = distinct_by_text(*shingles(word_hashes(batch.column("text")), length))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values), dtype=np.uint64)])
    ends = np.cumsum(sizes)
    names = mix((sums[ends] - sums[ends - sizes]) ^ mix(sizes.astype(np.uint64))).view(np.int64)
    return values, sizes, names


def _bit_sketches(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """A bit sketch of each set: every shingle toggles one bit; 4 to 8 bits for each shingle, 64 at least."""
    widths = np.maximum(4 << np.frexp(sizes.astype(float))[1].astype(np.int64), 64)
    offsets = np.concatenate([[0], np.cumsum(widths)])
    owner = np.repeat(np.arange(len(sizes)), sizes)
    place = offsets[owner] + (values & (widths[owner] - 1).astype(np.uint64)).astype(np.int64)
    bits = np.packbits((np.bincount(place, minlength=offsets[-1]) & 1).astype(bool))
    return pa.array([bits[a:b].tobytes() for a, b in zip(offsets // 8, offsets[1:] // 8)], pa.binary())


def _alike(batches, percent: int):
    """Drop the pairs whose bit sketches already differ in more places than similar sets may."""
    for batch in batches:
        kept = []
        for x, y, n, m in zip(*(batch.column(c) for c in ("x", "y", "n", "m")), strict=True):
            x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            while len(x) != len(y):  # fold the wider sketch: shingles then toggle the bits of half its width
                x, y = (x, y) if len(x) > len(y) else (y, x)
                x = x[:len(x) // 2] ^ x[len(x) // 2:]
            n, m = n.as_py(), m.as_py()
            kept.append(100 * min(n, m) >= percent * max(n, m)
                        and int(np.bitwise_count(x ^ y).sum()) <= (100 - percent) * (n + m) // (100 + percent))
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(kept, pa.bool_()))


def _describe(batches, length: int):
    """Each document's set; and the shingles that are frequent among the documents of a slice."""
    for batch in text_slices(batches, "text", SLICE):
        values, sizes, names = _sets(batch, length)
        n = len(sizes)
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"), "n_shingles": pa.array(sizes), "set_id": pa.array(names),
            "bits": _bit_sketches(values, sizes), "shingle": pa.nulls(n, pa.int64()), "copies": pa.nulls(n, pa.int64())})
        kinds, copies = np.unique(values, return_counts=True)
        often = copies >= FREQUENT_COPIES
        n = int(often.sum())
        yield pa.RecordBatch.from_pydict({
            "doc_id": pa.nulls(n, pa.int64()), "n_shingles": pa.nulls(n, pa.int64()),
            "set_id": pa.nulls(n, pa.int64()), "bits": pa.nulls(n, pa.binary()), "shingle": pa.array(kinds[often].view(np.int64)),
            "copies": pa.array(copies[often].astype(np.int64))})


def sketch_words(values: np.ndarray, sizes: np.ndarray, frequent: np.ndarray, percent: int):
    """The sketch words on which sets must be joined: their keys and the index of each one's set.

    ``values`` holds the sets' sorted shingle hashes one after another, ``sizes`` how many each has.
    """
    often = np.isin(values, frequent) if len(frequent) else np.zeros(len(values), bool)
    largest = sizes * 100 // percent
    band = np.frexp(sizes.astype(float))[1].astype(np.int64)  # sizes below 2 ** band
    ends = np.cumsum(sizes)
    keys, owners = [], []
    for up in (0, 1):
        limit = 1 << (band + up)
        chosen = np.flatnonzero((sizes > 0) & ((largest >= limit // 2) if up else (sizes > 0)))
        if not len(chosen):
            continue
        partner = np.minimum(largest, limit - 1)[chosen]
        n = sizes[chosen]
        differ = (100 - percent) * (n + partner) // (100 + percent)
        width = np.maximum(2 * limit[chosen], 4096).astype(np.uint64)
        owner = np.repeat(np.arange(len(chosen)), n)
        place = np.arange(len(owner)) + np.repeat(ends[chosen] - np.cumsum(n), n)
        shingle = values[place]
        word = ((shingle >> np.uint64(32)) * width[owner]) >> np.uint64(32)
        first = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (np.diff(word, prepend=word[:1]) != 0))
        parity = np.bitwise_xor.reduceat(mix(shingle + np.uint64(1)), first)
        late = np.logical_or.reduceat(often[place], first)
        owner, word = owner[first], word[first]
        begin = np.searchsorted(owner, np.arange(len(chosen) + 1))
        early = np.concatenate([[0], np.cumsum(~late)])
        before = early[:-1] - early[begin[owner]]  # words without frequent shingles ahead of this one
        rank = np.where(late, np.arange(len(owner)) - begin[owner] - before
                        + (early[begin[1:]] - early[begin[:-1]])[owner], before)
        kept = rank <= differ[owner]
        where = mix(word + (width[owner] << np.uint64(20)))
        keys.append(mix(parity ^ where)[kept])
        owners.append(chosen[owner[kept]])
    if not keys:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(keys), np.concatenate(owners)


def _signatures(batches, length: int, frequent: np.ndarray, percent: int, buckets: int):
    for batch in text_slices(batches, "text", SLICE):
        values, sizes, names = _sets(batch, length)
        _, firsts = np.unique(names, return_index=True)  # equal sets of a slice are sketched once
        once = np.zeros(len(names), bool)
        once[firsts] = True
        keys, owners = sketch_words(values[np.repeat(once, sizes)], sizes[once], frequent, percent)
        yield from exchange.to_buckets(keys, buckets, {"keys": keys, "sets": names[once][owners]})


def _shared(table: pa.Table) -> pa.Table:
    """Sketch words that several sets have."""
    keys, sets = exchange.column(table, "keys", np.uint64), exchange.column(table, "sets", np.int64)
    order = np.argsort(keys)
    keys, sets = keys[order], sets[order]
    again = np.diff(keys) == 0
    kept = np.append(again, False) | np.append(False, again)
    keys, sets = keys[kept], sets[kept]
    order = np.lexsort((sets, keys))
    keys, sets = keys[order], sets[order]
    new = np.ones(len(keys), bool)
    new[1:] = (np.diff(keys) != 0) | (np.diff(sets) != 0)
    keys, sets = keys[new], sets[new]
    _, group, size = np.unique(keys, return_inverse=True, return_counts=True)
    several = size[group] > 1
    return pa.table({"word": keys[several].view(np.int64), "set_id": sets[several], "sharers": size[group][several]})


def _whole_sets(batches, length: int):
    for batch in text_slices(batches, "text", SLICE):
        values, sizes, names = _sets(batch, length)
        ends = np.cumsum(sizes)
        yield pa.RecordBatch.from_pydict({"set_id": pa.array(names), "shingles": pa.array(
            [values[e - n:e].tobytes() for n, e in zip(sizes.tolist(), ends.tolist(), strict=True)], pa.binary())})


def _verify(batches, percent: int):
    """Keep the pairs whose whole sets are similar enough."""
    for batch in batches:
        kept = []
        for x, y in zip(batch.column("x"), batch.column("y"), strict=True):
            x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            both = np.concatenate([x, y])
            both.sort()
            common = int((both[1:] == both[:-1]).sum())
            kept.append(100 * common >= percent * (len(both) - common))
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(kept, pa.bool_()))


def _with_both(pairs: DataFrame, table: DataFrame, columns: dict[str, tuple[str, str]]) -> DataFrame:
    """Add columns of both sets of each pair."""
    x = table.select(F.col("set_id").alias("a"), *[F.col(c).alias(names[0]) for c, names in columns.items()])
    y = table.select(F.col("set_id").alias("b"), *[F.col(c).alias(names[1]) for c, names in columns.items()])
    return pairs.join(x, "a").join(y, "b")


def _candidates(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    both = _with_both(pairs, classes, {"bits": ("x", "y"), "n_shingles": ("n", "m")})
    return both.select("a", "b", "x", "y", "n", "m").mapInArrow(partial(_alike, percent=percent), "a long, b long")


def _links(pairs: DataFrame, texts: DataFrame, classes: DataFrame, length: int, percent: int) -> DataFrame:
    """The pairs that are similar by their whole sets, taken from one text of each set."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    sets = texts.join(wanted.join(classes, "set_id").select("doc_id").distinct(), "doc_id").select("text").mapInArrow(
        partial(_whole_sets, length=length), "set_id long, shingles binary").groupBy("set_id").agg(
            F.first("shingles").alias("shingles"))
    both = _with_both(pairs, sets, {"shingles": ("x", "y")})
    return both.select("a", "b", "x", "y").mapInArrow(partial(_verify, percent=percent), "a long, b long")


def _neighbours(table, percent):
    """Pairs of two tiles' sets that lie in different components and whose bit sketches are close enough."""
    ids, sizes, components, tiles = (table.column(c).to_numpy() for c in ("set_id", "n_shingles", "component", "tile"))
    one_tile = table.column("lower")[0] == table.column("upper")[0]
    bits = [np.frombuffer(v.as_buffer(), np.uint64) for chunk in table.column("bits").chunks for v in chunk]
    widths = np.array([len(x) for x in bits])
    found = []
    for width in np.unique(widths):
        mine = np.flatnonzero(widths == width)
        wide = np.flatnonzero(widths == 2 * width)
        sketches = np.stack([bits[i] for i in mine])
        theirs = np.concatenate([mine, wide])
        others = np.concatenate([sketches, *[(bits[i][:width] ^ bits[i][width:])[None] for i in wide]])
        for i, sketch in zip(mine, sketches):
            both = sizes[i] + sizes[theirs]
            near = ((components[theirs] != components[i]) & (one_tile | (tiles[theirs] != tiles[i]))
                    & (100 * np.minimum(sizes[i], sizes[theirs]) >= percent * np.maximum(sizes[i], sizes[theirs])))
            at = np.flatnonzero(near)
            differ = np.bitwise_count(others[at] ^ sketch).sum(axis=1, dtype=np.int64)
            partners = ids[theirs[at[differ <= (100 - percent) * both[at] // (100 + percent)]]]
            found.append(np.stack([np.minimum(partners, ids[i]), np.maximum(partners, ids[i])]))
    a, b = np.unique(np.concatenate(found, axis=1), axis=1)
    return pa.table({"a": a, "b": b})


def _across(around: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Candidates among the sets around each center that are in different components.

    ``around`` has center, set_id, component. The sets around a center are dealt into tiles, and a task
    compares two tiles, so that both a task's rows and the copies of a row grow with the square root of
    their number.
    """
    several = around.groupBy("center").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("members")).where(
            "low < high").select("center", F.ceil(F.sqrt("members") / 4).cast("int").alias("tiles"))
    dealt = around.join(several, "center").join(classes.select("set_id", "n_shingles", "bits"), "set_id")
    dealt = dealt.withColumn("tile", F.pmod(F.hash("set_id"), "tiles")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    return dealt.select("center", F.least("tile", "other").alias("lower"), F.greatest("tile", "other").alias("upper"),
                        "tile", "set_id", "component", "n_shingles", "bits").groupBy(
        "center", "lower", "upper").applyInArrow(partial(_neighbours, percent=percent), "a long, b long").distinct()


def similar_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      length: int = 5, percent: int = 75) -> DataFrame:
    """Group documents linked by a shingle similarity of ``percent`` per cent or more.

    Returns doc_id, n_shingles (the size of the document's set) and component_id: the smallest doc_id
    that links lead to, itself included. One row comes back for each row of ``docs``. A null or blank
    text has an empty set and is linked with nothing; a text shorter than a shingle has its whole word
    sequence as its one shingle. Rows without a doc_id are linked only through equal sets, and get null
    where no row of their component has an id. Other columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    found = staged(texts.mapInArrow(
        partial(_describe, length=length),
        "doc_id long, n_shingles long, set_id long, bits binary, shingle long, copies long"), "shingle-sets")
    described = found.where("n_shingles is not null").select("doc_id", "n_shingles", "set_id")
    n_values = described.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0]
    frequent = np.array([r[0] for r in found.where("copies is not null").groupBy("shingle").agg(
        F.sum("copies").alias("copies")).orderBy(F.desc("copies"), "shingle").limit(FREQUENT_KEPT).select("shingle").collect()], np.int64)
    frequent = np.sort(frequent.view(np.uint64))

    buckets = exchange.bucket_count(n_values // 2, int(spark.conf.get("spark.sql.shuffle.partitions")))
    shared = staged(texts.mapInArrow(
        partial(_signatures, length=length, frequent=frequent, percent=percent, buckets=buckets),
        exchange.schema_of(["keys", "sets"])).groupBy("bucket").applyInArrow(
            _shared, "word long, set_id long, sharers long"), "shared-words")

    classes = found.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("bits").alias("bits"), F.first("n_shingles").alias("n_shingles"))
    classes = staged(classes, "set-classes")

    # Compare every member of a group with its most central one: the set that shares most with others.
    weights = shared.groupBy("set_id").agg(F.sum("sharers").alias("weight"))
    centers = shared.join(weights, "set_id").groupBy("word").agg(F.max(F.struct("weight", "set_id"))["set_id"].alias("b"))
    around = staged(shared.join(centers, "word").where("set_id <> b").select(F.col("b").alias("center"), "set_id").distinct(), "centers")
    pairs = around.select(F.least("set_id", "center").alias("a"), F.greatest("set_id", "center").alias("b")).distinct()
    central = staged(_candidates(pairs, classes, percent), "central-pairs")
    links = staged(_links(central, texts, classes, length, percent), "central-links")
    # Sets that share a sketch word share its center too: compare those around it that aren't connected yet.
    connected = connected_components(links).withColumnRenamed("node", "set_id")
    around = around.join(connected, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    crossing = staged(_across(around, classes, percent), "crossing-pairs")
    links = links.unionAll(_links(crossing, texts, classes, length, percent))

    joined = connected_components(links).join(classes, F.col("node") == F.col("set_id"), "left").select(
        "node", "component", "doc_id")
    least = joined.groupBy("component").agg(F.min("doc_id").alias("least"))
    labels = joined.join(least, "component").select(F.col("node").alias("set_id"), "least")
    labels = classes.select("set_id", "doc_id").join(labels, "set_id", "left").select("set_id", F.coalesce("least", "doc_id").alias("component_id"))
    return described.join(labels, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
