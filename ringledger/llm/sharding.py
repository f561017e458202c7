"""Deal a corpus into shards of nearly equal size while keeping equal texts together.

Groups of equal texts are indivisible. They are packed by best-fit decreasing: from the largest down,
each enters the bin with the least remaining capacity that still holds it, found in a balanced tree.
For a given capacity that keeps the number of shards small; for a given number of shards the smallest
capacity that suffices is sought, which makes the shards even.

The number of items packed is bounded: a group below a small share of a shard travels in a crate with
others that a hash of the text picks, and there are at most so many larger groups as fill the shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.llm.components import staged
from ringledger.llm.numbering import numbered

#: Groups below this part of a shard travel in crates; also the number of crates for each shard.
CRATES_PER_SHARD = 400


class CapacityTree:
    """Remaining capacities of bins in a balanced binary tree (by height, as an AVL tree)."""

    __slots__ = ("root",)

    def __init__(self):
        self.root = None  # a node is (left, key, right, height)

    @staticmethod
    def _node(left, key, right):
        return left, key, right, 1 + max(left[3] if left else 0, right[3] if right else 0)

    @classmethod
    def _level(cls, left, key, right):
        """A node whose subtrees differ by two levels at most, rotated until by one."""
        height = lambda n: n[3] if n else 0
        if height(left) > height(right) + 1:
            a, k, b, _ = left
            if height(b) > height(a):
                return cls._node(cls._node(a, k, b[0]), b[1], cls._node(b[2], key, right))
            return cls._node(a, k, cls._node(b, key, right))
        if height(right) > height(left) + 1:
            a, k, b, _ = right
            if height(a) > height(b):
                return cls._node(cls._node(left, key, a[0]), a[1], cls._node(a[2], k, b))
            return cls._node(cls._node(left, key, a), k, b)
        return cls._node(left, key, right)

    def add(self, key: tuple[int, int]) -> None:
        def into(node):
            if not node:
                return self._node(None, key, None)
            left, k, right, _ = node
            return self._level(into(left), k, right) if key < k else self._level(left, k, into(right))
        self.root = into(self.root)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the least key (capacity, bin) whose capacity is ``size`` or more."""
        best, node = None, self.root
        while node:
            if node[1][0] >= size:
                best, node = node[1], node[0]
            else:
                node = node[2]

        def least(node):
            return least(node[0]) if node[0] else node[1]

        def without(node, key):
            left, k, right, _ = node
            if key < k:
                return self._level(without(left, key), k, right)
            if key > k:
                return self._level(left, k, without(right, key))
            if not left or not right:
                return left or right
            return self._level(left, (n := least(right)), without(right, n))

        if best:
            self.root = without(self.root, best)
        return best


def best_fit_decreasing(sizes: list[int], capacity: int, most: int | None = None) -> list[int] | None:
    """Pack items into as few bins of a fixed capacity as best fit gives; the bin of each item.

    An item above the capacity gets a bin of its own. None if more than ``most`` bins are needed.
    """
    tree, bins, placed = CapacityTree(), 0, [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        found = tree.take(sizes[i])
        if not found:
            if bins == most:
                return None
            found, bins = (max(capacity, sizes[i]), bins), bins + 1
        placed[i] = found[1]
        tree.add((found[0] - sizes[i], found[1]))
    return placed


def even_bins(sizes: list[int], bins: int) -> list[int]:
    """Pack items into a fixed number of bins, with the smallest capacity that best fit can use."""
    low = max([-(-sum(sizes) // bins), *sizes, 1])
    high = low
    while (placed := best_fit_decreasing(sizes, high, bins)) is None:
        low, high = high + 1, high + max(1, high // 16)
    while low < high and high - low > high // 20_000:
        middle = (low + high) // 2
        if (found := best_fit_decreasing(sizes, middle, bins)) is None:
            low = middle + 1
        else:
            high, placed = middle, found
    return placed


def shard_documents(docs: DataFrame, shards: int | None = None, capacity: int | None = None) -> DataFrame:
    """Put every row of ``docs`` (doc_id, text) into a shard; equal texts share one.

    Give either the number of ``shards``, whose sizes then come as near to equal as the groups allow, or a
    ``capacity`` in bytes, of which as few shards as possible are used; a group above it gets a shard of its
    own. A row's size is the UTF-8 bytes of its text (null: none) plus 8 for its id. Null and empty texts
    form one group.

    Returns doc_id, size, text_crc32 (null: as empty), shard and slot, the row's place in its shard from 0.
    """
    if (shards is None) == (capacity is None):
        raise ValueError("give either shards or capacity")
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_hash"))
    rows = staged(rows, "shard-rows")
    total, n = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    wanted = shards or max(1, -(-total // capacity))
    crates = wanted * CRATES_PER_SHARD
    groups = rows.groupBy("text_hash", "text_crc32").agg(F.sum("size").alias("bytes"))
    large = groups.where(F.col("bytes") >= max(1, total // crates)).select("text_hash", "text_crc32", "bytes")
    large = staged(large, "large-groups")
    crate = F.pmod("text_hash", F.lit(crates))
    loose = groups.join(F.broadcast(large.drop("bytes")), ["text_hash", "text_crc32"], "left_anti").groupBy(
        crate.alias("crate")).agg(F.sum("bytes").alias("bytes"))
    items = [(None, *r) for r in large.orderBy("text_hash", "text_crc32").collect()]
    items += [(r[0], None, None, r[1]) for r in loose.orderBy("crate").collect()]
    sizes = [i[3] for i in items]
    bins = even_bins(sizes, shards) if shards else best_fit_decreasing(sizes, capacity)
    spark = docs.sparkSession
    whole = spark.createDataFrame([(i[1], i[2], b) for i, b in zip(items, bins, strict=True) if i[0] is None],
                                  "text_hash long, text_crc32 long, own int")
    mixed = spark.createDataFrame([(i[0], b) for i, b in zip(items, bins, strict=True) if i[0] is not None],
                                  "crate long, shared int")
    placed = rows.withColumn("crate", crate).join(F.broadcast(whole), ["text_hash", "text_crc32"], "left").join(
        F.broadcast(mixed), "crate", "left").select("doc_id", "size", "text_crc32", F.coalesce("own", "shared").alias("shard"))
    return numbered(placed, "shard", ["doc_id", "text_crc32", "size"], n, "slot").select(
        "doc_id", "size", "text_crc32", "shard", "slot")
