"""A prefix tree of conversations: how many begin with the same turns, and what sharing those turns saves.

Turns lie side by side in columns, ``WIDTH`` to a row. Spark's ROLLUP over these columns then counts every
beginning of a row at once, and ``grouping_id`` tells how long it is. A longer conversation goes on in
further rows; each is keyed by the node that its earlier turns lead to, so equal continuations of different
beginnings stay apart.

A node is named by its depth and two 64-bit hashes of its turns with their places, combined by exclusive or.
So the name after any row follows from running totals, without walking down the tree. A node belongs to the
smallest conversation that passes it. What it adds to sums over subtrees is kept with that conversation's
row, and a second ROLLUP adds it to all nodes above.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from hashlib import sha256
from operator import add
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringledger.llm.components import staged

WIDTH = 8
#: Turn numbers that one window covers, and conversations whose ids are joined in one string.
SPAN, IDS = 1 << 14, 1 << 10
#: A node with this share of all nodes as children is joined by broadcast; there can be no more such nodes.
HEAVY = 1000
TURNS = [f"turn_{i}" for i in range(1, WIDTH + 1)]
SAVED = [f"saved_{i}" for i in range(1, WIDTH + 1)]


class Trie(NamedTuple):
    """nodes: a row for each distinct beginning. ends: conv_id, and the node where the conversation ends."""

    nodes: DataFrame
    ends: DataFrame


def xor(one: Column, other: Column) -> Column:
    return one.bitwiseXOR(other)


def earlier(df: DataFrame, order: str, total: Callable, both: Callable, sums: dict[str, str], ties: tuple = ()) -> DataFrame:
    """Add columns that total others over the earlier rows of the same conversation, by ``order``, nulls first.

    ``sums`` maps new columns to the totalled ones, and ``both`` combines two totals. Conversations of any
    length spread over tasks by spans of ``order``; a window covers one span, another the totals of spans.
    """
    dealt = df.withColumn("_span", F.coalesce(F.floor(F.col(order) / SPAN), F.lit(-2 ** 63)))
    before = (Window.unboundedPreceding, -1)
    rows = Window.partitionBy("conv_id", "_span").orderBy(F.col(order).asc_nulls_first(), *ties).rowsBetween(*before)
    spans = Window.partitionBy("conv_id").orderBy("_span").rowsBetween(*before)
    starts = dealt.groupBy("conv_id", "_span").agg(*[total(c).alias(n) for n, c in sums.items()]).select(
        "conv_id", "_span", *[F.coalesce(total(n).over(spans), F.lit(0)).alias(f"_{n}") for n in sums])
    found = dealt.withColumns({n: F.coalesce(total(c).over(rows), F.lit(0)) for n, c in sums.items()}).join(starts, ["conv_id", "_span"])
    return found.withColumns({n: both(F.col(n), F.col(f"_{n}")) for n in sums}).drop("_span", *[f"_{n}" for n in sums])


def numbered_turns(turns: DataFrame) -> DataFrame:
    """conv_id, place (from 0, by turn with nulls first, then by role and text), role and text, null ones empty."""
    filled = turns.where("conv_id is not null").select(
        "conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")], F.lit(1).alias("one"))
    return earlier(filled, "turn", F.sum, add, {"place": "one"}, ("role", "text")).select("conv_id", "place", "role", "text")


def _rows_of_turns(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """conv_id, block, prior (the node before the row's turns) and the turns: two hashes and the text's length."""
    facts = {"a": F.xxhash64("place", "role", "text"), "b": F.xxhash64("text", "role", "place"), "size": F.length("text")}
    slot = F.col("place") % WIDTH
    cells = {f"{n}_{i}": F.max(F.when(slot == i - 1, F.col(n))) for i in range(1, WIDTH + 1) for n in facts}
    blocks = numbered_turns(turns).withColumns(facts).groupBy("conv_id", F.floor(F.col("place") / WIDTH).alias("block")).agg(
        F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"), *[c.alias(n) for n, c in cells.items()])
    prior = F.struct((F.col("block") * WIDTH).alias("depth"), "prior_a", "prior_b")
    columns = [F.when(F.col(f"a_{i}").isNotNull(), F.struct(*[F.col(f"{n}_{i}").alias(n) for n in facts])).alias(t)
               for i, t in enumerate(TURNS, 1)]
    blocks = earlier(blocks, "block", F.bit_xor, xor, {"prior_a": "a", "prior_b": "b"}).select(
        "conv_id", "block", prior.cast("struct<depth:bigint,a:bigint,b:bigint>").alias("prior"), *columns)
    if conversations is None:
        return blocks
    silent = conversations.select("conv_id").where("conv_id is not null").distinct().join(
        blocks.where("block = 0").select("conv_id"), "conv_id", "left_anti")
    root = F.struct(*[F.lit(0).cast("bigint").alias(n) for n in ("depth", "a", "b")])
    return blocks.unionByName(silent.select("conv_id", F.lit(0).cast("bigint").alias("block"), root.alias("prior")), allowMissingColumns=True)


def _node(last: Column | int) -> Column:
    """The node that a row's first ``last`` turns lead to; turns that are null don't count."""
    known = F.filter(F.slice(F.array(*TURNS), 1, last), lambda t: t.isNotNull())

    def after(name: str) -> Column:
        return F.aggregate(known, F.col(f"prior.{name}"), lambda x, turn: xor(x, turn[name])).alias(name)
    return F.struct((F.col("prior.depth") + F.size(known)).alias("depth"), after("a"), after("b"))


def _prefixes(blocks: DataFrame, totals: list[Column]) -> DataFrame:
    """Totals over the rows that start with the same turns after the same node, for every such beginning.

    Adds node, and length: how many of the row's turns the beginning has.
    """
    found = blocks.rollup("prior", *TURNS).agg(F.grouping_id().alias("left_out"), *totals)
    found = found.where(f"left_out < {2 ** WIDTH}").withColumn("length", F.lit(WIDTH) - F.bit_count("left_out"))
    # A row that is shorter than the beginning, or has none and follows other rows, stands for no node of its own.
    own = F.when(F.col("length") == 0, F.col("prior.depth") == 0).otherwise(F.get(F.array(*TURNS), F.col("length") - 1).isNotNull())
    return found.where(own).withColumn("node", _node(WIDTH))


def _with_parents(nodes: DataFrame) -> DataFrame:
    """Add parent_conv_id and n_children. A parent of very many nodes is broadcast, so no task gets them all."""
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    heavy = F.broadcast(parents.where(F.col("n_children") * HEAVY >= nodes.count()).drop("n_children"))
    rest = nodes.join(heavy, "parent", "left_anti").join(parents.drop("n_children"), "parent", "left")
    return nodes.join(heavy, "parent").unionByName(rest)


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """Count the conversations behind every distinct beginning of turns.

    ``turns``: conv_id (a whole number), turn (a number; turns go by it, null first, then by role and text),
    role and text. A null role or text counts as empty, repeated rows are turns of their own, rows without
    conv_id are left out, and so are other columns. ``conversations`` may list further conv_ids, which have
    no turns. Without any conversation both tables are empty.

    Nodes have: node (a struct that names it), conv_id (the smallest that begins so), depth, parent_conv_id,
    n_convs, n_children, n_leaves and saved_tokens. The last two are sums over the subtree with its top: of
    childless nodes, and of code points that need not be stored or read again when a text is shared.
    """
    blocks = staged(_rows_of_turns(turns, conversations), "conversation-blocks")
    last = F.get(F.array(*TURNS), F.col("length") - 1)
    parent = F.when(F.col("node.depth") > 0, _node(F.col("length") - 1))
    nodes = _prefixes(blocks, [F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")]).select(
        "node", parent.alias("parent"), "conv_id", "n_convs", F.coalesce(last["size"], F.lit(0)).alias("size"))
    nodes = staged(_with_parents(staged(nodes, "conversation-nodes")), "conversation-parents")

    place, saved = F.col("node.depth") - 1, (F.col("n_convs") - 1) * F.col("size")
    own = nodes.where("node.depth > 0 and (n_convs > 1 or n_children = 0)").groupBy("conv_id", F.floor(place / WIDTH).alias("block")).agg(
        F.count_if(F.col("n_children") == 0).alias("leaves"), F.sum(saved).alias("saved"),
        *[F.sum(F.when(place % WIDTH == i, saved).otherwise(0)).alias(c) for i, c in enumerate(SAVED)])
    held = blocks.join(own, ["conv_id", "block"], "left").fillna(0, ["leaves", "saved", *SAVED]).withColumn("back", -F.col("block"))
    held = earlier(held, "back", F.sum, add, {"later_leaves": "leaves", "later_saved": "saved"})
    sums = _prefixes(held, [F.sum(F.col("leaves") + F.col("later_leaves")).alias("n_leaves"), *[F.sum(c).alias(c) for c in ("later_saved", *SAVED)]])
    below = reduce(add, [F.when(F.col("length") <= i, F.col(c)).otherwise(0) for i, c in enumerate(SAVED, 1)])
    sums = sums.select("node", F.greatest("n_leaves", F.lit(1)).alias("n_leaves"), (F.col("later_saved") + below).alias("saved_tokens"))
    ends = blocks.groupBy("conv_id").agg(F.max(_node(WIDTH)).alias("node"))
    return Trie(nodes.join(sums, "node").select(
        "node", "conv_id", F.col("node.depth").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"), ends)


def _digests(batches):
    """Hash each node's strings in order; they come sorted by node and may span batches."""
    node, digest = None, None
    for batch in batches:
        found = []
        for next_node, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist(), strict=True):
            if next_node != node:
                found += [(node, digest.hexdigest())] if digest else []
                node, digest = next_node, sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        yield _digest_rows(found, batch.schema.field("node"))
    if digest:
        yield _digest_rows([(node, digest.hexdigest())], batch.schema.field("node"))


def _digest_rows(found: list, node: pa.Field) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([n for n, _ in found], node.type), pa.array([d for _, d in found], pa.string())], ["node", "digest"])


def end_digests(ends: DataFrame) -> DataFrame:
    """node and digest: SHA-256 of the ids of the conversations that end there, ascending, joined by commas.

    Tasks first join the ids of each range of ``IDS`` numbers; a node's strings are then hashed one by one,
    so memory stays small however many conversations end at a node.
    """
    part = F.floor(F.col("conv_id") / IDS)
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    parts = ends.groupBy("node", part.alias("part")).agg(ids.alias("ids"))
    return parts.repartition("node").sortWithinPartitions("node", "part").select("node", "ids").mapInArrow(
        _digests, "node struct<depth:bigint,a:bigint,b:bigint>, digest string")
