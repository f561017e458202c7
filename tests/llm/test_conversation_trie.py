import hashlib
import random
from collections import defaultdict

from ringledger.llm.conversation_trie import conversation_trie, end_digests

COLUMNS = "conv_id long, turn long, role string, text string, node string"


def plain_nodes(conversations):
    """Every beginning and its subtree, counted one by one in Python."""
    members = defaultdict(list)
    for c in sorted(conversations):
        for d in range(len(conversations[c]) + 1):
            members[tuple(conversations[c][:d])].append(c)
    rows = []
    for path, convs in members.items():
        subtree = [p for p in members if p[:len(path)] == path]
        inner = {p[:-1] for p in subtree if p}
        ends = ",".join(str(c) for c in convs if len(conversations[c]) == len(path))
        rows.append((convs[0], len(path), members[path[:-1]][0] if path else None, len(convs), sum(len(p) == len(path) + 1 for p in subtree),
                     sum(p not in inner for p in subtree), sum((len(members[p]) - 1) * len(p[-1][1]) for p in subtree if p),
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


def found_nodes(turns, conversations=None):
    trie = conversation_trie(turns, conversations)
    empty = hashlib.sha256(b"").hexdigest()
    rows = trie.nodes.join(end_digests(trie.ends), "node", "left").drop("node").collect()
    return sorted((tuple(r[:-1]) + (r.digest or empty,) for r in rows), key=repr)


def test_equals_counting_every_beginning(spark):
    """Made-up chats that branch often, also behind the columns of one row; some have no turns."""
    draw = random.Random(7)
    chats = {c: [] for c in range(0, 9000, 150)}
    for c in chats:
        other = max(draw.choices(list(chats.values()), k=3), key=len)
        chats[c] = other[:draw.randrange(25)] + [(draw.choice(["user", "bot"]), draw.choice(["", "é", "yes", "𝛑no"])) for _ in range(draw.randrange(8))]
    rows = [(c, t, *turn, "x") for c, chat in chats.items() for t, turn in enumerate(chat)]
    draw.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    assert max(map(len, chats.values())) > 17 and min(map(len, chats.values())) == 0
    assert found_nodes(spark.createDataFrame(rows, COLUMNS), ids) == plain_nodes(chats)


def test_a_very_long_conversation(spark):
    rows = [(c, t, "user", "a" if t < 40_000 else str(c)) for c in (1, 2) for t in range(40_002)]
    trie = conversation_trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    top = trie.nodes.where("depth = 0").first()
    assert (top.n_convs, top.n_children, top.n_leaves, top.saved_tokens) == (2, 1, 2, 40_000)
    assert trie.nodes.count() == 40_001 + 4


def test_odd_rows(spark):
    """Missing turns come first, missing roles and texts are empty, repeated turns stay, rows without conversation go."""
    rows = [(1, 5, "user", "b", ""), (1, None, None, "a", ""), (1, 5, "user", "b", ""), (2, 1, "", "a", ""), (None, 1, "user", "a", "")]
    turns = spark.createDataFrame(rows, COLUMNS)
    assert found_nodes(turns) == plain_nodes({1: [("", "a"), ("user", "b"), ("user", "b")], 2: [("", "a")]})
    assert found_nodes(turns.where("false")) == []
    assert found_nodes(turns.where("false"), turns.select("conv_id")) == plain_nodes({1: [], 2: []})
