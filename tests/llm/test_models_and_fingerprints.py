"""The bigram model against a plain one, and sketches against whole shingle sets."""

import math
import random
import tracemalloc
from collections import Counter
from pathlib import Path

from pyspark.sql import functions as F

from ringledger.llm import fingerprints as fp
from ringledger.llm import toxicity
from ringledger.llm.ngram_model import _discounts, score_texts, train_ngram_model


def test_model_equals_a_plain_one(spark, odd_docs, no_docs):
    texts = ["a b a b c", "the cat sat on the mat", "the cat ran", "", "a b c d e f g a b"]
    train = spark.createDataFrame([(t,) for t in texts], "text string")
    model = train_ngram_model(train)
    steps_of = lambda t: list(zip(["<s>", "<s>", *t.split()], ["<s>", *t.split()], [*t.split(), "</s>"]))
    triples = Counter(s for t in texts for s in steps_of(t))
    pairs = Counter(s[1:] for s in triples)
    before, count = Counter(w for _, w in pairs), Counter(s[2] for t in texts for s in steps_of(t))
    orders = [(c, [0, *_discounts([list(c.values()).count(i) for i in (1, 2, 3, 4)])]) for c in (before, pairs, triples)]

    def chance(*gram):
        counts, d = orders[len(gram) - 1]
        if len(gram) == 1:
            spare = sum(d[min(n, 3)] for n in before.values()) / len(pairs)
            return (before[gram[0]] - d[min(before[gram[0]], 3)]) / len(pairs) + spare / (len(count) + 1)
        after = [n for g, n in counts.items() if g[:-1] == gram[:-1]]
        if not after:
            return chance(*gram[1:])
        return (counts[gram] - d[min(counts[gram], 3)] + sum(d[min(n, 3)] for n in after) * chance(*gram[1:])) / sum(after)

    for context in (("the", "cat"), ("<s>", "<s>"), ("mat", "cat")):
        assert abs(sum(chance(*context, w) for w in [*count, "unseen"]) - 1) < 1e-9
    tests = ["the cat sat", "b a unseen the", ""]
    rows = score_texts(spark.createDataFrame([(t,) for t in tests], "text string").coalesce(1), model).collect()
    for text, row in zip(tests, rows, strict=True):
        steps = steps_of(text)
        assert math.isclose(row.score, sum(math.log10(chance(*s)) for s in steps), rel_tol=1e-9)
        assert math.isclose(row.base_score, sum(math.log10((count[w] + 1) / (sum(count.values()) + len(count) + 1)) for *_, w in steps), rel_tol=1e-9)
        assert row.n_tokens == len(steps) and row.n_known == sum(count[w] > 0 for *_, w in steps)
    assert score_texts(odd_docs, train_ngram_model(no_docs), keep=["doc_id"]).where("score <= 0").count() == odd_docs.count()
    assert score_texts(no_docs, model).count() == 0


def test_model_takes_few_bytes_for_each_trigram(spark):
    """Nearly all trigrams of these made-up texts differ, so the model is as large as it gets."""
    draw = random.Random(1)
    texts = [" ".join(f"w{draw.randrange(50_000)}" for _ in range(3000)) for _ in range(100)]
    model = train_ngram_model(spark.createDataFrame([(t,) for t in texts], "text string"))
    size = sum(f.stat().st_size for f in Path(model.folder.removeprefix("file:")).iterdir())
    assert model.trigrams > 200_000 and size < 20 * model.trigrams


def test_fitting_on_words_takes_little_memory():
    """The machine is fitted where the job is started, next to Spark's own memory. The words are made up."""
    words = ["".join(chr(97 + (i * k + k) % 26) for k in range(3, 11)) for i in range(1000)]
    tracemalloc.start()
    try:
        toxicity._fit_machine(words[:8], words[8:])
        assert tracemalloc.get_traced_memory()[1] < 60 << 20
    finally:
        tracemalloc.stop()


def test_sketches_estimate_and_merge(spark, odd_docs):
    one = " ".join(f"w{i}" for i in range(1000))
    other = " ".join(f"w{i}" for i in range(500, 1500))
    row = spark.createDataFrame([(one, other)], "a string, b string").select(
        fp.sketch(F.col("a")).alias("a"), fp.sketch(F.col("b")).alias("b"), fp.sketch(F.concat_ws(" ", "a", "b")).alias("both")).select(
            fp.resemblance(F.col("a"), F.col("b")), fp.containment(F.col("a"), F.col("b")), fp.distinct_shingles(F.col("a")),
            fp.resemblance(fp.merge(F.col("a"), F.col("b")), F.col("both"))).first()
    assert abs(row[0] - 1 / 3) < 0.15 and abs(row[1] - 0.5) < 0.2 and abs(row[2] / 996 - 1) < 0.3 and row[3] > 0.9
    sketches = odd_docs.select("doc_id", fp.sketch(F.col("text")).alias("s"))
    assert {r.doc_id: len(r.s) for r in sketches.collect()} == {1: 0, 2: 0, 3: 0, 4: 1, None: 1, 5: 1, 6: 2, 7: 2}
    assert sketches.where(F.length(fp.as_text(F.col("s"))) > 0).count() == 6
    merged = sketches.agg(fp.merge_all(F.col("s"))).first()[0]
    assert merged == sorted(set(merged))
