"""Score documents for toxicity with a support vector machine on a string kernel.

The kernel compares words by the letter triples that they share as subsequences: the letters need
not stand side by side, and a triple weighs less the more it is stretched. An insult with characters
put in between or left out so stays close to the insult itself. Landmark words (Nyström's method)
turn the kernel into a linear machine, and because the triples are explicit, that machine folds into
one table of triple weights: a word costs a few lookups.

Which words are insults is learned from labelled sentences. A document scores by its worst words, put
on a probability scale by the labelled documents.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.llm.words import flat_text, text_slices, word_hashes

#: A sample for fitting has so many labelled documents at most, picked by a hash of their id.
LABELLED_DOCUMENTS = 20_000
#: Clean words that the machine is trained on: the most frequent ones.
CLEAN_WORDS = 15_000
#: Landmark words of either kind: the most frequent insults and the clean words most like insults.
LANDMARKS = 128
#: A letter triple spans at most so many characters; each one beyond three weighs it by DECAY.
SPAN, DECAY = 6, 0.6
#: Longer words are scored in overlapping pieces of this many characters.
PIECE = 24
#: Characters of words that are scored together; each takes some hundred bytes then.
CHARACTERS = 200_000
#: Words that are this surely clean count alike.
FLOOR = -1.0
#: A document is judged by so many of its words, those with the largest margins, but by one only for
#: each WORDS_FOR_EACH words begun, so that a lone insult weighs more in a short text.
WORST, WORDS_FOR_EACH = 3, 10


def _letter_classes() -> np.ndarray:
    """1-26 for letters, digits as the letters they stand in for, 27-30 for bytes beyond ASCII, else 0."""
    table = np.zeros(256, np.int32)
    table[97:123] = table[65:91] = np.arange(1, 27)
    for digit, letter in zip(b"013457@", b"oieasta", strict=True):
        table[digit] = letter - 96
    table[128:] = 27 + np.arange(128) % 4
    return table


LETTERS = _letter_classes()
#: Stands before a word's first character, so a stem counts for more at the start of a word.
BEGIN = 31


class ToxicityModel(NamedTuple):
    triples: np.ndarray  #: weight of each letter triple
    bias: float
    curve: tuple[float, ...]  #: logistic weights of the worst words' margins and of the text's length; offset


def letter_triples(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes and weights of all triples of words of one length, a row for each word; weight 0: no triple."""
    letters = np.column_stack([np.full(len(letters), BEGIN, letters.dtype), letters])
    codes, weights = [], []
    for b in range(2, SPAN):
        for a in range(1, b):
            x, y, z = letters[:, :-b], letters[:, a:a - b], letters[:, b:]
            if x.shape[1]:
                codes.append((x << 10) | (y << 5) | z)
                weights.append(np.where((x > 0) & (y > 0) & (z > 0), np.float32(DECAY ** (b - 2)), np.float32(0)))
    if not codes:
        return np.zeros((len(letters), 1), np.int32), np.zeros((len(letters), 1), np.float32)
    return np.concatenate(codes, axis=1), np.concatenate(weights, axis=1)


def _norms(codes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Each word's kernel with itself, as a length; equal triples of a word add up."""
    order = np.argsort(codes, axis=1)
    codes, weights = np.take_along_axis(codes, order, 1), np.take_along_axis(weights, order, 1)
    first = np.ones(codes.shape, bool)
    first[:, 1:] = codes[:, 1:] != codes[:, :-1]
    sums = np.add.reduceat(weights.ravel(), np.flatnonzero(first.ravel()))
    row = np.repeat(np.arange(len(codes)), first.sum(axis=1))
    return np.sqrt(np.bincount(row, sums ** 2, len(codes)))


def margins(letters: np.ndarray, model: ToxicityModel) -> np.ndarray:
    """The machine's margin for words of one length, FLOOR at least."""
    codes, weights = letter_triples(letters)
    value = (model.triples[codes] * weights).sum(axis=1)
    least = np.sqrt((weights ** 2).sum(axis=1))  # equal triples only make the norm larger
    result = np.full(len(letters), FLOOR)
    close = np.flatnonzero((least > 0) & (value > (FLOOR - model.bias) * least))
    if len(close):
        result[close] = np.maximum(value[close] / _norms(codes[close], weights[close]) + model.bias, FLOOR)
    return result


def _spelled_out(words, texts_end: np.ndarray) -> list[tuple[int, int]]:
    """Runs of three or more one-character words in one text: first word and the one behind the last."""
    single = np.zeros(len(words.starts) + 2, np.int8)
    single[1:-1] = words.ends - words.starts == 1
    edges = np.diff(single)
    runs = []
    for a, b in zip(np.flatnonzero(edges == 1).tolist(), np.flatnonzero(edges == -1).tolist(), strict=True):
        cuts = texts_end[np.searchsorted(texts_end, a, "right"):np.searchsorted(texts_end, b, "left")].tolist()
        runs += [(x, y) for x, y in zip([a, *cuts], [*cuts, b], strict=True) if y - x >= 3]
    return runs


def worst_words(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    """For each text the WORST largest margins of its words and log(1 + its words).

    A short text's later margins repeat its last one that counts; a text without words has FLOOR throughout.
    """
    words = word_hashes(texts)
    data, offsets = flat_text(texts)
    ends = np.cumsum(words.counts)
    best = np.full((len(words.counts), WORST + 1), FLOOR)
    best[:, WORST] = np.log1p(words.counts)
    if not len(words.hashes):
        return best
    starts = words.starts + np.repeat(offsets[:-1], words.counts)
    _, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
    length = (words.ends - words.starts)[first]
    value = np.full(len(first), FLOOR)
    for n in np.unique(length[(length >= 3) & (length <= PIECE)]).tolist():
        group = np.flatnonzero(length == n)
        for part in np.array_split(group, len(group) * n // CHARACTERS + 1):
            value[part] = margins(LETTERS[data[starts[first[part]][:, None] + np.arange(n)]], model)
    for i in np.flatnonzero(length > PIECE).tolist():
        begin, n = int(starts[first[i]]), int(length[i])
        for at in range(begin, begin + n, PIECE * 20_000):  # pieces overlap by half; the last one ends the word
            places = np.minimum(np.arange(at, min(at + PIECE * 20_000, begin + n), PIECE // 2), begin + n - PIECE)
            value[i] = max(value[i], margins(LETTERS[data[places[:, None] + np.arange(PIECE)]], model).max())
    found = value[which]
    above = np.flatnonzero(found > FLOOR)
    text = np.searchsorted(ends, above, "right")
    order = np.lexsort((-found[above], text))
    above, text = above[order], text[order]
    rank = np.arange(len(text)) - np.searchsorted(text, text)
    best[text[rank < WORST], rank[rank < WORST]] = found[above[rank < WORST]]
    for a, b in _spelled_out(words, ends):
        text = int(np.searchsorted(ends, a, "right"))
        joined = LETTERS[data[starts[a:b]]]
        for at in range(0, max(1, len(joined) - PIECE // 2), PIECE // 2):
            value = margins(joined[None, at:at + PIECE], model)[0]
            best[text, :WORST] = np.sort(np.append(best[text, :WORST], value))[:0:-1]
    for i in range(1, WORST):
        short = words.counts <= i * WORDS_FOR_EACH
        best[short, i] = best[short, i - 1]
    return best


def _triple_vectors(words: list[str]) -> np.ndarray:
    """Normalized triple vectors of words, one row each."""
    rows = np.zeros((len(words), 1 << 15), np.float32)
    for row, word in zip(rows, words, strict=True):
        codes, weights = letter_triples(LETTERS[np.frombuffer(word.encode(), np.uint8)][None])
        np.add.at(row, codes[0], weights[0])
        row /= max(np.linalg.norm(row), 1e-9)
    return rows


def _kernel(words: list[str], landmarks: np.ndarray) -> np.ndarray:
    # A word's vector has 128 kB, so few of them are held at a time.
    return np.concatenate([_triple_vectors(words[i:i + 50]) @ landmarks.T for i in range(0, len(words), 50)])


def _fit_machine(insults: list[str], clean: list[str]) -> tuple[np.ndarray, float]:
    """Train on words: landmark features, then a linear machine with squared hinge loss by Newton steps."""
    worst = _triple_vectors(insults[:LANDMARKS])
    nearest = np.argsort(-_kernel(clean, worst).max(axis=1), kind="stable")[:LANDMARKS]
    landmarks = np.concatenate([worst, _triple_vectors([clean[i] for i in nearest])])
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(float))
    kept = values > 1e-4
    root = vectors[:, kept] / np.sqrt(values[kept])  # Nyström: kernel with the landmarks, whitened
    words = insults + clean
    features = np.ones((len(words), root.shape[1] + 1))
    for i in range(0, len(words), 1000):
        features[i:i + 1000, :-1] = _kernel(words[i:i + 1000], landmarks) @ root
    y = np.where(np.arange(len(features)) < len(insults), 1.0, -1.0)
    cost = np.where(y > 0, len(clean) / len(insults), 1.0)
    ridge = np.eye(features.shape[1]) * 0.1
    ridge[-1, -1] = 1e-6
    w = np.zeros(features.shape[1])
    for _ in range(50):
        active = y * (features @ w) < 1
        a = features[active] * cost[active, None]
        new = np.linalg.solve(ridge + a.T @ features[active], a.T @ y[active])
        if np.allclose(new, w, atol=1e-7):
            break
        w = new
    weights = root @ w[:-1]
    return np.concatenate([(part.T @ weights).astype(np.float32) for part in np.array_split(landmarks, 16, axis=1)]), float(w[-1])


def _fit_curve(worst: np.ndarray, toxic: np.ndarray) -> tuple[float, ...]:
    """Logistic regression of the labels on what ``worst_words`` returns."""
    x = np.column_stack([worst, np.ones(len(worst))])
    w = np.zeros(x.shape[1])
    for _ in range(60):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + np.eye(len(w)) * 0.1, x.T @ (toxic - p) - 0.1 * w)
        w += np.clip(step, -3, 3)
    return tuple(w.tolist())


def _worst(batches, model: ToxicityModel, keep: list[str]):
    for batch in text_slices(batches, "_text", 4 << 20):
        worst = worst_words(batch.column("_text"), model)
        values = pa.FixedSizeListArray.from_arrays(pa.array(worst.ravel()), worst.shape[1]).cast(pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), values], [*keep, "_worst"])


def _margins_of(docs: DataFrame, model: ToxicityModel, text_column: str, keep: list[str]) -> DataFrame:
    schema = ", ".join(f"`{n}` {t}" for n, t in docs.select(*keep).dtypes) + ", _worst array<double>"
    return docs.select(*keep, F.col(text_column).alias("_text")).mapInArrow(partial(_worst, model=model, keep=keep), schema)


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int = LABELLED_DOCUMENTS) -> DataFrame:
    """text and toxic of labelled documents, ``most`` at most: what a model is fitted on.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic. Ids are chosen from the narrow labels alone and
    sent to all tasks, so texts are neither sorted nor moved, and the sample stays where the documents are read.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", "toxic")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(most)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def train_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Fit a model on labelled documents: columns text and toxic (1 or 0; rows with another label are left out).

    All rows are used; ``labelled_sample`` bounds them. A word counts as an insult if it stands between many different
    neighbours in toxic documents and hardly any in clean ones, so copies of one mislabelled document teach
    little. Without such a word the model gives every text the share of toxic documents.
    """
    sample = labelled.where("toxic in (0, 1)").select(F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("int"))
    sample = sample.persist()
    try:
        sentence = sample.select("toxic", F.explode(F.split(F.lower("text"), r"[.!?\n]+")).alias("sentence"))
        word = F.filter(F.split("sentence", r"[^\p{L}]+"), lambda w: w != "")
        placed = sentence.distinct().select("toxic", word.alias("w")).select("toxic", F.explode(F.transform(
            F.expr("sequence(1, greatest(size(w), 1))"), lambda i: F.struct(
                F.get("w", i - 1).alias("word"), F.xxhash64(F.get("w", i - 2), F.get("w", i)).alias("around")))).alias("p"))
        # A hash's remainder stands for the neighbours; its distinct values are counted in each task first.
        seen = placed.select("toxic", "p.*").where("length(word) >= 3").groupBy("word", "toxic", "around").count()
        kinds = seen.groupBy("word").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
        n, z = F.col("bad") + F.col("good"), 1.96
        share = F.col("bad") / n
        surely = (share + z * z / (2 * n) - z * F.sqrt(share * (1 - share) / n + z * z / (4 * n * n))) / (1 + z * z / n)
        kinds = kinds.withColumn("surely", surely).persist()
        try:
            insults = [r[0] for r in kinds.where("surely > 0.6").orderBy(F.desc("bad"), "word").limit(400).collect()]
            clean = [r[0] for r in kinds.where("surely < 0.3").orderBy(F.desc("good"), "word").limit(CLEAN_WORDS).collect()]
        finally:
            kinds.unpersist()
        if not insults or not clean:
            share = sample.agg(F.coalesce(F.avg("toxic"), F.lit(0.0))).first()[0]
            share = min(max(share, 0.001), 0.999)
            return ToxicityModel(np.zeros(1 << 15, np.float32), FLOOR, (0.0,) * (WORST + 1) + (float(np.log(share / (1 - share))),))
        model = ToxicityModel(*_fit_machine(insults, clean), ())
        rows = _margins_of(sample, model, "text", ["toxic"]).collect()
        return model._replace(curve=_fit_curve(np.array([r[1] for r in rows]), np.array([r[0] for r in rows], float)))
    finally:
        sample.unpersist()


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_column: str = "text", score_column: str = "toxicity") -> DataFrame:
    """Add the probability that a document is toxic; null and empty texts get that of a text without words."""
    scored = _margins_of(docs, model, text_column, docs.columns)
    height = sum((F.get("_worst", F.lit(i)) * w for i, w in enumerate(model.curve[:-1])), F.lit(model.curve[-1]))
    return scored.withColumn(score_column, 1 / (1 + F.exp(-height))).drop("_worst")
