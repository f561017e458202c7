"""Document fingerprints: the smallest hashes of a text's word shingles, as a mergeable sketch.

A sketch is a sorted array of at most ``k`` distinct shingle hashes. Sketches of parts combine into that
of the whole, and two sketches estimate how alike two texts are, how much of one the other contains, and
how many distinct shingles a text has. A text with fewer than ``k`` shingles is held completely, and
estimates on such texts are exact. All functions are column expressions of Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Hashes kept. The standard error of a resemblance r is about sqrt(r * (1 - r) / SKETCH_SIZE).
SKETCH_SIZE = 128
_SPACE = r"[ \t\n\x0B\f\r]+"


def sketch(text: Column, length: int = 5, k: int = SKETCH_SIZE) -> Column:
    """The sketch of a text's shingles of ``length`` words, in lower case.

    A shorter text has its whole word sequence as one shingle; a null text or one without words has none.
    """
    words = F.split(F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), _SPACE, " ")), " ")
    # A lambda binds the words once; they would be split again for each shingle otherwise.
    hashed = F.transform(F.array(words), lambda w: F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(w) - length, F.lit(0))),
        lambda i: F.xxhash64(*[F.get(w, i + n) for n in range(length)])))[0]
    none = F.array().cast("array<bigint>")
    return F.when(F.coalesce(text, F.lit("")).rlike(r"[^ \t\n\x0B\f\r]"), bottom(hashed, k)).otherwise(none)


def bottom(hashes: Column, k: int = SKETCH_SIZE) -> Column:
    """The k smallest distinct values of an array."""
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, k)


def merge(one: Column, other: Column, k: int = SKETCH_SIZE) -> Column:
    """The sketch of two texts' shingles taken together."""
    return F.slice(F.sort_array(F.array_union(one, other)), 1, k)


def merge_all(sketches: Column, k: int = SKETCH_SIZE) -> Column:
    """Aggregate: the sketch of a group's shingles taken together. Bound groups by merging in stages."""
    return bottom(F.flatten(F.collect_set(sketches)), k)


def resemblance(one: Column, other: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated Jaccard similarity of two texts' shingle sets, 0 to 1; two empty sets are alike."""
    both = F.transform(F.array(merge(one, other, k)), lambda u: F.size(
        F.array_intersect(F.array_intersect(u, one), other)) / F.greatest(F.size(u), F.lit(1)))[0]
    return F.when((F.size(one) == 0) & (F.size(other) == 0), F.lit(1.0)).otherwise(both)


def distinct_shingles(one: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact below k."""
    share = (F.element_at(one, -1).cast("double") + 2.0 ** 63) / 2.0 ** 64
    return F.when(F.size(one) < k, F.size(one).cast("double")).otherwise((k - 1) / share)


def containment(one: Column, other: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of the first text's shingles that the second holds too; 1 for an empty first one."""
    union = distinct_shingles(merge(one, other, k), k)
    share = resemblance(one, other, k) * union / distinct_shingles(one, k)
    return F.when(F.size(one) == 0, F.lit(1.0)).otherwise(F.least(share, F.lit(1.0)))


def as_text(one: Column) -> Column:
    """A sketch as a string, for storing and comparing: its hashes as bytes in base 64."""
    digits = F.transform(one, lambda h: F.lpad(F.hex(h), 16, "0"))
    return F.regexp_replace(F.base64(F.unhex(F.array_join(digits, ""))), r"\s", "")
