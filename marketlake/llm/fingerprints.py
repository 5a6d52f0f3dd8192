"""Document fingerprints: the k smallest hashes of a text's word shingles.

The sketches of two parts merge into the sketch of both, and two sketches give
estimates of resemblance, containment and the number of distinct shingles.  All
functions are column expressions, so they run inside Spark's own operators.

Words are split at ASCII white space and lower-cased.  A text of fewer words
than a shingle is one shingle; a text without words, or null, has an empty
sketch.  Two empty sketches resemble each other fully.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

K = 128


def sketch(text: Column, k: int = K, words: int = 5) -> Column:
    """The ``k`` smallest distinct shingle hashes of ``text``, ascending."""
    split = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+")
    hashes = F.transform(F.filter(split, lambda w: w != ""), lambda w: F.xxhash64(w))
    # The list is bound to a lambda variable so that it is computed once a text, not once a shingle.
    starts = lambda h: F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(h) - words + 1))
    shingles = lambda h: F.when(F.size(h) < words, F.array(F.xxhash64(h))).otherwise(
        F.transform(starts(h), lambda i: F.xxhash64(*[F.get(h, i + (j - 1)) for j in range(words)])))
    made = F.transform(F.array(hashes), lambda h: F.when(F.size(h) == 0, F.array().cast("array<bigint>")).otherwise(shingles(h)))
    return F.slice(F.sort_array(F.array_distinct(F.get(made, F.lit(0)))), 1, k)


def merge(a: Column, b: Column, k: int = K) -> Column:
    """The sketch of two parts taken together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def distinct_shingles(s: Column, k: int = K) -> Column:
    """Estimated number of distinct shingles: exact below ``k``."""
    reach = (F.element_at(s, -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(s) < k, F.size(s).cast("double")).otherwise(F.try_divide(F.lit(k - 1.0), reach))


def resemblance(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of the distinct shingles of both texts that they have in common."""
    both = merge(a, b, k)
    shared = F.size(F.array_intersect(F.array_intersect(both, a), b))
    return F.coalesce(F.try_divide(shared.cast("double"), F.size(both)), F.lit(1.0))


def containment(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of ``a``'s distinct shingles that ``b`` has too."""
    common = resemblance(a, b, k) * distinct_shingles(merge(a, b, k), k)
    return F.least(F.lit(1.0), F.coalesce(F.try_divide(common, distinct_shingles(a, k)), F.lit(1.0)))


def as_text(s: Column) -> Column:
    """A sketch as hexadecimal text, 16 digits a hash."""
    return F.array_join(F.transform(s, lambda h: F.lower(F.lpad(F.hex(h), 16, "0"))), "")
