"""Near-duplicate texts by SimHash fingerprints and multi-index hashing.

A table per half of the fingerprint lists who has which value there.  Each
fingerprint looks up a small Hamming ball around its own halves, and the complete
distance to every match is verified.  Members of a large group of near copies
share their halves, so their table entries would match in all pairs.  Such crowded
entries are split by the remaining bits: their fingerprints meet at the points of
whole-fingerprint balls, where few can meet whatever the size of the group.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.components import components
from marquee.llm.texts import map_texts, settle

BITS = 64
HALF = BITS // 2
CROWDED = 32  # fingerprints with one value of a half, above which they are matched by their other bits too
CHUNK = 1 << 16  # shingles whose bits are counted at once


def fingerprint(text: bytes, shingle_words: int) -> int:
    """64-bit SimHash of lower-cased word shingles, as a signed integer.

    Words end at ASCII white space and repeated shingles count each time.  A
    text with fewer words is one shingle; a text without words gives zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    n = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(n))))
    total = len(words) - n + 1
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), np.uint64, total)
    counts = np.zeros(BITS, np.int64)
    for start in range(0, total, CHUNK):
        part = hashes[start : start + CHUNK].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > total, bitorder="little").view("<i8")[0])


def ball(radius: int, bits: int = BITS) -> list[int]:
    """Signed masks that move a value of ``bits`` bits to every point within ``radius`` bits."""
    masks = [sum(1 << i for i in chosen) for r in range(radius + 1) for chosen in combinations(range(bits), r)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def _moved(value: Column, masks: list[int]) -> Column:
    return F.transform(F.array(*map(F.lit, masks)).cast("array<bigint>"), lambda m: m.bitwiseXOR(value))


def _distance(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def linked_fingerprints(fingerprints: DataFrame, max_distance: int, crowded: int = CROWDED) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``max_distance`` bits.

    Of two fingerprints d bits apart, either the low halves differ in at most
    d // 2 bits or the high halves in fewer than d - d // 2.  So it is enough to
    look up balls of these two sizes, and of two values that are in each other's
    ball only the smaller one looks.  A lookup fetches at most ``crowded``
    matches; beyond that it fetches a mark, and the fingerprints that got marks
    are linked by ``_linked_in_crowds``.
    """
    if max_distance not in (0, 2, 4):
        raise ValueError("max_distance must be 0, 2 or 4: two equal balls meet at even distances")
    low = F.col("fingerprint").bitwiseAND(F.lit((1 << HALF) - 1))
    entries = fingerprints.select("fingerprint", F.posexplode(F.array(low, F.shiftrightunsigned("fingerprint", HALF))).alias("half", "value"))
    crowds = entries.groupBy("half", "value").agg(F.count("*").alias("n")).where(F.col("n") > crowded).select("half", "value")
    tables = entries.join(crowds, ["half", "value"], "left_anti").select("half", "value", F.col("fingerprint").alias("match"))
    tables = tables.union(crowds.withColumn("match", F.lit(None).cast("long")))

    own = F.col("value")
    low_ball, high_ball = (_moved(own, ball(r, HALF)) for r in (max_distance // 2, max_distance - 1 - max_distance // 2))
    lookups = entries.select(
        "fingerprint", "half", F.explode(F.filter(F.when(F.col("half") == 0, low_ball).otherwise(high_ball), lambda v: v >= own)).alias("value")
    )
    near = (F.col("match") != F.col("fingerprint")) & (_distance("match", "fingerprint") <= max_distance)
    found = settle(
        lookups.join(tables, ["half", "value"]).where(F.col("match").isNull() | near).select("fingerprint", "match"), "segment-matches"
    )
    marked = found.where(F.col("match").isNull()).select("fingerprint").distinct()
    links = found.where(F.col("match").isNotNull()).select(F.col("match").alias("a"), F.col("fingerprint").alias("b"))
    return links.union(_linked_in_crowds(marked, max_distance))


def _linked_in_crowds(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Links (a, b) as above, in number proportional to the fingerprints however close they lie.

    Two fingerprints are at most 2r bits apart exactly when their balls of
    radius r share a point.  Those that meet at a point are chained in order,
    which connects them without listing all pairs.
    """
    points = fingerprints.select(
        F.col("fingerprint").alias("b"), F.explode(_moved(F.col("fingerprint"), ball(max_distance // 2))).alias("point")
    )
    meeting = Window.partitionBy("point").orderBy("b")
    return points.select(F.lag("b").over(meeting).alias("a"), "b").where(F.col("a").isNotNull())


def near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """(id, fingerprint, component_id) of every row of ``documents``.

    ``fingerprint`` is a signed 64-bit integer; ``component_id`` is the smallest
    id reachable over fingerprints at most ``max_distance`` bits apart, the
    row's own included.  Null, empty and blank texts share fingerprint zero.
    Rows without an id are linked like others but never name a component; a
    component of only such rows has a null id.  Repeated rows stay repeated, an
    empty table gives an empty result, and other columns are not read.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    rows = settle(
        map_texts(texts, lambda: lambda text: (fingerprint(text, shingle_words),), "fingerprint long", keep=("id",)),
        "fingerprints",
    )
    distinct = settle(rows.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "distinct-fingerprints")
    roots = components(linked_fingerprints(distinct, max_distance))
    rooted = distinct.join(roots, distinct["fingerprint"] == roots["node"]).select("fingerprint", "first_id", "root")
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    joined = rooted.join(smallest, "root").select("fingerprint", "component_id")
    alone = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left_anti").select(
        "fingerprint", F.col("first_id").alias("component_id")
    )
    return rows.join(joined.union(alone), "fingerprint").select(F.col("id").alias(id_column), "fingerprint", "component_id")
