"""Collocations: word sequences that occur far more often together than apart.

Texts are cut by prefix-free parsing: a chunk starts at every word whose hash
says so, wherever the word stands, and reaches a few words into the next chunk.
Equal passages then give equal chunks, so a table of distinct chunks with their
frequencies stands for the whole corpus, and phrases are counted once per
distinct chunk, weighted.  A phrase that lies in the overlap of two chunks
belongs to the one in which it starts.

Phrases are counted from short to long.  A phrase can only be frequent if both
phrases that lack its first or last word are, which a filter of fixed size
tells every task; where the filter is wrong a rare phrase is counted in vain.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.texts import settle

SPACING = 32  # words between the starts of chunks, on average
FILTER_BITS = 1 << 26
BYTES_AT_ONCE = 1 << 21
SHARES = 64  # tasks that rank the phrases of one part
BREAKS = b".,;:!?\n\x0b\x0c\r"  # no phrase goes across these
FORM = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t" + BREAKS, b"abcdefghijklmnopqrstuvwxyz " + b"\n" * len(BREAKS))
GAP = re.compile(rb" ?\n[ \n]*")
MULTIPLIER = 0x9E3779B97F4A7C15


@lru_cache(maxsize=2)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2**64."""
    up, down = (np.full(size, m, np.uint64) for m in (MULTIPLIER, pow(MULTIPLIER, -1, 1 << 64)))
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


class Words:
    """Where the words of a text stand, with hashes that don't depend on the place.

    Words are parted by one space, or by line ends, which no phrase crosses.
    """

    def __init__(self, text: bytes):
        self.text = np.frombuffer(text, np.uint8)
        gap = np.concatenate([[True], (self.text == 32) | (self.text == 10), [True]])
        self.starts = np.flatnonzero(gap[:-1] & ~gap[1:])
        self.ends = np.flatnonzero(~gap[:-1] & gap[1:])
        size = 1 << len(text).bit_length()  # few sizes, so that powers are reused
        up, self.down = powers(size)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((self.text + np.uint64(1)) * up[: len(text)], dtype=np.uint64)])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        found = (self.sums[ends] - self.sums[starts]) * self.down[starts]
        found = (found ^ (found >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return found ^ (found >> np.uint64(32))

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """The stretches of the text from ``starts`` to ``ends``."""
        offsets = np.concatenate([[0], np.cumsum(ends - starts)])
        places = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)
        return pa.BinaryArray.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets.astype("<i4")), pa.py_buffer(self.text[places])])


def portions(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Rows of the batches, so many at once that their texts fit BYTES_AT_ONCE, but one at least."""
    for batch in batches:
        texts, first, size = batch.column(column).to_pylist(), 0, 0
        for i, text in enumerate(texts):
            if i > first and size + len(text) > BYTES_AT_ONCE:
                yield batch.slice(first, i - first), texts[first:i]
                first, size = i, 0
            size += len(text)
        if texts:
            yield batch.slice(first), texts[first:]


def parse(documents: DataFrame, overlap: int) -> DataFrame:
    """(part, chunk, own, times): the distinct chunks of (part, text) and how often they occur.

    A chunk has ``own`` words and up to ``overlap`` words of the chunk after it.
    """
    fields = pa.schema([("part", pa.string()), ("chunk", pa.binary()), ("own", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in portions(batches, 1):
            texts = [GAP.sub(b"\n", re.sub(b"  +", b" ", text.translate(FORM))) for text in texts]
            words = Words(b"\n".join(texts))
            if not len(words.starts):
                continue
            begins = np.concatenate([[0], np.cumsum([len(text) + 1 for text in texts])])
            row = np.searchsorted(begins, words.starts, "right") - 1
            opens = words.hashes(words.starts, words.ends) % np.uint64(SPACING) == 0
            opens |= np.diff(row, prepend=-1) > 0
            first = np.flatnonzero(opens)
            after = np.append(first[1:], len(row))
            row_ends = np.searchsorted(row, row[first], "right")
            last = np.minimum(after + overlap, row_ends) - 1
            yield pa.RecordBatch.from_arrays(
                [rows.column(0).take(pa.array(row[first])), words.slices(words.starts[first], words.ends[last]), pa.array((after - first).astype("i4"))],
                schema=fields,
            )

    chunks = documents.mapInArrow(run, "part string, chunk binary, own int")
    return settle(chunks.groupBy("part", "chunk", "own").agg(F.count("*").alias("times")), "chunks")


def count_phrases(chunks: DataFrame, n: int, min_count: int, known: np.ndarray | None) -> DataFrame:
    """(part, phrase, f) of all phrases of ``n`` words that occur ``min_count`` times.

    ``known`` is the filter of the frequent phrases that are one word shorter.
    """
    shared = chunks.sparkSession.sparkContext.broadcast(known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for rows, texts in portions(batches, 1):
            words = Words(b"\n".join(texts))
            starts, ends = words.starts, words.ends
            begins = np.concatenate([[0], np.cumsum([len(text) + 1 for text in texts])])
            row = np.searchsorted(begins, starts, "right") - 1
            place = np.arange(len(row)) - np.searchsorted(row, row, "left")
            joined = np.append(words.text, 10)[ends] == 32  # the next word follows directly
            whole = place < rows.column(2).to_numpy()[row]
            for i in range(n - 1):
                whole[: len(whole) - i] &= joined[i:]
                whole[len(whole) - i :] = False
            if bits is not None:
                size = len(starts) - n + 2
                found = words.hashes(starts[:size], ends[n - 2 :]) % np.uint64(FILTER_BITS) if size > 0 else np.empty(0, np.uint64)
                there = (bits[found >> np.uint64(3)] >> (found & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
                whole[: max(0, size - 1)] &= there[:-1] & there[1:]
            first = np.flatnonzero(whole)
            phrases = pa.table(
                {
                    "part": rows.column(0).take(pa.array(row[first])),
                    "phrase": words.slices(starts[first], ends[first + n - 1]),
                    "f": rows.column(3).take(pa.array(row[first])),
                }
            )
            summed = phrases.group_by(["part", "phrase"]).aggregate([("f", "sum")])
            yield from summed.rename_columns({"f_sum": "f"}).select(["part", "phrase", "f"]).to_batches()

    found = chunks.mapInArrow(run, "part string, phrase binary, f long").groupBy("part", "phrase").agg(F.sum("f").alias("f"))
    return settle(found.where(F.col("f") >= min_count).select("part", F.col("phrase").cast("string").alias("phrase"), "f"), "phrases")


def filter_of(phrases: DataFrame) -> np.ndarray:
    """FILTER_BITS bits, of which those that the phrases' hashes name are set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in portions(batches, 0):
            ends = np.cumsum([len(text) for text in texts])
            starts = np.append(0, ends[:-1])
            bit = (Words(b"".join(texts)).hashes(starts, ends) % np.uint64(FILTER_BITS)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(bit >> 3), pa.array(1 << (bit & 7))], ["place", "bits"])

    found = phrases.select(F.col("phrase").cast("binary")).mapInArrow(run, "place long, bits long")
    found = found.groupBy("place").agg(F.bit_or("bits").alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    bits[found["place"].to_numpy()] = found["bits"].to_numpy()
    return bits


def cohesion(phrases: DataFrame) -> DataFrame:
    """Add l, r and score of the weakest cut to (part, phrase, words, f) of all frequent phrases.

    The score of a cut is floor(2,000,000 f / (l + r)), where l and r count the
    phrase's words before and after it; ties go to the earliest cut.
    """
    counts = phrases.select("part", "phrase", "f")
    cuts = phrases.where("words > 1").select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    cuts = cuts.withColumn("left", F.expr("substring_index(phrase, ' ', cut)"))
    cuts = cuts.withColumn("right", F.expr("substr(phrase, length(left) + 2)"))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("part", F.col("phrase").alias(side), F.col("f").alias(count)), ["part", side])
    score = F.expr("(cast(f as decimal(20, 0)) * 2000000) div (cast(l as decimal(20, 0)) + r)").cast("long")
    weakest = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("at")
    return cuts.groupBy("part", "phrase", "words", "f").agg(weakest).select("part", "phrase", "words", "f", "at.l", "at.r", "at.score")


def without_fragments(scored: DataFrame, share: float) -> DataFrame:
    """Leave out phrases that mostly occur inside one longer phrase of the table."""
    split = F.split("phrase", " ")
    spans = F.expr("flatten(transform(sequence(2, words - 1), n -> transform(sequence(1, words - n + 1), i -> array_join(slice(split, i, n), ' '))))")
    inner = scored.where("words > 2").withColumn("split", split).select("part", F.explode(spans).alias("phrase"), "f")
    around = inner.groupBy("part", "phrase").agg(F.max("f").alias("longer"))
    joined = scored.join(around, ["part", "phrase"], "left")
    covered = F.col("longer").cast("decimal(20, 0)") * 100 >= F.col("f").cast("decimal(20, 0)") * round(100 * share)
    return joined.where(~F.coalesce(covered, F.lit(False))).drop("longer")


def collocations(
    documents: DataFrame,
    part_column: str = "lang",
    text_column: str = "text",
    max_words: int = 4,
    min_count: int = 30,
    inside: float = 0.8,
    best: int = 2000,
) -> DataFrame:
    """(part, rank, phrase, a, l, r, n, score): the ``best`` collocations of every part of a corpus.

    Parts are the values of ``part_column``, null being ``und``.  Words are
    parted by spaces and tabs, ASCII capitals are lower-cased, and no phrase
    crosses punctuation or a line end.  Phrases of 2 to ``max_words`` words that
    occur ``a >= min_count`` times are scored by ``cohesion``; those that occur
    inside one longer phrase at least ``inside`` of the time are left out.  ``n``
    counts all words of the part.  Ties in the score go to the greater ``a``, then
    to the smaller phrase.  Null and empty texts have no words, repeated rows
    count each time, an empty table gives an empty result, and other columns are
    not read.
    """
    texts = documents.select(
        F.coalesce(F.col(part_column).cast("string"), F.lit("und")).alias("part"),
        F.coalesce(F.col(text_column).cast("binary"), F.lit(b"").cast("binary")).alias("text"),
    )
    chunks = parse(texts, max_words - 1)
    sizes = chunks.groupBy("part").agg(F.sum(F.col("own") * F.col("times")).alias("n"))
    found = [count_phrases(chunks, 1, min_count, None)]
    for n in range(2, max_words + 1):
        found.append(count_phrases(chunks, n, min_count, filter_of(found[-1])))
    phrases = found[0].withColumn("words", F.lit(1))
    for n, longer in enumerate(found[1:], 2):
        phrases = phrases.union(longer.withColumn("words", F.lit(n)))
    scored = without_fragments(settle(cohesion(phrases), "scored"), inside)
    # The best of each share first, so that the task that ranks a part gets few rows.
    best_first = F.desc("score"), F.desc("f"), "phrase"
    within_share = Window.partitionBy("part", F.pmod(F.xxhash64("phrase"), F.lit(SHARES))).orderBy(*best_first)
    within_part = Window.partitionBy("part").orderBy(*best_first)
    ranked = scored.withColumn("rank", F.row_number().over(within_share)).where(F.col("rank") <= best)
    ranked = ranked.withColumn("rank", F.row_number().over(within_part)).where(F.col("rank") <= best)
    return ranked.join(sizes, "part").select(
        F.col("part").alias(part_column), F.col("rank").cast("long").alias("rank"), "phrase", F.col("f").alias("a"), "l", "r", "n", "score"
    )
