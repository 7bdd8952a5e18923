"""Find and cut byte strings that stand in a collection of texts more than once.

Every string of LENGTH bytes holds an anchor: the ANCHOR-byte piece with the
smallest hash in it.  Equal strings hold equal anchors, so only text around
repeated anchors can repeat.  Where the whole surroundings of an anchor repeat,
nothing is left to compare.  The rest is compared exactly, column by column:
each round adds one symbol of every text around an anchor and updates the order
of all texts by what has been read backwards (their positional Burrows-Wheeler
order) and the length that neighbours have in common.  A text repeats the last
LENGTH symbols of another exactly when it does so for a neighbour.

The edge of a common passage stands beside other text in every document, so its
anchors have too many surroundings for one task.  A sample of the texts shows
these anchors; their strings are hashed one by one and dealt by hash instead.

Rows between tasks are packed arrays, dealt by anchor or by document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from marquee.llm.texts import settle

LENGTH = 200
ANCHOR = 80
REACH = LENGTH - ANCHOR  # furthest that a string can start before its anchor
PAD = 255  # never a byte of UTF-8
TEXTS_AT_ONCE = 6_000  # compared together; each takes about 10 KB meanwhile
SAMPLE = 64  # one of so many pieces of text is searched for crowded anchors
PIECE = 1 << 16  # bytes
CROWDED = 32  # different surroundings in the sample, so about 2,000 in all
STRINGS_AT_ONCE = 1_000_000

# An anchor's place, how far before it the first and last string start that it belongs to,
# and hashes of the anchor and of all those strings together.
SITE = np.dtype([("anchor", "<u8"), ("whole", "<u8"), ("key", "<i8"), ("at", "<i8"), ("first", "u1"), ("last", "u1")])
SPAN = np.dtype([("key", "<i8"), ("begin", "<i8"), ("end", "<i8")])
STRING = np.dtype([("left", "<u8"), ("right", "<u8"), ("key", "<i8"), ("begin", "<i8")])  # hashes of its first and last 128 bytes
PACKED = "bucket int, kind string, data binary"

_random = np.random.default_rng(42)
BYTE_CODES = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
STEP_CODES = _random.integers(1, 2**63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mix(left: np.ndarray, right: np.ndarray, step: int) -> np.ndarray:
    mixed = left * STEP_CODES[step] + right
    mixed ^= mixed >> np.uint64(29)
    mixed *= STEP_CODES[15 - step]
    return mixed


def _slide_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` neighbouring values."""
    done = 1
    while 2 * done <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[: len(values) - (width - done)], values[width - done :]) if done < width else values


def sites(text: bytes, key: int, crowded: np.ndarray = np.empty(0, np.uint64)) -> tuple[np.ndarray, np.ndarray]:
    """Anchors of a text with the strings that each is the first smallest piece of.

    Of anchors among the sorted ``crowded`` ones the strings themselves are returned.
    """
    n = len(text)
    if n < LENGTH:
        return np.empty(0, SITE), np.empty(0, STRING)
    codes, size = BYTE_CODES[np.frombuffer(text, np.uint8)], 1
    while size < 128:
        if size == 64:
            grams = _mix(codes[: n - ANCHOR + 1], codes[ANCHOR - 64 :], 8)
        codes = _mix(codes[:-size], codes[size:], size.bit_length())
        size *= 2
    smallest = _slide_minimum(grams, REACH + 1)
    first = np.append(0, np.flatnonzero(smallest[1:] != smallest[:-1]) + 1)
    last = np.append(first[1:] - 1, n - LENGTH)
    at = first + grams[first[:, None] + np.arange(REACH + 1)].argmin(axis=1)
    if (last > at).any():  # the same anchor again before the first one is out of reach
        runs = []
        for a, b, i in zip(first.tolist(), last.tolist(), at.tolist()):
            places = np.array([i]) if b <= i else a + np.flatnonzero(grams[a : b + REACH + 1] == grams[i])
            places = places[: np.searchsorted(places, b) + 1]
            runs.append((np.append(a, places[:-1] + 1), np.append(places[:-1], b), places))
        first, last, at = map(np.concatenate, zip(*runs))
    found = np.empty(len(at), SITE)
    found["anchor"], found["key"], found["at"], found["first"], found["last"] = grams[at], key, at, at - first, at - last
    ends = _mix(codes[first + LENGTH - 128], codes[last + LENGTH - 128], 9)
    found["whole"] = _mix(_mix(codes[first], ends, 10), (last - first).astype(np.uint64), 11)
    if not len(crowded):
        return found, np.empty(0, STRING)
    apart = crowded[np.minimum(np.searchsorted(crowded, found["anchor"]), len(crowded) - 1)] == found["anchor"]
    begin = np.flatnonzero(np.repeat(apart, last - first + 1))  # the sites share out all starts in order
    strings = np.empty(len(begin), STRING)
    strings["left"], strings["right"], strings["key"], strings["begin"] = codes[begin], codes[begin + LENGTH - 128], key, begin
    return found[~apart], strings


def sort_strings(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One of each different string; spans of all that are there more than once."""
    strings = strings[np.lexsort((strings["right"], strings["left"]))]
    again = np.zeros(len(strings), bool)
    again[1:] = (strings["left"][1:] == strings["left"][:-1]) & (strings["right"][1:] == strings["right"][:-1])
    known = strings[_same_as_neighbour(again)]
    known = known[np.lexsort((known["begin"], known["key"]))]
    joined = np.zeros(len(known) + 1, bool)  # to the one before, as it starts at most one byte later
    joined[1:-1] = (known["key"][1:] == known["key"][:-1]) & (known["begin"][1:] - known["begin"][:-1] <= 1)
    spans = np.empty(np.count_nonzero(~joined[:-1]), SPAN)
    spans["key"], spans["begin"] = known["key"][~joined[:-1]], known["begin"][~joined[:-1]]
    spans["end"] = known["begin"][~joined[1:]] + LENGTH
    return strings[~again], spans


def _same_as_neighbour(same: np.ndarray) -> np.ndarray:
    """From 'equals the one before' to 'equals the one before or after'."""
    return same | np.append(same[1:], False)


def sort_sites(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sites by anchor and surroundings; whether each has those of the one before."""
    found = found[np.lexsort((found["whole"], found["anchor"]))]
    again = np.zeros(len(found), bool)
    again[1:] = (found["anchor"][1:] == found["anchor"][:-1]) & (found["whole"][1:] == found["whole"][:-1])
    return found, again


def open_sites(distinct: np.ndarray) -> np.ndarray:
    """Of sorted sites with distinct surroundings those that share their anchor."""
    shared = np.zeros(len(distinct), bool)
    shared[1:] = distinct["anchor"][1:] == distinct["anchor"][:-1]
    return distinct[_same_as_neighbour(shared)]


def repeated_starts(columns: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Where texts of one group share LENGTH symbols in the same columns.

    ``columns`` holds a symbol of every text in each row, PAD where a text has
    none; texts of a group are next to each other.  Returns whether the string
    that starts at a column repeats, for each text and column.
    """
    width, n = columns.shape
    found = np.zeros((n, width - LENGTH + 1), bool)
    order, common = np.arange(n), np.zeros(n + 1, np.int64)
    base, together = group.astype(np.int64) * 256, group[1:] == group[:-1]
    for column, symbols in enumerate(columns):
        symbols = symbols[order]
        moved = np.argsort(base + symbols, kind="stable")
        symbols = symbols[moved]
        alike = np.flatnonzero((symbols[1:] == symbols[:-1]) & together & (symbols[1:] != PAD))
        # Between two texts the common length is the smallest of all that stood between them.
        between = np.stack([moved[alike] + 1, moved[alike + 1] + 1], axis=1).ravel()
        shared = np.minimum.reduceat(common, between)[::2] + 1 if len(alike) else 0
        common = np.zeros(n + 1, np.int64)
        common[alike + 1] = shared
        order = order[moved]
        if column >= LENGTH - 1:
            long = common >= LENGTH
            found[order[long[:-1] | long[1:]], column - LENGTH + 1] = True
    return found


def compare_surroundings(places: np.ndarray, texts: bytes) -> np.ndarray:
    """Spans of repeated strings among the texts around anchors, given end to end."""
    size = places["first"].astype(np.int64) - places["last"] + LENGTH
    starts = np.cumsum(size) - size
    symbols, order = np.frombuffer(texts, np.uint8), np.argsort(places["anchor"], kind="stable")
    places, size, starts = places[order], size[order], starts[order]
    group = np.cumsum(np.append(0, places["anchor"][1:] != places["anchor"][:-1])) if len(places) else order
    spans, begin = [np.empty(0, SPAN)], 0
    while begin < len(places):
        end = int(np.searchsorted(group, group[min(begin + TEXTS_AT_ONCE, len(places)) - 1], "right"))
        part = slice(begin, end)
        columns = np.full((REACH + LENGTH, end - begin), PAD, np.uint8)
        text = np.repeat(np.arange(end - begin), size[part])
        offset = np.arange(len(text)) - np.repeat(np.cumsum(size[part]) - size[part], size[part])
        columns[offset + REACH - places["first"][part][text], text] = symbols[starts[part][text] + offset]
        found = np.pad(repeated_starts(columns, group[part]), ((0, 0), (1, 1)))
        edges = found[:, 1:] != found[:, :-1]
        text, column = np.nonzero(edges)  # a run's first column, then the one after its last
        run = np.empty(len(text) // 2, SPAN)
        run["key"] = places["key"][part][text[::2]]
        run["begin"] = places["at"][part][text[::2]] - REACH + column[::2]
        run["end"] = places["at"][part][text[::2]] - REACH + column[1::2] - 1 + LENGTH
        spans.append(run)
        begin = end
    return np.concatenate(spans)


def cut(text: bytes, spans: np.ndarray, whole_characters: bool) -> tuple[list[list[int]], bytes]:
    """Maximal removed runs [begin, end) and the bytes that remain."""
    depth = np.zeros(len(text) + 1, np.int64)
    np.add.at(depth, spans["begin"], 1)
    np.add.at(depth, spans["end"], -1)
    edges = np.flatnonzero(np.diff(np.cumsum(depth) > 0, prepend=False))
    runs = edges.reshape(-1, 2).tolist()
    if whole_characters:
        inside = lambda i: i < len(text) and text[i] & 0xC0 == 0x80
        for run in runs:
            while inside(run[0]):
                run[0] += 1
            while inside(run[1]):
                run[1] -= 1
        runs = [r for r in runs if r[0] < r[1]]
    kept, last = [], 0
    for begin, end in runs:
        kept.append(text[last:begin])
        last = end
    return runs, b"".join([*kept, text[last:]])


def _deal(rows: np.ndarray, by: str, buckets: int, kind: str, also: str | None = None) -> Iterator[tuple[int, str, np.ndarray]]:
    """Rows by bucket of the field ``by``, or of it and ``also`` together."""
    bucket = ((rows[by] ^ rows[also] if also else rows[by]) % buckets).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    numbers, starts = np.unique(bucket[order], return_index=True)
    for number, part in zip(numbers.tolist(), np.split(order, starts[1:])):
        yield number, kind, rows[part]


def _batch(packed: Iterable[tuple[int, str, np.ndarray | bytes]]) -> pa.RecordBatch:
    rows = [(b, k, d if isinstance(d, bytes) else d.tobytes()) for b, k, d in packed]
    columns = zip(*rows) if rows else ([], [], [])
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.string(), pa.binary()))], ["bucket", "kind", "data"])


def crowded_anchors(texts: DataFrame, sample: int, crowd: int) -> np.ndarray:
    """Sorted anchors with ``crowd`` or more different surroundings in one of ``sample`` pieces of ``texts``.

    Which anchors are found decides only how their strings are compared.
    """

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py()
                pieces = [text[i : i + PIECE] for i in range(0, len(text), PIECE) if (key + i // PIECE) % sample == 0]
                found = np.concatenate([np.empty(0, SITE), *(sites(p, key)[0] for p in pieces)])
                yield pa.RecordBatch.from_arrays([pa.array(found[name].view(np.int64)) for name in ("anchor", "whole")], ["anchor", "whole"])

    some = texts.where((F.pmod("key", F.lit(sample)) == 0) | (F.length("text") > PIECE)).select("key", "text")
    counts = some.mapInArrow(look, "anchor long, whole long").distinct().groupBy("anchor").count()
    found = [r["anchor"] for r in counts.where(F.col("count") >= crowd).select("anchor").collect()]
    return np.sort(np.array(found, np.int64).view(np.uint64))


def without_repeats(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    whole_characters: bool = False,
    sample: int = SAMPLE,
    crowd: int = CROWDED,
) -> DataFrame:
    """(id, n_bytes, removed, kept) of every row of ``documents``.

    Every byte is removed that belongs to a string of LENGTH bytes which also
    starts anywhere else, in the same text or another, judged on the texts as
    they came.  ``removed`` lists the maximal removed runs as [begin, end) and
    ``kept`` holds the other bytes.  With ``whole_characters`` runs shrink to
    whole characters, so ``kept`` stays readable.  Null texts are empty, a
    repeated row counts as another text, and other columns are not read.
    ``sample`` and ``crowd`` (see ``crowded_anchors``) do not change the result.
    """
    spark = documents.sparkSession
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    text = F.coalesce(F.col(text_column).cast("binary"), F.lit(b"").cast("binary"))
    texts = documents.select(F.col(id_column).alias("id"), text.alias("text"))
    texts = texts.select("id", F.xxhash64(F.col("id"), F.col("text")).alias("key"), "text")

    crowded = crowded_anchors(texts, sample, crowd)

    def find_sites(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        strings, size = [np.empty(0, STRING)], 0

        def close() -> pa.RecordBatch:
            distinct, spans = sort_strings(np.concatenate(strings))
            return _batch([*_deal(distinct, "left", buckets, "string", "right"), *_deal(spans, "key", buckets, "repeated")])

        for batch in batches:
            for start in range(0, batch.num_rows, 8192):
                rows, found = batch.slice(start, 8192), []
                for key, text in zip(rows.column(0).to_pylist(), rows.column(1)):
                    own, apart = sites(text.as_py(), key, crowded)
                    found.append(own)
                    if len(apart):
                        strings.append(apart)
                        size += len(apart)
                    if size > STRINGS_AT_ONCE:
                        yield close()
                        strings, size = [np.empty(0, STRING)], 0
                found, again = sort_sites(np.concatenate(found))
                known = found[_same_as_neighbour(again)]
                # Of surroundings that repeat here already, one stands for all in the next step.
                yield _batch([*_deal(found[~again], "anchor", buckets, "site"), *_deal(known, "key", buckets, "known")])
        if size:
            yield close()

    def judge_sites(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {"site": SITE, "known": SITE, "string": STRING, "repeated": SPAN}
        read = {kind: [np.empty(0, dtype)] for kind, dtype in kinds.items()}
        for batch in batches:
            for kind, data in zip(batch.column(1).to_pylist(), batch.column(2)):
                read[kind].append(np.frombuffer(data.as_py(), kinds[kind]))
        _, spans = sort_strings(np.concatenate(read.pop("string")))
        yield _batch(_deal(np.concatenate([spans, *read.pop("repeated")]), "key", buckets, "span"))
        known = read["known"]
        found, again = sort_sites(np.concatenate(read["site"]))
        yield _batch(_deal(np.concatenate([found[_same_as_neighbour(again)], *known]), "key", buckets, "whole"))
        yield _batch(_deal(open_sites(found[~again]), "key", buckets, "open"))

    anchors = texts.select("key", "text").mapInArrow(find_sites, PACKED)
    judged = settle(anchors.repartition("bucket").mapInArrow(judge_sites, PACKED), "anchors")

    def pack_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pa.array([len(t.as_py()) for t in batch.column(2)], pa.int64())
            packed = pa.array([pa.compress(t.as_py(), "zstd", asbytes=True) if len(t.as_py()) else b"" for t in batch.column(2)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), sizes, packed], ["id", "key", "size", "data"])

    id_field = texts.schema["id"]
    packed = texts.mapInArrow(
        pack_texts, StructType([id_field, StructField("key", LongType()), StructField("size", LongType()), StructField("data", BinaryType())])
    ).select(F.pmod("key", F.lit(buckets)).cast("int").alias("bucket"), F.lit("~text").alias("kind"), "data", "id", "key", "size")

    def with_texts(notes: DataFrame) -> DataFrame:
        """Texts and packed notes on them in the same partition, notes first."""
        return notes.unionByName(packed, allowMissingColumns=True).repartition("bucket").sortWithinPartitions("kind")

    def read(batches: Iterator[pa.RecordBatch], kind: np.dtype) -> Iterator[tuple]:
        """(id, key, text, notes) of each text."""
        notes, by_key = [np.empty(0, kind)], None
        for batch in batches:
            for name, data, i, key, size in zip(batch.column(1).to_pylist(), *batch.columns[2:]):
                if name != "~text":
                    own = np.frombuffer(data.as_py(), SPAN if name == "span" else SITE)
                    if kind == SPAN and name != "span":
                        spans = np.empty(len(own), SPAN)
                        spans["key"], spans["begin"] = own["key"], own["at"] - own["first"]
                        spans["end"] = own["at"] - own["last"] + LENGTH
                        own = spans
                    notes.append(own)
                    continue
                if by_key is None:
                    by_key = np.concatenate(notes)
                    by_key = by_key[np.argsort(by_key["key"], kind="stable")]
                    keys, notes = np.ascontiguousarray(by_key["key"]), []
                key, size = key.as_py(), size.as_py()
                own = by_key[np.searchsorted(keys, key) : np.searchsorted(keys, key, "right")]
                yield i, key, pa.decompress(data.as_py(), size, "zstd", asbytes=True) if size else b"", own

    def take_surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, parts, size = [], [], 0

        def close() -> pa.RecordBatch:
            own, texts = np.concatenate(places), np.array(parts, object)
            numbered = np.empty(len(own), [("anchor", "<u8"), ("row", "<i8")])
            numbered["anchor"], numbered["row"] = own["anchor"], np.arange(len(own))
            rows = []
            for bucket, kind, part in _deal(numbered, "anchor", buckets, "around"):
                joined = b"".join(texts[part["row"]])
                rows.append((bucket, kind, len(part).to_bytes(8, "little") + own[part["row"]].tobytes() + joined))
            return _batch(rows)

        for _, _, text, own in read(batches, SITE):
            if len(own):
                places.append(own)
                begins, ends = own["at"] - own["first"], own["at"] - own["last"] + LENGTH
                parts += [text[a:b] for a, b in zip(begins.tolist(), ends.tolist())]
                size += len(own)
            if size > 100_000:
                yield close()
                places, parts, size = [], [], 0
        if size:
            yield close()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, parts = [np.empty(0, SITE)], []
        for batch in batches:
            for data in batch.column(2):
                data = data.as_py()
                end = 8 + SITE.itemsize * int.from_bytes(data[:8], "little")
                places.append(np.frombuffer(data[8:end], SITE))
                parts.append(data[end:])
        yield _batch(_deal(compare_surroundings(np.concatenate(places), b"".join(parts)), "key", buckets, "span"))

    around = with_texts(judged.where("kind = 'open'")).mapInArrow(take_surroundings, PACKED)
    spans = settle(around.repartition("bucket").mapInArrow(compare, PACKED), "spans")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, types = ["id", "n_bytes", "removed", "kept"], [None, pa.int64(), pa.list_(pa.list_(pa.int64())), pa.binary()]
        rows, size = [], 0
        for i, _, text, own in read(batches, SPAN):
            runs, kept = cut(text, own, whole_characters)
            rows.append((i.as_py(), len(text), runs, kept))
            types[0], size = i.type, size + len(text)
            if size > 1 << 23:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    fields = [id_field, StructField("n_bytes", LongType()), StructField("removed", ArrayType(ArrayType(LongType()))), StructField("kept", BinaryType())]
    cleaned = with_texts(judged.where("kind in ('whole', 'span')").union(spans)).mapInArrow(remove, StructType(fields))
    return cleaned.withColumnRenamed("id", id_column)
