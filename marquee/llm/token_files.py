"""Token ids in binary files of packed blocks.

A file holds whole documents in id order: a header, the documents' ids and
lengths, the byte offset of every block, and the blocks.  A block is patched
frame of reference: the smallest id is subtracted, what remains is packed at
the width that fits most values, and the values that are wider stand in a list
of exceptions.
"""

from __future__ import annotations

import json
import os
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import compress

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.texts import settle

MAGIC = b"TOKS"
HEADER = struct.Struct("<4sIQII")  # magic, ids per block, ids, documents, blocks
BLOCK = struct.Struct("<IHBxH")  # smallest id, ids less one, width in bits, exceptions
IDS_PER_BLOCK = 4096
FITS = 95  # percentile of the values that the packed width must hold
IDS_PER_FILE = 1 << 23
MAX_WORDS = 600_000
MARKS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"  # ASCII punctuation, one piece where it ends a word
TEXTS_AT_ONCE = 256


def pack_block(ids: np.ndarray) -> bytes:
    """One block of 1 to 65,536 ids."""
    low = int(ids.min())
    rest = (ids - low).astype("<u4")
    place = (len(rest) - 1) * FITS // 100
    width = int(np.partition(rest, place)[place]).bit_length()
    wide = np.flatnonzero(rest >> width) if width < 32 else np.empty(0, np.int64)
    size = 2 if width <= 16 else 4
    bits = np.unpackbits(rest.astype(f"<u{size}").view(np.uint8).reshape(-1, size), axis=1, bitorder="little")[:, :width]
    head = BLOCK.pack(low, len(rest) - 1, width, len(wide))
    return head + np.packbits(bits, bitorder="little").tobytes() + wide.astype("<u2").tobytes() + rest[wide].tobytes()


def unpack_block(data: bytes, offset: int) -> np.ndarray:
    low, last, width, wide = BLOCK.unpack_from(data, offset)
    n, offset = last + 1, offset + BLOCK.size
    size = (n * width + 7) // 8
    bits = np.zeros((n, 16 if width <= 16 else 32), np.uint8)
    bits[:, :width] = np.unpackbits(np.frombuffer(data, np.uint8, size, offset), count=n * width, bitorder="little").reshape(n, width)
    rest = np.packbits(bits, axis=1, bitorder="little").view(f"<u{bits.shape[1] // 8}").ravel().astype("<u4")
    places = np.frombuffer(data, "<u2", wide, offset + size)
    rest[places] = np.frombuffer(data, "<u4", wide, offset + size + 2 * wide)
    return rest + np.uint32(low)


def pack_file(doc_ids: list[int], parts: list[bytes]) -> bytes:
    """A whole file from documents' ids and their token ids as little-endian bytes."""
    ids = np.frombuffer(b"".join(parts), "<u4")
    blocks = [pack_block(ids[i : i + IDS_PER_BLOCK]) for i in range(0, len(ids), IDS_PER_BLOCK)]
    lengths = np.array([len(p) // 4 for p in parts], "<i8")
    start = HEADER.size + 16 * len(parts) + 8 * len(blocks)
    offsets = start + np.cumsum([0, *map(len, blocks)], dtype="<i8")[:-1]
    head = HEADER.pack(MAGIC, IDS_PER_BLOCK, len(ids), len(parts), len(blocks))
    return b"".join([head, np.array(doc_ids, "<i8").tobytes(), lengths.tobytes(), offsets.tobytes(), *blocks])


def unpack_file(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document ids, lengths, all token ids) of a file."""
    magic, _, total, documents, blocks = HEADER.unpack_from(data)
    if magic != MAGIC:
        raise ValueError("not a token file")
    doc_ids, lengths = np.frombuffer(data, "<i8", 2 * documents, HEADER.size).reshape(2, documents)
    offsets = np.frombuffer(data, "<i8", blocks, HEADER.size + 16 * documents)
    ids = np.concatenate([unpack_block(data, int(o)) for o in offsets]) if blocks else np.empty(0, "<u4")
    assert len(ids) == total
    return doc_ids, lengths, ids


@lru_cache(maxsize=1)  # a worker keeps its words from task to task
def word_encoder(tokenizer_json: str, end_id: int) -> Callable[[list[bytes]], list[bytes]]:
    """Function from texts to their ids with the end id, as little-endian bytes.

    For tokenizers that drop white space and split letters from punctuation:
    then each word is encoded once and looked up after that.  New words of
    letters are encoded as one text, which is faster, if the vocabulary marks
    the tokens that end a word; all others are encoded word by word.  Where the
    tokenizer ignores case, words that differ only in ASCII capitals are one;
    texts with special tokens or combining accents, some of which only join small
    letters, keep their capitals.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer, words = Tokenizer.from_str(tokenizer_json), {}
    end, suffix, vocabulary = end_id.to_bytes(4, "little"), tokenizer.model.end_of_word_suffix, tokenizer.get_vocab()
    closing = np.zeros(max(vocabulary.values()) + 1, bool)
    closing[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
    settings = json.loads(tokenizer_json)
    normalizer = settings["normalizer"] or {"type": None}
    ignores_case = "Lowercase" in [step["type"] for step in normalizer.get("normalizers", [normalizer])]
    kept = [b"\xcc", *(token["content"].lower().encode() for token in settings["added_tokens"])]

    def fold(text: bytes) -> bytes:
        small = text.lower()
        return text if any(part in small for part in kept) else small

    def learn(new: set[bytes]) -> None:
        ended = [w for w in new if w[-1] in MARKS]
        stems = [w.rstrip(MARKS) for w in ended]
        marked = dict(compress(zip(ended, stems), [stem.decode("utf-8", "replace").lower().isalpha() for stem in stems]))
        bare = list({*new, *marked.values()}.difference(words, marked))
        texts = b" ".join(bare).decode("utf-8", "replace").split(" ")
        of_letters = [text.lower().isalpha() for text in texts]  # some capitals become a letter and an accent
        (coded,) = tokenizer.encode_batch_fast([" ".join(compress(texts, of_letters))], add_special_tokens=False)
        ids = np.array(coded.ids, "<u4")
        ends = (4 * np.flatnonzero(closing[ids]) + 4).tolist()
        if len(ends) == sum(of_letters):  # else a letter has become something else
            words.update(zip(compress(bare, of_letters), map(ids.tobytes().__getitem__, map(slice, [0, *ends], ends))))
        rest = list({*bare, *(w[len(stem) :] for w, stem in marked.items())}.difference(words))
        coded = tokenizer.encode([w.decode("utf-8", "replace") for w in rest], is_pretokenized=True, add_special_tokens=False)
        ids = np.array(coded.ids, "<u4")
        ends = np.searchsorted(np.array(coded.word_ids, np.int64), np.arange(len(rest) + 1))
        words.update((w, ids[a:b].tobytes()) for w, a, b in zip(rest, ends, ends[1:]))
        words.update((w, words[stem] + words[w[len(stem) :]]) for w, stem in marked.items())

    def encode(texts: list[bytes]) -> list[bytes]:
        found = [text.split() for text in (map(fold, texts) if ignores_case else texts)]
        new = set().union(*found).difference(words)
        if new:
            learn(new)
        out = [b"".join([*map(words.__getitem__, own), end]) for own in found]
        if len(words) > MAX_WORDS:
            words.clear()
        return out

    return encode


def write_token_files(
    documents: DataFrame, path: str, tokenizer_path: str, end_id: int = 1, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Write every text's token ids, each followed by ``end_id``, below ``path``.

    Files follow the order of ids, and repeated ids are written each time; rows
    without an id cannot be found again and raise an error.  ``path`` is shared
    storage that every executor can write.  A task writes a file under a name of
    its own and renames it at the end, so a task that runs again leaves the same
    files.  Returns the written list (file, n_tokens) of all files; an empty
    table has none.  Null texts count as empty, other columns are not read.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = documents.sparkSession.sparkContext.broadcast(file.read())
    if json.loads(tokenizer.value)["pre_tokenizer"] is None:
        raise ValueError("the tokenizer does not split texts at white space")
    ordered = documents.select(
        F.coalesce(F.col(id_column).cast("long"), F.raise_error(F.lit("a document has no id")).cast("long")).alias("doc_id"),
        F.coalesce(F.col(text_column).cast("binary"), F.lit(b"").cast("binary")).alias("text"),
    )
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    fields = pa.schema([("file", pa.string()), ("n_tokens", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        store, folder = fs.FileSystem.from_uri(path)
        store.create_dir(folder)
        encode, ids, parts, size, files = word_encoder(tokenizer.value, end_id), [], [], 0, 0

        def close() -> pa.RecordBatch:
            name = f"tokens-{task.partitionId():06d}-{files:06d}.bin"
            own = f"{folder}/.{name}.{task.taskAttemptId()}"
            with store.open_output_stream(own) as out:
                out.write(pack_file(ids, parts))
            store.move(own, f"{folder}/{name}")
            return pa.RecordBatch.from_arrays([pa.array([name]), pa.array([size // 4])], schema=fields)

        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                rows = batch.slice(start, TEXTS_AT_ONCE)
                coded = encode(rows.column(1).to_pylist())
                ids += rows.column(0).to_pylist()
                parts += coded
                size += sum(map(len, coded))
                if size >= 4 * IDS_PER_FILE:
                    yield close()
                    ids, parts, size, files = [], [], 0, files + 1
        if ids:
            yield close()

    return settle(ordered.mapInArrow(run, "file string, n_tokens long"), "token-file-list")


def read_token_files(spark: SparkSession, path: str, files: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, tokens) of every document in ``files``.

    ``start`` counts the ids of all documents before it; ``tokens`` holds its
    ids as little-endian unsigned 32-bit integers.
    """
    starts = files.select("file", (F.sum("n_tokens").over(Window.orderBy("file")) - F.col("n_tokens")).alias("before"))
    data = spark.read.format("binaryFile").option("pathGlobFilter", "tokens-*.bin").load(path).select(
        F.element_at(F.split("path", "/"), -1).alias("file"), "content"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1)):
                doc_ids, lengths, ids = unpack_file(content.as_py())
                ends = np.cumsum(lengths)
                for i in range(0, len(doc_ids), 1024):
                    part = slice(i, i + 1024)
                    tokens = [ids[a:b].tobytes() for a, b in zip((ends - lengths)[part], ends[part])]
                    columns = [pa.array([name.as_py()] * len(tokens)), pa.array(doc_ids[part]), pa.array((ends - lengths)[part])]
                    yield pa.RecordBatch.from_arrays(
                        [*columns, pa.array(lengths[part]), pa.array(tokens, pa.binary())], ["file", "doc_id", "place", "n_tokens", "tokens"]
                    )

    found = data.mapInArrow(run, "file string, doc_id long, place long, n_tokens long, tokens binary")
    return found.join(starts, "file").select("doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "tokens")
