"""Byte-level BPE as a finite-state transducer, built as far as the texts need it.

A sequence of tokens is what the merges produce exactly when they would leave
every two neighbours as they are.  So each place in a piece has one last token,
found from the tokens that end there and the last token before each of them,
and a token is sure once all places where another may still start agree on it.
"""

from __future__ import annotations

import base64
import codecs
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from marquee.llm.texts import map_texts

# Splits a text into the pieces that are encoded one by one.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
START = -1  # stands for the token before the first one
LOOKAHEAD = 4096  # bytes read before sure tokens leave
MAX_PIECES = 400_000


def parse_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes to rank from lines of 'base64 rank'."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines()) if token}


class Transducer:
    """Lazily determinised transducer from bytes to token ids.

    A state stands for the longest end of what was read that may still grow
    into a token; a new state or step is worked out when a text first needs it.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.openings = {token[:n] for token in ranks for n in range(1, len(token) + 1)}
        self.states: list[bytes] = [b""]
        self.numbers = {b"": 0}
        self.endings: list[tuple[tuple[int, int], ...]] = [()]  # tokens that end in a state, longest first
        self.steps: dict[int, int] = {}
        self.halves: dict[int, tuple[int, int] | None] = {}
        self.neighbours: dict[tuple[int, int], bool] = {}

    def _parts(self, rank: int) -> tuple[int, int] | None:
        """The two tokens that the last merge of a token joins; none for a byte."""
        if rank not in self.halves:
            parts = [bytes((b,)) for b in self.tokens[rank]]
            while len(parts) > 2:
                joined = [self.ranks.get(a + b, len(self.ranks)) for a, b in zip(parts, parts[1:])]
                i = joined.index(min(joined))
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
            self.halves[rank] = (self.ranks[parts[0]], self.ranks[parts[1]]) if len(parts) == 2 else None
        return self.halves[rank]

    def _may_follow(self, left: int, right: int) -> bool:
        """Whether the merges leave these two tokens next to each other.

        Merges are taken back from the latest.  If the two pieces that then meet
        could be merged before the merge just taken back, they would have been;
        of merges with one rank the left one comes first.
        """
        limit = len(self.ranks)
        while True:
            joined = self.ranks.get(self.tokens[left] + self.tokens[right])
            if joined is not None and joined < limit:
                return False
            first, second = self._parts(left), self._parts(right)
            if second and (right >= left or not first):
                limit, right = right + 1, second[0]
            elif first:
                limit, left = left, first[1]
            else:
                return True

    def _step(self, state: int, byte: int) -> int:
        grown = self.states[state] + bytes((byte,))
        while grown not in self.openings:
            grown = grown[1:]
        number = self.numbers.setdefault(grown, len(self.states))
        if number == len(self.states):
            self.states.append(grown)
            ends = (grown[i:] for i in range(len(grown)))
            self.endings.append(tuple((self.ranks[e], len(e)) for e in ends if e in self.ranks))
        self.steps[state << 8 | byte] = number
        return number

    def _emit(self, last: list[int], places: set[int]) -> tuple[list[int], int]:
        """Tokens up to the last place that all tokens ending at ``places`` come through."""
        while len(places) > 1:
            furthest = max(places)
            places.remove(furthest)
            places.add(furthest - len(self.tokens[last[furthest]]))
        (sure,) = places
        place = sure
        ids = []
        while place:
            ids.append(last[place])
            place -= len(self.tokens[last[place]])
        return ids[::-1], sure

    def encode(self, piece: bytes) -> list[int]:
        """Token ids of one piece of text."""
        state, ids, last, known = 0, [], [START], self.neighbours
        for byte in piece:
            state = self.steps.get(state << 8 | byte) or self._step(state, byte)
            end = len(last)
            for rank, size in self.endings[state]:
                if size > end:
                    continue
                before = last[end - size]
                if before == START:
                    break
                pair = (before, rank)
                if pair not in known:
                    known[pair] = self._may_follow(before, rank)
                if known[pair]:
                    break
            last.append(rank)
            if end == LOOKAHEAD:
                sure, place = self._emit(last, set(range(end - len(self.states[state]), end + 1)))
                ids += sure
                last = last[place:]
        return ids + self._emit(last, {len(last) - 1})[0]


def decode_stream(parts: Iterable[bytes]) -> Iterator[str]:
    """Text of token bytes as they come; a character cut by a token waits for its rest."""
    machine = codecs.getincrementaldecoder("utf-8")(errors="replace")
    yield from map(machine.decode, parts)
    yield machine.decode(b"", final=True)


@lru_cache(maxsize=1)  # a worker keeps its pieces from task to task
def piece_encoder(ranks: bytes, split: str) -> Callable[[bytes], np.ndarray]:
    """Function from a text's bytes to its token ids."""
    transducer, pieces, cut = Transducer(parse_ranks(ranks)), {}, regex.compile(split)

    def encode(text: bytes) -> np.ndarray:
        found = cut.findall(text.decode("utf-8", "replace"))
        for piece in set(found).difference(pieces):
            pieces[piece] = np.array(transducer.encode(piece.encode()), "<i4").tobytes()
        ids = np.frombuffer(b"".join(map(pieces.__getitem__, found)), "<i4")
        if len(pieces) > MAX_PIECES:
            pieces.clear()
        return ids

    return encode


def encode_texts(
    documents: DataFrame, ranks_path: str, id_column: str = "doc_id", text_column: str = "text", split: str = SPLIT
) -> DataFrame:
    """(id, ids) of every row: the token ids of its whole text, without special tokens.

    ``ranks_path`` is a file of 'base64 rank' lines that only this process
    needs to read.  Null and empty texts have no ids; repeated rows stay
    repeated and other columns are not read.
    """
    with open(ranks_path, "rb") as file:
        ranks = documents.sparkSession.sparkContext.broadcast(file.read())

    def make():
        encode = piece_encoder(ranks.value, split)
        return lambda text: (encode(text),)

    return map_texts(documents, make, "ids array<int>", text_column, (id_column,))


def decode_ids(encoded: DataFrame, ranks_path: str, id_column: str = "doc_id", ids_column: str = "ids") -> DataFrame:
    """(id, ids, text): the text that each row's token ids stand for.

    Null and empty lists give an empty text; bytes that are not UTF-8 give the
    replacement character.
    """
    with open(ranks_path, "rb") as file:
        ranks = encoded.sparkSession.sparkContext.broadcast(file.read())

    def run(batches):
        token = {rank: part for part, rank in parse_ranks(ranks.value).items()}.__getitem__
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                rows = batch.slice(start, 256)
                texts = []
                for ids in rows.column(1):
                    whole = ids.values.to_numpy() if ids.is_valid else ()
                    texts.append("".join(decode_stream(b"".join(map(token, whole[i : i + 4096].tolist())) for i in range(0, len(whole), 4096))))
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.string())], [*rows.schema.names, "text"])

    source = encoded.select(id_column, F.col(ids_column).alias("ids"))
    return source.mapInArrow(run, StructType([*source.schema, StructField("text", StringType())]))
