"""Byte-level BPE encoding and decoding with a published vocabulary.

Texts are cut into pieces without a regular expression: every character is one
of a few kinds, each kind maps the automaton's state to its next one, and such
mappings combine associatively.  So the states at all positions follow from a
scan over blocks of characters, done in NumPy.  Each distinct piece is merged
once and remembered.
"""

from __future__ import annotations

import base64
import heapq
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RANKS = "byte_bpe_50k.tiktoken"

#: Kinds of characters.  LEAD is a space before a visible character, LONE other
#: white space before one, WHITE white space before more of it or at the end.
#: QUOTE1 and QUOTE2 are apostrophes before a contraction's one or two letters.
LEAD, LONE, WHITE, LETTER, NUMBER, OTHER, QUOTE1, QUOTE2, RESET = range(9)
#: States: what the current piece is.  FRESH: the next character begins a piece.
FRESH, SPACED, WHITES, LETTERS, NUMBERS, OTHERS, TAKE1, TAKE2 = range(8)

_CLOSED = (FRESH, WHITES, LETTERS, NUMBERS)
_BLOCK = 256
#: Characters whose pieces are located at once; a longer text is taken by itself.
_CHARACTERS = 1 << 20
_KEPT_PIECES = 150_000
#: Texts that a worker encodes before it passes their tokens on.
_ROWS = 128


def _next_state(state: int, kind: int) -> int:
    if state == TAKE2:
        return TAKE1
    if state == TAKE1 or kind in (LONE, RESET):
        return FRESH
    if kind in (QUOTE1, QUOTE2) and state in _CLOSED:
        return TAKE1 if kind == QUOTE1 else TAKE2
    return {LEAD: SPACED, WHITE: WHITES, LETTER: LETTERS, NUMBER: NUMBERS}.get(kind, OTHERS)


def _begins(state: int, kind: int) -> bool:
    """Whether a character of this kind begins a piece after this state."""
    if state in (TAKE1, TAKE2, SPACED):
        return False
    joined = {WHITE: WHITES, LETTER: LETTERS, NUMBER: NUMBERS, OTHER: OTHERS, QUOTE1: OTHERS, QUOTE2: OTHERS}
    return joined.get(kind) != state


@lru_cache(1)
def _automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Next states, piece starts, combined mappings, and each mapping's result by state.

    The mappings that sequences of characters can have are few; the first nine
    are those of single characters.
    """
    step = np.array([[_next_state(s, k) for k in range(9)] for s in range(8)], np.uint8)
    begins = np.array([[_begins(s, k) for k in range(9)] for s in range(8)])
    mappings = [tuple(step[:, k].tolist()) for k in range(9)]
    index = {m: mappings.index(m) for m in mappings}
    at = 0
    while at < len(mappings):
        for kind in range(9):
            both = tuple(int(step[s, kind]) for s in mappings[at])
            if both not in index:
                index[both] = len(mappings)
                mappings.append(both)
        at += 1
    after = np.array([[index[tuple(int(step[s, k]) for s in m)] for k in range(9)] for m in mappings], np.uint16)
    return step, begins, after, np.array(mappings, np.uint8)


@lru_cache(1)
def _kinds() -> np.ndarray:
    """WHITE, LETTER, NUMBER or OTHER for each code point."""
    kinds = np.full(0x110000, OTHER, np.uint8)
    for c in range(0x110000):
        category = unicodedata.category(chr(c))[0]
        if category in "LN":
            kinds[c] = LETTER if category == "L" else NUMBER
    kinds[[*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = WHITE
    return kinds


def piece_starts(texts: list[str]) -> list[np.ndarray]:
    """Positions at which the pieces of each text begin."""
    joined = "\0".join([*texts, "", ""])
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = _kinds()[points]
    ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    kinds[ends] = RESET
    white = kinds == WHITE
    last = np.flatnonzero(white[:-1] & ~white[1:] & (kinds[1:] != RESET))
    kinds[last] = np.where(points[last] == 32, LEAD, LONE)
    quotes = np.flatnonzero(points[:-2] == 39)
    first, second = points[quotes + 1], points[quotes + 2]
    kinds[quotes[np.isin(first, [ord(c) for c in "stmd"])]] = QUOTE1
    for a, b in ("re", "ve", "ll"):
        kinds[quotes[(first == ord(a)) & (second == ord(b))]] = QUOTE2

    step, begins, after, mappings = _automaton()
    n = len(points)
    columns = np.full((-(-n // _BLOCK), _BLOCK), RESET, np.uint8)
    columns.reshape(-1)[:n] = kinds
    columns = np.ascontiguousarray(columns.T)
    whole = columns[0].astype(np.uint16)
    for column in columns[1:]:
        whole = after[whole, column]
    states = np.zeros(len(whole), np.uint8)
    state = FRESH
    for i, mapping in enumerate(mappings[whole].tolist()):
        states[i] = state
        state = mapping[state]
    starts = np.empty(columns.shape, bool)
    for i, column in enumerate(columns):
        starts[i] = begins[states, column]
        states = step[states, column]
    found = np.flatnonzero(starts.T.reshape(-1)[:n])
    cuts = np.searchsorted(found, ends).tolist()
    begin = [0, *(ends[:-1] + 1).tolist()]
    return [found[a:b] - base for a, b, base in zip([0, *(c + 1 for c in cuts[:-1])], cuts, begin, strict=True)]


class Vocabulary(dict):
    """Ranks of a .tiktoken file; as a dictionary, the token ids of pieces met before."""

    def __init__(self, path: str) -> None:
        super().__init__()
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = [b""] * (1 + max(self.ranks.values()))
        for token, rank in self.ranks.items():
            self.tokens[rank] = token

    def __missing__(self, piece: str) -> tuple[int, ...]:
        data = piece.encode("utf-8", "replace")
        ids = (self.ranks[data],) if data in self.ranks else tuple(self.merge(data))
        if len(piece) <= 64:
            if len(self) >= _KEPT_PIECES:
                self.clear()
            self[piece] = ids
        return ids

    def merge(self, data: bytes) -> list[int]:
        """Join the neighbours whose union has the lowest rank, leftmost first, while there are any."""
        ranks, none = self.ranks, len(self.tokens)
        if len(data) > 100:
            return self._merge_long(data)
        parts = [data[i : i + 1] for i in range(len(data))]
        pairs = [ranks.get(a + b, none) for a, b in zip(parts, parts[1:])]
        while pairs:
            lowest = min(pairs)
            if lowest == none:
                break
            i = pairs.index(lowest)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del pairs[i]
            if i < len(pairs):
                pairs[i] = ranks.get(parts[i] + parts[i + 1], none)
            if i:
                pairs[i - 1] = ranks.get(parts[i - 1] + parts[i], none)
        return [ranks[p] for p in parts]

    def _merge_long(self, data: bytes) -> list[int]:
        """The same merges, by a heap over linked parts, so that time hardly grows faster than the piece."""
        n, ranks = len(data), self.ranks
        end, before = list(range(1, n + 1)), list(range(-1, n - 1))  # by each part's start
        heap: list[tuple[int, int, int]] = []

        def offer(a: int) -> None:
            if a >= 0 and end[a] < n:
                stop = end[end[a]]
                rank = ranks.get(data[a:stop])
                if rank is not None:
                    heapq.heappush(heap, (rank, a, stop))

        for a in range(n):
            offer(a)
        while heap:
            _, a, stop = heapq.heappop(heap)
            b = end[a]
            if not b or b >= n or end[b] != stop:
                continue  # one of its parts has been merged since
            end[a], end[b] = stop, 0
            if stop < n:
                before[stop] = a
            offer(before[a])
            offer(a)
        ids, a = [], 0
        while a < n:
            ids.append(ranks[data[a : end[a]]])
            a = end[a]
        return ids

    def encode(self, texts: list[str | None]) -> Iterator[list[int]]:
        """Token ids of each text; null counts as empty."""
        held: list[str] = []
        size = 0
        for i, text in enumerate(texts, 1):
            held.append(text or "")
            size += len(held[-1])
            if size >= _CHARACTERS or i == len(texts):
                for own, starts in zip(held, piece_starts(held), strict=True):
                    at = starts.tolist()
                    pieces = [own[a:b] for a, b in zip(at, [*at[1:], len(own)])]
                    yield list(chain.from_iterable(map(self.__getitem__, pieces)))
                held, size = [], 0

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(1)
def _vocabulary(file_name: str) -> Vocabulary:
    return Vocabulary(SparkFiles.get(file_name))


def _shipped(spark: SparkSession, ranks: str) -> str:
    """Send the small vocabulary file to every worker; returns its name there."""
    spark.sparkContext.addFile(ranks)
    return os.path.basename(ranks)


def _few(batches: Iterator[pa.Array]) -> Iterator[list]:
    """The values of all batches, a few at a time."""
    for batch in batches:
        for at in range(0, len(batch), _ROWS):
            yield batch.slice(at, _ROWS).to_pylist()


def _lists(parts: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    bounds = pa.array(np.cumsum([0, *map(len, parts)]), pa.int32())
    return pa.ListArray.from_arrays(bounds, pa.array(np.concatenate(parts), kind))


def encode(spark: SparkSession, text: Column, ranks: str) -> Column:
    """Token ids and token offsets (in UTF-8 bytes) of a text column, as a struct of arrays.

    ``ranks`` is the path of a .tiktoken file.  Null and empty texts have no tokens.
    """
    name = _shipped(spark, ranks)

    @F.arrow_udf("struct<ids: array<int>, offsets: array<long>>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = _vocabulary(name)
        lengths = np.fromiter(map(len, vocabulary.tokens), np.int64)
        for texts in _few(batches):
            ids = [np.array(own, np.int32) for own in vocabulary.encode(texts)]
            offsets = [np.cumsum(lengths[own]) - lengths[own] for own in ids]
            yield pa.StructArray.from_arrays([_lists(ids, pa.int32()), _lists(offsets, pa.int64())], ["ids", "offsets"])

    return encoded(text)


def decode(spark: SparkSession, ids: Column, ranks: str) -> Column:
    """The bytes that a column of token ids stands for; null ids give null."""
    name = _shipped(spark, ranks)

    @F.arrow_udf("binary")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = _vocabulary(name)
        for lists in _few(batches):
            yield pa.array([None if own is None else vocabulary.decode(own) for own in lists], pa.binary())

    return decoded(ids)


def checksums(spark: SparkSession, text: Column, ranks: str) -> Column:
    """Of a text's token ids: their number, and the SHA-256 of the ids joined by spaces and of the bytes decoded from them.

    Ids and decoded bytes are dropped as soon as they are hashed, so that
    neither ever fills a worker or travels.
    """
    name = _shipped(spark, ranks)

    @F.arrow_udf("struct<n_tokens: long, ids_sha256: string, decoded_sha256: string>")
    def hashed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = _vocabulary(name)
        for texts in _few(batches):
            rows = [
                {"n_tokens": len(ids), "ids_sha256": sha256(" ".join(map(str, ids)).encode()).hexdigest(), "decoded_sha256": sha256(vocabulary.decode(ids)).hexdigest()}
                for ids in vocabulary.encode(texts)
            ]
            yield pa.array(rows, pa.struct({"n_tokens": pa.int64(), "ids_sha256": pa.string(), "decoded_sha256": pa.string()}))

    return hashed(text)


def tokenized_documents(documents: DataFrame, ranks: str) -> DataFrame:
    """Add ``ids`` and ``offsets`` to documents; input columns of these names are replaced."""
    kept = [c for c in documents.columns if c not in ("ids", "offsets")]
    tokens = encode(documents.sparkSession, F.col("text"), ranks)
    return documents.select(*kept, tokens.alias("_tokens")).select(*kept, "_tokens.ids", "_tokens.offsets")


def token_digests(spark: SparkSession, tables: str, vocabulary_folder: str | None = None) -> DataFrame:
    """Token counts, and checksums of the ids and of the text decoded from them, for all documents.

    The vocabulary folder defaults to the environment variable TOKENIZER_DIR.
    """
    ranks = os.path.join(vocabulary_folder or os.environ["TOKENIZER_DIR"], RANKS)
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return documents.select("doc_id", checksums(spark, F.col("text"), ranks).alias("tokens")).select("doc_id", "tokens.*")
