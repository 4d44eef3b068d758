"""Interpolated modified Kneser-Ney language model over word pairs.

Word and pair counts are summed by Spark and stored as sorted arrays, one set
of files per part of the hash space, in the cluster's shared folder.  Workers
map these files into memory to score texts, so that a model may be larger than
any worker's memory.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmlab.llm.mapped import mounted_folder
from rfmlab.llm.words import LOWER, SPACE, blocks, hash_spans, spans
from rfmlab.session import materialize, scratch_path

#: Stands for the end of a text, and before its first word.
END = np.uint64(1)
_U32, _U64 = np.uint64(32), np.uint64(64)
_PACKED = "part int, keys binary, counts binary"


def token_blocks(texts: Iterable[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First text's index, token hashes and each text's number of tokens, for groups of texts.

    Tokens are the words between ASCII white space, A-Z lower-cased, and one end per text.
    """
    for first, data, ends in blocks(texts):
        data = LOWER[data]
        starts, stops = spans(~SPACE[data])
        texts_of = np.searchsorted(ends, starts)
        tokens = np.full(len(starts) + len(ends), END, np.uint64)
        tokens[np.arange(len(starts)) + texts_of] = hash_spans(data, starts, stops)
        yield first, tokens, np.bincount(texts_of, minlength=len(ends)) + 1


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys and the sum of each key's counts."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    new = np.flatnonzero(np.diff(keys, prepend=keys[:1] ^ np.uint64(1)))
    return keys[new], np.add.reduceat(counts, new) if len(new) else counts


def _runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Where each run of equal non-negative values begins and ends."""
    cuts = np.flatnonzero(np.diff(values, prepend=-1)).tolist()
    return zip(cuts, [*cuts[1:], len(values)][: len(cuts)], strict=True)


def _rows(keys: np.ndarray, counts: np.ndarray, parts: np.ndarray) -> pd.DataFrame:
    """Sorted keys packed into one row for each part of the key space."""
    runs = list(_runs(parts))
    return pd.DataFrame({
        "part": np.array([parts[a] for a, _ in runs], np.int32),
        "keys": [keys[a:b].astype("<u8").tobytes() for a, b in runs],
        "counts": [counts[a:b].astype("<u8").tobytes() for a, b in runs],
    })


def _merged(rows: Iterator[pd.DataFrame]) -> tuple[np.ndarray, np.ndarray]:
    """Sum a part's packed rows pairwise, smallest first, as they arrive."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    for frame in rows:
        for keys, counts in zip(frame["keys"], frame["counts"], strict=True):
            held.append((np.frombuffer(keys, np.uint64), np.frombuffer(counts, np.uint64)))
            while len(held) > 1 and len(held[-2][0]) < 2 * len(held[-1][0]):
                held[-2:] = [_summed(*map(np.concatenate, zip(*held[-2:], strict=True)))]
    return _summed(*map(np.concatenate, zip(*held, strict=True)))


def _save(folder: str, name: str, part: int, values: np.ndarray) -> None:
    """Write a file whole or not at all, so that a repeated task does no harm."""
    path = os.path.join(folder, f"{name}-{part}.npy")
    own = f"{path}.{os.getpid()}-{os.urandom(4).hex()}"
    with open(own, "wb") as out:
        np.save(out, values)
    os.replace(own, path)


@dataclass(frozen=True)
class Model:
    """Where the arrays lie, and the few figures that hold for the whole corpus."""

    folder: str
    part_bits: int
    starts: tuple[int, ...]  # position of each part's first word in the vocabulary
    tokens: int = 0
    pair_discounts: tuple[float, ...] = (0.0, 0.0, 0.0)
    word_discounts: tuple[float, ...] = (0.0, 0.0, 0.0)
    pairs: int = 0
    spread: tuple[int, ...] = (0, 0, 0)  # words that follow one, two, and three or more different words

    @property
    def words(self) -> int:
        return self.starts[-1]


class Reader:
    """Look-ups in a model's memory-mapped arrays; kept open by each worker."""

    _open: dict[Model, Reader] = {}

    def __init__(self, model: Model) -> None:
        self.model = model
        self.starts = np.array(model.starts, np.int64)
        self.arrays: dict[tuple[str, int], np.ndarray] = {}

    @classmethod
    def of(cls, model: Model) -> Reader:
        if model not in cls._open:
            cls._open.clear()
            cls._open[model] = cls(model)
        return cls._open[model]

    def array(self, name: str, part: int) -> np.ndarray:
        if (name, part) not in self.arrays:
            self.arrays[name, part] = np.load(os.path.join(self.model.folder, f"{name}-{part}.npy"), mmap_mode="r")
        return self.arrays[name, part]

    def _ranges(self, parts: np.ndarray) -> Iterator[tuple[int, slice]]:
        """Of sorted part numbers, each part that exists and where its entries lie."""
        for a, b in _runs(parts):
            part = int(parts[a])
            if self.starts[part] < self.starts[part + 1]:
                yield part, slice(a, b)

    def positions(self, hashes: np.ndarray) -> np.ndarray:
        """Vocabulary positions of sorted distinct word hashes, or -1."""
        out = np.full(len(hashes), -1, np.int64)
        for part, own in self._ranges((hashes >> (_U64 - np.uint64(self.model.part_bits))).astype(np.int64)):
            known = self.array("words", part)
            at = np.searchsorted(known, hashes[own])
            at[at == len(known)] = 0
            out[own] = np.where(known[at] == hashes[own], at + self.starts[part], -1)
        return out

    def of_words(self, name: str, positions: np.ndarray) -> np.ndarray:
        """A figure for sorted vocabulary positions, all of them known; one row for each."""
        out = None
        for part, own in self._ranges(np.searchsorted(self.starts, positions, "right") - 1):
            values = self.array(name, part)[positions[own] - self.starts[part]]
            out = np.zeros((len(positions), *values.shape[1:]), values.dtype) if out is None else out
            out[own] = values
        return np.zeros(0) if out is None else out

    def pair_counts(self, pairs: np.ndarray) -> np.ndarray:
        """Counts of sorted distinct word pairs."""
        out = np.zeros(len(pairs), np.int64)
        for part, own in self._ranges(np.searchsorted(self.starts, (pairs >> _U32).astype(np.int64), "right") - 1):
            known = self.array("pairs", part)
            if len(known):
                at = np.searchsorted(known, pairs[own])
                at[at == len(known)] = 0
                out[own] = np.where(known[at] == pairs[own], self.array("pair_counts", part)[at], 0)
        return out


def _pairs(tokens: np.ndarray, reader: Reader) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each token's position and its predecessor's, by distinct word: words, positions, each token's word, its predecessor's."""
    words, word_of = np.unique(tokens, return_inverse=True)
    end = np.searchsorted(words, END)
    return words, reader.positions(words), word_of, np.concatenate(([end], word_of[:-1]))


def _discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, ...]:
    """Modified Kneser-Ney discounts from the numbers of entries seen one to four times.

    Tiny corpora lack some of these; the missing discounts are then half a count.
    """
    if not (n1 and n2 and n3 and n4):
        return (0.5, 0.5, 0.5)
    y = n1 / (n1 + 2 * n2)
    return tuple(min(max(d, 0.05), k) for k, d in ((1, 1 - 2 * y * n2 / n1), (2, 2 - 3 * y * n3 / n2), (3, 3 - 4 * y * n4 / n3)))


def _discount(counts: np.ndarray, discounts: tuple[float, ...]) -> np.ndarray:
    return np.array((0.0, *discounts))[np.minimum(counts, 3)]


def train(texts: DataFrame, parts: int | None = None, folder: str | None = None) -> Model:
    """Count words and word pairs of all rows of ``texts`` (column ``text``) and store the model.

    ``parts`` is how many pieces the tables are cut into, rounded up to a power
    of two; by default one for each partition of the input and at least 16, so
    it grows with the corpus.  ``folder`` must be mounted on every machine; by
    default it is a new one below ``spark.checkpoint.dir``.
    """
    spark = texts.sparkSession
    folder = mounted_folder(spark, folder or scratch_path(spark, "kneser-ney"))
    part_bits = (max(16, parts or texts.rdd.getNumPartitions()) - 1).bit_length()
    texts = texts.select("text")

    def count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.unique(tokens, return_counts=True) for _, tokens, _ in token_blocks(batch["text"])]
            if found:
                keys, counts = _summed(*(np.concatenate(x).astype(np.uint64) for x in zip(*found, strict=True)))
                yield _rows(keys, counts, (keys >> (_U64 - np.uint64(part_bits))).astype(np.int64))

    def store_words(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part, own in _by_part(rows):
            keys, counts = _merged(own)
            os.makedirs(folder, exist_ok=True)
            _save(folder, "words", part, keys)
            _save(folder, "word_counts", part, counts)
            yield pd.DataFrame({"part": [part], "words": [len(keys)], "tokens": [int(counts.sum())]})

    stored = _grouped(texts.mapInPandas(count_words, _PACKED)).mapInPandas(store_words, "part int, words long, tokens long")
    sizes = {r.part: r for r in materialize(stored, "words").collect()}
    starts = np.cumsum([0, *(sizes[p].words if p in sizes else 0 for p in range(1 << part_bits))])
    if starts[-1] >= 1 << 32:
        raise ValueError("word pairs hold 32 bits for each word; this vocabulary is larger")
    model = Model(folder, part_bits, tuple(map(int, starts)), sum(r.tokens for r in sizes.values()))

    def count_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = Reader.of(model)
        for batch in batches:
            found = []
            for _, tokens, _ in token_blocks(batch["text"]):
                _, positions, word_of, before = _pairs(tokens, reader)
                positions = positions.astype(np.uint64)
                found.append(np.unique(positions[before] << _U32 | positions[word_of], return_counts=True))
            if found:
                keys, counts = _summed(*(np.concatenate(x).astype(np.uint64) for x in zip(*found, strict=True)))
                yield _rows(keys, counts, np.searchsorted(reader.starts, (keys >> _U32).astype(np.int64), "right") - 1)

    def store_pairs(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Store each part's pairs and what its words are followed by; pass on how many words each word follows."""
        starts = np.array(model.starts)
        for part, own in _by_part(rows):
            keys, counts = _merged(own)
            _save(folder, "pairs", part, keys)
            _save(folder, "pair_counts", part, counts.astype(np.min_scalar_type(counts.max(initial=0))))
            first = (keys >> _U32).astype(np.int64) - starts[part]
            n = int(starts[part + 1] - starts[part])
            followers = np.stack([
                np.bincount(first, counts, n), *(np.bincount(first[np.minimum(counts, 3) == k], minlength=n) for k in (1, 2, 3))
            ], axis=1)
            _save(folder, "followers", part, followers)
            after, times = np.unique(keys & np.uint64((1 << 32) - 1), return_counts=True)
            out = _rows(after, times, np.searchsorted(starts, after.astype(np.int64), "right") - 1)
            seen = np.bincount(np.minimum(counts, 5).astype(np.int64), minlength=6)
            yield out.assign(part=out["part"].astype(np.int32), seen=None)
            yield pd.DataFrame({"part": [-1], "keys": [b""], "counts": [b""], "seen": [[int(x) for x in seen[1:5]]]})

    linked = materialize(
        _grouped(texts.mapInPandas(count_pairs, _PACKED)).mapInPandas(store_pairs, f"{_PACKED}, seen array<long>"), "pairs"
    )

    def store_spread(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part, own in _by_part(rows):
            keys, counts = _merged(own)
            spread = np.zeros(model.starts[part + 1] - model.starts[part], np.uint32)
            spread[keys.astype(np.int64) - model.starts[part]] = counts
            _save(folder, "spread", part, spread)
            yield pd.DataFrame({"pairs": [int(counts.sum())], "seen": [np.bincount(np.minimum(counts, 5).astype(np.int64), minlength=6)[1:].tolist()]})

    spread = _grouped(linked.where("part >= 0").drop("seen")).mapInPandas(store_spread, "pairs long, seen array<long>")
    spread = materialize(spread, "spread").select("pairs", *(F.col("seen")[i].alias(f"n{i}") for i in range(5)))
    sums = spread.groupBy().sum().first()
    seen = linked.where("part < 0").select(*(F.col("seen")[i].alias(f"n{i}") for i in range(4))).groupBy().sum().first()
    pairs, *by_spread = (x or 0 for x in sums)
    return Model(
        folder, part_bits, model.starts, model.tokens, _discounts(*(x or 0 for x in seen)), _discounts(*by_spread[:4]),
        pairs, (by_spread[0], by_spread[1], sum(by_spread[2:])),
    )


def _grouped(packed: DataFrame) -> DataFrame:
    """Rows of a part together, in one task."""
    return packed.repartition("part").sortWithinPartitions("part")


def _by_part(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[int, Iterator[pd.DataFrame]]]:
    """Runs of rows with equal part from frames sorted by it, each as an iterator over its frames."""
    pieces = ((int(part), own) for frame in frames for part, own in frame.groupby("part", sort=True))
    ahead = next(pieces, None)
    while ahead:
        part = ahead[0]

        def run() -> Iterator[pd.DataFrame]:
            nonlocal ahead
            while ahead and ahead[0] == part:
                yield ahead[1]
                ahead = next(pieces, None)

        yield part, run()


def score_texts(texts: Iterable[str | None], model: Model) -> pd.DataFrame:
    """Token counts and log10 probabilities of texts under the pair model and under single-word counts."""
    reader, out = Reader.of(model), []
    total = model.tokens + model.words + 1
    left = sum(d * n for d, n in zip(model.word_discounts, model.spread, strict=True))
    for _, tokens, sizes in token_blocks(texts):
        words, positions, word_of, before = _pairs(tokens, reader)
        known = positions >= 0
        counts, spread = np.zeros(len(words)), np.zeros(len(words), np.int64)
        followers = np.zeros((len(words), 4))
        if known.any():
            counts[known] = reader.of_words("word_counts", positions[known])
            spread[known] = reader.of_words("spread", positions[known])
            followers[known] = reader.of_words("followers", positions[known])
        lower = (np.maximum(spread - _discount(spread, model.word_discounts), 0) + (left or 1) / (model.words + 1)) / (model.pairs or 1)
        both = known[before] & known[word_of]
        pair, pair_of = np.unique(positions[before[both]].astype(np.uint64) << _U32 | positions[word_of[both]].astype(np.uint64), return_inverse=True)
        times = np.zeros(len(tokens), np.int64)
        times[both] = reader.pair_counts(pair)[pair_of]
        seen = np.maximum(followers[:, 0], 1)
        back_off = np.where(followers[:, 0] > 0, followers[:, 1:] @ np.array(model.pair_discounts) / seen, 1.0)
        p = np.maximum(times - _discount(times, model.pair_discounts), 0) / seen[before] + back_off[before] * lower[word_of]
        at = np.concatenate(([0], np.cumsum(sizes)[:-1]))
        out.append(pd.DataFrame({
            "n_tokens": sizes.astype(np.int64),
            "n_known": np.add.reduceat((counts > 0)[word_of].astype(np.int64), at),
            "base_score": np.add.reduceat(np.log10((counts + 1) / total)[word_of], at),
            "score": np.add.reduceat(np.log10(p), at),
        }))
    return pd.concat(out) if out else pd.DataFrame({"n_tokens": [], "n_known": [], "base_score": [], "score": []})


def with_scores(documents: DataFrame, model: Model) -> DataFrame:
    """Add ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score`` and ``perplexity`` to documents.

    ``score`` is the log10 probability of the whole text under the model,
    ``base_score`` that under single words with add-one smoothing, and
    ``n_known`` counts the tokens seen in training.  A null or blank text is one
    end token.  Input columns with the new names are replaced.
    """

    @F.pandas_udf("n_tokens long, n_known long, base_score double, score double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield score_texts(texts, model).reset_index(drop=True)

    new = ("n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity")
    marked = documents.select(*(F.col(c) for c in documents.columns if c not in new), scored("text").alias("_scored"))
    return marked.select(
        *marked.columns[:-1], "_scored.n_tokens", "_scored.n_known", F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        "_scored.base_score", "_scored.score",
        F.pow(F.lit(10.0), -F.col("_scored.score") / F.col("_scored.n_tokens")).alias("perplexity"),
    )


def corpus_perplexity(spark: SparkSession, tables: str) -> DataFrame:
    """Score all documents under a model of those outside the held-out seventh."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select(
        "doc_id", "text", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False)).alias("held_out")
    )
    return with_scores(documents, train(documents.where("not held_out"))).drop("text")
