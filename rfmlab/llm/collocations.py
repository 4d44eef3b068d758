"""Phrases whose words occur together far more often than apart.

Phrases are counted by length.  A phrase can only be frequent if both phrases
one word shorter inside it are, so each pass over the texts counts only those
that extend frequent ones.  A phrase is packed into one integer, and tasks count
such integers in quotient filters, which are merged by ranges of keys.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from rfmlab.llm.mapped import mapped_array, new_mounted_folder, save_array
from rfmlab.llm.quotient_filter import QuotientFilter, merge, permute, restore, summed
from rfmlab.llm.words import LOWER, blocks, hash_spans, mix, spans
from rfmlab.session import materialize

#: No phrase crosses these: . , ; : ! ? and the bytes 0x0A to 0x0D.
BREAK = np.zeros(256, bool)
BREAK[[*b".,;:!?", *range(10, 14)]] = True
#: Space and tab part words.
GAP = np.zeros(256, bool)
GAP[[9, 32]] = True
UNKNOWN_LANGUAGE = "und"
#: Tokens counted in one part of the key space, and counters held by a task before it passes them on.
_TOKENS_PER_PART, _HELD = 1 << 22, 1 << 21


def hash_strings(values: Iterable[str]) -> np.ndarray:
    """Hash of each whole string, equal to that of the same bytes anywhere in a text."""
    found = [np.zeros(0, np.uint64)]
    for _, data, ends in blocks(values):
        found.append(hash_spans(data, np.concatenate(([0], ends[:-1] + 1)), ends))
    return np.concatenate(found)


def word_keys(words: np.ndarray, languages: np.ndarray) -> np.ndarray:
    """One key from a word's hash and its language's; mixing one of them tells 'de' in French from 'fr' in German."""
    return mix(words ^ mix(languages))


def read_phrases(texts: pa.Array, languages: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
    """Words of groups of texts, A-Z lower-cased.

    Gives the words' keys, which differ between languages, whether each is in
    one piece with the next, the bytes, where words start and stop in them, and
    each word's text.
    """
    own = hash_strings(languages.to_pylist())
    for first, data, ends in blocks(texts.to_pylist()):
        data = LOWER[data]
        stop = BREAK[data]
        starts, stops = spans(~(stop | GAP[data]))
        breaks = np.concatenate(([0], np.cumsum(stop)))
        text_of = np.searchsorted(ends, starts) + first
        yield word_keys(hash_spans(data, starts, stops), own[text_of]), breaks[starts[1:]] == breaks[stops[:-1]], data, starts, stops, text_of


def _strings(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
    """The spans of ``data`` as strings."""
    sizes = stops - starts
    offsets = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
    letters = data[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)]
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(letters))


def count_words(texts: DataFrame) -> DataFrame:
    """How often each word occurs in each language: ``lang``, ``word``, ``n``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, _, data, starts, stops, text_of in read_phrases(batch["text"], batch["lang"]):
                _, first, times = np.unique(keys, return_index=True, return_counts=True)
                columns = [batch["lang"].take(pa.array(text_of[first])), _strings(data, starts[first], stops[first]), pa.array(times, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "word", "n"])

    return texts.mapInArrow(counted, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class Level:
    """Frequent phrases of one length, numbered in the order of their permuted keys and stored in parts."""

    folder: str
    words: int
    width: int
    part_bits: int
    starts: tuple[int, ...] = ()  # number of each part's first phrase

    def part_of(self, permuted: np.ndarray) -> np.ndarray:
        return (permuted >> np.uint64(self.width - self.part_bits)).astype(np.int64) if self.part_bits else np.zeros(len(permuted), np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key's phrase, or -1 if it is not frequent."""
        permuted = permute(keys, self.width)
        order = np.argsort(permuted)
        permuted, out = permuted[order], np.full(len(keys), -1, np.int64)
        parts = self.part_of(permuted)
        cuts = np.flatnonzero(np.diff(parts, prepend=-1)).tolist()
        for a, b in zip(cuts, [*cuts[1:], len(parts)]):
            part = int(parts[a])
            if self.starts[part] < self.starts[part + 1]:
                known = mapped_array(self.folder, f"keys-{self.words}-{part}")
                at = np.searchsorted(known, permuted[a:b])
                at[at == len(known)] = 0
                out[order[a:b]] = np.where(known[at] == permuted[a:b], at + self.starts[part], -1)
        return out

    def words_of(self, numbers: np.ndarray) -> np.ndarray:
        """Word numbers of the phrases with these numbers, one row for each."""
        if self.words == 1:
            return numbers[:, None]
        out, parts = np.zeros((len(numbers), self.words), np.int64), np.searchsorted(self.starts, numbers, "right") - 1
        for part in np.unique(parts).tolist():
            own = np.flatnonzero(parts == part)
            out[own] = mapped_array(self.folder, f"words-{self.words}-{part}")[numbers[own] - self.starts[part]]
        return out


def _numbered(level: Level, sizes: dict[int, int]) -> Level:
    starts = np.cumsum([0, *(sizes.get(part, 0) for part in range(1 << level.part_bits))])
    return Level(level.folder, level.words, level.width, level.part_bits, tuple(map(int, starts)))


def phrase_keys(tokens: np.ndarray, joined: np.ndarray, levels: list[Level]) -> np.ndarray:
    """Packed phrases one word longer than those of the last level, all of whose parts are frequent.

    A phrase is the number of all but its last word, followed by the last word's number.
    """
    word_bits = np.uint64(levels[0].starts[-1].bit_length())
    number = words = levels[0].find(tokens)
    for length, level in enumerate([*levels[1:], None], 2):
        together = (number[:-1] >= 0) & (number[1:] >= 0)
        at = np.flatnonzero(together & joined if length == 2 else together)
        keys = number[at].astype(np.uint64) << word_bits | words[at + length - 1].astype(np.uint64)
        if level is None:
            return keys
        number = np.full(len(together), -1)
        number[at] = level.find(keys)


def store_words(frequent: DataFrame, level: Level) -> tuple[DataFrame, Level]:
    """Number the frequent words and store their keys; returns them with their number ``id``."""

    def stored(rows: pd.DataFrame) -> pd.DataFrame:
        keys = permute(word_keys(hash_strings(rows["word"]), hash_strings(rows["lang"])), 64)
        order = np.argsort(keys)
        save_array(level.folder, f"keys-1-{rows['part'].iat[0]}", keys[order])
        return rows.iloc[order].assign(id=np.arange(len(rows)))

    @F.pandas_udf("int")
    def part_of(words: pd.Series, languages: pd.Series) -> pd.Series:
        return pd.Series(level.part_of(permute(word_keys(hash_strings(words), hash_strings(languages)), 64)).astype(np.int32))

    placed = frequent.withColumn("part", part_of("word", "lang")).groupBy("part").applyInPandas(stored, "lang string, word string, n long, part int, id long")
    placed = materialize(placed, "frequent-words")
    level = _numbered(level, {r.part: r["count"] for r in placed.groupBy("part").count().collect()})
    starts = F.array(*map(F.lit, level.starts))
    return placed.select("lang", "word", "n", (F.col("id") + F.get(starts, F.col("part"))).alias("id")), level


def count_longer(texts: DataFrame, levels: list[Level], min_count: int) -> tuple[DataFrame, Level]:
    """Frequent phrases one word longer than those of the last level: ``words`` (their numbers) and ``n``."""
    last = levels[-1]
    word_bits = levels[0].starts[-1].bit_length()
    width = last.starts[-1].bit_length() + word_bits
    if width > 64:
        raise OverflowError(f"{last.starts[-1]} phrases and {levels[0].starts[-1]} words need more than 64 bits together")
    level = Level(last.folder, last.words + 1, width, min(levels[0].part_bits, width))
    left = width - level.part_bits

    def packed(permuted: np.ndarray, counts: np.ndarray) -> pd.DataFrame:
        parts = level.part_of(permuted)
        cuts = np.flatnonzero(np.diff(parts, prepend=-1)).tolist()
        inner = permuted & np.uint64((1 << left) - 1)
        filters = [QuotientFilter.of(inner[a:b], counts[a:b], left).to_bytes() for a, b in zip(cuts, [*cuts[1:], len(parts)])]
        return pd.DataFrame({"part": parts[cuts].astype(np.int32), "filter": filters})

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for tokens, joined, *_ in read_phrases(batch["text"], batch["lang"]):
                permuted, times = np.unique(permute(phrase_keys(tokens, joined, levels), width), return_counts=True)
                held.append((permuted, times))
                size += len(permuted)
                if size > _HELD:
                    held = [summed(*map(np.concatenate, zip(*held)))]
                    size = len(held[0][0])
                    if size > _HELD // 2:
                        yield pa.RecordBatch.from_pandas(packed(*held[0]), preserve_index=False)
                        held, size = [], 0
        if size:
            yield pa.RecordBatch.from_pandas(packed(*summed(*map(np.concatenate, zip(*held)))), preserve_index=False)

    def merged(rows: pd.DataFrame) -> pd.DataFrame:
        part = int(rows["part"].iat[0])
        inner, counts = merge(map(QuotientFilter.from_bytes, rows["filter"]))
        often = counts >= min_count
        permuted, counts = inner[often] | np.uint64(part << left if left < 64 else 0), counts[often]
        keys = restore(permuted, width)
        words = np.column_stack([last.words_of((keys >> np.uint64(word_bits)).astype(np.int64)), (keys & np.uint64((1 << word_bits) - 1)).astype(np.int64)])
        save_array(level.folder, f"keys-{level.words}-{part}", permuted)
        save_array(level.folder, f"words-{level.words}-{part}", words)
        return pd.DataFrame({"part": np.full(len(words), part, np.int32), "words": pd.Series(list(words), dtype=object), "n": counts})

    phrases = texts.mapInArrow(counted, "part int, filter binary").groupBy("part").applyInPandas(merged, "part int, words array<long>, n long")
    phrases = materialize(phrases, f"phrases-{level.words}")
    return phrases.select("words", "n"), _numbered(level, {r.part: r["count"] for r in phrases.groupBy("part").count().collect()})


def frequent_phrases(texts: DataFrame, longest: int, min_count: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Phrases of up to ``longest`` words that occur ``min_count`` times at least.

    Takes ``text`` and ``lang``, neither null.  Returns the phrases (``words``,
    ``n``), single words included, the words (``id``, ``lang``, ``word``, ``n``)
    and the number of all words by language (``lang``, ``total``).
    """
    counts = materialize(count_words(texts), "word-counts")
    totals = materialize(counts.groupBy("lang").agg(F.sum("n").alias("total")), "totals")
    tokens = totals.agg(F.sum("total")).first()[0] or 0
    part_bits = max(4, (tokens // _TOKENS_PER_PART).bit_length())
    first = Level(new_mounted_folder(texts.sparkSession, "phrases"), 1, 64, part_bits)
    words, first = store_words(counts.where(F.col("n") >= min_count), first)
    levels, phrases = [first], words.select(F.array("id").alias("words"), "n")
    while len(levels) < longest and levels[-1].starts[-1]:
        longer, level = count_longer(texts, levels, min_count)
        levels.append(level)
        phrases = phrases.unionByName(longer)
    return phrases, words, totals


def find_collocations(documents: DataFrame, longest: int = 5, min_count: int = 100, absorbed_percent: int = 100, top: int = 2000) -> DataFrame:
    """The most cohesive phrases of each language.

    Takes ``text`` and ``lang``; other columns are ignored, a null text is
    empty and a null language counts as ``und``.  Phrases have 2 to ``longest``
    words between punctuation marks and occur ``a`` >= ``min_count`` times.
    Cutting one in two gives floor(1000 a n / (l r)), with ``l`` and ``r`` the
    counts of both sides and ``n`` all words of the language; the lowest such
    figure is the phrase's ``score``, and equal ones go to the shorter first
    side.  A phrase is left out if another that holds it occurs at least
    ``absorbed_percent`` percent as often.  Each language keeps the ``top``
    phrases by score, count and phrase.  All counts are exact, over all texts;
    64-bit hashes tell words apart.  Repeated rows count each time, and an empty
    table gives no phrases.
    """
    texts = documents.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"))
    phrases, words, totals = frequent_phrases(texts, longest, min_count)
    candidates = phrases.where(F.size("words") > 1).withColumnRenamed("n", "a")
    size = F.size("words")
    inside = (
        candidates.where(size > 2).select(F.explode(F.array(F.slice("words", F.lit(1), size - 1), F.slice("words", F.lit(2), size - 1))).alias("words"), "a")
        .groupBy("words").agg(F.max("a").alias("longer"))
    )
    kept = candidates.join(inside, "words", "left").where(F.coalesce(F.col("longer") * 100 < F.col("a") * absorbed_percent, F.lit(True)))
    cuts = kept.select("words", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "words", "a", "k", F.slice("words", F.lit(1), F.col("k")).alias("first"), F.slice("words", F.col("k") + 1, size - F.col("k")).alias("rest")
    )
    sides = cuts.join(phrases.select(F.col("words").alias("first"), F.col("n").alias("l")), "first").join(phrases.select(F.col("words").alias("rest"), F.col("n").alias("r")), "rest")
    languages = words.select("id", "lang").join(totals, "lang")
    scored = (
        sides.join(languages, F.get("words", F.lit(0)) == F.col("id"))
        .withColumn("score", F.expr("(1000 * CAST(a AS DECIMAL(19, 0)) * total) DIV (CAST(l AS DECIMAL(19, 0)) * r)"))
        .groupBy("lang", "words", "a", F.col("total").alias("n")).agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
        .select("lang", "words", "a", "n", "cut.*")
    )
    # Texts of phrases only part ties, so they are looked up for the best alone.
    best = W.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    short = materialize(scored.withColumn("place", F.rank().over(best)).where(F.col("place") <= top).drop("place"), "best-phrases")
    spelled = (
        short.select("words", F.posexplode("words").alias("at", "id")).join(words.select("id", "word"), "id")
        .groupBy("words").agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "word"))), lambda x: x["word"]), " ").alias("phrase"))
    )
    ranked = short.join(spelled, "words").withColumn("rank", F.row_number().over(best.orderBy(F.desc("score"), F.desc("a"), "phrase")))
    return ranked.where(F.col("rank") <= top).select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The 2,000 most cohesive phrases of each language in all documents."""
    return find_collocations(spark.read.parquet(f"{tables}/documents.parquet"))
