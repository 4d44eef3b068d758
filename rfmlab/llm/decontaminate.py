"""Benchmark passages in a corpus, found even with other numbers, names or units.

Texts are reduced to templates: numbers, names and units become typed
placeholders.  Windows of template words are joined by hash with those of the
benchmark, and equal values behind the placeholders must stay equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rfmlab.llm.words import LOWER, blocks, hash_spans, mix, spans
from rfmlab.session import materialize

NUMBER, NAME, UNIT = (np.uint64(x) for x in (2, 3, 4))
#: Units of measure and money that become placeholders after a number.
UNITS = (
    "mm cm m km in ft yd mi mg g kg t oz lb lbs ml cl l s sec secs second seconds min mins minute minutes h hr hrs hour hours "
    "day days week weeks month months year years percent euro euros dollar dollars pound pounds cents meter meters metre metres "
    "kilometers kilometres miles feet inches grams kilograms litres liters mph kph kmh w kw v hz khz mhz ghz kb mb gb tb"
).split()

_WORD = np.zeros(256, bool)
_WORD[[*b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", *range(128, 256)]] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True
_STOP = np.zeros(256, bool)
_STOP[[*b"\n.!?:;|\"()"]] = True
_FILTER_BITS = 1 << 23


def _unit_hashes() -> np.ndarray:
    _, data, ends = next(blocks(UNITS))
    starts, stops = spans(_WORD[data])
    return np.sort(hash_spans(data, starts, stops))


def templates(data: np.ndarray, merged: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word starts, template words and slot values (0 for ordinary words) of packed texts.

    A word with a digit is a number, and a unit word after it a unit.  A
    capitalised word that does not begin a sentence is a name.  If ``merged``,
    one that begins a sentence is a name too, and neighbouring numbers or names
    make one placeholder, so that '12' and '1,000' or 'Anna' and 'Anna Smith'
    fill the same place.
    """
    starts, stops = spans(_WORD[data])
    if not len(starts):
        return starts, np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    values = hash_spans(LOWER[data], starts, stops)
    digits = np.concatenate(([0], np.cumsum(_DIGIT[data])))
    number = digits[stops] > digits[starts]
    breaks = np.concatenate(([0], np.cumsum(_STOP[data])))
    inner = np.concatenate(([False], breaks[starts[1:]] == breaks[stops[:-1]]))
    second = np.append(data, 0)[starts + 1]
    capital = (data[starts] >= 65) & (data[starts] <= 90) | (data[starts] == 0xC3) & (second >= 0x80) & (second <= 0x9E)
    name = capital & (inner | merged) & ~number
    unit = np.isin(values, _unit_hashes()) & inner & np.concatenate(([False], number[:-1])) & ~number
    words = np.select([number, unit, name], [NUMBER, UNIT, NAME], values)
    slots = np.where(number | name | unit, values, np.uint64(0))
    if not merged:
        return starts, words, slots
    line_breaks = np.concatenate(([0], np.cumsum(data == 10)))
    same_line = np.concatenate(([False], line_breaks[starts[1:]] == line_breaks[stops[:-1]]))
    joins = np.concatenate(([False], (number[1:] & number[:-1] & same_line[1:]) | (name[1:] & name[:-1] & inner[1:])))
    first = np.flatnonzero(~joins)
    within = np.arange(len(joins)) - np.repeat(first, np.diff(np.append(first, len(joins))))
    return starts[first], words[first], np.add.reduceat(np.where(within > 0, mix(slots + within.astype(np.uint64)), slots), first)


def template_windows(texts: list[str | None], size: int, merged: bool = False) -> Iterator[tuple[np.ndarray, ...]]:
    """Hash, text, word position, slot values and kind of every window of ``size`` template words.

    A template of mostly placeholders fits anything.  So windows with fewer
    than half ordinary words are hashed with their values, and marked as
    literal.  A text of fewer words has no window.
    """
    for first, data, ends in blocks(texts):
        starts, words, slots = templates(data, merged)
        n = len(words) - size + 1
        if n <= 0:
            continue
        text_of = np.searchsorted(ends, starts)
        begin = np.searchsorted(text_of, np.arange(len(ends)))
        hashes = np.zeros(n, np.uint64)
        for i in range(size):
            hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + words[i : i + n]
        filled = np.concatenate(([0], np.cumsum(slots > 0)))
        literal = 2 * (filled[size:] - filled[:-size]) > size
        at = np.flatnonzero(literal)
        hashes[at] = 1
        for i in range(size):
            hashes[at] = hashes[at] * np.uint64(0x9E3779B97F4A7C15) + np.where(slots[at + i] > 0, slots[at + i], words[at + i])
        at = np.flatnonzero(text_of[:n] == text_of[size - 1 :])
        yield mix(hashes[at] + np.uint64(merged)), text_of[at] + first, at - begin[text_of[at]], slots, at, literal[at]


def _rows(texts: pd.DataFrame, size: int, wanted: np.ndarray | None) -> Iterator[pd.DataFrame]:
    own = texts["text"].tolist()
    found = ((merged, *windows) for merged in (False, True) for windows in template_windows(own, size, merged))
    for merged, hashes, text_of, position, slots, at, literal in found:
        if wanted is not None:
            bit = (hashes % np.uint64(_FILTER_BITS)).astype(np.int64)
            keep = np.flatnonzero(wanted[bit >> 3] >> (bit & 7).astype(np.uint8) & 1)
            hashes, text_of, position, at, literal = hashes[keep], text_of[keep], position[keep], at[keep], literal[keep]
        if len(at):
            yield pd.DataFrame({
                "id": texts["id"].to_numpy()[text_of], "window": hashes.view(np.int64), "position": position, "merged": merged, "literal": literal,
                "slots": list(slots[at[:, None] + np.arange(size)].view(np.int64)),
            })


def _windows(texts: DataFrame, size: int, wanted: np.ndarray | None = None) -> DataFrame:
    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield from _rows(batch, size, wanted)

    # pandas would turn a column of integers and nulls into inexact floats; strings pass as they are.
    named = texts.withColumn("id", F.col("id").cast("string"))
    windows = named.mapInPandas(found, "id string, window long, position long, merged boolean, literal boolean, slots array<long>")
    return windows.withColumn("id", F.col("id").cast(texts.schema["id"].dataType))


def _hash_filter(windows: DataFrame) -> np.ndarray:
    """A bitmap of one megabyte, whatever the benchmark's size, that holds every window's bit.

    It only spares the join most windows that cannot match; a fuller bitmap lets more through.
    """
    places = windows.select(F.pmod(F.col("window"), F.lit(_FILTER_BITS)).cast("int").alias("bit")).distinct()
    words = places.groupBy(F.shiftright("bit", 3).alias("at")).agg(F.expr("bit_or(shiftleft(1, bit & 7))").alias("bits")).toPandas()
    out = np.zeros(_FILTER_BITS // 8, np.uint8)
    out[words["at"]] = words["bits"]
    return out


def find_leaks(documents: DataFrame, benchmark: DataFrame, window: int = 8, coverage: float = 0.5) -> DataFrame:
    """Pairs of documents and benchmark items of which a document repeats a large part.

    ``documents`` has ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and
    ``text``.  A pair is returned if at least ``coverage`` of the item's
    template windows stand in one passage of the document, and every placeholder
    value of the item always became one and the same value there.  Words may be
    put in or left out, up to half the item's number of words.  Templates with
    and without merged placeholders are searched for, and either is enough.
    Items made mostly of placeholder values are found where they stand with
    the same values.  Names are told by their capitals, so a copy in small
    letters is found only by its windows without names.  Items shorter than a
    window have none and are not searched for; null texts match nothing;
    repeated rows count once; other columns play no part.  Returns ``doc_id``,
    ``item_id``, ``coverage`` and ``reworded``, which tells whether placeholder
    values were changed.  Without documents or items the result is empty.
    """
    items = _windows(benchmark.select(F.col("item_id").alias("id"), "text").distinct(), window)
    # Literal windows speak only for items that have no others.
    only_literal = F.min("literal").over(Window.partitionBy("id", "merged"))
    items = items.withColumn("only_literal", only_literal).where("literal = only_literal")
    item_sizes = items.groupBy(F.col("id").alias("item_id"), "merged").agg(
        F.count_distinct("position").alias("n"), F.floor((F.max("position") + window) / 2).alias("step")
    )
    passages = _windows(documents.select(F.col("doc_id").alias("id"), "text"), window, _hash_filter(items))
    matches = (
        passages.alias("d").join(items.alias("b"), F.col("d.window") == F.col("b.window"))
        .select(
            F.col("d.id").alias("doc_id"), F.col("b.id").alias("item_id"), "b.merged", (F.col("d.position") - F.col("b.position")).alias("shift"),
            F.col("b.position").alias("position"), F.arrays_zip(F.col("b.slots").alias("old"), F.col("d.slots").alias("new")).alias("slots"),
        )
    )
    # Passages overlap by half, so shifts up to a step apart meet in one; repeats of an item lie further apart.
    # An exact shift is a passage of its own, which a differing neighbour cannot spoil.
    place = F.floor(F.col("shift") / F.col("step"))
    passages_of = F.array(F.struct(F.lit(0).alias("kind"), F.col("shift").alias("at")), *(F.struct(F.lit(1).alias("kind"), (place + i).alias("at")) for i in (0, 1)))
    # Written once: coverage and values both need the matches, and finding them reads all documents.
    matches = materialize(matches.join(item_sizes, ["item_id", "merged"]), "leak-matches").withColumn("passage", F.explode(passages_of))
    aligned = ["doc_id", "item_id", "merged", "passage"]
    covered = matches.groupBy(*aligned).agg(F.count_distinct("position").alias("found"), F.first("n").alias("n")).where(F.col("found") >= coverage * F.col("n"))
    values = matches.select(*aligned, F.explode("slots").alias("slot")).where("slot.old <> 0").select(*aligned, "slot.old", "slot.new").distinct()
    clashes = values.groupBy(*aligned).agg(
        (F.count("*") > F.count_distinct("old")).alias("clash"), F.max(F.col("old") != F.col("new")).alias("reworded")
    )
    same = [covered[c].eqNullSafe(clashes[c]) for c in aligned]
    return (
        covered.join(clashes, same, "left").where(F.coalesce("clash", F.lit(False)) == F.lit(False))
        .groupBy(covered.doc_id, covered.item_id)
        .agg(F.max(F.col("found") / F.col("n")).alias("coverage"), F.min(F.coalesce("reworded", F.lit(False))).alias("reworded"))
    )


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that repeat no benchmark item; all columns stay as they are.

    Texts are judged by themselves, so ids may be null or repeated.
    """
    texts = documents.select(F.xxhash64("text").alias("doc_id"), "text")
    leaks = find_leaks(texts, benchmark).select(F.col("doc_id").alias("_leaked")).distinct()
    return documents.join(leaks, F.xxhash64(documents.text) == leaks._leaked, "left_anti")


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """All documents that repeat an item of the benchmark, with the item."""
    return find_leaks(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
