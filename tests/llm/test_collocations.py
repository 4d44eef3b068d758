import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from rfmlab.llm.collocations import document_collocations, find_collocations
from rfmlab.llm.quotient_filter import QuotientFilter, merge, permute, restore

COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def brute_force(rows, longest=5, min_count=100, top=2000):
    """The same definition over Python dictionaries."""
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for k in range(1, longest + 1):
                counts[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, own in counts.items():
        candidates = {p: a for p, a in own.items() if len(p) > 1 and a >= min_count}
        absorbed = {p[i:j] for p, a in candidates.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and a >= own[p[i:j]]}
        scored = []
        for p, a in candidates.items():
            if p not in absorbed:
                score, k = min((1000 * a * totals[lang] // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def result(frame):
    assert frame.columns == COLUMNS
    return sorted(map(tuple, frame.collect()))


def test_phrases_match_brute_force(spark):
    rng = random.Random(4)
    words = [*"abcdefgh", "Ab", "é", "x1", "-", "new york", "see you\tlater", "on the other hand", "z z z"]
    rows = [(" ".join(rng.choices(words, k=rng.randrange(40))).replace(" -", rng.choice([",", "\n", " ;", "\x0b"])), rng.choice(["en", "de", None])) for _ in range(400)]
    table = spark.createDataFrame(rows, "text string, lang string").repartition(5)
    want = brute_force(rows, min_count=12)
    assert {len(r[2].split(" ")) for r in want} == {2, 3, 4, 5}
    assert result(find_collocations(table, min_count=12)) == want
    assert result(find_collocations(table, min_count=12, top=7)) == brute_force(rows, min_count=12, top=7)


def test_job_matches_brute_force(spark, sf_mid):
    rows = [(r.text, r.lang) for r in spark.read.parquet(f"{sf_mid}/documents.parquet").collect()]
    want = brute_force(rows)
    assert want and result(document_collocations(spark, sf_mid)) == want


def test_odd_texts(spark):
    rows = [(None, None), ("", "en"), (" .,; \n", "en"), ("one two three " * 50_000, "en"), ("one two three " * 50_000, "en"), ("lone", "xx")]
    table = spark.createDataFrame([(*r, 1, 2) for r in rows], "text string, lang string, n int, words int")
    assert result(find_collocations(table)) == brute_force(rows) != []
    assert result(find_collocations(table.where(F.lit(False)))) == []


@pytest.mark.parametrize("width", [1, 2, 7, 20, 33, 63, 64])
def test_quotient_filters_lose_nothing(width):
    rng = np.random.default_rng(width)
    keys = np.unique(rng.integers(0, (1 << width) - 1, 5000, dtype=np.uint64, endpoint=True))
    permuted = permute(keys, width)
    assert (restore(permuted, width) == keys).all() and int(permuted.max()) < 1 << width
    permuted, counts = np.sort(permuted), rng.choice([1, 2, 255, 256, 10**12], len(keys))
    parts = [QuotientFilter.of(permuted[i::2], counts[i::2], width) for i in (0, 1)] + [QuotientFilter.of(permuted, counts, width)]
    merged = merge(QuotientFilter.from_bytes(p.to_bytes()) for p in parts)
    assert (merged[0] == permuted).all() and (merged[1] == 2 * counts).all()
    assert merge([])[0].size == 0 == merge([QuotientFilter.of(permuted[:0], counts[:0], width)])[0].size
