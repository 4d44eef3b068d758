import math
import random
import re
from collections import Counter, defaultdict

import pytest

from rfmlab.llm.kneser_ney import train, with_scores


def tokens(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), None]


def brute(train_texts, texts):
    """Modified Kneser-Ney over pairs with dictionaries."""
    words, pairs = Counter(), Counter()
    for t in train_texts:
        own = tokens(t)
        words.update(own)
        pairs.update(zip([None, *own], own))
    spread = Counter(b for _, b in pairs)
    followers = defaultdict(Counter)
    for (a, _), n in pairs.items():
        followers[a][min(n, 3)] += 1

    def discounts(counts):
        n = Counter(counts)
        if not all(n[k] for k in (1, 2, 3, 4)):
            return [0, 0.5, 0.5, 0.5]
        y = n[1] / (n[1] + 2 * n[2])
        return [0, *(min(max(k - (k + 1) * y * n[k + 1] / n[k], 0.05), k) for k in (1, 2, 3))]

    high, low = discounts(pairs.values()), discounts(spread.values())
    left = sum(low[min(n, 3)] for n in spread.values()) / (len(words) + 1)
    before = Counter()
    for (a, _), n in pairs.items():
        before[a] += n
    for t in texts:
        own = tokens(t)
        score = base = 0
        for a, b in zip([None, *own], own):
            lower = (max(spread[b] - low[min(spread[b], 3)], 0) + left) / len(pairs)
            n = pairs[a, b]
            if before[a]:
                back_off = sum(high[k] * m for k, m in followers[a].items()) / before[a]
                score += math.log10(max(n - high[min(n, 3)], 0) / before[a] + back_off * lower)
            else:
                score += math.log10(lower)
            base += math.log10((words[b] + 1) / (sum(words.values()) + len(words) + 1))
        yield len(own), sum(words[b] > 0 for b in own), sum(words.values()), base, score


def test_scores_equal_a_dictionary_model(spark):
    rng = random.Random(3)
    word = lambda: f"w{int(rng.paretovariate(0.6)) % 300}é"
    texts = [" ".join(word() for _ in range(rng.randint(0, 60))) for _ in range(400)] + [None, "", " \t\n", "A a\x0bA", "a\u00a0b c", "x " * 90_000]
    docs = spark.createDataFrame([(i, t, i % 4 > 0, "old") for i, t in enumerate(texts)], "doc_id int, text string, known boolean, score string")
    model = train(docs.where("known").repartition(5))
    got = {r.doc_id: r for r in with_scores(docs, model).collect()}
    for i, expected in enumerate(brute([t for i, t in enumerate(texts) if i % 4], texts)):
        r = got[i]
        assert (i, r.n_tokens, r.n_known, r.train_tokens) == (i, *expected[:3]), repr(texts[i])[:200]
        assert (r.base_score, r.score) == pytest.approx(expected[3:], rel=1e-9)
        assert r.perplexity == pytest.approx(10 ** (-r.score / r.n_tokens))


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id int, text string")
    got = with_scores(docs, train(docs.where("doc_id > 9"))).collect()
    assert [(r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in got] == [(3, 0, 0, 0.0), (1, 0, 0, 0.0)]
    assert all(math.isfinite(r.score) for r in got)
    assert with_scores(docs.where("doc_id > 9"), train(docs)).count() == 0
