import random

import numpy as np
from pyspark.sql import functions as F

from rfmlab.llm.toxicity import STRIDE, WINDOW, Network, fit_toxicity, read_words, train, windows, with_toxicity
from rfmlab.llm.words import blocks


def made_up_texts(n, seed):
    """Invented words; every fourth text insults someone a few times, with words made up for the test."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices(["ba", "no", "ti", "re", "lu", "ka", "so"], k=rng.randint(1, 4)))
    texts, labels = [], []
    for i in range(n):
        words = [word() for _ in range(rng.choice([3, 20, 90, 300]))]
        if i % 4 == 0:
            for at in rng.sample(range(len(words)), 1 + len(words) // 40):
                words[at] = rng.choice(["zorgface", "grubhead", "Mugwit!"])
        texts.append(" ".join(words))
        labels.append(float(i % 4 == 0))
    return texts, np.array(labels, np.float32)


def test_gradients_equal_differences():
    network = Network.fresh(1)
    network.weights = {k: v.astype(np.float64) for k, v in network.weights.items()}
    _, data, ends = next(blocks(["one two three", "two bad bad words", ""]))
    words, word_of, counts = read_words(data, ends)
    at = np.append(word_of, -1)[windows(counts)[0]]
    labels = np.array([0.0, 1.0, 0.0])
    gradients, _ = network.gradients(words, at, labels)
    rng = np.random.default_rng(0)
    for name, g in gradients.items():
        places = np.flatnonzero(g) if name in ("words", "trigrams") else np.arange(g.size)
        for i in rng.choice(places, min(8, len(places)), replace=False):
            weights, losses = network.weights[name].reshape(-1), []
            for step in (1e-3, -2e-3):
                weights[i] += step
                losses.append(network.gradients(words, at, labels)[1])
            weights[i] += 1e-3
            assert abs((losses[0] - losses[1]) / 2e-3 - g.reshape(-1)[i]) < 2e-4, name


def test_windows_cover_every_word():
    counts = np.array([0, 1, WINDOW, WINDOW + 1, 500, 0])
    at, text_of = windows(counts)
    assert set(at[at >= 0]) == set(range(counts.sum())) and set(text_of) == set(range(6))
    assert (np.diff(at[text_of == 4][:, 0]) == STRIDE).all()


def test_held_out_accuracy():
    network = train(*made_up_texts(1200, 1))
    texts, labels = made_up_texts(400, 2)
    assert np.mean((network.score(texts) >= 0.7) == (labels > 0)) > 0.97


def test_odd_rows(spark):
    texts, labels = made_up_texts(300, 3)
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(900, None, "x"), (901, "", "x"), (901, "", "x"), (None, "!!", None), (902, "ba no " * 50_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    marks = spark.createDataFrame([(i, int(v)) for i, v in enumerate(labels)] + [(0, 1), (900, None), (None, 1)], "doc_id long, toxic int")
    got = with_toxicity(docs, fit_toxicity(docs, marks)).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    assert len({r.score for r in got if r.doc_id in (900, 901, None)}) == 1
    untaught = with_toxicity(docs, fit_toxicity(docs, marks.where(F.lit(False))))
    assert {round(r.score, 6) for r in untaught.collect()} == {0.5}
    assert with_toxicity(docs.where("doc_id < 0"), Network.fresh()).count() == 0


def test_long_texts_teach_words_that_no_short_text_has(spark):
    """Only long texts hold the insult, made up for the test, and each has it once in a different place."""
    rng = random.Random(4)
    clean = lambda n: " ".join("".join(rng.choices(["ba", "no", "ti", "re", "lu"], k=3)) for _ in range(n))
    texts, labels = made_up_texts(200, 5)
    long = [f"{clean(rng.randint(10, 900))} you zorgface grubhead quibsnout {clean(900)}" if i % 2 else clean(1500) for i in range(160)]
    rows = list(enumerate([*texts, *long]))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    marks = spark.createDataFrame(list(enumerate([*map(int, labels), *(i % 2 for i in range(160))])), "doc_id long, toxic int")
    network = fit_toxicity(docs, marks, max_characters=4000)
    assert (network.score([f"{clean(30)} quibsnout {clean(30)}"]) > network.score([clean(61)])).all()
    assert np.mean((network.score(long) >= 0.7) == np.arange(160) % 2) > 0.95
