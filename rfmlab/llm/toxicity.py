"""Toxicity of texts by a small recurrent network over words and their characters.

A bidirectional gated recurrent network reads overlapping windows of words, and
attention pools its states.  Each word enters as a learned vector of its own
beside the mean of its character trigrams' vectors, so unseen spellings resemble
known ones.  A text is as toxic as its most toxic window.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmlab.llm.words import LOWER, blocks, hash_spans, spans

WINDOW, STRIDE = 64, 32
WORD_SLOTS, TRIGRAM_SLOTS = 1 << 14, 1 << 12
WIDTH, HIDDEN = 8, 8
#: Pull of the word and trigram vectors towards zero, so that rare words stay neutral.
DECAY = 1e-3

_INSIDE = np.zeros(256, bool)
_INSIDE[[*b"abcdefghijklmnopqrstuvwxyz0123456789", *range(128, 256)]] = True


@dataclass
class Words:
    """Distinct words of some texts: table slots, and the character trigrams of all words in a row."""

    slots: np.ndarray
    trigrams: np.ndarray
    bounds: np.ndarray

    def chosen(self, which: np.ndarray) -> Words:
        sizes = np.diff(self.bounds)[which]
        bounds = np.concatenate(([0], np.cumsum(sizes)))
        at = np.arange(bounds[-1]) + np.repeat(self.bounds[which] - bounds[:-1], sizes)
        return Words(self.slots[which], self.trigrams[at], bounds)


def read_words(data: np.ndarray, ends: np.ndarray) -> tuple[Words, np.ndarray, np.ndarray]:
    """Distinct words of packed texts, each token's word, and each text's number of tokens."""
    data = LOWER[data]
    starts, stops = spans(_INSIDE[data])
    hashes, first, word_of = np.unique(hash_spans(data, starts, stops), return_index=True, return_inverse=True)
    starts_of, sizes = starts[first], stops[first] - starts[first]
    # Every character is the middle of a trigram; the bytes around a word mark its edges.
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    at = np.arange(bounds[-1]) + np.repeat(starts_of - bounds[:-1], sizes)
    padded = np.concatenate(([10], data, [10])).astype(np.int64)
    left, middle, right = (np.where(_INSIDE[c], c, 0) for c in (padded[at], padded[at + 1], padded[at + 2]))
    trigrams = ((left * 961 + middle) * 961 + right) * 2654435761 % (1 << 32) >> 20
    counts = np.bincount(np.searchsorted(ends, starts), minlength=len(ends))
    return Words((hashes % np.uint64(WORD_SLOTS)).astype(np.int64), trigrams, bounds), word_of, counts


def windows(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Token positions of all overlapping windows, -1 beyond a text's end, and each window's text.

    Every text has at least one window; that of a text without words is empty.
    """
    number = np.maximum(1, -(-(counts - (WINDOW - STRIDE)) // STRIDE))
    text_of = np.repeat(np.arange(len(counts)), number)
    within = (np.arange(len(text_of)) - np.repeat(np.cumsum(number) - number, number)) * STRIDE
    at = within[:, None] + np.arange(WINDOW)
    return np.where(at < counts[text_of][:, None], at + (np.cumsum(counts) - counts)[text_of][:, None], -1), text_of


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _summed_by(index: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """Sums of the rows with each index from 0 to n - 1."""
    out = np.zeros((n, rows.shape[1]), rows.dtype)
    if len(index):
        order = np.argsort(index, kind="stable")
        found = index[order]
        cuts = np.flatnonzero(np.diff(found, prepend=-1))
        out[found[cuts]] = np.add.reduceat(rows[order], cuts)
    return out


@dataclass
class Network:
    """Weights of the network; ``train`` fits them, ``score`` applies them."""

    weights: dict[str, np.ndarray] = field(default_factory=dict)

    @classmethod
    def fresh(cls, seed: int = 7) -> Network:
        rng = np.random.default_rng(seed)
        draw = lambda *shape, scale: (rng.standard_normal(shape) * scale).astype(np.float32)
        return cls({
            "words": np.zeros((WORD_SLOTS, WIDTH), np.float32), "trigrams": draw(TRIGRAM_SLOTS, WIDTH, scale=0.02),
            "inputs": draw(2 * WIDTH, 6 * HIDDEN, scale=0.4), "biases": np.zeros(6 * HIDDEN, np.float32),
            "forward": draw(HIDDEN, 3 * HIDDEN, scale=0.3), "backward": draw(HIDDEN, 3 * HIDDEN, scale=0.3),
            "attention": draw(2 * HIDDEN, scale=0.3), "output": draw(2 * HIDDEN, scale=0.3), "bias": np.zeros(1, np.float32),
        })

    def vectors(self, words: Words) -> np.ndarray:
        sums = np.add.reduceat(self.weights["trigrams"][words.trigrams], words.bounds[:-1]) if len(words.slots) else np.zeros((0, WIDTH), np.float32)
        return np.concatenate([self.weights["words"][words.slots], sums / np.diff(words.bounds)[:, None].astype(np.float32)], axis=1)

    def gates(self, vectors: np.ndarray) -> np.ndarray:
        """Each word's share in the gates of both directions; the last row, for no word, keeps the state."""
        keep = np.zeros((1, 2, 3 * HIDDEN), np.float32)
        keep[..., :HIDDEN] = 30
        return np.concatenate([(vectors @ self.weights["inputs"] + self.weights["biases"]).reshape(-1, 2, 3 * HIDDEN), keep])

    def run(self, gates: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, dict]:
        """Logit of each window (rows of word numbers, -1 for none), and what the gradients need."""
        n, states, kept = len(at), np.zeros((WINDOW, len(at), 2 * HIDDEN), np.float32), {}
        for side, (name, order) in enumerate((("forward", range(WINDOW)), ("backward", range(WINDOW - 1, -1, -1)))):
            inputs, recurrent = np.ascontiguousarray(gates[:, side]), self.weights[name]
            h, steps = np.zeros((n, HIDDEN), np.float32), []
            for t in order:
                x, u = inputs[at[:, t]], h @ recurrent
                zr = _sigmoid(x[:, : 2 * HIDDEN] + u[:, : 2 * HIDDEN])
                z, r = zr[:, :HIDDEN], zr[:, HIDDEN:]
                new = np.tanh(x[:, 2 * HIDDEN :] + r * u[:, 2 * HIDDEN :])
                steps.append((t, h, z, r, new, u[:, 2 * HIDDEN :]))
                h = new + z * (h - new)
                states[t, :, side * HIDDEN : (side + 1) * HIDDEN] = h
            kept[name] = steps
        weight = np.where((at >= 0).T, states @ self.weights["attention"], -1e9)
        weight = np.exp(weight - weight.max(axis=0)) * (at >= 0).T
        weight /= np.maximum(weight.sum(axis=0), 1e-9)
        pooled = np.einsum("tn,tnh->nh", weight, states)
        kept |= {"states": states, "weight": weight, "pooled": pooled}
        return pooled @ self.weights["output"] + self.weights["bias"], kept

    def gradients(self, words: Words, at: np.ndarray, labels: np.ndarray) -> tuple[dict[str, np.ndarray], float]:
        """Gradients of the mean cross-entropy over windows, and its value."""
        w = self.weights
        vectors = self.vectors(words)
        logits, kept = self.run(self.gates(vectors), at)
        p = _sigmoid(logits)
        loss = float(-np.mean(np.where(labels > 0, np.log(p + 1e-9), np.log(1 - p + 1e-9))))
        d = ((p - labels) / len(at)).astype(np.float32)
        states, weight, pooled = kept["states"], kept["weight"], kept["pooled"]
        g = {"output": pooled.T @ d, "bias": d.sum(keepdims=True)}
        d_pooled = d[:, None] * w["output"]
        d_weight = weight * (np.einsum("tnh,nh->tn", states, d_pooled) - np.einsum("nh,nh->n", pooled, d_pooled))
        g["attention"] = np.einsum("tn,tnh->h", d_weight, states)
        d_states = weight[..., None] * d_pooled + d_weight[..., None] * w["attention"]
        d_gates = np.zeros((len(vectors) + 1, 2, 3 * HIDDEN), np.float32)
        for side, name in enumerate(("forward", "backward")):
            dh, g[name] = np.zeros((len(at), HIDDEN), np.float32), np.zeros_like(w[name])
            d_inputs = np.zeros((WINDOW, len(at), 3 * HIDDEN), w[name].dtype)
            for t, h, z, r, new, u in reversed(kept[name]):
                dh = dh + d_states[t, :, side * HIDDEN : (side + 1) * HIDDEN]
                dn = dh * (1 - z) * (1 - new * new)
                dx = np.concatenate([dh * (h - new) * z * (1 - z), dn * u * r * (1 - r), dn], axis=1)
                du = np.concatenate([dx[:, : 2 * HIDDEN], dn * r], axis=1)
                g[name] += h.T @ du
                dh = dh * z + du @ w[name].T
                d_inputs[t] = dx
            d_gates[:, side] = _summed_by((at.T.reshape(-1)) % len(d_gates), d_inputs.reshape(-1, 3 * HIDDEN), len(d_gates))
        d_gates = d_gates[:-1].reshape(len(vectors), 6 * HIDDEN)
        g |= {"inputs": vectors.T @ d_gates, "biases": d_gates.sum(axis=0)}
        d_vectors = d_gates @ w["inputs"].T
        sizes = np.diff(words.bounds)
        g["words"] = _summed_by(words.slots, d_vectors[:, :WIDTH], WORD_SLOTS)
        g["trigrams"] = _summed_by(words.trigrams, np.repeat(d_vectors[:, WIDTH:] / sizes[:, None], sizes, axis=0), TRIGRAM_SLOTS)
        return g, loss

    def score(self, texts: Iterable[str | None]) -> np.ndarray:
        """Probability of toxicity of each text: that of its most toxic window."""
        out = []
        for _, data, ends in blocks(texts):
            words, word_of, counts = read_words(data, ends)
            at, text_of = windows(counts)
            gates = self.gates(self.vectors(words))
            logits = np.concatenate([self.run(gates, _numbers(word_of, at[i : i + 2048]))[0] for i in range(0, len(at), 2048)])
            out.append(_sigmoid(np.maximum.reduceat(logits, np.flatnonzero(np.diff(text_of, prepend=-1)))))
        return np.concatenate(out).astype(float) if out else np.zeros(0)


def _numbers(word_of: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Word numbers at token positions; -1 stays."""
    return np.append(word_of, -1)[at]


def train(texts: list[str | None], labels: np.ndarray, steps: int = 400, batch: int = 192, seed: int = 7) -> Network:
    """Fit the network to labelled texts (1 for toxic).

    Labels hold for texts, not windows.  So each pass over the texts learns
    from the window that scores highest so far, and half of the time from any
    window of a clean text.  Without labels, or with labels of one kind only,
    the score is the smoothed share of toxic texts.
    """
    network, rng = Network.fresh(seed), np.random.default_rng(seed)
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    network.weights["bias"][:] = np.log(share / (1 - share))
    if len(set(labels.tolist())) < 2:
        network.weights["output"][:] = 0
        return network
    parts = [t or "" for t in texts]
    _, data, ends = next(blocks(parts, size=1 << 62))
    words, word_of, counts = read_words(data, ends)
    at, text_of = windows(counts)
    first = np.flatnonzero(np.diff(text_of, prepend=-1))
    number = np.diff([*first, len(at)])
    toxic, clean = np.flatnonzero(labels > 0), np.flatnonzero(labels <= 0)
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in network.weights.items()}
    refresh = max(25, (len(toxic) + len(clean)) // batch)
    best = first + (rng.random(len(first)) * number).astype(np.int64)
    for step in range(1, steps + 1):
        if step % refresh == 0:
            gates = network.gates(network.vectors(words))
            logits = np.concatenate([network.run(gates, _numbers(word_of, at[i : i + 2048]))[0] for i in range(0, len(at), 2048)])
            order = np.lexsort((logits, text_of))
            best = order[np.append(first[1:], len(at)) - 1]
        texts_now = np.concatenate([rng.choice(toxic, batch // 3), rng.choice(clean, batch - batch // 3)])
        some = first[texts_now] + (rng.random(batch) * number[texts_now]).astype(np.int64)
        chosen = np.where((labels[texts_now] > 0) | (rng.random(batch) < 0.5), best[texts_now], some)
        numbers = np.where(rng.random((batch, WINDOW)) < 0.2, -1, _numbers(word_of, at[chosen]))
        used, numbers_of = np.unique(numbers, return_inverse=True)
        shift = int(used[0] == -1)
        gradients, _ = network.gradients(words.chosen(used[shift:]), numbers_of.reshape(numbers.shape) - shift, labels[texts_now])
        rate = 0.02 * min(1, 2 * (1 - step / (steps + 1)))
        for k, g in gradients.items():
            m, v = moments[k]
            if k in ("words", "trigrams"):
                g = g + DECAY * network.weights[k]
            m += 0.1 * (g - m)
            # One scale for a whole table: a word seen once must not move as far as a frequent one.
            v += 0.01 * ((g * g).sum() / len(used) / WIDTH - v if k in ("words", "trigrams") else g * g - v)
            network.weights[k] -= (rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
    return network


def fit_toxicity(documents: DataFrame, labels: DataFrame, max_texts: int = 3000, max_characters: int = 12_000) -> Network:
    """Train on a bounded sample of labelled documents.

    ``labels`` has ``doc_id`` and ``toxic``.  The sample takes at most
    ``max_texts`` labels of each kind, by a hash of their doc_id.  A text longer
    than ``max_characters`` is read whole by a rough first network, which learned
    from the shorter ones, and its most toxic passage of a quarter of that length
    joins the sample.  So at most 72 million characters reach the driver with
    the default bounds.
    """
    labels = labels.where("toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    by_hash = [F.xxhash64("doc_id"), F.col("doc_id")]
    sample = labels.where("toxic > 0").orderBy(*by_hash).limit(max_texts).unionByName(labels.where("toxic <= 0").orderBy(*by_hash).limit(max_texts))
    texts = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    rows = texts.where(F.length("text") <= max_characters).orderBy(*by_hash, "text").toPandas()
    longer = texts.where(F.length("text") > max_characters)
    if longer.isEmpty():
        return train(rows["text"].tolist(), (rows["toxic"] > 0).to_numpy(np.float32))
    rough = train(rows["text"].tolist(), (rows["toxic"] > 0).to_numpy(np.float32), steps=100)
    size = max(1, max_characters // 4)
    # Neighbouring passages share a quarter, so that none cuts through what makes a text toxic.
    starts = F.sequence(F.lit(1), F.length("text"), F.lit(max(1, size * 3 // 4)))
    passages = longer.select("doc_id", "toxic", F.xxhash64("text").alias("whole"), "text", F.explode(starts).alias("start"))
    passages = passages.select("doc_id", "toxic", "whole", "start", F.substring("text", F.col("start"), F.lit(size)).alias("text"))
    worst = F.max_by("text", F.struct("score", -F.col("start")))
    found = with_toxicity(passages, rough).groupBy("doc_id", "toxic", "whole").agg(worst.alias("text")).orderBy(*by_hash, "whole").toPandas()
    rows = pd.concat([rows, found[["doc_id", "text", "toxic"]]])
    return train(rows["text"].tolist(), (rows["toxic"] > 0).to_numpy(np.float32))


def with_toxicity(documents: DataFrame, network: Network) -> DataFrame:
    """Add ``score``, the probability that the whole text is toxic; an input column of that name is replaced.

    Null texts and texts without words get the score of an empty text.
    """

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(network.score(texts))

    return documents.select(*(c for c in documents.columns if c != "score"), scored("text").alias("score"))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of all documents, learned from the labels outside the held-out third."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "toxic").where(~held_out)
    scored = with_toxicity(documents, fit_toxicity(documents, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
