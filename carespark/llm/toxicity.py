"""Toxicity scores from a recurrent network with attention over words and their characters."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carespark.llm import recurrent, wordhash
from carespark.plans.ordering import pin

#: Words in a window, and from one window's start to the next.
WINDOW, STRIDE = 32, 16
#: Labelled documents of each class, and the most words of each, that the network learns from.
LEARNED_DOCS, LEARNED_WORDS = 1500, 600
#: Rows of the embedding that word and character features are hashed to; the last one fills windows.
FEATURES = 1 << 15
UNITS, INPUTS, ROUNDS = 8, 12, 500
TOGETHER = 1024
#: Texts are scored in portions of about this many characters.
PORTION = 1 << 20


def word_features(words: wordhash.Words, which: np.ndarray) -> np.ndarray:
    """Hashed features of the chosen words: the whole word and its beginnings of 3 to 6 bytes.

    A-Z count as lower case and punctuation around a word is left out.
    """
    data = words.data
    lower = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    plain = (lower >= 128) | ((lower >= 97) & (lower <= 122)) | ((lower >= 48) & (lower <= 57))
    starts, ends = words.starts[which], words.ends[which]
    place = np.arange(len(data) + 1)
    nearest = np.minimum.accumulate(np.append(np.where(plain, place[:-1], len(data)), len(data))[::-1])[::-1]
    latest = np.maximum.accumulate(np.append(0, np.where(plain, place[1:], 0)))
    first = np.minimum(nearest[starts], ends)
    last = np.maximum(latest[ends], first)
    symbols = wordhash.mix(lower.astype(np.uint64) + np.uint64(1))
    columns = [wordhash.span_hashes(lambda i, j: symbols[i:j], first, np.minimum(first + n, last))
               + np.uint64(n) for n in (3, 4, 5, 6)]
    columns.append(wordhash.span_hashes(lambda i, j: symbols[i:j], first, last))
    return np.stack([wordhash.mix(c) % np.uint64(FEATURES - 1) for c in columns], axis=1).astype(np.intp)


def text_windows(texts: list[str], stride: int = STRIDE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of the distinct words, windows (word, window) over them, and windows per text.

    Every word lies in a window; places after a text's end point past the last word.
    """
    words = wordhash.split(pa.array(texts, pa.string()))
    _, which, codes = np.unique(wordhash.word_hashes(words), return_index=True, return_inverse=True)
    order = np.argsort(which)
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    features, codes = word_features(words, which[order]), rank[codes]
    sizes = np.diff(words.first)
    counts = np.maximum(-(-(sizes - WINDOW + stride) // stride), 1)
    before = np.cumsum(counts) - counts
    starts = np.repeat(words.first[:-1], counts) + stride * (np.arange(counts.sum()) - np.repeat(before, counts))
    places = starts + np.arange(WINDOW)[:, None]
    inside = places < np.repeat(words.first[1:], counts)
    codes = np.append(codes, len(features))
    return features, np.where(inside, codes[np.where(inside, places, -1)], len(features)), counts


def _table(weights: recurrent.Weights, features: np.ndarray) -> np.ndarray:
    """Input vectors of distinct words, then that of an empty place."""
    return np.concatenate([weights["embedding"][features].mean(axis=1), weights["embedding"][-1:]])


def _attended(weights: recurrent.Weights, states: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Attention over the places of each window, and the states it sums up."""
    heed = np.einsum("s,tsc->tc", weights["heed"][0], states)
    heed = np.exp(heed - heed.max(axis=0)) * inside + 1e-9
    heed /= heed.sum(axis=0)
    return heed, np.einsum("tc,tsc->sc", heed, states)


def _loss(weights: recurrent.Weights, batch: tuple) -> recurrent.Weights:
    """Gradients where a text is as toxic as its windows, the worst ones counting most."""
    features, codes, counts, labels = batch
    table = _table(weights, features)
    vectors = np.ascontiguousarray(table[codes].transpose(0, 2, 1))
    inside = codes < len(features)
    states, traces = recurrent.states_of(weights, vectors)
    heed, pooled = _attended(weights, states, inside)
    window = (weights["out"] @ pooled + weights["out_bias"])[0]
    text, of_window = np.repeat(np.arange(len(counts)), counts), np.empty(len(window))
    starts = np.cumsum(counts) - counts
    share = np.exp(window - np.maximum.reduceat(window, starts)[text])
    share /= np.add.reduceat(share, starts)[text]
    score = np.add.reduceat(share * window, starts)
    wrong = (1 / (1 + np.exp(-score)) - labels) / len(labels)
    of_window = (wrong[text] * share * (1 + window - score[text])).astype(np.float32)
    of_pooled = weights["out"].T * of_window
    of_heed = heed * (np.einsum("sc,tsc->tc", of_pooled, states) - (of_pooled * pooled).sum(axis=0))
    of_states = heed[:, None] * of_pooled + of_heed[:, None] * weights["heed"][0][:, None]
    found, of_vectors = recurrent.gradients(weights, vectors, traces, of_states)
    found["out"] = of_window[None] @ pooled.T
    found["out_bias"] = of_window.sum().reshape(1, 1)
    found["heed"] = np.einsum("tc,tsc->s", of_heed, states)[None]
    of_table = np.zeros_like(table)
    np.add.at(of_table, codes, of_vectors.transpose(0, 2, 1))
    found["embedding"] = np.zeros_like(weights["embedding"])
    np.add.at(found["embedding"], features, (of_table[:-1] / features.shape[1])[:, None])
    found["embedding"][-1] += of_table[-1]
    return found


class ToxicityModel:
    """Scores a text by the most toxic of its overlapping windows."""

    def __init__(self, weights: recurrent.Weights) -> None:
        self.weights = weights

    def scores(self, texts: list[str]) -> np.ndarray:
        """The probability of being toxic, 0 to 1, of each text."""
        features, codes, counts = text_windows(texts)
        table, logits = _table(self.weights, features), []
        for i in range(0, codes.shape[1], TOGETHER):
            part = np.ascontiguousarray(codes[:, i:i + TOGETHER])
            states = recurrent.symbol_states(self.weights, table, part)
            pooled = _attended(self.weights, states, part < len(features))[1]
            logits.append((self.weights["out"] @ pooled + self.weights["out_bias"])[0])
        worst = np.maximum.reduceat(np.concatenate(logits), np.cumsum(counts) - counts)
        return 1 / (1 + np.exp(-worst.astype(np.float64)))


def fit_texts(texts: list[str], labels: list[int], rounds: int = ROUNDS, seed: int = 3) -> ToxicityModel:
    """Trains on whole texts, both classes equally often."""
    rng, labels = np.random.default_rng(seed), np.array(labels)
    weights = recurrent.new_weights(rng, FEATURES, INPUTS, UNITS)
    weights |= {"heed": rng.normal(0, 0.3, (1, 2 * UNITS)).astype(np.float32),
                "out": rng.normal(0, 0.3, (1, 2 * UNITS)).astype(np.float32),
                "out_bias": np.zeros((1, 1), np.float32)}
    classes = [np.flatnonzero(labels == k) for k in (0, 1)]

    def batches() -> Iterator[tuple]:
        for _ in range(rounds if all(map(len, classes)) else 0):
            rows = np.concatenate([rng.choice(c, 16) for c in classes])
            yield *text_windows([texts[i] for i in rows], WINDOW // 2), labels[rows]

    return ToxicityModel(recurrent.train(weights, batches(), _loss))


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, key_col: str = "doc_id", text_col: str = "text",
                       label_col: str = "toxic", per_label: int = LEARNED_DOCS,
                       words: int = LEARNED_WORDS) -> ToxicityModel:
    """Learns from at most ``per_label`` texts of each class, chosen by a hash of ``key_col``.

    Only texts of at most ``words`` words teach: a label names a whole text,
    and in a short one it says more about each window.  Rows without text,
    key or a label of 0 or 1 are left out.  Texts are chosen by their keys
    alone, so only the chosen ones leave the place where they are stored.
    """
    key, text = F.col(key_col).alias("key"), F.col(text_col)
    short = docs.where((F.char_length(text) <= 20 * words)
                       & F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).between(1, words)).select(key)
    marked = pin(short.join(labels.select(key, F.col(label_col).cast("int").alias("label")), "key")
                 .withColumn("mark", F.xxhash64("key")))
    first, second = (marked.where(F.col("label") == k).orderBy("mark").limit(per_label) for k in (0, 1))
    chosen = F.broadcast(first.union(second))  # two times per_label rows
    rows = docs.select(key, text.alias("text")).join(chosen, "key").dropDuplicates(["key"]).collect()
    rows.sort(key=lambda r: (r["label"], r["mark"]))
    return fit_texts([r["text"] for r in rows], [r["label"] for r in rows])


def toxicity_of(model: ToxicityModel, text: Column) -> Column:
    """The toxicity score of a text column; null counts as an empty text."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        rows, out, start, size = texts.fillna("").tolist(), [], 0, 0
        for i, row in enumerate(rows, 1):
            size += len(row)
            if size >= PORTION or i == len(rows):
                out.append(model.scores(rows[start:i]))
                start, size = i, 0
        return pd.Series(np.concatenate(out) if out else np.empty(0), dtype="float64")
    return score(text)
