"""Language identification with a recurrent network over bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carespark.llm import recurrent
from carespark.llm.memory import release_memory

UNKNOWN = "und"
#: Labelled documents per language, and characters of each, that the network learns from.
LEARNED_DOCS, LEARNED_CHARS = 400, 600
#: Bytes that the network reads at a stretch, and stretches at a time.
STRETCH, TOGETHER = 128, 1024
UNITS, INPUTS, ROUNDS = 8, 8, 500


class LanguageModel:
    """A network that labels every byte; 0 fills the last stretch of a text."""

    def __init__(self, labels: list[str], weights: recurrent.Weights) -> None:
        self.labels, self.weights = labels, weights

    def chances(self, texts: list[str]) -> np.ndarray:
        """Each text's mean over all its bytes of the labels' probabilities."""
        data = [t.encode("utf-8", "replace") for t in texts]
        counts = np.array([-(-len(x) // STRETCH) for x in data])
        codes = np.frombuffer(b"".join(x.ljust(n * STRETCH, b"\0") for x, n in zip(data, counts)), np.uint8)
        codes = codes.reshape(-1, STRETCH)
        sums = np.zeros((len(codes) + 1, len(self.labels)))
        for i in range(0, len(codes), TOGETHER):
            part = np.ascontiguousarray(codes[i:i + TOGETHER].T.astype(np.intp))
            states = recurrent.symbol_states(self.weights, self.weights["embedding"], part)
            odds = _label_chances(self.weights, states)
            odds *= (part > 0)[:, None]
            sums[i + 1:i + 1 + part.shape[1]] = odds.sum(axis=0).T
        totals = np.cumsum(sums, axis=0)
        ends = np.cumsum(counts)
        return (totals[ends] - totals[ends - counts]) / np.maximum([len(x) for x in data], 1)[:, None]


def _label_chances(weights: recurrent.Weights, states: np.ndarray) -> np.ndarray:
    odds = np.matmul(weights["label"], states)
    odds += weights["label_bias"]
    odds -= odds.max(axis=1, keepdims=True)
    np.exp(odds, out=odds)
    odds /= odds.sum(axis=1, keepdims=True)
    return odds


def _loss(weights: recurrent.Weights, batch: tuple[np.ndarray, np.ndarray]) -> recurrent.Weights:
    """Gradients of the mean cross-entropy over all bytes."""
    codes, labels = batch
    vectors = np.ascontiguousarray(weights["embedding"][codes].transpose(0, 2, 1))
    states, traces = recurrent.states_of(weights, vectors)
    wrong = _label_chances(weights, states)
    wrong[:, labels, np.arange(len(labels))] -= 1
    wrong *= (codes > 0)[:, None] / np.float32(codes.size)
    found, of_vectors = recurrent.gradients(weights, vectors, traces, weights["label"].T @ wrong)
    found["label"] = np.einsum("tkc,tsc->ks", wrong, states, optimize=True)
    found["label_bias"] = wrong.sum(axis=(0, 2))[:, None]
    found["embedding"] = np.zeros_like(weights["embedding"])
    np.add.at(found["embedding"], codes, of_vectors.transpose(0, 2, 1))
    return found


def fit_texts(texts: list[str], labels: list[str], rounds: int = ROUNDS, seed: int = 5) -> LanguageModel:
    """Trains on random stretches of the texts, each language equally often."""
    rng, names = np.random.default_rng(seed), sorted(set(labels))
    data = {name: [np.frombuffer(t.encode("utf-8", "replace").ljust(STRETCH, b"\0"), np.uint8)
                   for t, label in zip(texts, labels) if label == name] for name in names}
    weights = recurrent.new_weights(rng, 256, INPUTS, UNITS)
    weights["label"] = rng.normal(0, 0.3, (len(names), 2 * UNITS)).astype(np.float32)
    weights["label_bias"] = np.zeros((len(names), 1), np.float32)

    def batches() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for _ in range(rounds):
            chosen = rng.integers(len(names), size=128)
            rows = []
            for k in chosen:
                text = data[names[k]][rng.integers(len(data[names[k]]))]
                at = rng.integers(len(text) - STRETCH + 1)
                rows.append(text[at:at + STRETCH])
            yield np.stack(rows, axis=1).astype(np.intp), chosen

    return LanguageModel(names, recurrent.train(weights, batches(), _loss) if names else weights)


def fit_language_model(docs: DataFrame, text_col: str = "text", label_col: str = "lang",
                       key_col: str = "doc_id", per_label: int = LEARNED_DOCS,
                       chars: int = LEARNED_CHARS) -> LanguageModel:
    """Learns from at most ``per_label`` documents a language, chosen by a hash of ``key_col``.

    Of each it reads ``chars`` characters from a place the hash gives.  Rows
    without text or label teach nothing.
    """
    mark = F.xxhash64(key_col, text_col)
    place = F.pmod(mark, F.greatest(F.char_length(text_col) - chars, F.lit(1))) + 1
    rows = (docs.where(F.col(label_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
            .select(F.col(label_col).alias("label"), mark.alias("mark"),
                    F.substring(text_col, place.cast("int"), F.lit(chars)).alias("text"))
            .withColumn("nth", F.row_number().over(Window.partitionBy("label").orderBy("mark", "text")))
            .where(F.col("nth") <= per_label).orderBy("label", "nth").collect())
    return fit_texts([r["text"] for r in rows], [r["label"] for r in rows])


def language_of(model: LanguageModel, text: Column) -> Column:
    """``struct(label, score)`` of a text column.

    The score is the label's mean probability over the whole text.  Null
    texts and those without a letter are ``und`` with score 0, as are all if
    the model learned no label.
    """
    @F.pandas_udf("label string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"label": UNKNOWN, "score": 0.0}, index=texts.index)
        known = texts.notna().to_numpy()
        rows = texts[known].tolist()
        chances = [model.chances(rows[i:i + 200]) for i in range(0, len(rows), 200)] if model.labels else []
        if chances:
            chances = np.concatenate(chances)
            out.loc[known, "label"] = np.array(model.labels, object)[chances.argmax(axis=1)]
            out.loc[known, "score"] = np.clip(chances.max(axis=1), 0, 1)
        release_memory()
        return out
    nothing = F.struct(F.lit(UNKNOWN).alias("label"), F.lit(0.0).alias("score"))
    return F.when(text.rlike(r"\p{L}"), predict(text)).otherwise(nothing)
