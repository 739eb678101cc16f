"""Language identification with a small convolutional network on bytes.

Filters of several widths slide over fixed-length windows of a text's UTF-8
bytes, each keeps its strongest response in a window, and a softmax turns the
responses into probabilities. The network is trained in numpy on a bounded
sample of labelled text; every window of every text is then classified.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
WINDOW = 256
_WIDTHS, _FILTERS, _DIM = (3, 5), 16, 8
# Sampled texts per language, and the characters taken of each from a random place.
SAMPLE, SAMPLE_CHARS = 500, 1000
_EPOCHS, _BATCH, _RATE = 8, 64, 0.01


def windows(text: str) -> np.ndarray:
    """The text's bytes in rows of WINDOW, the last one filled up with zeros."""
    data = text.encode("utf-8", "surrogatepass")
    return np.frombuffer(data + bytes(-len(data) % WINDOW), np.uint8).reshape(-1, WINDOW)


@dataclass
class Model:
    """The network's weights, by name, and the languages it tells apart."""

    languages: list[str]
    weights: dict[str, np.ndarray]

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Probability of each language for each window."""
        return np.concatenate([self._some(rows[i : i + 256]) for i in range(0, len(rows), 256)])

    def _some(self, rows: np.ndarray) -> np.ndarray:
        w, signs, pooled = self.weights, self.weights["signs"][rows], []
        for width in _WIDTHS:
            # Windows that start `shift` bytes in and lie end to end cover all places once.
            best = None
            for shift in range(width):
                n = (WINDOW - shift) // width
                flat = signs[:, shift : shift + n * width].reshape(-1, width * _DIM)
                top = (flat @ w[f"filters{width}"]).reshape(len(rows), n, -1).max(axis=1)
                best = top if best is None else np.maximum(best, top)
            pooled.append(best)
        return _softmax(np.maximum(np.hstack(pooled) + w["bias"], 0) @ w["out"] + w["out_bias"])


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def fit(rows: np.ndarray, labels: np.ndarray, languages: list[str]) -> Model:
    """Train on labelled windows (Adam on the cross entropy, languages weighted evenly)."""
    rng, n = np.random.default_rng(0), len(languages)
    normal = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)
    w = {"signs": rng.normal(0, 1, (256, _DIM)).astype(np.float32), **{f"filters{k}": normal(k * _DIM, _FILTERS) for k in _WIDTHS}}
    w |= {"bias": np.zeros(_FILTERS * len(_WIDTHS), np.float32), "out": normal(_FILTERS * len(_WIDTHS), n), "out_bias": np.zeros(n, np.float32)}
    share = 1 / np.maximum(1, np.bincount(labels, minlength=n))
    first, second = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    step = 0
    for epoch in range(_EPOCHS):
        rate = _RATE * (1 - epoch / _EPOCHS)
        for batch in np.array_split(rng.permutation(len(rows)), max(1, len(rows) // _BATCH)):
            step += 1
            for k, g in _gradients(w, rows[batch], labels[batch], share[labels[batch]]).items():
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.001 * (g * g - second[k])
                w[k] -= rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    return Model(languages, w)


def _gradients(w: dict[str, np.ndarray], rows: np.ndarray, labels: np.ndarray, share: np.ndarray) -> dict[str, np.ndarray]:
    signs, pooled, places = w["signs"][rows], [], []
    for k in _WIDTHS:
        seen = np.lib.stride_tricks.sliding_window_view(signs, k, axis=1).transpose(0, 1, 3, 2)
        found = seen.reshape(len(rows), -1, k * _DIM) @ w[f"filters{k}"]
        places.append(found.argmax(axis=1))
        pooled.append(found.max(axis=1))
    hidden = np.maximum(np.hstack(pooled) + w["bias"], 0)
    error = _softmax(hidden @ w["out"] + w["out_bias"])
    error[np.arange(len(rows)), labels] -= 1
    error *= (share / share.sum())[:, None]
    back = (error @ w["out"].T) * (hidden > 0)
    out = {"out": hidden.T @ error, "out_bias": error.sum(axis=0), "bias": back.sum(axis=0), "signs": np.zeros_like(w["signs"])}
    for i, k in enumerate(_WIDTHS):
        # Only the strongest place of each filter passes the error on.
        own = back[:, i * _FILTERS : (i + 1) * _FILTERS]
        at = places[i][:, :, None] + np.arange(k)
        each = np.arange(len(rows))[:, None, None]
        seen = signs[each, at].reshape(len(rows), _FILTERS, k * _DIM)
        out[f"filters{k}"] = np.einsum("bf,bfd->df", own, seen)
        passed = np.einsum("bf,df->bfd", own, w[f"filters{k}"]).reshape(len(rows), _FILTERS, k, _DIM)
        np.add.at(out["signs"], rows[each, at], passed)
    return out


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id") -> Model:
    """Train on about SAMPLE texts of each language, chosen by a hash of their id.

    Rows without a text or language are ignored. Without any labelled row the
    model knows no language and every text is of language UNKNOWN.
    """
    rows = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"), F.xxhash64(id_col).alias("place"))
    rows = rows.where("text is not null and lang is not null and text != ''")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return Model([], {})
    languages = sorted(counts)
    chance = F.pmod("place", F.lit(1_000_003)) / 1_000_003
    share = F.element_at(F.create_map(*[F.lit(x) for k in languages for x in (k, SAMPLE / counts[k])]), F.col("lang"))
    start = F.pmod(F.xxhash64("place"), F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(1)))
    part = F.col("text").substr((start + 1).cast("int"), F.lit(SAMPLE_CHARS))
    sample = rows.where(chance < share).select(part.alias("part"), "lang", "place")
    sample = sample.orderBy("place", "part").limit(2 * SAMPLE * len(languages)).toPandas()
    cut = [windows(t) for t in sample["part"]]
    labels = np.repeat([languages.index(x) for x in sample["lang"]], [len(c) for c in cut])
    return fit(np.concatenate(cut), labels, languages)


def predict(text: Column, model: Model) -> Column:
    """A struct of ``lang`` and ``score``, the mean probability over the text's windows.

    A text that is null or has no letter is of language UNKNOWN with score 0.
    """
    @F.pandas_udf("lang string, score double")
    def run(texts: pd.Series) -> pd.DataFrame:
        known = [bool(t and model.languages and any(map(str.isalpha, t))) for t in texts]
        langs, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        at = np.flatnonzero(known)
        for i in range(0, len(at), 200):
            cut = [windows(texts.iloc[j]) for j in at[i : i + 200]]
            sizes = np.array([len(c) for c in cut])
            found = model.probabilities(np.concatenate(cut))
            mean = np.add.reduceat(found, np.cumsum(sizes) - sizes) / sizes[:, None]
            for j, row in zip(at[i : i + 200], mean):
                langs[j], scores[j] = model.languages[row.argmax()], min(1.0, float(row.max()))
        return pd.DataFrame({"lang": langs, "score": scores})

    return run(text)
