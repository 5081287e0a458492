"""Identify the language of documents with a small convolutional network over bytes.

Filters of several widths slide over the bytes of fixed-length windows, each filter keeps its
strongest answer in a window, and a softmax layer turns the answers into languages. The network is trained in
numpy on labelled texts and applied to batches of windows that cover every text from end to end.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portlake.llm.arrays import slices, utf8_bytes

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
#: Prediction for texts without a letter.
UNDETERMINED = "und"


def _byte_classes() -> np.ndarray:
    """64 classes of bytes: letters without case, white space, digits, other ASCII; bytes of longer characters by their low bits. 0 pads."""
    classes = np.full(256, 29, np.uint8)
    for letter in range(26):
        classes[[ord("a") + letter, ord("A") + letter]] = 1 + letter
    classes[[0x20, *range(0x09, 0x0E)]] = 27
    classes[[*b"0123456789"]] = 28
    for byte in range(0x80, 0x100):
        classes[byte] = (30 if byte < 0xC0 else 46) + byte % 16
    return classes


CLASSES = _byte_classes()


@dataclass(frozen=True)
class LanguageModel:
    """Weights: for each width an array (place, byte class, filter), its biases, and the softmax layer."""

    languages: list[str]
    filters: list[np.ndarray]
    biases: list[np.ndarray]
    dense: np.ndarray
    bias: np.ndarray


def _windows(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows that cover all texts, as byte classes padded with 0: the text's index, the windows, their lengths."""
    data, ends = utf8_bytes(column)
    counts = -(-np.diff(ends) // WINDOW)
    texts = np.repeat(np.arange(len(counts)), counts)
    nth = np.arange(len(texts)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = ends[:-1][texts] + nth * WINDOW
    lengths = np.minimum(ends[1:][texts] - starts, WINDOW)
    padded = np.concatenate([CLASSES[data], np.zeros(WINDOW, np.uint8)])
    windows = np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[starts] if len(starts) else np.zeros((0, WINDOW), np.uint8)
    short = np.flatnonzero(lengths < WINDOW)
    windows[short] = np.where(np.arange(WINDOW) < lengths[short, None], windows[short], 0)
    return texts, windows, lengths


def _answers(windows: np.ndarray, weights: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """What each filter says at each place: (window, place, filter). Two neighbouring bytes take one table lookup."""
    width = len(weights)
    places = windows.shape[1] - width + 1
    pairs = windows[:, :-1].astype(np.uint16) * 64 + windows[:, 1:]
    total = np.take((weights[0][:, None] + weights[1][None] + bias).reshape(64 * 64, -1), pairs[:, :places], axis=0)
    if width == 3:
        total += np.take(weights[2], windows[:, 2:], axis=0)
    elif width == 4:
        total += np.take((weights[2][:, None] + weights[3][None]).reshape(64 * 64, -1), pairs[:, 2:], axis=0)
    return total


def _softmax(scores: np.ndarray) -> np.ndarray:
    odds = np.exp(scores - scores.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


def train(texts: list[str], labels: list[str], epochs: int = 12, batch: int = 64, rate: float = 0.01, seed: int = 7) -> LanguageModel:
    """Train the network by gradient descent (Adam) on windows of labelled texts; some are cut short, as short texts are."""
    random = np.random.default_rng(seed)
    languages = sorted(set(labels))
    owner, windows, lengths = _windows(pa.array(texts, pa.string()))
    wanted = np.searchsorted(languages, np.array(labels, object).astype(str))[owner] if texts else owner
    weights = {f"filter{w}": random.normal(0, 0.3, (w, 64, FILTERS)).astype(np.float32) for w in WIDTHS}
    weights |= {f"bias{w}": np.zeros(FILTERS, np.float32) for w in WIDTHS}
    weights |= {"dense": random.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32), "bias": np.zeros(len(languages), np.float32)}
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in weights.items()}
    step = 0
    for _ in range(epochs):
        order = random.permutation(len(windows))
        for at in np.split(order, range(batch, len(order), batch)):
            if not len(at):
                continue
            cut = np.where(random.random(len(at)) < 0.5, random.integers(12, WINDOW, len(at)), WINDOW)
            shown = np.where(np.arange(WINDOW) < np.minimum(cut, lengths[at])[:, None], windows[at], 0)
            peaks, strongest = [], []
            for w in WIDTHS:
                answers = _answers(shown, weights[f"filter{w}"], weights[f"bias{w}"])
                peaks.append(answers.argmax(axis=1))
                strongest.append(np.take_along_axis(answers, peaks[-1][:, None], axis=1)[:, 0])
            hidden = np.maximum(np.concatenate(strongest, axis=1), 0)
            slope = _softmax(hidden @ weights["dense"] + weights["bias"])
            slope[np.arange(len(at)), wanted[at]] -= 1
            slope /= len(at)
            gradients = {"dense": hidden.T @ slope, "bias": slope.sum(axis=0)}
            back = slope @ weights["dense"].T * (hidden > 0)
            for i, w in enumerate(WIDTHS):
                own = back[:, i * FILTERS : (i + 1) * FILTERS]
                gradients[f"bias{w}"] = own.sum(axis=0)
                gradient = np.zeros_like(weights[f"filter{w}"])
                for place in range(w):
                    np.add.at(gradient[place], (np.take_along_axis(shown, peaks[i] + place, axis=1), np.arange(FILTERS)), own)
                gradients[f"filter{w}"] = gradient
            step += 1
            for k, g in gradients.items():
                m, v = moments[k]
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                weights[k] -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return LanguageModel(languages, [weights[f"filter{w}"] for w in WIDTHS], [weights[f"bias{w}"] for w in WIDTHS], weights["dense"], weights["bias"])


def window_odds(model: LanguageModel, windows: np.ndarray) -> np.ndarray:
    hidden = np.concatenate([_answers(windows, f, b).max(axis=1) for f, b in zip(model.filters, model.biases, strict=True)], axis=1)
    return _softmax(np.maximum(hidden, 0) @ model.dense + model.bias)


def classify(model: LanguageModel, column: pa.Array, at_once: int = 128) -> tuple[np.ndarray, np.ndarray]:
    """The likeliest language (its index) of each text and its odds, averaged over the bytes of all windows."""
    texts, windows, lengths = _windows(column)
    total = np.zeros((len(column), len(model.languages)))
    for start in range(0, len(texts), at_once):
        part = slice(start, start + at_once)
        np.add.at(total, texts[part], window_odds(model, windows[part]) * lengths[part, None])
    total /= np.maximum(np.bincount(texts, lengths, minlength=len(column)), 1)[:, None]
    return total.argmax(axis=1), total.max(axis=1)


def labelled_sample(docs: DataFrame, rows: int, windows: int, least: int = 16) -> DataFrame:
    """Columns text and lang: up to `windows` excerpts of each of about `rows` labelled rows, evenly over all languages.

    A language has about `least` rows or more, or all of its rows if they are few. Rows are chosen by a hash of their key, so a
    rerun chooses the same.
    """
    docs = docs.filter("lang is not null and text is not null").select("doc_id", "text", "lang")
    counts = docs.groupBy("lang").agg(F.count("*").alias("labelled")).checkpoint()
    quota = max(rows / max(counts.count(), 1), least)
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    size = WINDOW * 3 // 4  # characters; most take one byte, some two
    starts = F.sequence(F.lit(0), F.least(F.lit(windows - 1), F.floor(F.length("text") / size)).cast("int"))
    step = F.greatest(F.lit(0), F.length("text") - size) / F.greatest(F.size(starts) - 1, F.lit(1))
    excerpts = F.transform(starts, lambda i: F.substring("text", (i * step).cast("int") + 1, F.lit(size)))
    # One row for each language, like the outputs of the model.
    drawn = docs.join(F.broadcast(counts), "lang").filter((F.col("labelled") <= 2 * quota) | (draw * F.col("labelled") < quota))
    return drawn.select(F.explode(excerpts).alias("text"), "lang")


def fit_language_model(docs: DataFrame, rows: int = 2000, windows: int = 3) -> LanguageModel | None:
    """Learn every language that labels a row of `docs` (doc_id, text, lang); None without a labelled row.

    The driver gets about `rows` * `windows` excerpts of 192 characters, or 16 to 32 rows for each language if there are very many,
    whatever the size of the input.
    """
    sample = labelled_sample(docs, rows, windows).collect()
    return train([r["text"] for r in sample], [r["lang"] for r in sample]) if sample else None


def identify_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """All rows and columns of `docs`, with lang_pred and score (0 to 1) for the whole text.

    A text that is null or has no letter is `und` with score 0; so is every text where no model could be
    learned. Columns named lang_pred or score are replaced. Only the text is an input of the prediction.
    """

    @F.arrow_udf("lang string, score double")
    def predicted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            parts = [pa.nulls(0, pa.struct([("lang", pa.string()), ("score", pa.float64())]))]
            for part in slices(iter([pa.RecordBatch.from_arrays([column], ["text"])]), "text", 1 << 20):
                best, odds = classify(model, part.column("text"))
                names = pa.array(model.languages).take(pa.array(best))
                parts.append(pa.StructArray.from_arrays([names, pa.array(odds)], ["lang", "score"]))
            yield pa.concat_arrays(parts)

    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    answer = docs.withColumn("_language", predicted("text"))
    return answer.withColumns({
        "lang_pred": F.when(has_letter, F.col("_language.lang")).otherwise(UNDETERMINED),
        "score": F.when(has_letter, F.least(F.col("_language.score"), F.lit(1.0))).otherwise(0.0),
    }).drop("_language")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a row is kept from training: a quarter of all rows, by the checksum of the key."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))
