"""Language identification with a small convolutional network over bytes.

Texts are read as UTF-8 bytes in windows of fixed length. Byte embeddings go
through filters of several widths, each filter keeps its maximum over the
window, and a softmax layer gives the languages. The network is trained in
numpy on a bounded sample of labelled texts and applied to whole texts in
batches of windows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eligo.llm.words import chunks

LENGTH = 256  # bytes in a window
WIDTHS = (2, 3, 4, 5)
PER_WIDTH = 12
DEPTH = 8
BATCH = 256
UNKNOWN = "und"
_WORD_CHARACTER = re.compile(r"[^\W\d_]")  # letters, and numbers such as ½ or ²

# Letters as they are, A-Z as a-z; digits, signs and controls all read as a space.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[:128] = [ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(128)]


def has_letter(text: str) -> bool:
    return any(found.group().isalpha() for found in _WORD_CHARACTER.finditer(text))


class ByteNetwork:
    """Embedding, filters, max pooling and softmax, with Adam updates."""

    def __init__(self, languages: list[str], seed: int = 0):
        rng = np.random.default_rng(seed)
        filters, reach = PER_WIDTH * len(WIDTHS), max(WIDTHS)
        self.languages = languages
        self.mask = np.concatenate([np.repeat(np.arange(reach * DEPTH)[:, None] < w * DEPTH, PER_WIDTH, 1) for w in WIDTHS], 1)
        self.weights = [
            rng.normal(0, 0.5, (256, DEPTH)).astype(np.float32),
            (rng.normal(0, 0.3, (reach * DEPTH, filters)) * self.mask).astype(np.float32),
            np.zeros(filters, np.float32),
            rng.normal(0, 0.1, (filters, len(languages))).astype(np.float32),
            np.zeros(len(languages), np.float32),
        ]

    def pooled(self, windows: np.ndarray, keep: bool = False):
        """Each filter's maximum over the window; with ``keep`` also where it is and what stood there."""
        embed, filters, bias = self.weights[:3]
        reach = max(WIDTHS)
        seen = embed[windows]
        places = windows.shape[1] - reach + 1
        spans = np.concatenate([seen[:, k : k + places] for k in range(reach)], 2)
        response = (spans.reshape(-1, reach * DEPTH) @ filters).reshape(len(windows), places, -1)
        top = response.max(1) + bias
        hidden = np.maximum(top, 0)
        if not keep:
            return hidden
        at = response.argmax(1)
        return hidden, at, spans[np.arange(len(windows))[:, None], at]

    def probabilities(self, hidden: np.ndarray) -> np.ndarray:
        logits = hidden @ self.weights[3] + self.weights[4]
        logits = np.exp(logits - logits.max(1, keepdims=True))
        return logits / logits.sum(1, keepdims=True)

    def train(self, windows: np.ndarray, labels: np.ndarray, epochs: int = 6, rate: float = 0.01, seed: int = 1) -> None:
        rng = np.random.default_rng(seed)
        first = [np.zeros_like(w) for w in self.weights]
        second = [np.zeros_like(w) for w in self.weights]
        step = 0
        for epoch in range(epochs):
            order = rng.permutation(len(windows))
            for begin in range(0, len(order), 64):
                some = order[begin : begin + 64]
                step += 1
                for w, g, m, v in zip(self.weights, self._gradients(windows[some], labels[some]), first, second, strict=True):
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    w -= rate * 0.5**epoch * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)

    def _gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        filters, out = self.weights[1], self.weights[3]
        hidden, at, spans = self.pooled(windows, keep=True)
        error = self.probabilities(hidden)
        error[np.arange(len(labels)), labels] -= 1
        error /= len(labels)
        back = (error @ out.T) * (hidden > 0)
        to_filters = np.einsum("bk,bkd->dk", back, spans) * self.mask
        to_spans = (back[:, :, None] * filters.T[None]).reshape(*at.shape, -1, DEPTH)
        to_embed = np.zeros_like(self.weights[0])
        rows = np.arange(len(windows))[:, None, None]
        np.add.at(to_embed, windows[rows, at[:, :, None] + np.arange(max(WIDTHS))], to_spans)
        return [to_embed, to_filters, back.sum(0), hidden.T @ error, error.sum(0)]


def cut_windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows that cover each text whole: their bytes (padded with spaces),
    the text each belongs to, and how many bytes of it each holds."""
    sizes = np.diff(offsets)
    counts = -(-sizes // LENGTH)
    row = np.repeat(np.arange(len(sizes)), counts)
    start = (np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)) * LENGTH
    held = np.minimum(sizes[row] - start, LENGTH)
    at = offsets[row][:, None] + start[:, None] + np.arange(LENGTH)
    padded = np.where(np.arange(LENGTH) < held[:, None], data[np.minimum(at, len(data) - 1)], 32) if len(row) else np.zeros((0, LENGTH), np.uint8)
    return _FOLD[padded.astype(np.uint8)], row, held


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    return (np.frombuffer(buffer, np.uint8)[offsets[0] : offsets[-1]] if buffer else np.zeros(0, np.uint8)), offsets - offsets[0]


def fit(labelled: DataFrame, per_language: int = 400, sample_chars: int = 800, max_languages: int = 500) -> ByteNetwork | None:
    """Train on (text, lang).

    The sample is bounded: up to ``per_language`` texts of each language,
    chosen by hash, and a stretch of ``sample_chars`` characters from the
    middle of each. None if nothing is labelled.
    """
    usable = labelled.where("lang is not null and text is not null and trim(text) != ''")
    order = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text"))
    begin = F.greatest(F.floor((F.length("text") - sample_chars) / 2), F.lit(0)).cast("int") + 1
    stretch = F.substring("text", begin, F.lit(sample_chars))
    chosen = usable.withColumn("order", order).where(F.col("order") <= per_language).select("lang", stretch.alias("text"))
    rows = sorted(chosen.limit(per_language * max_languages).collect())
    if not rows:
        return None
    languages = sorted({r.lang for r in rows})
    data, offsets = _bytes_of(pa.array([r.text for r in rows], pa.large_string()))
    windows, row, held = cut_windows(data, offsets)
    labels = np.array([languages.index(r.lang) for r in rows])[row]
    useful = (held >= LENGTH // 2) | (np.diff(offsets)[row] < LENGTH)
    network = ByteNetwork(languages)
    network.train(windows[useful], labels[useful])
    return network


def _apply(network: ByteNetwork | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in chunks(batch.column("text")):
                data, offsets = _bytes_of(texts)
                total = np.zeros((len(texts), len(network.languages) if network else 1))
                if network:
                    windows, row, held = cut_windows(data, offsets)
                    for k in range(0, len(windows), BATCH):
                        part = slice(k, k + BATCH)
                        np.add.at(total, row[part], network.probabilities(network.pooled(windows[part])) * held[part, None])
                best, score = total.argmax(1), total.max(1) / np.maximum(total.sum(1), 1e-9)
                known = [network is not None and t is not None and has_letter(t) for t in texts.to_pylist()]
                names = [network.languages[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").slice(at, len(texts)), pa.array(names), pa.array(np.where(known, score, 0.0))],
                    ["row", "lang_pred", "score"],
                )

    return run


def identify(docs: DataFrame, network: ByteNetwork | None, keep: list[str | Column]) -> DataFrame:
    """``keep`` columns of each row with lang_pred and score (0 to 1).

    The score is the language's mean probability over the whole text. Texts
    that are null or have no letter get "und" and 0, as does every text when
    there was nothing to learn from.
    """
    packed = docs.select(F.struct(*keep).alias("row"), F.col("text"))
    kind = packed.schema["row"].dataType.simpleString()
    return packed.mapInArrow(_apply(network), f"row {kind}, lang_pred string, score double").select("row.*", "lang_pred", "score")
