"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over fixed windows of a text; the strongest answer of each filter
in the window feeds a softmax over the languages. Training runs in numpy on a bounded sample of labelled
windows; prediction covers every window of every text and averages their logits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.words import text_slices

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
SAMPLES_PER_LANGUAGE = 1_000  # Spark drops surplus rows before the shuffle up to this rank
EPOCHS = 12
BLOCK_WINDOWS = 128
UNKNOWN = "und"

# Byte classes: 0 pads and stands for white space and control characters, 1 digits, 2 other ASCII signs,
# then one class for each letter and for each byte above ASCII.
CLASSES = np.zeros(256, dtype=np.uint8)
CLASSES[33:127] = 2
CLASSES[48:58] = 1
CLASSES[97:123] = np.arange(3, 29)
CLASSES[65:91] = np.arange(3, 29)
CLASSES[128:] = np.arange(29, 157) % 128 + (np.arange(29, 157) >= 128) * 29
SYMBOLS = 128


@dataclass
class Network:
    """`filters[w]` has the weight of each byte class at each place of the filters of width w."""

    languages: list[str]
    filters: dict[int, np.ndarray]
    bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def pairs(self) -> list[tuple[int, list[np.ndarray]]]:
        """The filters as tables over two neighbouring bytes, so that two places take one look-up."""
        out = []
        for width, weights in self.filters.items():
            tables = [(weights[j][:, None, :] + weights[j + 1][None, :, :]).reshape(-1, FILTERS) for j in range(0, width - 1, 2)]
            out.append((width, tables + ([weights[-1]] if width % 2 else [])))
        return out

    def logits(self, windows: np.ndarray, tables: list[tuple[int, list[np.ndarray]]]) -> np.ndarray:
        """Logits of windows of byte classes."""
        windows = windows.astype(np.int32)
        pairs, best = windows[:, :-1] * SYMBOLS + windows[:, 1:], []
        for width, parts in tables:
            size = windows.shape[1] - width + 1
            total = None
            for k, table in enumerate(parts):
                found = table[(pairs if len(table) > SYMBOLS else windows)[:, 2 * k : 2 * k + size]]
                total = found if total is None else np.add(total, found, out=total)
            best.append(total.max(axis=1))
        return np.maximum(np.concatenate(best, axis=1) + self.bias, 0) @ self.output + self.output_bias


def as_windows(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte classes of each text in windows of `WINDOW` bytes, the last one padded, and windows per text."""
    lengths = np.diff(bounds)
    counts = -(-lengths // WINDOW)
    out = np.zeros(int(counts.sum()) * WINDOW, np.uint8)
    shift = np.concatenate([[0], np.cumsum(counts)[:-1]]) * WINDOW - bounds[:-1]
    for a, b, move in zip(bounds[:-1].tolist(), bounds[1:].tolist(), shift.tolist()):
        out[a + move : b + move] = CLASSES[data[a:b]]
    return out.reshape(-1, WINDOW), counts


def train(texts: list[str], labels: list[str], seed: int = 0) -> Network:
    """Fits the network by stochastic gradient steps (Adam). Some windows are shortened, as short texts are."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    answer = np.searchsorted(languages, labels)
    windows = np.zeros((len(texts), WINDOW), np.uint8)
    for row, text in zip(windows, texts):
        raw = np.frombuffer(text.encode()[:WINDOW], np.uint8)
        raw = raw[: rng.integers(4, WINDOW)] if rng.random() < 0.4 else raw
        row[: len(raw)] = CLASSES[raw]
    shapes = {w: (w, SYMBOLS, FILTERS) for w in WIDTHS}
    size = len(WIDTHS) * FILTERS
    model = Network(languages, {w: rng.normal(0, 0.3, s).astype(np.float32) for w, s in shapes.items()}, np.zeros(size, np.float32),
                    rng.normal(0, 0.2, (size, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32))
    values = [*model.filters.values(), model.bias, model.output, model.output_bias]
    moments = [(np.zeros_like(v), np.zeros_like(v)) for v in values]
    weight = 1 / np.bincount(answer, minlength=len(languages))[answer]
    weight /= weight.mean()
    step = 0
    for _ in range(EPOCHS):
        for batch in np.array_split(rng.permutation(len(windows)), max(1, len(windows) // 64)):
            x, at, best = windows[batch].astype(np.int64), [], []
            for w in WIDTHS:
                total = sum(model.filters[w][j][x[:, j : WINDOW - w + 1 + j]] for j in range(w))
                at.append(total.argmax(axis=1))
                best.append(np.take_along_axis(total, at[-1][:, None], axis=1)[:, 0])
            hidden = np.maximum(np.concatenate(best, axis=1) + model.bias, 0)
            logits = hidden @ model.output + model.output_bias
            error = softmax(logits)
            error[np.arange(len(batch)), answer[batch]] -= 1
            error *= weight[batch, None] / len(batch)
            back = (error @ model.output.T) * (hidden > 0)
            slopes = []
            for k, w in enumerate(WIDTHS):
                slope = np.zeros(shapes[w], np.float32)
                part = back[:, k * FILTERS : (k + 1) * FILTERS]
                for j in range(w):
                    np.add.at(slope[j], (np.take_along_axis(x, at[k] + j, axis=1), np.arange(FILTERS)), part)
                slopes.append(slope)
            step += 1
            for value, slope, (first, second) in zip(values, [*slopes, back.sum(axis=0), hidden.T @ error, error.sum(axis=0)], moments):
                first += 0.1 * (slope - first)
                second += 0.001 * (slope * slope - second)
                value -= 0.01 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return model


def softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


def _predicted(model: Network | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = model.pairs() if model else []
        for batch in batches:
            for part in text_slices(batch):
                texts = [t.as_buffer().to_pybytes() if t.is_valid else b"" for t in part["text"]]
                bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
                data = np.frombuffer(b"".join(texts), np.uint8)
                classes = CLASSES[data]
                plain = np.concatenate([[0], np.cumsum((classes > 2) & (data < 128))])
                letters = plain[bounds[1:]] > plain[bounds[:-1]]
                for row in np.flatnonzero(~letters):
                    letters[row] = any(map(str.isalpha, texts[row].decode()))
                names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
                if model and letters.any():
                    windows, counts = as_windows(data, bounds)
                    logits = np.concatenate([model.logits(windows[a : a + BLOCK_WINDOWS], tables) for a in range(0, len(windows), BLOCK_WINDOWS)])
                    sums = np.concatenate([np.zeros((1, logits.shape[1])), np.cumsum(logits, axis=0, dtype=np.float64)])
                    ends = np.cumsum(counts)
                    chances = softmax((sums[ends] - sums[ends - counts]) / np.maximum(counts, 1)[:, None])
                    for row in np.flatnonzero(letters):
                        names[row] = model.languages[chances[row].argmax()]
                        scores[row] = chances[row].max()
                rest = {name: part[name] for name in part.schema.names}
                yield pa.RecordBatch.from_pydict({**rest, "lang_pred": pa.array(names), "score": scores})

    return run


def fit(labelled: DataFrame, samples: int = SAMPLES_PER_LANGUAGE) -> Network | None:
    """Trains on at most `samples` windows for each language of `labelled` (doc_id, text, lang), none if there is none.

    Each comes from a place in its text that depends on a hash.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    key = F.xxhash64("doc_id", "text")
    place = F.pmod(key, F.greatest(F.lit(1), F.length("text") - WINDOW // 2)) + 1
    chosen = usable.select("lang", key.alias("key"), F.substring("text", place.cast("int"), F.lit(WINDOW)).alias("text"))
    first = Window.partitionBy("lang").orderBy("key")
    rows = chosen.withColumn("n", F.row_number().over(first)).where(F.col("n") <= samples).orderBy("lang", "n").collect()
    return train([r.text for r in rows], [r.lang for r in rows]) if rows else None


def identify_languages(documents: DataFrame, model: Network | None) -> DataFrame:
    """Adds lang_pred and score (0 to 1) to the documents; columns of these names are replaced.

    A null text, or one without a letter, is `und` with score 0; so is every text if there is no model.
    """
    rest = documents.drop("lang_pred", "score")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema)
    return rest.mapInArrow(_predicted(model), f"{fields}, lang_pred string, score double")


def held_out(parts: int, part: int = 2):
    """Whether a document belongs to the fold that training leaves out: crc32 of its id as text."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each of the folder's documents, learned from three quarters of them."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    model = fit(documents.where(~held_out(4)))
    rows = documents.select("doc_id", held_out(4).alias("held_out"), "text")
    return identify_languages(rows, model).select("doc_id", "held_out", "lang_pred", "score")
