"""Scores texts with a hidden Markov language model trained on the corpus.

Words are counted over all training texts. The most frequent are classes of their own, the rest are classed by
their ending; latent states emit classes, and a class emits its words by their counts. Baum-Welch passes
over the whole corpus sum up expected counts in Spark; the scaled forward recursion gives each text's
exact likelihood.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.common import checkpointed, most_frequent
from starmart.llm.languages import held_out
from starmart.llm.words import Words, mix, text_slices

STATES = 8
OWN_CLASSES = 3_000
ENDINGS = 1_024
FREQUENT_WORDS = 500_000
FIRST_TEXTS = 400
FIRST_PASSES = 20
CORPUS_PASSES = 2
TOKENS_AT_ONCE = 1_000_000
END = np.uint64(0xE0F)


def _tokens(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """Words, and hash and ending of all tokens: each text's words, then its end."""
    words = Words(texts, lower=True)
    last = words.data[words.ends - 1].astype(np.uint64)
    before = np.where(words.ends - words.starts > 1, words.data[np.maximum(words.ends - 2, 0)], 0).astype(np.uint64)
    ending = (mix(last * np.uint64(256) + before) % np.uint64(ENDINGS)).astype(np.int64)
    return words, np.insert(words.hashes(), words.first[1:], END), np.insert(ending, words.first[1:], 0)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def merged(parts):
        words, ending, counts = map(np.concatenate, zip(*parts))
        distinct, first, which = np.unique(words, return_index=True, return_inverse=True)
        return distinct, ending[first], np.bincount(which, counts).astype(np.int64)

    parts = []
    for batch in batches:
        for part in text_slices(batch):
            _, words, ending = _tokens(part["text"])
            parts.append(merged([(words, ending, np.ones(len(words)))]))
            if sum(len(p[0]) for p in parts) > 2_000_000:
                words, ending, counts = merged(parts)
                yield pa.RecordBatch.from_pydict({"word": words.view(np.int64), "ending": ending, "n": counts})
                parts = []
    if parts:
        words, ending, counts = merged(parts)
        yield pa.RecordBatch.from_pydict({"word": words.view(np.int64), "ending": ending, "n": counts})


@dataclass
class Vocabulary:
    """Frequent words sorted by hash, with counts and classes; `mass` is each class's smoothed count."""

    words: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    mass: np.ndarray


def _encoded(vocabulary: Vocabulary):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = vocabulary
        for batch in batches:
            for part in text_slices(batch):
                found, words, ending = _tokens(part["text"])
                at = np.minimum(np.searchsorted(v.words, words), max(len(v.words) - 1, 0))
                frequent = v.words[at] == words if len(v.words) else np.zeros(len(words), bool)
                classes = OWN_CLASSES + ending
                classes[frequent] = v.classes[at[frequent]]
                logs = np.zeros(len(words))
                logs[frequent] = np.log10(v.counts[at[frequent]] + 1.0)
                logs = np.concatenate([[0], np.cumsum(logs)])
                bounds = found.first + np.arange(len(found.first))
                rare = np.concatenate([[0], np.cumsum(~frequent)])[bounds]
                raw = classes.astype("<u2").tobytes()
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part["doc_id"], "held_out": part["held_out"],
                    "n_tokens": np.diff(bounds), "n_frequent": np.diff(bounds) - np.diff(rare), "log_frequent": np.diff(logs[bounds]),
                    "classes": pa.array([raw[2 * a : 2 * b] for a, b in zip(bounds.tolist(), bounds[1:].tolist())], pa.binary()),
                    "rare": pa.ListArray.from_arrays(rare.astype(np.int32), words[~frequent].view(np.int64)),
                })

    return run


@dataclass
class Model:
    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray  # class by state


class _Batch:
    """Sequences side by side, longest first: the tokens at one place of all of them lie together."""

    def __init__(self, sequences: list[np.ndarray]):
        lengths = np.array([len(s) for s in sequences])
        self.order = np.argsort(-lengths, kind="stable")
        lengths = lengths[self.order]
        place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        self.seen = np.concatenate([sequences[i] for i in self.order])[np.argsort(place, kind="stable")]
        active = np.bincount(place)
        self.steps = list(zip((np.cumsum(active) - active).tolist(), active.tolist()))

    def forward(self, model: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """State chances after each token, each token's chance given those before it, and emissions."""
        emits = model.emits[self.seen]
        states, chance = emits.copy(), np.empty((len(self.seen), 1))
        previous = None
        for at, n in self.steps:
            now = states[at : at + n]
            now *= model.start if previous is None else previous[:n] @ model.moves
            total = now.sum(axis=1, keepdims=True)
            now /= total
            chance[at : at + n] = total
            previous = now
        return states, chance, emits

    def likelihoods(self, model: Model) -> np.ndarray:
        """log10 likelihood of each sequence, in the order given."""
        logs = np.log10(self.forward(model)[1][:, 0])
        out = np.zeros(len(self.order))
        for at, n in self.steps:
            out[:n] += logs[at : at + n]
        result = np.empty_like(out)
        result[self.order] = out
        return result

    def expected(self, model: Model) -> np.ndarray:
        """Expected counts of starts, moves and emissions, one below the other."""
        states, chance, emits = self.forward(model)
        emits /= chance
        moves = np.zeros_like(model.moves)
        later, first = None, states[: self.steps[0][1]]
        for k in range(len(self.steps) - 1, -1, -1):
            at, n = self.steps[k]
            now = states[at : at + n]
            if later is not None:
                moves += now[: len(later)].T @ later
                now[: len(later)] *= later @ model.moves.T
            if k:
                before = states[self.steps[k - 1][0] :][:n]
                reached = before @ model.moves
                later = np.divide(now, reached, out=np.zeros_like(now), where=reached > 0)
        counts = [np.bincount(self.seen, states[:, k], len(model.emits)) for k in range(states.shape[1])]
        return np.concatenate([first.sum(axis=0)[None], moves * model.moves, np.stack(counts, axis=1)])


def fitted(counts: np.ndarray, general: np.ndarray) -> Model:
    """Model from expected counts; emissions lean on the corpus's class frequencies `general`."""
    k = counts.shape[1]
    start, moves, emits = counts[0] + 0.1, counts[1 : k + 1] + 0.1, counts[k + 1 :] + 20 * general[:, None]
    return Model(start / start.sum(), moves / moves.sum(axis=1, keepdims=True), emits / emits.sum(axis=0))


def _grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for batch in batches:
        sizes = np.cumsum([len(c.as_buffer()) // 2 for c in batch["classes"]]) // TOKENS_AT_ONCE
        cuts = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                part = batch.slice(a, b - a)
                yield part, [np.frombuffer(c.as_buffer(), "<u2") for c in part["classes"]]


def _expectations(model: Model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, sequences in _grouped(batches):
            found = _Batch(sequences).expected(model)
            total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_pydict({"cell": np.arange(total.size), "n": total.ravel()})

    return run


def _scored(model: Model, mass: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        logs = np.log10(mass)
        for part, sequences in _grouped(batches):
            within = np.array([logs[s].sum() for s in sequences])
            rest = {name: part[name] for name in part.schema.names if name != "classes"}
            yield pa.RecordBatch.from_pydict({**rest, "log_classes": _Batch(sequences).likelihoods(model) - within})

    return run


def _vocabulary(counts: DataFrame) -> Vocabulary:
    top = most_frequent(counts, FREQUENT_WORDS)
    words, n, ending = (top[c].to_numpy() for c in ("word", "n", "ending"))
    order = np.lexsort((words, -n))
    words, n, ending = words[order], n[order], ending[order]
    classes = np.where(np.arange(len(top)) < OWN_CLASSES, np.arange(len(top)), OWN_CLASSES + ending)
    mass = np.ones(OWN_CLASSES + ENDINGS)  # an unknown word of each ending counts as one
    for row in counts.groupBy("ending").agg(F.sum(F.col("n") + 1).alias("n")).collect():
        mass[OWN_CLASSES + row.ending] += row.n
    own = slice(0, min(OWN_CLASSES, len(top)))
    np.subtract.at(mass, OWN_CLASSES + ending[own], n[own] + 1)
    mass[own] = n[own] + 1
    order = np.argsort(words.view(np.uint64))
    return Vocabulary(words.view(np.uint64)[order], n[order], classes[order], mass)


def train(encoded: DataFrame, mass: np.ndarray, states: int = STATES, passes: int = CORPUS_PASSES) -> Model:
    """Baum-Welch: first guesses from a bounded sample of `FIRST_TEXTS` texts, then passes over all texts."""
    general = mass / mass.sum()
    rng = np.random.default_rng(0)
    counts = np.concatenate([np.ones((1 + states, states)), rng.gamma(1, 1, (len(mass), states)) * general[:, None] * 1000])
    counts[1 : states + 1] += 20 * np.eye(states)
    model = fitted(counts, general)
    sample = encoded.select("classes").orderBy(F.xxhash64("classes")).limit(FIRST_TEXTS).collect()
    if not sample:
        return model
    first = _Batch([np.frombuffer(r.classes, "<u2")[:1000] for r in sample])
    for _ in range(FIRST_PASSES):
        model = fitted(first.expected(model), general)
    for _ in range(passes):
        sums = encoded.select("classes").mapInArrow(_expectations(model), "cell long, n double").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
        counts = np.zeros(((1 + states + len(mass)) * states))
        counts[sums["cell"].to_numpy()] = sums["n"].to_numpy()
        model = fitted(counts.reshape(-1, states), general)
    return model


def score_texts(documents: DataFrame) -> DataFrame:
    """Likelihood of every text under the model learned from the rows that are not held out.

    `documents` has doc_id, text and held_out. Returns doc_id, held_out, n_tokens, n_known, train_tokens,
    base_score (log10 chance by smoothed word counts alone) and score (by the Markov model). A text's
    tokens are its words with A-Z in lower case, then its end, so null and empty texts have one token.
    """
    rows = documents.select("doc_id", "text", "held_out")
    counts = checkpointed(
        rows.where("not held_out").select("text").mapInArrow(_counted, "word long, ending long, n long")
        .groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n")), "words"
    )
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("words")).first()
    vocabulary = _vocabulary(counts)
    schema = "doc_id long, held_out boolean, n_tokens long, n_frequent long, log_frequent double, classes binary, rare array<long>"
    encoded = checkpointed(rows.mapInArrow(_encoded(vocabulary), schema).withColumn("row", F.monotonically_increasing_id()), "encoded")
    model = train(encoded.where("not held_out"), vocabulary.mass)
    rare = encoded.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word").groupBy("row").agg(
        F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("log_rare")
    )
    scored = encoded.drop("rare").mapInArrow(
        _scored(model, vocabulary.mass), "doc_id long, held_out boolean, n_tokens long, n_frequent long, log_frequent double, row long, log_classes double"
    )
    logs = F.col("log_frequent") + F.coalesce("log_rare", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(totals.tokens).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * F.lit(float(np.log10(totals.tokens + totals.words + 1)))).alias("base_score"),
        (logs + F.col("log_classes")).alias("score"),
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the folder's documents, learned from six sevenths of them."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return score_texts(documents.select("doc_id", "text", held_out(7).alias("held_out")))
