"""Removal of passages that occur more than once in a corpus.

Every window of `WINDOW` consecutive words belongs to one anchor: the n-gram in it with the
smallest hash. Equal windows have equal anchors, so passages can only repeat between stretches
of text around the same anchor. Anchors seen once are dropped by a count. Where all stretches of an
anchor read alike, all of their windows repeat. The rest become reference shards, one for each
anchor: a task builds the shard's suffix automaton and streams the stretches through it, and the
matching statistics tell which windows occur elsewhere.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.common import checkpointed, grouped_rows, keyed_texts, split_by_key
from starmart.llm.words import MULTIPLIER, Words, mix, ngrams, text_slices

WINDOW = 35
ANCHOR_WORDS = 8
LAST = np.uint64((1 << 28) - 1)


class SuffixAutomaton:
    """Suffix automaton over several word sequences, with the number of places of each state."""

    def __init__(self) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length, self.places = [-1], [0], [0]

    def _copy(self, state: int, length: int) -> int:
        self.next.append(self.next[state].copy())
        self.link.append(self.link[state])
        self.length.append(length)
        self.places.append(0)
        return len(self.length) - 1

    def _redirect(self, state: int, word: int, old: int, new: int) -> None:
        while state >= 0 and self.next[state].get(word) == old:
            self.next[state][word] = new
            state = self.link[state]

    def add(self, words: list[int], copies: int) -> None:
        """Adds a sequence that stands in `copies` places."""
        step, link, length, places = self.next, self.link, self.length, self.places
        last = 0
        for word in words:
            target = step[last].get(word)
            if target is None:
                new = len(length)
                step.append({})
                link.append(0)
                length.append(length[last] + 1)
                places.append(0)
                state = last
                while state >= 0 and word not in step[state]:
                    step[state][word] = new
                    state = link[state]
                if state >= 0:
                    target = step[state][word]
                    if length[target] != length[state] + 1:
                        split = self._copy(target, length[state] + 1)
                        self._redirect(state, word, target, split)
                        link[target] = target = split
                    link[new] = target
                last = new
            elif length[target] == length[last] + 1:
                last = target
            else:
                split = self._copy(target, length[last] + 1)
                self._redirect(last, word, target, split)
                link[target] = last = split
            places[last] += copies

    def count(self) -> None:
        """Passes each state's places on to its suffixes; call once, after the last sequence."""
        for state in sorted(range(1, len(self.length)), key=self.length.__getitem__, reverse=True):
            self.places[self.link[state]] += self.places[state]

    def repeated(self, words: list[int], size: int) -> int:
        """Bit i is set if `words[i:i + size]` stands in at least two places."""
        step, link, length, places = self.next, self.link, self.length, self.places
        state = matched = found = 0
        for at, word in enumerate(words):
            while state and word not in step[state]:
                state = link[state]
                matched = length[state]
            if word in step[state]:
                state, matched = step[state][word], matched + 1
            while state and places[state] < 2:
                state = link[state]
                matched = length[state]
            if matched >= size:
                found |= 1 << (at - size + 1)
        return found


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    size, span = len(values) - width + 1, 1
    if size <= 0:
        return values[:0]
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:size], values[width - span : width - span + size])


def _stretches(texts: pa.Array, window: int) -> tuple[Words, np.ndarray, dict[str, np.ndarray]]:
    """Runs of windows that share one anchor: row, first window, number of windows, anchor, content."""
    words = Words(texts)
    hashes = words.hashes()
    size = min(ANCHOR_WORDS, window)
    grams = ngrams(hashes, size)
    order = (grams & ~LAST) | (LAST - (np.arange(len(grams), dtype=np.uint64) & LAST))
    least = _sliding_min(order, window - size + 1)
    rows = words.rows
    whole = np.flatnonzero(rows[: len(least)] == rows[window - 1 : window - 1 + len(least)])
    anchors = (LAST - (least[whole] & LAST)).astype(np.int64)
    anchors += (whole - anchors + int(LAST)) // (int(LAST) + 1) * (int(LAST) + 1)
    begin = np.flatnonzero((np.diff(anchors, prepend=-1) != 0) | (np.diff(rows[whole], prepend=-1) != 0))
    counts = np.diff(np.append(begin, len(whole)))
    first = whole[begin]
    powers = np.cumprod(np.full(len(hashes) + 1, MULTIPLIER))
    inverse = np.cumprod(np.full(len(hashes) + 1, np.uint64(pow(int(MULTIPLIER), -1, 1 << 64))))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers[:-1])])
    content = mix((sums[first + counts + window - 1] - sums[first]) * inverse[first] + counts.astype(np.uint64))
    found = {
        "row": rows[first],
        "start": (first - words.first[rows[first]]).astype(np.int32),
        "windows": counts.astype(np.int32),
        "anchor": grams[anchors[begin]].view(np.int64) if len(begin) else np.empty(0, np.int64),
        "content": content.view(np.int64),
    }
    return words, hashes, found


def _anchored(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                _, _, found = _stretches(part["text"], window)
                row = pa.array(found.pop("row"))
                yield pa.RecordBatch.from_pydict({"doc_id": part["doc_id"].take(row), "text_key": part["text_key"].take(row), **found})

    return run


def _contents(window: int):
    """Word hashes of the stretches listed in `starts` and `windows` of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                words, hashes, found = _stretches(part["text"], window)
                wanted = part["starts"]
                lengths = np.asarray(pc.list_value_length(wanted))
                places = np.repeat(words.first[:-1], lengths) + np.asarray(pc.list_flatten(wanted))
                at = np.searchsorted(words.first[found["row"]] + found["start"], places)
                begin = places.tolist()
                end = (places + found["windows"][at] + window - 1).tolist()
                yield pa.RecordBatch.from_pydict({
                    "anchor": found["anchor"][at],
                    "content": found["content"][at],
                    "words": pa.array([hashes[a:b].tobytes() for a, b in zip(begin, end)], pa.binary()),
                })

    return run


def _matched(window: int):
    """Streams each shard's stretches through the shard's automaton."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, contents, bits = [], [], []
        for anchor, rows in grouped_rows(batches, "anchor"):
            automaton = SuffixAutomaton()
            sequences = [np.frombuffer(row["words"], np.int64).tolist() for row in rows]
            for row, sequence in zip(rows, sequences):
                automaton.add(sequence, row["copies"])
            automaton.count()
            for row, sequence in zip(rows, sequences):
                keys.append(anchor)
                contents.append(row["content"])
                bits.append(automaton.repeated(sequence, window))
            if len(keys) >= 10_000:
                yield pa.RecordBatch.from_pydict({"anchor": keys, "content": contents, "bits": bits})
                keys, contents, bits = [], [], []
        if keys:
            yield pa.RecordBatch.from_pydict({"anchor": keys, "content": contents, "bits": bits})

    return run


def _removed(window: int, with_text: bool):
    """Drops the words under repeated windows; a text without any keeps its bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                n_words, n_removed, kept = [], [], []
                for text, spans in zip(part["text"], part["spans"]):
                    raw = text.as_buffer().to_pybytes() if text.is_valid else b""
                    words = raw.split()
                    removed = 0
                    if spans.is_valid:
                        edges = np.zeros(len(words) + 1, np.int32)
                        fields = spans.values
                        starts, bits = np.asarray(fields.field("start")), np.asarray(fields.field("bits"))
                        for shift in range(window):
                            hit = starts[(bits >> shift) & 1 == 1] + shift
                            np.add.at(edges, hit, 1)
                            np.add.at(edges, hit + window, -1)
                        keep = np.cumsum(edges[:-1]) == 0
                        removed = len(words) - int(keep.sum())
                        words = list(compress(words, keep.tolist()))
                    n_words.append(len(words) + removed)
                    n_removed.append(removed)
                    joined = raw if with_text and not removed else b" ".join(words)
                    kept.append(joined if with_text else hashlib.sha256(joined).hexdigest())
                out = {"n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64())}
                if with_text:
                    texts = pa.array(kept, pa.binary()).cast(pa.string())
                    kept_text = pc.if_else(part["text"].is_valid(), texts, pa.scalar(None, pa.string()))
                    rest = {name: part[name] for name in part.schema.names if name not in ("text", "spans", "text_key")}
                    yield pa.RecordBatch.from_pydict({**rest, "text": kept_text, **out})
                else:
                    yield pa.RecordBatch.from_pydict({"doc_id": part["doc_id"], **out, "kept_sha256": kept})

    return run


def repeated_spans(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Where passages of `window` words stand that also start anywhere else.

    `documents` has doc_id, text and text_key (`keyed_texts`). Returns doc_id, text_key and spans: an
    array of (start, bits), where bit i says that the window at word start + i repeats. Documents
    without such a window are missing.
    """
    if not 1 <= window <= 64:
        raise ValueError("window must lie between 1 and 64 words")
    anchored = documents.select("doc_id", "text_key", "text").mapInArrow(
        _anchored(window), "doc_id long, text_key long, start int, windows int, anchor long, content long"
    )
    # Counted before joining, so that a frequent anchor is one row from each task.
    counts = anchored.groupBy("anchor").agg(
        F.count("*").alias("places"), (F.min("content") != F.max("content")).alias("mixed")
    ).where("places > 1").drop("places")
    repeated = checkpointed(anchored.join(checkpointed(counts, "anchors"), "anchor"), "stretches")
    key = ["doc_id", "text_key"]
    wanted = repeated.where("mixed").groupBy(*key).agg(F.sort_array(F.collect_set("start")).alias("starts"))
    listed, _ = split_by_key(documents, repeated.where("mixed"))
    shards = (
        _with(listed, wanted, "inner")
        .select("text", "starts")
        .mapInArrow(_contents(window), "anchor long, content long, words binary")
        .groupBy("anchor", "content").agg(F.first("words").alias("words"), F.count("*").alias("copies"))
        .repartition("anchor").sortWithinPartitions("anchor")
        .mapInArrow(_matched(window), "anchor long, content long, bits long")
    )
    # Repeated rows have one key, so each place comes once for all of them.
    alike = repeated.where("not mixed").select(*key, "start", F.expr("shiftleft(1L, windows) - 1").alias("bits"))
    partly = repeated.where("mixed").join(shards, ["anchor", "content"]).where("bits != 0").select(*key, "start", "bits")
    return alike.unionByName(partly).groupBy(*key).agg(F.collect_set(F.struct("start", "bits")).alias("spans"))


def _with(documents: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """Joins on the document's key, where a null doc_id is a value like any other."""
    other = found.withColumnsRenamed({"doc_id": "_id", "text_key": "_key"})
    on = documents["doc_id"].eqNullSafe(other["_id"]) & (documents["text_key"] == other["_key"])
    return documents.join(other, on, how).drop("_id", "_key")


def _with_spans(documents: DataFrame, window: int) -> DataFrame:
    """Adds `repeated_spans`, null where a document has none; only texts that may have some are shuffled."""
    spans = checkpointed(repeated_spans(documents, window), "spans")
    listed, others = split_by_key(documents, spans)
    return _with(listed, spans, "left").unionByName(others, allowMissingColumns=True)


def remove_repeated_passages(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Documents without the words that lie in a passage of `window` words found anywhere else.

    All columns stay, `text` holds what is left: the kept words joined by one space, or the text as it was
    if nothing goes. Adds n_words and n_removed (columns of these names are replaced). Null texts stay null
    and have no words; repeated rows count as different places, so both lose their words; an
    empty table gives an empty result.
    """
    rest = documents.drop("n_words", "n_removed", "spans")
    keyed = keyed_texts(rest)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema if f.name != "text")
    joined = _with_spans(keyed, window)
    out = joined.mapInArrow(_removed(window, True), f"{fields}, text string, n_words long, n_removed long")
    return out.select(*rest.columns, "n_words", "n_removed")


def passage_digest(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: n_words, n_removed and the SHA-256 of the kept words joined by one space."""
    keyed = keyed_texts(documents.select("doc_id", "text"))
    return _with_spans(keyed, window).mapInArrow(
        _removed(window, False), "doc_id long, n_words long, n_removed long, kept_sha256 string"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each of the folder's documents once repeated passages are gone."""
    return passage_digest(spark.read.parquet(f"{folder}/documents.parquet"))
