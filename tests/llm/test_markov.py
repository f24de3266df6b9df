import re
import zlib
from collections import Counter
from itertools import product
from math import log10

import numpy as np

from starmart.llm.markov import Model, _Batch, document_scores, fitted, score_texts

WORD = re.compile("[^\x20\x09-\x0d]+")
LOW = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def small_model():
    rng = np.random.default_rng(0)
    def part(*shape):
        x = rng.random(shape)
        return x / x.sum(axis=-1, keepdims=True)

    return Model(part(3), part(3, 3), part(3, 5).T.copy())


def paths(model, sequence):
    """Chance of every path of states."""
    for path in product(range(3), repeat=len(sequence)):
        p = model.start[path[0]] * model.emits[sequence[0], path[0]]
        for i in range(1, len(path)):
            p *= model.moves[path[i - 1], path[i]] * model.emits[sequence[i], path[i]]
        yield path, p


def test_forward_and_counts_equal_all_paths():
    model, sequences = small_model(), [np.array(s) for s in ([1, 2], [0, 4, 4, 3, 1], [2], [3, 0, 0])]
    want, likelihoods = np.zeros((9, 3)), []
    for s in sequences:
        total = sum(p for _, p in paths(model, s))
        likelihoods.append(log10(total))
        for path, p in paths(model, s):
            want[0, path[0]] += p / total
            for i, state in enumerate(path):
                want[4 + s[i], state] += p / total
                if i:
                    want[1 + path[i - 1], state] += p / total
    assert np.allclose(_Batch(sequences).likelihoods(model), likelihoods)
    assert np.allclose(_Batch(sequences).expected(model), want)


def test_training_raises_the_likelihood():
    model, batch = small_model(), _Batch([np.array([0, 1] * 20), np.array([2, 3, 4] * 9)])
    before = batch.likelihoods(model).sum()
    for _ in range(10):
        model = fitted(batch.expected(model), np.full(5, 0.01))
    assert batch.likelihoods(model).sum() > before + 5


def test_documents(spark, sf001):
    texts = {r.doc_id: WORD.findall((r.text or "").translate(LOW)) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    out = {d: zlib.crc32(str(d).encode()) % 7 == 2 for d in texts}
    counts = Counter(w for d, t in texts.items() if not out[d] for w in [*t, "\n"])
    size = sum(counts.values()) + len(counts) + 1
    rows = document_scores(spark, sf001).collect()
    assert len(rows) == len(texts)
    for r in rows:
        tokens = [*texts[r.doc_id], "\n"]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (out[r.doc_id], len(tokens), sum(counts.values()))
        assert r.n_known == sum(w in counts for w in tokens)
        assert abs(r.base_score - sum(log10((counts[w] + 1) / size) for w in tokens)) < 1e-6 * len(tokens)
    tested = [r for r in rows if r.held_out]
    tokens = sum(r.n_tokens for r in tested)
    assert sum(r.score - r.base_score for r in tested) / tokens > 0.05


def test_odd_texts(spark):
    rows = [(1, None, False), (2, "", True), (None, "A a b", False), (4, "zz a", True), (4, "zz a", True)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")
    got = sorted((r.doc_id or 0, r.n_tokens, r.n_known, r.train_tokens) for r in score_texts(frame).collect())
    assert got == [(0, 4, 4, 5), (1, 1, 1, 5), (2, 1, 1, 5), (4, 3, 2, 5), (4, 3, 2, 5)]
    assert score_texts(frame.limit(0)).count() == 0
    alone = score_texts(frame.where("held_out")).collect()
    assert all(r.n_known == 0 and r.train_tokens == 0 and r.base_score == 0 for r in alone)
