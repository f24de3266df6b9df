import hashlib
import random
from math import floor, isfinite

import pytest

from starmart.llm.codebooks import compress_vectors, embedding_codes

TABLE = "vec_id long, embedding array<float>, label int, code string"


def brute(rows, positions=16, entries=64, rounds=2):
    """Rows of (vec_id, embedding, label) compressed one by one with Python's integers."""
    kept = [r for r in rows if r[1] and all(x is not None and isfinite(x) for x in r[1])]
    kept.sort(key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    width = len(kept[0][1]) // positions
    whole = [[floor(256 * x) for x in r[1]] for r in kept]
    codes, errors = [""] * len(kept), [0] * len(kept)
    final = []
    for p in range(positions):
        parts = [v[p * width : (p + 1) * width] for v in whole]
        book = parts[:entries]

        def assign():
            return [min((sum((a - b) ** 2 for a, b in zip(part, e)), i) for i, e in enumerate(book)) for part in parts]

        for _ in range(rounds):
            members = {}
            for part, (_, i) in zip(parts, assign()):
                members.setdefault(i, []).append(part)
            book = [[sum(c) // len(c) for c in zip(*members[i])] if i in members else e for i, e in enumerate(book)]
        for i, (error, entry) in enumerate(assign()):
            codes[i] += f"{entry:02x}"
            errors[i] += error
        final += [x for e in book for x in e]
    by_label = {}
    for r, error in zip(kept, errors):
        by_label[r[2]] = by_label.get(r[2], 0) + error
    digest = hashlib.sha256(",".join(map(str, final)).encode()).hexdigest()
    return [(r[0], code, error, by_label[r[2]], digest) for r, code, error in zip(kept, codes, errors)]


def ordered(rows):
    return sorted(map(tuple, rows), key=str)


def test_embeddings_equal_a_brute_force_version(spark, sf001, odd):
    for folder in (sf001, odd):
        rows = [(r.vec_id, r.embedding, r.label) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
        out = embedding_codes(spark, folder)
        assert out.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
        assert ordered(out.collect()) == ordered(brute(rows))


@pytest.mark.parametrize("rounds", [0, 1, 4])
def test_odd_rows_and_passes(spark, rounds):
    draw = random.Random(rounds)
    rows = [(i // 2, [draw.choice((-1.5, 0.0, 0.25, 900.0, 0.001)) for _ in range(8)], draw.choice((None, 1, 2)), "x") for i in range(90)]
    rows += [(3, None, 1, "x"), (4, [float("nan")] * 8, 1, "x"), (5, [float("inf")] * 8, 1, "x"), (6, [None] * 8, 1, "x"), (7, [], 1, "x")]
    rows += [rows[0]] * 40 + [(None, [0.5] * 8, None, None)]
    out = compress_vectors(spark.createDataFrame(rows, TABLE).repartition(5), 4, 6, rounds)
    assert ordered(out.collect()) == ordered(brute([r[:3] for r in rows], 4, 6, rounds))


def test_no_vectors_and_other_lengths(spark):
    frame = spark.createDataFrame([(1, None, 1, "x")], TABLE)
    assert compress_vectors(frame).count() == 0 and compress_vectors(frame.limit(0)).count() == 0
    mixed = spark.createDataFrame([(2, [1.0] * 32, 1, "x"), (1, [1.0] * 16, 1, "x"), (9, [3e38] * 16, 1, "x")], TABLE)
    assert sorted(r.vec_id for r in compress_vectors(mixed).collect()) == [1, 9]
    with pytest.raises(ValueError):
        compress_vectors(spark.createDataFrame([(1, [1.0] * 5, 1, "x")], TABLE))
