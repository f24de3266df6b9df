import random
import re
from collections import Counter

from starmart.llm import jaccard
from starmart.llm.jaccard import drop_near_copies, near_copy_groups, shingle_groups

WORD = re.compile("[^\x20\x09-\x0d]+")


def brute(rows, size, percent):
    """Compares every two documents."""
    low = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
    sets = []
    for _, text in rows:
        w = WORD.findall((text or "").translate(low))
        sets.append({tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    root = list(range(len(rows)))
    posting = {}
    for i, s in enumerate(sets):
        shared = Counter(j for t in s for j in posting.get(t, ()))
        for j, both in shared.items():
            if 100 * both >= percent * (len(s) + len(sets[j]) - both) and root[i] != root[j]:
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
        for t in s:
            posting.setdefault(t, []).append(i)
    least = {}
    for r, (d, _) in zip(root, rows):
        least[r] = d if least.get(r) is None else least[r] if d is None else min(d, least[r])
    return Counter((d, len(s), least[r]) for (d, _), s, r in zip(rows, sets, root))


def made_up(rng):
    words = [f"w{i}" for i in range(300)]
    rows = [(900, None), (901, ""), (902, " \n"), (903, "Hi"), (904, "hi"), (905, "a b"), (906, "A  b"), (None, "a b"), (905, "a b")]
    line = [rng.choice(words) for _ in range(12)]
    for family in range(12):
        base = [rng.choice(words) for _ in range(rng.randrange(4, 150))] + line
        for copy in range(rng.randrange(1, 12)):
            text = base[:]
            for _ in range(rng.randrange(5)):
                text[rng.randrange(len(text))] = rng.choice(words)
            rows.append((family * 20 + copy, " ".join(text)))
    return rows


def test_equals_comparing_every_pair(spark):
    for seed, size, percent in ((1, 3, 90), (2, 5, 80)):
        rows = made_up(random.Random(seed))
        frame = spark.createDataFrame(rows, "doc_id long, text string")
        got = Counter((r.doc_id, r.n_shingles, r.component_id) for r in shingle_groups(frame, size, percent).collect())
        assert got == brute(rows, size, percent)


def test_large_families_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "FAMILY_SHINGLES", 100)
    rows = made_up(random.Random(3))
    got = Counter((r.doc_id, r.n_shingles, r.component_id) for r in shingle_groups(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90).collect())
    assert got == brute(rows, 3, 90)


def test_equals_comparing_every_pair_of_documents(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    assert Counter(tuple(r) for r in near_copy_groups(spark, sf001).collect()) == brute(rows, 3, 90)


def test_keeps_one_document_of_each_group(spark):
    rows = [(3, "a b c d e f", "x"), (2, "A b c d e f", "y"), (4, None, "z"), (5, "", "z"), (6, "other words here", None)]
    out = drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string, family string"))
    assert out.columns == ["doc_id", "text", "family"]
    assert sorted(r.doc_id for r in out.collect()) == [2, 4, 5, 6]


def test_keeps_one_of_repeated_rows(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (None, "g h i j k l"), (None, "g h i j k l"), (None, "m n o p q r")]
    rows += [(7, "one two three four five six"), (7, "quite another text under that number"), (8, ""), (8, "")]
    out = drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, out.collect()), key=str) == sorted([*{r for r in rows if r != (None, "a b c d e f")}, (8, "")], key=str)
