import hashlib
import random
import re
from collections import Counter

from starmart.llm.substrings import SuffixAutomaton, passage_digest, remove_repeated_passages, repeated_passages

WORD = re.compile("[^\x20\x09-\x0d]+")


def brute(texts, window):
    """The same removal with every window of the corpus in one dictionary."""
    words = [WORD.findall(t or "") for t in texts]
    seen = Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for w in words:
        gone = {i + k for i in range(len(w) - window + 1) if seen[tuple(w[i : i + window])] > 1 for k in range(window)}
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        out.append((len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return out


def test_automaton_counts_places():
    automaton = SuffixAutomaton()
    sequences = [[1, 2, 3, 1, 2, 3, 1], [5, 2, 3, 1], [9, 9, 9]]
    for s in sequences:
        automaton.add(s, 1)
    automaton.count()
    seen = Counter(tuple(s[i : i + 3]) for s in sequences for i in range(len(s) - 2))
    for s in sequences:
        want = sum(1 << i for i in range(len(s) - 2) if seen[tuple(s[i : i + 3])] > 1)
        assert automaton.repeated(s, 3) == want


def test_equals_brute_force_on_odd_texts(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(400)] + ["é x", "*" * 40]
    passage = [rng.choice(words) for _ in range(90)]
    texts = [None, "", " \t\n", "one", "ab " * 200, "a b c d e " * 30]
    for _ in range(60):
        own = [rng.choice(words) for _ in range(rng.randrange(120))]
        at, cut = rng.randrange(len(own) + 1), rng.randrange(40)
        middle = passage[cut : cut + rng.randrange(80)]
        if rng.random() < 0.3 and middle:
            middle[rng.randrange(len(middle))] = "changed"
        texts.append(rng.choice([" ", "\n", "  \t"]).join(own[:at] + middle + own[at:]))
    texts += texts[5:12]
    rows = [(i if i % 9 else None, t) for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = Counter((r.doc_id, r.n_words, r.n_removed, r.kept_sha256) for r in passage_digest(frame).collect())
    assert got == Counter((d, *b) for (d, _), b in zip(rows, brute(texts, 35)))


def test_equals_brute_force_on_documents(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    got = Counter(tuple(r) for r in repeated_passages(spark, sf001).collect())
    assert got == Counter((r.doc_id, *b) for r, b in zip(rows, brute([r.text for r in rows], 35)))


def test_keeps_other_columns_and_untouched_texts(spark):
    text = " ".join(map(str, range(50)))
    rows = [(1, text, "x", 7), (2, f"start  {text}", None, 8), (3, "left  alone\n", "z", 9), (None, None, "n", 1)]
    out = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string, anchor string, n_words int"))
    assert out.columns == ["doc_id", "text", "anchor", "n_words", "n_removed"]
    assert {(r.doc_id, r.text, r.anchor, r.n_removed) for r in out.collect()} == {
        (1, "", "x", 50), (2, "start", None, 50), (3, "left  alone\n", "z", 0), (None, None, "n", 0)}
    assert remove_repeated_passages(out.limit(0)).count() == 0


def test_many_repeated_rows(spark):
    """Made-up rows that are all alike: what is known of a place must not grow with their number."""
    text = " ".join(f"w{i}" for i in range(120))
    rows = spark.range(5000).selectExpr("7L AS doc_id", f"'{text}' AS text")
    assert {(r.n_words, r.n_removed) for r in passage_digest(rows).collect()} == {(120, 120)}
