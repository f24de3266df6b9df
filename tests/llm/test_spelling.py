import random
import re
from collections import Counter

import pytest

from starmart.llm.spelling import pivots, roots, spelling_variants


def near(a, b):
    """Whether one inserted, deleted or replaced character turns a into b."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + (len(a) >= len(b)) :] == b[i + (len(b) >= len(a)) :]


def brute(texts, shortest=7, least=2, times=10):
    lower = {i: i + 32 for i in range(65, 91)}
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", (t or "").translate(lower)) if len(w) >= shortest)
    words = {w: n for w, n in counts.items() if n >= least}
    out, form = {}, {}
    for w, n in words.items():
        close = sorted((-m, v) for v, m in words.items() if near(w, v))
        if close and -close[0][0] >= times * n:
            form[w] = close[0][1]
        out[w] = (n, len(close))
    for w in words:
        last = w
        while last in form:
            last = form[last]
        out[w] += (form.get(w), words.get(form.get(w)), last)
    return out


def found(frame):
    rows = frame.select("word", "n", "n_near", "form", "form_n", "root").collect()
    assert len({r.word for r in rows}) == len(rows)
    return {r.word: tuple(r)[1:] for r in rows}


@pytest.mark.parametrize("letters", ["ab", "abcdeé", "abcdefghijklmnop"])
def test_words_of_few_letters_equal_brute_force(spark, letters):
    """Random words made for the test, with many repeated pairs, and copies that are one or two changes away."""
    draw = random.Random(len(letters))
    words = ["".join(draw.choices(letters, k=draw.randint(4, 9))) for _ in range(150)]
    for word in words[:150]:
        at = draw.randrange(len(word))
        words += [word[:at] + word[at + 1 :], word[:at] + draw.choice(letters) + word[at:], word[:at] + draw.choice(letters) + word[at + 1 :]]
    texts = [" ".join(draw.choices(words, weights=[1 + 5000 // (i + 1) ** 2 for i in range(len(words))], k=400)) for _ in range(12)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert found(spelling_variants(frame, 4, 1, 3)) == brute(texts, 4, 1, 3)


def test_documents(spark, sf001):
    frame = spark.read.parquet(f"{sf001}/documents.parquet").where("doc_id % 8 = 1")
    assert found(spelling_variants(frame)) == brute([r.text for r in frame.collect()])


def test_chains_and_odd_rows(spark):
    texts = ["Keyboards " * 900, "keyboard " * 60 + "keyboärd " * 2, "KEYBOAR " * 5, "Ékeyboaré " * 2, None, "", "-- 12", "keyboard" * 40_000]
    rows = [(None, t, "x") for t in texts]
    out = found(spelling_variants(spark.createDataFrame(rows, "word int, text string, form string")))
    assert out == brute(texts)
    assert out["keyboard"][2:] == ("keyboards", 900, "keyboards")
    assert out["keyboar"][2:] == ("keyboard", 60, "keyboards")
    assert spelling_variants(spark.createDataFrame([], "text string")).count() == 0


def test_long_chains_of_forms(spark):
    links = spark.createDataFrame([(f"w{i}", f"w{i + 1}") for i in range(11)], "word string, form string")
    assert {r.word: r.root for r in roots(links).collect()} == {f"w{i}": "w11" for i in range(11)}


def test_pivots_are_the_rarest_disjoint_pairs():
    draw = random.Random(3)
    for _ in range(2000):
        word = "".join(draw.choices("abc", k=draw.randint(4, 10)))
        rank = {a + b: i for i, (a, b) in enumerate(sorted(((a, b) for a in "abc" for b in "abc"), key=lambda _: draw.random()))}
        rare, (a, b) = pivots(word, rank)
        cost = {(i, j): rank[word[i : i + 2]] + rank[word[j : j + 2]] for i in rare for j in rare if j - i >= 2}
        assert cost[a, b] == min(cost.values()) and len(rare) >= 3
