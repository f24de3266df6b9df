import re
from collections import defaultdict

from pyspark.sql import functions as F

from starmart.llm.mixing import apportion, mix_sources, mixed_texts, source_mix

WORD = re.compile("[^\x20\x09-\x0d]+")


def wanted(sizes, weights=(3, 1, 2), share=1.5, most=2):
    """Shares again and again what full sources leave."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, left, open_ = {}, share * sum(sizes.values()), set(names)
    while open_:
        each = left / sum(weight[s] for s in open_)
        over = {s for s in open_ if each * weight[s] >= most * sizes[s]}
        if not over:
            return full | {s: each * weight[s] for s in open_}
        full |= {s: most * sizes[s] for s in over}
        left -= sum(most * sizes[s] for s in over)
        open_ -= over
    return full


def check(rows, sources, tolerance):
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        source = sources[r.doc_id]
        sizes[source] += r.size
        taken[source] += r.taken
        target[source] = (r.target, r.source_size)
        assert 0 <= r.taken <= 2 * r.size
    for source, t in wanted(sizes).items():
        assert abs(target[source][0] - t) < 1e-6 * max(1, t) and target[source][1] == sizes[source]
        assert abs(taken[source] - t) <= tolerance


def test_documents_reach_their_targets(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet").collect()
    rows = source_mix(spark, sf001).collect()
    assert {r.doc_id: r.size for r in rows} == {d.doc_id: len(WORD.findall(d.text or "")) for d in documents}
    check(rows, {d.doc_id: d.source for d in documents}, 130)
    assert sorted(rows) == sorted(source_mix(spark, sf001).collect())


def test_odd_rows(spark):
    rows = [(1, "a b " * 500, "x", "t"), (2, None, "x", "t"), (3, "", None, None), (4, "c\td e " * 4000, None, "t"), (5, "f " * 90, "z", "t"), (5, "f " * 90, "z", "t")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string, target string")
    out = mix_sources(frame)
    assert out.columns == ["doc_id", "text", "source", "size", "source_size", "target", "taken"]
    check(out.collect(), {r[0]: r[2] for r in rows}, 130)
    assert mix_sources(frame.limit(0)).count() == 0
    assert mix_sources(frame.where("doc_id = 2")).first().taken == 0


def test_small_sources_get_their_part(spark):
    for rows in ([(i, "w " * 20, f"s{i:04}") for i in range(1000)], [(1, "one two three four", "a"), (2, "five six seven eight", "b")]):
        out = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
        assert all(abs(r.taken - r.target) <= 2 for r in out) and abs(sum(r.taken for r in out) - 1.5 * sum(r.size for r in out)) <= 1


def test_quotas_of_many_shards(spark, monkeypatch):
    from starmart.llm import mixing

    monkeypatch.setattr(mixing, "SHARD_WORDS", 500)
    rows = [(i, "w " * (i % 97), "ab"[i % 3 == 0]) for i in range(900)] + [(-1, "x y z " * 30, "a")] * 50
    check(mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect(), {r[0]: r[2] for r in rows}, 200)


def test_quotas_follow_highest_quotients(spark):
    for seats, votes in ((100, [53, 24, 23]), (7, [340, 280, 160, 60, 15, 0]), (2, [5, 5, 5]), (1000, [9999, 1, 1, 1, 1]), (3, [9] + [1] * 40)):
        got = [0] * len(votes)
        for _ in range(seats):
            best = max(range(len(votes)), key=lambda i: (votes[i] / (2 * got[i] + 1), -i))
            got[best] += 1
        frame = spark.createDataFrame([(1, i, v) for i, v in enumerate(votes)], "e int, p int, v int")
        out = apportion(frame, ["e"], "p", F.col("v"), F.lit(seats)).orderBy("p").collect()
        assert [r.quota for r in out] == got


def test_texts_of_the_mix(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    mix = mixed_texts(documents)
    assert mix.columns == documents.columns and dict(mix.dtypes) == dict(documents.dtypes)
    words = defaultdict(int)
    for r in mix.collect():
        words[r.doc_id] += len(WORD.findall(r.text))
        assert r.n_chars == len(r.text)
    assert words == {r.doc_id: r.taken for r in source_mix(spark, sf001).collect() if r.taken}
