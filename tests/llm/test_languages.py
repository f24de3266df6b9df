import numpy as np

from starmart.llm.languages import BLOCK_WINDOWS, WINDOW, as_windows, document_languages, fit, identify_languages, train


def test_held_out_accuracy(spark, sf001):
    lang = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang").collect()}
    rows = document_languages(spark, sf001).collect()
    assert len(rows) == len(lang)
    tested = [r for r in rows if r.held_out]
    assert 0.15 < len(tested) / len(rows) < 0.35
    assert np.mean([r.lang_pred == lang[r.doc_id] for r in tested]) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_tables_give_the_same_answers_as_filters():
    rng = np.random.default_rng(0)
    texts = ["".join(rng.choice(list("abcé xyz"), 300)) for _ in range(40)]
    model = train(texts, ["a", "b"] * 20)
    raw = [t.encode() for t in texts]
    windows, counts = as_windows(np.frombuffer(b"".join(raw), np.uint8), np.concatenate([[0], np.cumsum([len(r) for r in raw])]))
    assert counts.tolist() == [-(-len(r) // WINDOW) for r in raw] and len(windows) < BLOCK_WINDOWS
    best = [sum(f[j][windows[:, j : WINDOW - w + 1 + j]] for j in range(w)).max(axis=1) for w, f in model.filters.items()]
    want = np.maximum(np.concatenate(best, axis=1) + model.bias, 0) @ model.output + model.output_bias
    assert np.allclose(model.logits(windows, model.pairs()), want, atol=1e-4)


def test_odd_texts(spark):
    rows = [(1, "un chat et le chien " * 20, "fr", 1), (2, "the cat and that dog " * 20, "en", 2), (3, None, "en", 3), (4, "12 + 3 = !", None, 4), (5, "", "fr", 5), (None, "é", None, 6)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")
    out = identify_languages(frame, fit(frame))
    assert out.columns == ["doc_id", "text", "lang", "lang_pred", "score"]
    got = {r.doc_id: (r.lang_pred, r.score) for r in out.collect()}
    assert got[1][0] == "fr" and got[2][0] == "en" and got[None][0] in ("en", "fr")
    assert got[3] == got[4] == got[5] == ("und", 0.0)
    none = frame.limit(0)
    assert identify_languages(none, fit(none)).count() == 0
    assert {r.lang_pred for r in identify_languages(frame, None).collect()} == {"und"}
