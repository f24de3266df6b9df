import os
import random

import pytest
from tokenizers import Tokenizer

from starmart.llm.token_counts import Counter, count_tokens, cuts_at_spaces, document_tokens, parts

SIGNS = list("ab1 '!\n\t\r\x1c\x1f\x85\xa0 　²́漢。，\U0001f600") + ["  ", "'s", "'ll", "<|endoftext|>"]


def file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def tokenizer():
    with open(file("byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def whole(texts, name="byte_bpe_50k.json"):
    return [len(e.ids) for e in Tokenizer.from_file(file(name)).encode_batch(texts, add_special_tokens=False)]


def test_words_count_as_whole_texts_do(tokenizer):
    draw = random.Random(5)
    texts = ["".join(draw.choices(SIGNS, k=draw.randint(0, 25))) for _ in range(50_000)]
    counter = Counter(tokenizer)
    want = whole(texts)
    assert counter.count(texts) == want
    for text, n in zip(texts[:10_000], want):
        cut = list(parts(text, 3))
        assert "".join(cut) == text and sum(counter.count(cut)) == n


def test_documents(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    want = {r.doc_id: (len((r.text or "").encode()), n) for r, n in zip(rows, whole([r.text or "" for r in rows]))}
    out = document_tokens(spark, sf001).collect()
    assert len(out) == len(rows) and {r.doc_id: (r.n_bytes, r.n_tokens) for r in out} == want
    assert all(r.over_limit == (r.n_tokens > 1024) for r in out)


def test_odd_rows(spark, tokenizer):
    long = "Some words, twice. " * 150_000
    rows = [(1, None, 7), (2, "", 7), (None, "a b", 7), (3, "x" * 300_000, 7), (4, long, None), (4, long, None), (5, " <|endoftext|>\n", 7)]
    frame = spark.createDataFrame(rows, "doc_id int, text string, n_tokens int")
    out = count_tokens(frame, tokenizer)
    assert out.dtypes == [("doc_id", "int"), ("n_bytes", "bigint"), ("n_tokens", "bigint"), ("over_limit", "boolean")]
    want = sorted((r[0] or 0, len((r[1] or "").encode()), n) for r, n in zip(rows, whole([r[1] or "" for r in rows])))
    assert sorted((r.doc_id or 0, r.n_bytes, r.n_tokens) for r in out.collect()) == want
    assert count_tokens(frame.limit(0), tokenizer).count() == 0


def test_tokenizers_that_need_whole_texts(spark):
    with open(file("word_bpe_49k.json"), encoding="utf-8") as f:
        other = f.read()
    assert not cuts_at_spaces(other)
    texts = ["It's two  words", "<|endoftext|> and more"]
    out = count_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), other)
    assert [r.n_tokens for r in out.orderBy("doc_id").collect()] == whole(texts, "word_bpe_49k.json")
