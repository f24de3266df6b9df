import os
import struct
import zlib
from collections import defaultdict

from tokenizers import Tokenizer

from starmart.llm.packing import CAPACITY, cuts, pack_documents, tokenizer_text

ODD = [(None, "x y"), (-1, None), (-2, ""), (-3, "   \x1c a"), (-4, "<|endoftext|> I'll 'S 12áB ΟΔΟΣ ΟΔΟΣ. don't"), (-5, "word " * 9000), (-1, None),
       (-6, "End. <|ENDOFTEXT|> One, <|endoftext|>Two. <|StartOfText|>")]


def check(spark, rows, most_padding):
    encoder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want = defaultdict(list)
    for doc_id, text in rows:
        want[doc_id].append(encoder.encode(text or "", add_special_tokens=False).ids + [2])
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(frame, tokenizer_text()).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert pieces.keys() == want.keys()
    for doc_id, texts in want.items():
        ids = texts[0]
        covered = sorted((r.start, r.length) for r in pieces[doc_id])[:: len(texts)]
        assert sum(n for _, n in covered) == len(ids)
        for r in pieces[doc_id]:
            part = ids[r.start : r.start + r.length]
            assert r.doc_tokens == len(ids) and r.ids_crc32 == zlib.crc32(struct.pack(f"<{len(part)}I", *part))
    used = 0
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= CAPACITY
        used += at
    assert len(sequences) * CAPACITY - used <= most_padding * used + CAPACITY


def test_cuts_cover_every_length():
    for n in range(1, 3 * CAPACITY):
        found = cuts(n)
        assert sum(length for length, _ in found) == n and len(found) <= n // CAPACITY + 5
        assert all(0 < length * parts <= CAPACITY for length, parts in found)


def test_odd_texts(spark):
    check(spark, ODD, 0.01)


def test_documents(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    check(spark, rows, 0.01)


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), tokenizer_text()).count() == 0
