"""How many tokens each text has, without keeping the tokens.

Long texts are cut where no token can cross, all parts are gathered into batches of even size in bytes, and of each
batch only the words that the worker has not met yet go through the tokenizer, which returns their lengths.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LIMIT = 1024
BATCH_BYTES = 1 << 20
KNOWN_WORDS = 1_000_000
LONG_WORD = 100
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORD = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")
# Before white space that follows something else, or after a full-width sign before a letter.
BOUNDARY = re.compile(rf"(?<=[^{WHITE}])(?=[{WHITE}])|(?<=[\u3001\u3002\uff01\uff0c\uff1a\uff1b\uff1f])(?=[^\W\d_])")
_COUNTERS: dict[int, Counter] = {}


def cuts_at_spaces(tokenizer: str) -> bool:
    """Whether a text's tokens are those of its words in turn, each word taken with the white space before it.

    So it is for byte-level tokenizers that change nothing beforehand and whose special strings hold no white space.
    """
    setup = json.loads(tokenizer)
    first = setup.get("pre_tokenizer") or {}
    own = all(not (t["lstrip"] or t["rstrip"] or BOUNDARY.search(f"x{t['content']}")) for t in setup.get("added_tokens", []))
    return first.get("type") == "ByteLevel" and first.get("use_regex", True) and not first["add_prefix_space"] and not setup["normalizer"] and own


def parts(text: str, size: int = BATCH_BYTES) -> Iterator[str]:
    """Cuts a text longer than `size` at the first boundary after every `size` characters."""
    begin = 0
    while len(text) - begin > size:
        found = BOUNDARY.search(text, begin + size)
        if not found:
            break
        yield text[begin : found.start()]
        begin = found.start()
    yield text[begin:] if begin else text


class Counter:
    """Counts tokens with one tokenizer and remembers the counts of short words from task to task."""

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.encoder = Tokenizer.from_str(tokenizer)
        self.encoder.no_truncation()
        self.encoder.no_padding()
        self.by_word = cuts_at_spaces(tokenizer)
        self.known: dict[str, int] = {}

    def lengths(self, texts: list[str]) -> list[int]:
        return [len(found) for found in self.encoder.encode_batch_fast(texts, add_special_tokens=False)]

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text; together the texts should not exceed a few megabytes."""
        if not self.by_word:
            return self.lengths(texts)
        words = [WORD.findall(text) for text in texts]
        new = list(set().union(*words).difference(self.known))
        counts = self.known
        if len(counts) + len(new) > KNOWN_WORDS:
            counts.clear()
            new = list(set().union(*words))
        counts.update(zip(new, self.lengths(new)))
        found = [sum(map(counts.__getitem__, row)) for row in words]
        for word in new:
            if len(word) > LONG_WORD:
                del counts[word]
        return found


def _counter(tokenizer: str) -> Counter:
    key = zlib.crc32(tokenizer.encode())
    if key not in _COUNTERS:
        _COUNTERS[key] = Counter(tokenizer)
    return _COUNTERS[key]


def _count(tokenizer: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(tokenizer)
        for batch in batches:
            totals = [0] * batch.num_rows
            rows, texts, size = [], [], 0
            for row, text in enumerate(batch["text"]):
                for part in parts(text.as_py() or "") if counter.by_word else [text.as_py() or ""]:
                    rows.append(row)
                    texts.append(part)
                    size += len(part)
                    if size >= BATCH_BYTES:
                        for at, found in zip(rows, counter.count(texts)):
                            totals[at] += found
                        rows, texts, size = [], [], 0
            for at, found in zip(rows, counter.count(texts)):
                totals[at] += found
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_bytes"], pa.array(totals, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    return run


def count_tokens(documents: DataFrame, tokenizer: str, limit: int = LIMIT) -> DataFrame:
    """Length of every text in bytes and tokens: doc_id, n_bytes, n_tokens and over_limit (more than `limit` tokens).

    `documents` has doc_id and text, other columns are ignored; `tokenizer` is the text of a tokenizer file. No begin
    or end is added; special strings inside a text count as the tokenizer takes them by default. Null and empty
    texts have no tokens. Repeated rows and null ids stay as they are. A word of any length is encoded whole.
    """
    sized = documents.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    kind = documents.schema["doc_id"].dataType.simpleString()
    counted = sized.mapInArrow(_count(tokenizer), f"doc_id {kind}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_tokens(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Token counts of the folder's documents under a byte-level BPE; the file defaults to the one in TOKENIZER_DIR."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        return count_tokens(spark.read.parquet(f"{folder}/documents.parquet"), file.read())
