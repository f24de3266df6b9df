"""Groups the spelling variants of words: which frequent word does a rare one stand for?

Two words are near if they differ by one inserted, deleted or replaced character. One change spoils at most one of two
pairs of letters that do not overlap, so of two such pivots of a word one also stands in every near word, at
about the same place. Pivots are chosen among a word's rarest pairs and looked up among the rarest pairs of others.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.common import checkpointed
from starmart.llm.token_counts import parts

LETTERS = "a-z\u00C0-\u00FF"  # after A-Z are lower-cased; at most 90 letters, so at most 8,100 pairs
COUNTED_WORDS = 200_000
PREFIX = 3


def _word_counts(shortest: int):
    find = re.compile(f"[{LETTERS}]{{{shortest},}}").findall

    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch["text"].drop_null():
                for part in parts(text.as_buffer().to_pybytes().lower().decode()):  # bytes change only A-Z
                    counts.update(find(part))
                if len(counts) > COUNTED_WORDS:
                    yield rows(counts)
                    counts = Counter()
        yield rows(counts)

    return run


def word_counts(documents: DataFrame, shortest: int = 7, least: int = 2) -> DataFrame:
    """Words of at least `shortest` letters that occur `least` times or more in the texts: word and n."""
    counted = documents.select("text").mapInArrow(_word_counts(shortest), "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def pivots(word: str, rank: dict[str, int]) -> tuple[list[int], tuple[int, int]]:
    """Places of the word's rarest pairs, and of the two disjoint ones among them that are rarest together.

    Equally rare pairs share a rank only if they are the same two letters; all places of the last pair are included.
    """
    order = [rank[word[i : i + 2]] for i in range(len(word) - 1)]
    last = sorted(order)[PREFIX - 1]
    rare = [i for i, r in enumerate(order) if r <= last]
    best = first = None
    ahead = iter(rare)
    waiting = next(ahead)
    for place in rare:  # the rarest pair that ends before this one is the best partner for it
        while waiting <= place - 2:
            if first is None or order[waiting] < order[first]:
                first = waiting
            waiting = next(ahead)
        if first is not None and (best is None or order[first] + order[place] < best[0]):
            best = order[first] + order[place], (first, place)
    return rare, best[1]


def prefix_keys(word: str, place: int) -> list[str]:
    """What a near word shares with this one if it has the pair at `place`.

    The change is on one side of the pair, in one half of that side. The other half, the pair and the other side
    stay, and with them the pair's distance from the unchanged end.
    """
    after = len(word) - place - 2
    left, right = place // 2, after // 2
    return [
        f"1{place} {word[: place + 2 + right]}",
        f"2{place} {word[: place + 2]} {word[place + 2 + right :]}",
        f"3{after} {word[left:]}",
        f"4{after} {word[:left]} {word[place:]}",
    ]


def pivot_keys(word: str, place: int) -> set[str]:
    """The prefix keys that any near word can have for this word's pair at `place`; its sides may be one longer or shorter."""
    after, size = len(word) - place - 2, len(word)
    keys = set()
    for length in range(max(after - 1, 0), after + 2):
        half, rest = length // 2, length - length // 2
        if half <= after:
            keys.add(f"1{place} {word[: place + 2 + half]}")
        if rest <= after:
            keys.add(f"2{place} {word[: place + 2]} {word[size - rest :]}")
    for length in range(max(place - 1, 0), place + 2):
        half, rest = length // 2, length - length // 2
        if rest <= place:
            keys.add(f"3{after} {word[place - rest :]}")
        if half <= place:
            keys.add(f"4{after} {word[:half]} {word[place:]}")
    return keys


def _keys(rank: dict[str, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, sought = [], []
            for word in batch["word"].to_pylist():
                rare, chosen = pivots(word, rank)
                held.append([key for place in rare for key in prefix_keys(word, place)])
                sought.append([key for place in chosen for key in pivot_keys(word, place)])
            kind = pa.list_(pa.string())
            yield pa.RecordBatch.from_arrays([batch["word"], batch["n"], pa.array(held, kind), pa.array(sought, kind)], ["word", "n", "held", "sought"])

    return run


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words one change apart, both ways round: word, near and near_n. Pairs may repeat.

    `words` has distinct words of at least four letters, and n.
    """
    pairs = F.explode(F.expr("transform(sequence(1, char_length(word) - 1), i -> substring(word, i, 2))"))
    common = words.select(pairs.alias("pair")).groupBy("pair").count().collect()  # bounded by the alphabet
    rank = {r["pair"]: i for i, r in enumerate(sorted(common, key=lambda r: (r["count"], r["pair"])))}
    keyed = checkpointed(words.mapInArrow(_keys(rank), "word string, n long, held array<string>, sought array<string>"), "spelling_keys")
    held = keyed.select("word", "n", F.explode("held").alias("key")).select("word", "n", F.xxhash64("key").alias("key"))
    sought = keyed.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.explode("sought").alias("key"))
    sought = sought.select("near", "near_n", F.xxhash64("key").alias("key"))
    found = held.join(sought, "key").where(F.levenshtein("word", "near", 1) == 1).select("word", "n", "near", "near_n")
    ways = F.explode(F.array(F.struct("word", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n"))))
    return found.select(ways.alias("way")).select("way.*")


def roots(forms: DataFrame) -> DataFrame:
    """Follows (word, form) to the last form of each word: word and root. Each step doubles the distance covered."""
    found = checkpointed(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = found.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        if found.join(onward, "root", "left_semi").isEmpty():
            return found
        found = checkpointed(found.join(onward, "root", "left").select("word", F.coalesce("_next", "root").alias("root")), "roots")


def spelling_variants(documents: DataFrame, shortest: int = 7, least: int = 2, times: int = 10) -> DataFrame:
    """The words of all texts with the word that each is a variant of: word, n, n_near, form, form_n and root.

    A word is a whole run of Latin letters, A-Z in lower case, with at least `shortest` letters and `least` occurrences
    (n). n_near counts the words that are one change away. form is the most frequent of them, or the first in code
    point order of several, if it occurs at least `times` times as often as the word, else null; root is the end of
    the chain of forms, the word itself if it has none. Null and empty texts have no words; repeated rows count
    as often as they come. Other columns are ignored.
    """
    if shortest <= PREFIX or times < 2:
        raise ValueError("words need at least four letters, and a form must occur more often than its variants")
    words = checkpointed(word_counts(documents, shortest, least), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    near = near_words(words).groupBy("word").agg(F.count_distinct("near").alias("n_near"), best.alias("best"))
    joined = words.join(near, "word", "left").withColumn("form_n", -F.col("best.n"))
    joined = joined.withColumn("is_form", F.coalesce(F.col("form_n") >= times * F.col("n"), F.lit(False)))
    known = checkpointed(joined.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(F.col("is_form"), F.col("best.word")).alias("form"), F.when(F.col("is_form"), F.col("form_n")).alias("form_n"),
    ), "forms")
    last = roots(known.where("form is not null"))
    return known.join(last, "word", "left").withColumn("root", F.coalesce("root", "word"))
