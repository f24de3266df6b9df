"""Documents whose sets of word n-grams are nearly equal, found exactly.

A set that links with another at Jaccard similarity t lacks at most a share 1 - t of its tokens there. So
under any global order of tokens, two such sets share one of the first few tokens of each, and few of a
set's tokens are its own alone. Three orders filter in turn, each what the last one left:

* by hash: of the tokens in the lowest part of the hash range, too many are a set's own;
* rarest first, counted over the sets still open: sets of similar size that share a first token form a family;
* by other hashes, inside the task that reads a family: a pair must share a first token under each.

Only pairs that pass all of them have their sets compared. As linked sets are of similar size, the first two
orders look at bands of sizes one by one: an n-gram that recurs by chance in a much longer text is no sign of a partner.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.common import checkpointed, components, in_blocks, keyed_texts, split_by_key
from starmart.llm.words import MULTIPLIER, Words, mix, ngrams, text_slices

OTHER_ORDERS = 2
EXTRA_SHARE = 0.1
BAND_CLASSES = 5
FAMILY_SHINGLES = 3_000_000


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's word n-grams; a shorter text is one n-gram."""
    words = Words(texts, lower=True)
    hashes = words.hashes()
    grams = ngrams(hashes, size)
    out = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if b - a >= size:
            out.append(np.unique(grams[a : b - size + 1]))
        else:
            out.append(ngrams(hashes[a:b], b - a) + MULTIPLIER * np.uint64(b - a) if b > a else hashes[:0])
    return out


def prefix_length(n: int, percent: int) -> int:
    """A partner shares one of this many first tokens, as it shares percent / 100 of n at least."""
    return n - -(-percent * n // 100) + 1 if n else 0


def _outlines(size: int, percent: int):
    """Size, identity and lowest tokens of each document's set: the share that a partner may lack, and EXTRA_SHARE."""
    limit = np.uint64(min((100 - percent) / 100 + EXTRA_SHARE, 0.999) * 2**64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                sets = shingle_sets(part["text"], size)
                bounds = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
                whole = np.concatenate(sets)
                member = np.diff(bounds).astype(np.uint64)
                for salt in (MULTIPLIER, np.uint64(1)):
                    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(whole ^ salt))])
                    member = mix(member ^ (sums[bounds[1:]] - sums[bounds[:-1]]))
                low = whole < limit
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part["doc_id"],
                    "text_key": part["text_key"],
                    "n_shingles": np.diff(bounds).astype(np.int64),
                    "member": member.view(np.int64),
                    "tokens": pa.ListArray.from_arrays(
                        np.concatenate([[0], np.cumsum(low)])[bounds].astype(np.int32), whole[low].view(np.int64)),
                })

    return run


def _whole_sets(size: int):
    """All tokens of each listed text, with the bands to search."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                sets = [s.tobytes() for s in shingle_sets(part["text"], size)]
                yield pa.RecordBatch.from_pydict({"member": part["member"], "bands": part["bands"], "tokens": pa.array(sets, pa.binary())})

    return run


def _one_a_row(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each token of each set, told apart by band through `salt`."""
    for batch in batches:
        for part in text_slices(batch, "tokens"):
            sets = [np.frombuffer(t.as_buffer(), np.int64) for t in part["tokens"]]
            lengths = [len(s) for s in sets]
            tokens = np.concatenate(sets) ^ np.repeat(part["salt"].to_numpy(), lengths)
            yield pa.RecordBatch.from_pydict({"node": np.repeat(part["node"].to_numpy(), lengths), "token": tokens})


class _Postings:
    """Which sets hold which tokens: counts the tokens that one set shares with all others."""

    def __init__(self, sets: list[np.ndarray]):
        self.lengths = np.array([len(s) for s in sets])
        self.bounds = np.concatenate([[0], np.cumsum(self.lengths)])
        tokens = np.concatenate(sets)
        order = np.argsort(tokens, kind="stable")
        tokens = tokens[order]
        first = np.flatnonzero(np.concatenate([[True], tokens[1:] != tokens[:-1]]))
        del tokens
        self.first = np.append(first, len(order)).astype(np.int32)
        self.token = np.empty(len(order), np.int32)
        self.token[order] = np.repeat(np.arange(len(first), dtype=np.int32), np.diff(self.first))
        self.owners = np.repeat(np.arange(len(sets), dtype=np.int32), self.lengths)[order]

    def shared(self, i: int) -> np.ndarray:
        own = self.token[self.bounds[i] : self.bounds[i + 1]]
        starts, counts = self.first[own], self.first[own + 1] - self.first[own]
        ends = np.cumsum(counts, dtype=np.int32)
        at = np.arange(ends[-1], dtype=np.int32) + np.repeat(starts - ends + counts, counts)
        return np.bincount(self.owners[at], minlength=len(self.lengths))


def link_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first set of its group, where links join sets of the given similarity.

    Pairs whose sets already hang together are not compared again.
    """
    root = np.arange(len(sets))
    orders = []
    for k in range(OTHER_ORDERS):
        salt = mix(np.array([k + 3], np.uint64))
        orders.append(_Postings([s[np.argpartition(mix(s ^ salt), (p := prefix_length(len(s), percent)) - 1)[:p]] for s in sets]))
    whole = _Postings(sets)
    for i in range(len(sets) - 1):
        candidates = (root != root[i]) & (100 * np.minimum(whole.lengths, len(sets[i])) >= percent * np.maximum(whole.lengths, len(sets[i])))
        candidates[: i + 1] = False
        for order in orders:
            if not candidates.any():
                break
            candidates &= order.shared(i) > 0
        if candidates.any():
            both = whole.shared(i)
            linked = candidates & (100 * both >= percent * (whole.lengths + len(sets[i]) - both))
            groups = np.unique(np.append(root[linked], root[i]))
            if len(groups) > 1:
                root[np.isin(root, groups)] = groups[0]
    return root


def _linked(percent: int):
    """Links within each family of a partition sorted by family."""

    def links(members: list[int], sets: list[np.ndarray]) -> pa.RecordBatch:
        root = link_sets(sets, percent)
        return pa.RecordBatch.from_pydict({"a": pa.array(members, pa.int64()), "b": pa.array([members[r] for r in root], pa.int64())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, members, sets = None, [], []
        for batch in batches:
            for part in text_slices(batch, "tokens"):
                for family, member, tokens in zip(part["family"].to_pylist(), part["member"].to_pylist(), part["tokens"].to_pylist()):
                    if family != current and members:
                        yield links(members, sets)
                        members, sets = [], []
                    current = family
                    members.append(member)
                    sets.append(np.frombuffer(tokens, np.uint64))
        if members:
            yield links(members, sets)

    return run


def _holders(tokens: DataFrame) -> DataFrame:
    """How many nodes hold each token, and the first and last of them; a node is a set in a band."""
    return tokens.groupBy("token").agg(F.count("*").alias("n"), F.min("node").alias("node"), F.max("node").alias("last"))


def _open_sets(sets: DataFrame, holders: DataFrame, percent: int) -> DataFrame:
    """Sets that may have a partner in a band, as they hold fewer tokens alone there than a partner may lack.

    Adds room: how many of a set's first tokens are left to share.
    """
    alone = holders.where("node = last")
    counts = alone.groupBy("node").agg(F.count("*").alias("alone"))
    room = F.expr(f"n_shingles - ({percent} * n_shingles + 99) div 100 + 1 - coalesce(alone, 0)")
    return sets.join(counts, "node", "left").withColumn("room", room).where("room > 0").drop("alone")


def _class_width(percent: int) -> float:
    """How far the logarithms of linked sets' sizes can lie apart, with room for rounding."""
    return max(-math.log(percent / 100), 0.01) * 1.000001


def _size_class(percent: int) -> Column:
    """Sets that link are in the same class or in neighbouring ones."""
    return F.floor(F.log("n_shingles") / _class_width(percent)).cast("int")


def _in_bands(sets: DataFrame, percent: int) -> DataFrame:
    """A row (node, band) for each band of a set: its own, and the one below if that may hold a partner."""
    width = _class_width(percent)
    bands = [F.floor((F.log("n_shingles") - below) / (BAND_CLASSES * width)).cast("int") for below in (0.0, width)]
    return sets.withColumn("band", F.explode(F.array_distinct(F.array(*bands)))).withColumn("node", F.xxhash64("member", "band"))


def _windows(percent: int) -> Column:
    """A set is in the window of its size class, with the class above, and in that of the class below."""
    return F.array(_size_class(percent), _size_class(percent) - 1)


def _first_tokens(sets: DataFrame, tokens: DataFrame, holders: DataFrame) -> DataFrame:
    """The rarest tokens of each set that others in the band hold too, as many as it has room for."""
    shared = holders.where("node < last").select("token", "n")
    rooms = sets.select("node", "member", "n_shingles", "room")
    ranked = tokens.join(shared, "token").join(rooms, "node")
    order = Window.partitionBy("node").orderBy("n", "token")
    return ranked.withColumn("rank", F.dense_rank().over(order)).where("rank <= room").select("member", "n_shingles", "token")


def _families(first: DataFrame, percent: int) -> DataFrame:
    """Sets of similar size that share first tokens join: (node, component), a node being a set in a window."""
    common = checkpointed(first, "first").select(
        "token", "member", _size_class(percent).alias("class"), F.explode(_windows(percent)).alias("window")
    )
    # Two sets of one class meet in the window that begins with it, so tokens of the upper class alone join nothing.
    stars = common.groupBy("token", "window").agg(
        F.min("member").alias("b"), F.max("member").alias("last"), F.min("class").alias("lowest")
    ).where("b < last and lowest = window").select("token", "window", "b")
    near = common.join(stars, ["token", "window"])
    return components(near.select(F.xxhash64("member", "window").alias("a"), F.xxhash64("b", "window").alias("b")).distinct())


def _grouped(documents: DataFrame, size: int, percent: int) -> DataFrame:
    """(doc_id, text_key, n_shingles, group) of each row; a text without words has a null group."""
    texts = keyed_texts(documents.select("doc_id", "text"))
    found = checkpointed(
        texts.mapInArrow(
            _outlines(size, percent), "doc_id long, text_key long, n_shingles long, member long, tokens array<long>"
        ),
        "outlines",
    )
    # Equal sets are one member; a text with that set stands for it.
    sets = found.where("n_shingles > 0").groupBy("member", "n_shingles").agg(F.min(F.struct("text_key", "doc_id")).alias("chosen"))
    salt = F.xxhash64("band")
    lowest = _in_bands(found.where("n_shingles > 0").select("member", "n_shingles", "tokens"), percent).select(
        "node", salt.alias("salt"), F.explode("tokens").alias("token")
    ).select("node", F.col("token").bitwiseXOR(F.col("salt")).alias("token"))
    likely = checkpointed(_open_sets(_in_bands(sets, percent), _holders(lowest), percent).drop("room"), "likely")
    chosen = likely.groupBy("member", F.col("chosen.text_key").alias("_key"), F.col("chosen.doc_id").alias("_id")).agg(
        F.collect_list("band").alias("bands")
    )
    listed, _ = split_by_key(texts, likely.select("chosen.text_key"))
    whole = checkpointed(
        listed.join(chosen, (F.col("text_key") == F.col("_key")) & F.col("doc_id").eqNullSafe(F.col("_id")))
        .select("member", "bands", "text").mapInArrow(_whole_sets(size), "member long, bands array<int>, tokens binary"),
        "sets",
    )
    banded = whole.withColumn("band", F.explode("bands")).select(F.xxhash64("member", "band").alias("node"), salt.alias("salt"), "tokens")
    tokens = banded.mapInArrow(_one_a_row, "node long, token long")
    holders = checkpointed(_holders(tokens), "holders")
    still = checkpointed(_open_sets(likely, holders, percent), "open")
    # Closed sets go before their tokens become rows.
    left = banded.join(still.select("node"), "node", "left_semi").select(*banded.columns).mapInArrow(_one_a_row, "node long, token long")
    families = _families(_first_tokens(still, left, holders), percent)
    members = still.select("member", "n_shingles").distinct()
    sized = members.withColumn("window", F.explode(_windows(percent))).withColumn("node", F.xxhash64("member", "window")).join(families, "node")
    dealt = in_blocks(sized, "component", "member", FAMILY_SHINGLES, "n_shingles").select(
        "member", F.xxhash64("component", "i", "j").alias("family")
    )
    links = whole.join(dealt, "member").select("family", "member", "tokens").repartition("family").sortWithinPartitions(
        "family").mapInArrow(_linked(percent), "a long, b long")
    groups = components(links)
    return found.select("doc_id", "text_key", "n_shingles", F.expr("if(n_shingles > 0, member, null)").alias("member")).join(
        groups.withColumnRenamed("node", "member"), "member", "left"
    ).select("doc_id", "text_key", "n_shingles", F.coalesce("component", "member").alias("group"))


def shingle_groups(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Size of each document's n-gram set and the group it belongs to.

    Documents link when they share percent / 100 of their distinct n-grams, and groups are what links
    connect. Returns doc_id, text_key (see `keyed_texts`), n_shingles and component_id, the smallest
    doc_id of the group. Words are compared with A-Z in lower case; a text with fewer than `size` words
    is one n-gram; null and blank texts have none and stay alone. Rows with a null doc_id are
    grouped too, but never name a group unless they are alone in it.
    """
    grouped = _grouped(documents, size, percent)
    names = grouped.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(names, "group", "left").select(
        "doc_id", "text_key", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def drop_near_copies(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One row of each group: the smallest doc_id, and of rows that share it the smallest text key.

    A null doc_id comes after all others. Of rows that repeat both, one stays. Documents without words are
    all kept, as nothing resembles them.
    """
    columns = documents.columns
    texts = _grouped(documents, size, percent).where("group is not null").groupBy("group", "doc_id", "text_key").agg(F.count("*").alias("copies"))
    texts = checkpointed(texts, "texts")
    first = texts.groupBy("group").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")).alias("first"))
    ranked = texts.join(first, "group").withColumn("chosen", F.expr("doc_id <=> first.doc_id and text_key = first.text_key"))
    marked = checkpointed(ranked.where("not chosen or copies > 1").select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "chosen"), "marked")
    keyed = keyed_texts(documents.select(F.struct(*map(_quoted, columns)).alias("row"), "doc_id", "text"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key"))
    listed, others = split_by_key(keyed, marked.select(F.col("_key").alias("text_key")))
    single = others.select("row").unionByName(listed.join(marked, same, "left_anti").select("row"))
    repeated = listed.join(marked.where("chosen"), same).groupBy("doc_id", "text_key").agg(F.first("row").alias("row")).select("row")
    return single.unionByName(repeated).select("row.*")


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of the folder's documents that share 90% of their three-word shingles."""
    return shingle_groups(spark.read.parquet(f"{folder}/documents.parquet"), size=3, percent=90).drop("text_key")
