"""Grouping of spelling variants over a whole vocabulary.

Two words are near if one code point is inserted, deleted or replaced.  Each
word's form is its most frequent near word, if that is much more frequent;
following forms leads to the root that stands for the whole group.

Near words are found with a bit-sliced position index: for each position and
letter, one bitset says which words of a tile have that letter there.  Reading
a word letter by letter, a few word-parallel operations keep the set of words
without an error so far and the sets with one error, whose positions are shifted
where a letter is missing or surplus.

A pair of near words agrees in the first half of the shorter one or, read
backwards, in its last half.  Words are dealt out by such halves, so only words
that share one meet in a task, and each pair is found once.  Halves that very
many words share are split into shards of askers.  No pairs leave a task, only
each word's number of near words and the most frequent of them.

Defined cases: NULL texts and texts without letters have no words; repeated
documents count each time; of equally frequent near words the smallest in
code-point order is the form; an empty table gives no words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pubshare.sources.tables import written

#: A word is a maximal run of these.
LETTERS = r"[A-Za-zÀ-ÿ]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Words that are indexed together, unless more share one half.
TILE = 1024
#: Words that ask for near words in one shard of a half.
SHARD = 20_000

NEAR_SCHEMA = "word string, n long, n_near long, near_n long, near_word string"


def lower_ascii(word: Column) -> Column:
    """``word`` with only A to Z in lower case."""
    plain = F.octet_length(word) == F.length(word)
    return F.when(plain, F.lower(word)).otherwise(F.translate(word, CAPITALS, CAPITALS.lower()))


def letter_runs(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, word``: each run of letters of each document."""
    runs = documents.select(F.col(f"`{doc_id}`").alias("doc_id"),
                            F.explode(F.regexp_extract_all(F.col(f"`{text}`"), F.lit(LETTERS), F.lit(0))).alias("word"))
    return runs.select("doc_id", lower_ascii(F.col("word")).alias("word"))


def vocabulary(runs: DataFrame, min_length: int = 6, min_count: int = 5) -> DataFrame:
    """``word, n``: words of at least ``min_length`` code points and ``min_count`` occurrences."""
    return runs.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n")) \
        .where(F.col("n") >= min_count)


def shared_halves(words: DataFrame) -> DataFrame:
    """Each word once for every half at which a near word can meet it.

    ``k`` letters make a half: those of the shorter word's length over two, so
    words of even length also stand with the halves of words one shorter.
    """
    length = F.length("word")
    each = words.select("word", "n", F.explode(F.array_distinct(F.array(
        F.floor(length / 2).cast("int"), F.floor((length - 1) / 2).cast("int")))).alias("k"))
    sides = each.select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("turned"))
    placed = sides.withColumn("half", F.when(F.col("turned"), F.expr("right(word, k)")).otherwise(F.expr("left(word, k)")))
    keys = ["turned", "k", "half"]
    crowded = placed.groupBy(*keys).agg(F.ceil(F.count("*") / SHARD).cast("int").alias("shards")).where("shards > 1")
    shards = F.coalesce("shards", F.lit(1))
    return placed.join(crowded, keys, "left") \
        .select(*keys, "word", "n", shards.alias("shards"), F.explode(F.sequence(F.lit(0), shards - 1)).alias("shard")) \
        .select(*keys, "shard", "word", "n", (F.pmod(F.xxhash64("word"), F.col("shards")) == F.col("shard")).alias("asks"))


def tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[bool, int, list[tuple[str, int, bool]]]]:
    """``turned, k`` and the words of whole halves, about ``TILE`` at once."""
    tile, half, kind, key = [], [], None, None
    for batch in batches:
        for *now, text, word, n, asks in zip(*(batch.column(c).to_pylist() for c in (
                "turned", "k", "shard", "half", "word", "n", "asks")), strict=True):
            if now != kind or text != key:
                if tile and len(tile) + len(half) > TILE:
                    yield *kind[:2], tile
                    tile = []
                tile, half, key = tile + half, [], text
                if now != kind:
                    if tile:
                        yield *kind[:2], tile
                    tile, kind = [], now
            half.append((word, n, asks))
    if tile and len(tile) + len(half) > TILE:
        yield *kind[:2], tile
        tile = []
    if tile or half:
        yield *kind[:2], tile + half


def bitsets(members: np.ndarray) -> np.ndarray:
    """Rows of truth values as rows of 64-bit numbers."""
    packed = np.packbits(members, axis=1, bitorder="little")
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)


def set_bits(sets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and place of each bit that is set."""
    octets = sets.view(np.uint8)
    row, octet = np.nonzero(octets)
    at, bit = np.nonzero(np.unpackbits(octets[row, octet][:, None], axis=1, bitorder="little"))
    return row[at], octet[at] * 8 + bit


def near_pairs(words: list[str], asking: np.ndarray, turned: bool, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of askers and of their near words with the same ``k`` letters in front (``turned``: behind)."""
    lengths = np.array([len(w) for w in words])
    width = int(lengths.max()) + 2
    spelt = np.array([w[::-1] for w in words] if turned else words, f"U{width}").view(np.uint32).reshape(-1, width)
    letters, codes = np.unique(spelt, return_inverse=True)
    codes = codes.reshape(spelt.shape)
    index = [bitsets(codes[:, p] == np.arange(len(letters))[:, None]) for p in range(width)]
    of_length = bitsets(lengths == np.arange(width + 1)[:, None])
    # Two words of this length belong to the next longer halves.
    replaceable = of_length.copy()
    replaceable[2 * k + 2:] = 0
    fronts = np.unique([w[:k] for w in words], return_inverse=True)[1] if turned else None
    for start in range(0, len(asking), TILE):
        ask = asking[start:start + TILE]
        exact = np.full((len(ask), of_length.shape[1]), ~np.uint64(0))
        replaced, longer, shorter = (np.zeros_like(exact) for _ in range(3))
        alike = exact.copy()
        for p in range(width - 1):
            letter = codes[ask, p]
            same = index[p][letter]
            replaced = (replaced & same) | (exact & ~same)
            longer = (longer | exact) & index[p + 1][letter]
            shorter = (shorter & index[p - 1][letter]) | exact
            exact &= same
            if p == k - 1:
                alike = exact.copy()
        m = lengths[ask]
        row, near = set_bits(alike & ((replaced & replaceable[m]) | (longer & of_length[m + 1]) | (shorter & of_length[m - 1])))
        row = ask[row]
        if turned:
            new = fronts[row] != fronts[near]
            row, near = row[new], near[new]
        yield row, near


def count_near(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each asking word: its near words found here, and the most frequent of them."""
    for turned, k, members in tiles(batches):
        words, counts, asks = (list(c) for c in zip(*members, strict=True))
        asking = np.flatnonzero(asks)
        by_count = np.array(sorted(range(len(words)), key=lambda i: (-counts[i], words[i])))
        place = np.empty(len(words), np.int64)
        place[by_count] = np.arange(len(words))
        n_near, best = np.zeros(len(words), np.int64), np.full(len(words), len(words))
        for row, near in near_pairs(words, asking, turned, k):
            n_near += np.bincount(row, minlength=len(words))
            np.minimum.at(best, row, place[near])
        found = [by_count[best[i]] if n_near[i] else None for i in asking]
        yield pa.RecordBatch.from_pydict({
            "word": pa.array([words[i] for i in asking], pa.string()), "n": pa.array([counts[i] for i in asking], pa.int64()),
            "n_near": pa.array(n_near[asking]), "near_n": pa.array([None if j is None else counts[j] for j in found], pa.int64()),
            "near_word": pa.array([None if j is None else words[j] for j in found], pa.string())})


def roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for each ``word, form``, where every step leads to a more frequent word.

    Each round doubles the steps taken, so a handful of rounds is enough.
    """
    reached = written(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        reached = written(reached.join(ahead, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        if reached.where("moved").isEmpty():
            return reached.select("word", "root")
        reached = reached.select("word", "root")


def spelling_groups(words: DataFrame, times: int = 5) -> DataFrame:
    """``word, n, form, root, n_near, form_n`` for each word of ``words`` (``word, n``).

    A near word is a form only if it occurs at least ``times`` as often.
    """
    words = written(words.select("word", "n"))
    keys = ["turned", "k", "half", "shard"]
    dealt = shared_halves(words).repartition(*keys).sortWithinPartitions("turned", "k", "shard", "half")
    near = dealt.mapInArrow(count_near, NEAR_SCHEMA).groupBy("word", "n").agg(
        F.sum("n_near").alias("n_near"),
        F.min(F.when(F.col("near_word").isNotNull(), F.struct((-F.col("near_n")).alias("rank"), "near_word"))).alias("best"))
    is_form = -F.col("best.rank") >= times * F.col("n")
    grouped = written(near.select("word", "n", "n_near", F.when(is_form, F.col("best.near_word")).alias("form"),
                                  F.when(is_form, -F.col("best.rank")).alias("form_n")))
    ends = roots(grouped.where("form IS NOT NULL"))
    return grouped.join(ends, "word", "left").select(
        "word", "n", "form", F.coalesce("root", "word").alias("root"), "n_near", "form_n")
