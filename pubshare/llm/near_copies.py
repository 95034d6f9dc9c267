"""Near copies by weighted Jaccard similarity of five-word windows.

A text is a bag of windows: each counts as often as it occurs.  BagMinHash
gives the bag a signature whose places agree between two bags with exactly the
probability of their weighted Jaccard similarity.  A window's weight axis is cut
into intervals that double in length; on each, a Poisson process seeded by the
window and the interval scatters points in time, weight and signature place.  A
bag sees the points below its own count, and each place keeps the earliest.
Only points before a time limit are drawn, and it shrinks as the bag grows, so
a signature costs about the same for any length.

Signatures are cut into bands; bags that agree on a band share a bucket and
are candidates.  First every member of a bucket is compared with the bucket's
smallest document, which settles most buckets.  Where members are left that
may still belong together, small buckets compare all their pairs, and large ones
are compared in blocks of bounded size: a task counts the shared windows of a
block exactly and gives only who belongs together, never the pairs.  Texts with
equal words are one bag from the start.

Defined cases: texts of fewer than five words are one window; texts without a
word, NULL among them, are copies of each other; rows that share an identifier
count as one document with several texts; rows without an identifier are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pubshare.llm.texts import blocks, free_name, mixed, read_documents, salt, word_hashes
from pubshare.sources.tables import written
from pubshare.operators.graph import connected_components

WINDOW = 5
SIMILARITY = 0.8
#: At a similarity of 0.8 a pair escapes all 40 bands of 8 places with a chance of 0.0006.
BANDS, ROWS = 40, 8
PLACES = BANDS * ROWS
#: Buckets of at most so many bags compare all of them.
SMALL_BUCKET = 8
#: Members of a large bucket that a task compares at once, and windows it counts at once.
BLOCK_BAGS, BLOCK_WINDOWS = 1000, 4096


def window_bags(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct windows of all texts — text, hash, count — and two hashes of each text's words."""
    words, n = word_hashes(texts)
    ends = np.cumsum(n)
    text = np.repeat(np.arange(len(texts)), n)
    place = np.arange(len(words)) - np.repeat(ends - n, n)
    size = np.minimum(np.maximum(n, 1), WINDOW)[text] if len(words) else place
    padded = np.concatenate((words, np.zeros(WINDOW, np.uint64)))
    windows = np.zeros(len(words), np.uint64)
    for k in range(WINDOW):
        part = mixed(padded[k:k + len(words)] + salt(k + 1))
        windows += np.where(k < size, part, np.uint64(0))
    full = place <= n[text] - size if len(words) else np.zeros(0, bool)
    windows, owner = windows[full], text[full]
    order = np.lexsort((windows, owner))
    windows, owner = windows[order], owner[order]
    new = np.ones(len(windows), bool)
    new[1:] = (windows[1:] != windows[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(new)
    marks = []
    for side in (1, 2):
        total = np.cumsum(mixed(words ^ mixed(place.astype(np.uint64) * np.uint64(2) + np.uint64(side))), dtype=np.uint64)
        total = np.concatenate(([np.uint64(0)], total))
        marks.append(total[ends] - total[ends - n])
    return owner[first], windows[first], np.diff(np.append(first, len(windows))), np.stack(marks, 1)


def bag_signatures(owner: np.ndarray, windows: np.ndarray, counts: np.ndarray, bags: int,
                   places: int = PLACES) -> np.ndarray:
    """The earliest time that each bag sees at each place; infinite for a bag without windows."""
    weight = np.bincount(owner, counts, bags)
    limit = (np.log(places) + 4) / np.maximum(weight, 1)
    earliest = np.full(bags * places, np.inf)
    todo = np.arange(len(owner))
    while len(todo):
        top, level = int(counts[todo].max()), 0
        while level == 0 or 1 << (level - 1) < top:
            low, width = (0, 1) if level == 0 else (1 << (level - 1), 1 << (level - 1))
            live = todo[counts[todo] > low]
            seed = mixed(windows[live] + salt(level + 1))
            time, k = np.zeros(len(live)), 0
            while len(live):
                k += 1
                draw = mixed(seed + salt(k))
                time = time - np.log(((draw >> np.uint64(11)).astype(float) + 0.5) * 2.0 ** -53) / (places * width)
                soon = time <= limit[owner[live]]
                live, seed, time, draw = live[soon], seed[soon], time[soon], mixed(draw[soon] ^ salt(1))
                height = low + (draw >> np.uint64(32)) % np.uint64(width)
                seen = height < counts[live]
                place = (draw & np.uint64(0xFFFFFFFF)) % np.uint64(places)
                np.minimum.at(earliest, owner[live][seen] * places + place[seen].astype(np.int64), time[seen])
            level += 1
        unfilled = np.isinf(earliest.reshape(bags, places)).any(1) & (weight > 0)
        limit = np.where(unfilled, 2 * limit, limit)
        todo = np.flatnonzero(unfilled[owner])
    return earliest.reshape(bags, places)


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """A hash of each band of each signature."""
    places = mixed(signatures.view(np.uint64) + np.arange(signatures.shape[1], dtype=np.uint64) * salt(1))
    return mixed(places.reshape(len(signatures), BANDS, ROWS).sum(2, dtype=np.uint64)).view(np.int64)


def similarities(left: list[str], right: list[str]) -> np.ndarray:
    """Weighted Jaccard similarity of the windows of each pair of texts; 1 for two texts without words."""
    n = len(left)
    owner, windows, counts, _ = window_bags(left + right)
    pair = owner % n
    order = np.lexsort((windows, pair))
    pair, windows, counts = pair[order], windows[order], counts[order]
    same = np.flatnonzero((pair[1:] == pair[:-1]) & (windows[1:] == windows[:-1]))
    shared = np.bincount(pair[same], np.minimum(counts[same], counts[same + 1]), n)
    total = np.bincount(pair, counts, n) - shared
    return np.where(total > 0, shared / np.maximum(total, 1), 1.0)


def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches):
        texts = [t or "" for t in batch.column("text").to_pylist()]
        owner, windows, counts, marks = window_bags(texts)
        keys = band_keys(bag_signatures(owner, windows, counts, len(texts)))
        empty = np.bincount(owner, minlength=len(texts)) == 0
        ends = np.cumsum(np.concatenate(([0], np.where(empty, 0, BANDS)))).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(marks[:, 0].view(np.int64)), pa.array(marks[:, 1].view(np.int64)),
             pa.ListArray.from_arrays(pa.array(ends), pa.array(keys[~empty].ravel()))], names=["id", "a", "b", "keys"])


def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches, "text"):
        likeness = similarities(batch.column("lead_text").to_pylist(), batch.column("text").to_pylist())
        yield pa.RecordBatch.from_arrays([batch.column("lead"), batch.column("id"), pa.array(likeness)],
                                         names=["lead", "id", "likeness"])


def bag_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's windows as numbers, where a window's repetitions are windows of their own."""
    for batch in blocks(batches):
        owner, windows, counts, _ = window_bags(batch.column("text").to_pylist())
        turn = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        single = mixed(np.repeat(windows, counts) + turn.astype(np.uint64)) >> np.uint64(32)
        ends = np.cumsum(np.concatenate(([0], np.bincount(owner, counts, batch.num_rows)))).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.ListArray.from_arrays(pa.array(ends), pa.array(single.astype(np.uint32).view(np.int32)))],
            names=["id", "bag"])


def joined_members(block: pa.Table, similarity: float) -> pa.Table:
    """``lead, id`` for the members of a block that similar pairs link to a smaller one."""
    ids, bags = np.asarray(block.column("id")), block.column("bag").combine_chunks()
    sizes = np.diff(np.asarray(bags.offsets)).astype(np.float32)
    _, window, times = np.unique(np.asarray(bags.flatten()), return_inverse=True, return_counts=True)
    member = np.repeat(np.arange(len(ids)), sizes.astype(int))
    common = times > 1
    column, member = (np.cumsum(common) - 1)[window[common[window]]], member[common[window]]
    order = np.argsort(column, kind="stable")
    column, member = column[order], member[order]
    shared = np.zeros((len(ids), len(ids)), np.float32)
    for low in range(0, int(common.sum()), BLOCK_WINDOWS):
        part = slice(*np.searchsorted(column, [low, low + BLOCK_WINDOWS]))
        has = np.zeros((len(ids), BLOCK_WINDOWS), np.float32)
        has[member[part], column[part] - low] = 1
        shared += has @ has.T
    linked = shared >= similarity * (sizes[:, None] + sizes - shared)
    lead, left = ids.copy(), np.ones(len(ids), bool)
    for first in np.argsort(ids):
        front = np.array([first]) if left[first] else []
        while len(front):
            left[front], lead[front] = False, ids[first]
            front = np.flatnonzero(linked[front].any(0) & left)
    more = lead != ids
    return pa.table({"lead": lead[more], "id": ids[more]})


def near_copy_groups(documents: DataFrame, doc_id: str = "doc_id", text: str = "text",
                     similarity: float = SIMILARITY) -> DataFrame:
    """``id, group_id`` for each document: groups linked by similar pairs, named by their smallest id."""
    docs = documents.select(F.col(f"`{doc_id}`").cast("long").alias("id"),
                            F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text")).where("id IS NOT NULL")
    signed = written(docs.mapInArrow(sign, "id long, a long, b long, keys array<long>"))
    bags = signed.groupBy("a", "b").agg(F.min("id").alias("bag"), F.first("keys").alias("keys"))
    placed = bags.select(F.posexplode("keys").alias("band", "key"), F.col("bag").alias("id")).select(
        F.xxhash64("band", "key").alias("bucket"), "id")
    shared = placed.groupBy("bucket").agg(F.count("*").alias("n"), F.min("id").alias("lead")).where("n > 1")
    members = written(placed.join(shared, "bucket"))
    texts = written(docs.join(members.select("id").distinct(), "id", "left_semi"))

    def similar(pairs: DataFrame) -> DataFrame:
        both = pairs.distinct().join(texts, "id").join(
            texts.select(F.col("id").alias("lead"), F.col("text").alias("lead_text")), "lead")
        likeness = both.mapInArrow(compare, "lead long, id long, likeness double")
        return written(likeness.where(F.col("likeness") >= similarity).select("lead", "id"))

    def components(links: DataFrame) -> DataFrame:
        stars = links.select(F.col("lead").alias("identity"), F.col("id").alias("member")).union(links.select("lead", "lead"))
        return connected_components(stars).select(F.col("member").alias("id"), F.col("component").alias("c"))

    links = similar(members.where("id <> lead").select("lead", "id"))
    state = members.drop("lead").join(components(links), "id", "left").withColumn("c", F.coalesce("c", "id"))
    unsettled = state.groupBy("bucket").agg(F.min("c").alias("low"), F.max("c").alias("high")).where(
        "low < high").select("bucket")
    state = written(state.join(unsettled, "bucket").where("n > 2"))
    few = state.where(F.col("n") <= SMALL_BUCKET)
    pairs = few.alias("x").join(few.alias("y"), "bucket").where("x.id < y.id AND x.c <> y.c").select(
        F.col("x.id").alias("lead"), F.col("y.id").alias("id"))
    parts = F.ceil(F.col("n") / BLOCK_BAGS)
    own = F.pmod(F.xxhash64("id"), parts)
    many = state.where(F.col("n") > SMALL_BUCKET).select(
        "bucket", "id", own.alias("own"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
    many = many.select("bucket", "id", F.least("own", "other").alias("p"), F.greatest("own", "other").alias("q"))
    sets = texts.join(many.select("id").distinct(), "id", "left_semi").mapInArrow(bag_windows, "id long, bag array<int>")
    joined = many.join(sets, "id").groupBy("bucket", "p", "q").applyInArrow(
        lambda block: joined_members(block, similarity), "lead long, id long")
    labels = components(links.union(similar(pairs)).union(written(joined.distinct())))
    grouped = signed.select("id", "a", "b").join(bags.select("a", "b", "bag"), ["a", "b"])
    return grouped.join(labels.withColumnRenamed("id", "bag"), "bag", "left").select(
        "id", F.coalesce("c", "bag").alias("group_id"))


def without_near_copies(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` with only the one of each group that has the smallest identifier."""
    copy = free_name(documents, "_copy")
    copies = near_copy_groups(documents, doc_id, text).where("id <> group_id").select(F.col("id").alias(copy)).distinct()
    return documents.join(copies, F.col(f"`{doc_id}`") == F.col(copy), "left_anti")


def near_copies(spark, tables_dir: str) -> DataFrame:
    """For every document, the group of near copies it belongs to."""
    return near_copy_groups(read_documents(spark, tables_dir)).select(F.col("id").alias("doc_id"), "group_id")
