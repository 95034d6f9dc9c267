"""Language identification with bit-sliced Bloom filters of character n-grams.

Training counts, on a bounded sample of labelled documents, in how many
documents of each language an n-gram stands.  A language owns the n-grams that
are about as common in it as in any other.  All languages share one filter:
each slot is a bitmask of languages, so one lookup gives every language that
has an n-gram.  A text's hits are counted for each language, corrected for the
share of false positives that the language's own fill of the filter causes, and
the largest count decides.

Defined cases: a text that is NULL or has no letter is ``und``; a tie goes to
the language with more training documents; a row with a NULL language is
labelled but not learned from.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pubshare.llm.texts import blocks, code_points, read_documents

#: Training documents expected of a language with more than that, drawn by a hash of their id.
SAMPLE_DOCUMENTS = 3000
#: Training documents that an n-gram must stand in.
MIN_DOCUMENTS = 3
#: A language owns an n-gram whose rate is at least this share of the highest rate.
OWN_SHARE = 0.4
HASHES = 3
#: Filter slots per n-gram learned.
SLOTS_PER_GRAM = 8
UNKNOWN = "und"


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, by the checksum of their id, never trained on."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


@lru_cache(maxsize=1)
def letter_table() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def gram_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each letter with the one before and two after it, and how
    many letters each text has; what isn't a letter counts as a space."""
    points, at = code_points([t.lower() for t in texts], gap="\n\n")
    letter = letter_table()[points]
    plain = np.where(letter, points, 32).astype(np.uint64)
    here = np.flatnonzero(letter)
    step = np.uint64(0x9E3779B97F4A7C15)
    h = plain[here - 1]
    for k in range(3):
        h = (h ^ (h >> np.uint64(29))) * step + plain[here + k]
    h = (h ^ (h >> np.uint64(32))) * step
    return h ^ (h >> np.uint64(29)), np.diff(np.searchsorted(here, at))


def slots(hashes: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """The places of each hash in a filter of ``size`` slots, a power of two."""
    step = (hashes >> np.uint64(32)) | np.uint64(1)
    for k in range(HASHES):
        yield ((hashes + np.uint64(k) * step) & np.uint64(size - 1)).astype(np.int64)


class LanguageFilter:
    """Which languages have an n-gram: a bitmask of languages in each slot."""

    def __init__(self, languages: list[str], hashes: np.ndarray, masks: np.ndarray):
        """``masks`` has a row of 0/1 for each hash, a column for each language."""
        self.languages = languages
        size = 1 << max(10, int(SLOTS_PER_GRAM * len(hashes)).bit_length())
        bits = np.packbits(masks.astype(np.uint8), axis=1, bitorder="little")
        self.table = np.zeros((size, bits.shape[1]), np.uint8)
        for place in slots(hashes, size):
            np.bitwise_or.at(self.table, place, bits)
        fill = np.unpackbits(self.table, axis=1, bitorder="little")[:, :len(languages)].mean(0)
        self.false_rate = fill ** HASHES

    def shares(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The share of each text's n-grams that each language has, and their number."""
        hashes, counts = gram_hashes(texts)
        found = np.full((len(hashes), self.table.shape[1]), 255, np.uint8)
        for place in slots(hashes, len(self.table)):
            found &= self.table[place]
        ends = np.cumsum(counts)
        hits = np.empty((len(texts), len(self.languages)))
        for k in range(len(self.languages)):
            upto = np.concatenate(([0], np.cumsum(found[:, k >> 3] >> (k & 7) & 1, dtype=np.int64)))
            hits[:, k] = upto[ends] - upto[ends - counts]
        share = hits / np.maximum(counts, 1)[:, None]
        return np.clip((share - self.false_rate) / (1 - self.false_rate), 0, 1), counts


def learn_languages(labelled: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    lang: str = "lang") -> LanguageFilter:
    """Fit the filter on a sample of about ``SAMPLE_DOCUMENTS`` whole documents of each language."""
    rows = labelled.select(F.col(f"`{lang}`").alias("lang"), F.col(f"`{text}`").alias("text"),
                           F.xxhash64(f"`{doc_id}`").alias("draw")).where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes, key=lambda x: (-sizes[x], x))
    if not languages:
        return LanguageFilter([], np.zeros(0, np.uint64), np.zeros((0, 1)))
    totals = np.array([min(sizes[x], SAMPLE_DOCUMENTS) for x in languages], float)
    # Hashes are spread evenly, so a cut at this height lets through the wanted share of a language.
    cuts = [min(int(n / sizes[x] * 2.0 ** 64) - (1 << 63), (1 << 63) - 1) for x, n in zip(languages, totals, strict=True)]
    numbered = F.create_map(*(F.lit(v) for k, x in enumerate(languages) for v in (x, k)))
    cut = F.create_map(*(v for x, c in zip(languages, cuts, strict=True) for v in (F.lit(x), F.lit(c).cast("long"))))
    sample = rows.where(F.col("draw") <= cut[F.col("lang")]).select(numbered[F.col("lang")].alias("lang"), "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            hashes, counts = gram_hashes(batch.column("text").to_pylist())
            ends = np.cumsum(counts)
            once = [np.unique(hashes[e - n:e]) for e, n in zip(ends, counts, strict=True)]
            tag = np.repeat(np.asarray(batch.column("lang")), [len(x) for x in once])
            both, n = np.unique(np.rec.fromarrays([tag, np.concatenate(once)], names="lang,gram"), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(both["lang"], pa.int32()), pa.array(both["gram"].view(np.int64)), pa.array(n, pa.int64())],
                names=["lang", "gram", "n"])

    rates = F.array(*(F.coalesce(F.sum(F.when(F.col("lang") == k, F.col("n"))), F.lit(0)) / totals[k]
                      for k in range(len(languages))))
    grams = (sample.mapInArrow(count, "lang int, gram long, n long")
             .groupBy("gram").agg(F.sum("n").alias("n"), rates.alias("rates")).where(F.col("n") >= MIN_DOCUMENTS)
             .select("gram", "rates").toArrow())
    share = np.asarray(grams.column("rates").combine_chunks().flatten()).reshape(-1, len(languages))
    own = share >= OWN_SHARE * share.max(axis=1, keepdims=True) if len(share) else share
    return LanguageFilter(languages, np.asarray(grams.column("gram")).astype(np.int64).view(np.uint64), own)


def identify(documents: DataFrame, known: LanguageFilter, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score`` for every document."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            if known.languages:
                shares, letters = known.shares(texts)
                best = shares.argmax(axis=1)
                names = [known.languages[b] if n else UNKNOWN for b, n in zip(best, letters, strict=True)]
                score = np.where(letters > 0, shares.max(axis=1), 0.0)
            else:
                names, score = [UNKNOWN] * len(texts), np.zeros(len(texts))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(score)],
                                             names=["doc_id", "lang_pred", "score"])

    return documents.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text")).mapInArrow(
        predict, "doc_id long, lang_pred string, score double")


def document_languages(spark, tables_dir: str) -> DataFrame:
    """The language of every document, learned from those that aren't held out."""
    documents = read_documents(spark, tables_dir)
    known = learn_languages(documents.where(~held_out(F.col("doc_id"))))
    return identify(documents, known).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
