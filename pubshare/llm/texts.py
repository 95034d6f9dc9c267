"""Helpers shared by the text operators: bounded blocks of text inside a task,
code-point arrays for numpy, and spans as text."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters that separate words.
SPACE = r"\x20\x09-\x0D"
#: UTF-8 bytes of text that a task works on at once.
BLOCK_BYTES = 2_000_000
#: Odd number that hashes are built on: 2^64 divided by the golden ratio.
ODD = 0x9E3779B97F4A7C15


def read_documents(spark, tables_dir: str) -> DataFrame:
    """The ``documents`` table: ``doc_id, text, lang, source, n_chars``."""
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def blocks(batches: Iterable[pa.RecordBatch], text: str = "text",
           limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of about ``limit`` bytes of text;
    a longer text is a slice of its own.  Texts are never cut."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(text)), 0))
        ends = np.cumsum(sizes.astype(np.int64))
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(at, to - at)
            at = to


def code_points(texts: list[str], gap: str = "\n") -> tuple[np.ndarray, np.ndarray]:
    """All texts as one array of code points, with ``gap`` after each, and the
    position where each text starts (one more entry closes the last)."""
    points = np.frombuffer((gap.join(texts) + gap).encode("utf-32-le", "surrogatepass"), np.uint32)
    starts = np.zeros(len(texts) + 1, np.int64)
    np.cumsum(np.fromiter((len(t) + len(gap) for t in texts), np.int64, len(texts)), out=starts[1:])
    return points, starts


def spans_text(spans: Iterable[tuple[int, int, int, str]]) -> str:
    """``kind:start:end`` of spans ``(start, order of kind, end, kind)``, in order."""
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans))


def free_name(df: DataFrame, wish: str) -> str:
    """``wish``, or with underscores after it a name that ``df`` doesn't have yet."""
    taken = {c.lower() for c in df.columns}
    while wish.lower() in taken:
        wish += "_"
    return wish


def let(value, body):
    """``body`` applied to a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def salt(k: int) -> np.uint64:
    """The k-th of a series of numbers that spread hashes apart."""
    return np.uint64(k * ODD % (1 << 64))


def mixed(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int, base: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word of all texts, and how many words each text has."""
    points, at = code_points(texts)
    space = np.concatenate(([True], (points == 32) | ((points >= 9) & (points <= 13))))
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    ahead = np.concatenate(([np.uint64(0)], np.cumsum(
        mixed(points.astype(np.uint64) + salt(1)) * powers(len(points), ODD), dtype=np.uint64)))
    back = powers(len(points) + 1, pow(ODD, -1, 1 << 64))
    words = mixed((ahead[ends] - ahead[starts]) * back[starts])
    return words, np.diff(np.searchsorted(starts, at))
