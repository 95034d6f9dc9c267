"""Secrets in text: known forms plus a battery of randomness tests.

Patterns find assigned passwords and tokens, cloud access keys and long
hexadecimal strings.  Beyond those, every long token is tested for whether
ordinary writing could have made it.  Its encoding is inferred from its
characters; then three tests each give the probability that writing looks as
random as the token does:

- uniformity: a chi-squared statistic of its symbols over the encoding's alphabet,
  which writing keeps high because it prefers some letters;
- runs: how often neighbours change between capitals, small letters and digits;
- serial correlation of vowels, which alternate with consonants in writing.

The three are combined by Fisher's method.  Tokens of similar length are then
judged together over the whole corpus by the Benjamini-Hochberg procedure, so
that of the reported ones at most a set share is expected to be writing; short
tokens, which many words resemble, need stronger evidence.

Defined cases: a NULL or empty text has no spans; repeated rows are scanned
each by itself.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pubshare.llm.texts import blocks, read_documents, spans_text

KINDS = ("assign", "access", "hex")

ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile("AKIA[A-Z0-9]{12,}")
HEX = re.compile("[0-9a-f]{32,}")
TOKEN = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}")

#: Share of reported tokens that may be ordinary writing.
FALSE_SHARE = 0.001
#: Token lengths from which the next band begins.
BANDS = np.array([20, 28, 40, 64])
#: Probabilities are counted by tenths of their decimal logarithm down to this power.
STEPS_PER_POWER, LEAST_POWER = 10, 60
#: Writing: chance that two letters drawn from it are equal, that neighbours change
#: their kind of character, and correlation of neighbouring vowels.
LETTER_REPEAT, KIND_CHANGE, VOWEL_CORRELATION = 0.07, 0.1, -0.3

DIGIT, SMALL, CAPITAL, OTHER = range(4)
#: Alphabet size of the encoding that each set of character kinds suggests.
ALPHABETS = {(DIGIT,): 10, (SMALL,): 26, (CAPITAL,): 26, (DIGIT, SMALL): 36, (DIGIT, CAPITAL): 36}


def upper_tail(z: float) -> float:
    return 0.5 * math.erfc(z / math.sqrt(2))


def at_least(k: int, n: int, chance: float) -> float:
    """The probability of ``k`` or more successes in ``n`` trials.

    Starts from the logarithm of one term, which no ``n`` overflows, and adds the
    others on the side where they shrink.
    """
    if k <= 0:
        return 1.0
    rising = k > n * chance
    at, odds = (k, chance / (1 - chance)) if rising else (k - 1, (1 - chance) / chance)
    term = math.exp(math.lgamma(n + 1) - math.lgamma(at + 1) - math.lgamma(n - at + 1)
                    + at * math.log(chance) + (n - at) * math.log1p(-chance))
    total = 0.0
    while term > total * 1e-17:
        total += term
        term *= odds * ((n - at) / (at + 1) if rising else at / (n - at + 1))
        at += 1 if rising else -1
    return total if rising else 1 - total


def writing_probability(token: str) -> float:
    """The probability that ordinary writing looks as random as ``token``."""
    codes = np.frombuffer(token.rstrip("=").encode(), np.uint8)
    codes = codes[(codes != 45) & (codes != 95)]
    n = len(codes)
    if n < 8:
        return 1.0
    kind = np.select([codes < 48, codes < 58, codes < 91], [OTHER, DIGIT, CAPITAL], SMALL)
    kinds = tuple(np.unique(kind))
    letters = codes[kind != DIGIT] | 32
    size = ALPHABETS.get(kinds, 64)
    if size == 36 and (letters <= ord("f")).all():
        size = 16
    counts = np.bincount(codes)
    uniformity = (counts.astype(float) ** 2).sum() * size / n - n
    uneven = max(size * LETTER_REPEAT - 1, 0.2)
    expected, spread = size - 1 + (n - 1) * uneven, math.sqrt(2 * (size - 1) + 4 * (n - 1) * uneven)
    chances = [upper_tail((expected - uniformity) / spread)]
    changes = int((kind[1:] != kind[:-1]).sum())
    chances.append(at_least(changes, n - 1, KIND_CHANGE))
    vowel = np.isin(letters, list(b"aeiouy")).astype(float)
    if len(vowel) >= 8 and 0 < vowel.mean() < 1:
        centred = vowel - vowel.mean()
        serial = (centred[1:] * centred[:-1]).sum() / (centred ** 2).sum()
        chances.append(upper_tail((serial - VOWEL_CORRELATION) * math.sqrt(len(vowel))))
    half = -sum(math.log(max(p, 1e-300)) for p in chances)
    return math.exp(-half) * sum(half ** k / math.factorial(k) for k in range(len(chances)))


def base_spans(text: str) -> list[tuple[int, int, int, str]]:
    """Secrets of known form: ``(start, order of kind, end, kind)``."""
    found, low = [], text.lower()
    if any(word in low for word in ("passw", "secret", "token", "api")):
        found += [(m.start(), 0, m.end(), "assign") for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), "access") for m in ACCESS.finditer(text)]
    return found + [(m.start(), 2, m.end(), "hex") for m in HEX.finditer(text)]


def step_of(chance: float) -> int:
    """Place of a probability in the counts: higher is less likely."""
    return int(min(-math.log10(max(chance, 1e-300)), LEAST_POWER) * STEPS_PER_POWER)


def band_of(token: str) -> int:
    return int(np.searchsorted(BANDS, len(token), "right"))


def evidence_limits(documents: DataFrame, text: str = "text") -> list[int]:
    """For each band of lengths, the step from which a token is reported.

    All long tokens of the corpus are tested; only their counts by band and
    step come to the driver, a few thousand numbers whatever the corpus.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((len(BANDS) + 1, LEAST_POWER * STEPS_PER_POWER + 1), np.int64)
        for batch in batches:
            for whole in batch.column("text").to_pylist():
                for m in TOKEN.finditer(whole or ""):
                    seen[band_of(m[0]), step_of(writing_probability(m[0]))] += 1
        band, step = np.nonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(band, pa.int32()), pa.array(step, pa.int32()), pa.array(seen[band, step])],
                                         names=["band", "step", "n"])

    counts = documents.select(F.col(f"`{text}`").alias("text")).mapInArrow(count, "band int, step int, n long")
    total = np.zeros((len(BANDS) + 1, LEAST_POWER * STEPS_PER_POWER + 1))
    for r in counts.groupBy("band", "step").agg(F.sum("n").alias("n")).collect():
        total[r["band"], r["step"]] = r["n"]
    beyond = total[:, ::-1].cumsum(1)[:, ::-1]
    chance = 10.0 ** (-np.arange(total.shape[1]) / STEPS_PER_POWER)
    passes = (beyond > 0) & (chance * total.sum(1, keepdims=True) <= FALSE_SHARE * beyond)
    return [int(p.argmax()) if p.any() else total.shape[1] for p in passes]


def secret_spans(text: str, limits: list[int]) -> tuple[list[tuple[int, int, int, str]], list[tuple[int, int, int, str]]]:
    """Spans of known form, and those together with what the tests add."""
    base = base_spans(text)
    more = [(m.start(), len(KINDS), m.end(), "random") for m in TOKEN.finditer(text)
            if not any(m.start() < b[2] and b[0] < m.end() for b in base)
            and step_of(writing_probability(m[0])) >= limits[band_of(m[0])]]
    return base, base + more


def find_secrets(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, counts of each known form, their spans (``base``) and all spans (``spans``)."""
    limits = evidence_limits(documents, text)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            found = [secret_spans(t or "", limits) for t in batch.column("text").to_pylist()]
            counts = [pa.array([sum(s[1] == k for s in b) for b, _ in found], pa.int64()) for k in range(len(KINDS))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *counts, *(pa.array([spans_text(f[k]) for f in found], pa.string()) for k in (0, 1))],
                names=["doc_id", *(f"n_{k}" for k in KINDS), "base", "spans"])

    return documents.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text")).mapInArrow(
        scan, "doc_id long, n_assign long, n_access long, n_hex long, base string, spans string")


def mask_secrets(documents: DataFrame, text: str = "text", length: str = "n_chars", mask: str = "[SECRET]") -> DataFrame:
    """``documents`` with each secret in the text replaced by ``mask``; a NULL text stays NULL."""
    limits = evidence_limits(documents, text)

    def masked(whole: str | None) -> str | None:
        spans = sorted(secret_spans(whole, limits)[1]) if whole else []
        parts, at = [], 0
        for start, _, end, _ in spans:
            if end > at:
                parts += [whole[at:start], mask] if start >= at else []
                at = end
        return "".join([*parts, whole[at:]]) if spans else whole

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, text):
            place = batch.schema.get_field_index(text)
            texts = pa.array(map(masked, batch.column(place).to_pylist()), batch.schema.field(place).type)
            yield batch.set_column(place, batch.schema.field(place), texts)

    result = documents.mapInArrow(scan, documents.schema)
    if length not in documents.columns:
        return result
    return result.withColumn(length, F.length(f"`{text}`").cast(documents.schema[length].dataType))


def document_secrets(spark, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts of known forms, their digest, and all spans."""
    return find_secrets(read_documents(spark, tables_dir)).select(
        "doc_id", "n_assign", "n_access", "n_hex", F.sha2("base", 256).alias("base_sha256"), "spans")
