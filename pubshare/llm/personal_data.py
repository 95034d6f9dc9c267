"""Personal data in text: exact patterns plus a conditional random field.

Patterns find well-formed e-mail addresses, IP addresses, payment cards and
international phone numbers.  A linear-chain conditional random field over
word shapes, trained from a small labelled table, adds what people write in
other forms (``jo at site dot org``, numbers without a country code); each of
its finds must pass a plain check of its digits or parts.

Words become shape codes in numpy, chains of words are decoded by Viterbi in
batches, and chains that hold only plain words are skipped: the field labels
them as ordinary text throughout, which training verifies.

Defined cases: a NULL or empty text has no spans; repeated rows are scanned
each by itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pubshare.llm.texts import blocks, code_points, read_documents, spans_text

KINDS = ("email", "ip", "card", "phone")

#: An address can start right after another one's end or where no such character stands before.
EMAIL = regex.compile(r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Made-up lines; marked words carry the kind named in front, and each # stands for any digit.
LABELLED_LINES = """
You can reach me at {phone (###) ###-####} after lunch.
Call {phone ###-###-####} for the keys.
Our office is {phone ### ### ####} and the fax is broken.
Phone: {phone ###.###.####} or ask at the desk.
Tel {phone 0## ### ## ##} in the morning.
Ring {phone 0#### ######} tonight, please.
{phone (0##) #### ####} is the number of the shop.
Write to {email jo at site dot org} with questions.
Mail {email mary.jones at example dot com} today.
Send it to {email info (at) garden (dot) net} soon.
My address is {email sam [at] post [dot] example} now.
Contact {email k.lee@intranet} about the printer.
The card is {card ####-####-####-####} until May.
Pay with {card #### #### #### ####} and keep the slip.
Card number {card ####.####.####.####} was refused.
The server {ip ##[.]##[.]##[.]##} answers slowly.
Ping {ip 10 . ## . # . ##} and wait.
Block {ip ###[.]##[.]#[.]###} at the gate.
Licensed under the Apache License, Version #.#.
This work is licensed under the GNU General Public License, version #.
Chapter ## starts on page ### of the second volume.
In #### there were ##,### people in the town.
The total is $##,###.## for ## months.
Meet at noon on the map page or at ##:## or later.
On ####-##-## the run took ## minutes.
Release ##.#.# fixes ### bugs in # modules.
She was born in #### and moved at ##.
Order ######## shipped on ##/##/####.
The ratio was #.### at first and #.### at last.
Look at it and then at the line.
We sold ### of ### seats at ## each.
A score of ##-## ended the match.
Section #.#.# refers to table ##.
It costs ## or ## dollars at most.
They met at noon at the old house by the lake.
The rain in the hills fell and the river rose.
"""

#: Word features: digits in the word, whether it has letters, and single marks.
DIGIT_STEPS = np.array([0, 1, 2, 3, 4, 5, 7, 9, 12, 13])
MARKS = {"@": 0, ".": 1, "-": 2, "(": 3, "[": 3, "+": 4, ":": 5, "/": 5, ",": 6, "$": 6}
CUE_AT, CUE_DOT = 7, 8
N_DIGIT, N_FLAG = len(DIGIT_STEPS), 9
N_FEATURES = N_DIGIT + 1 + N_FLAG
N_CODES = N_DIGIT * 2 << N_FLAG
#: Words on either side whose shape counts.
REACH = 2
#: Words after which a long text may start a new chain at the next plain word.
CHAIN_WORDS = 32
SPACES = np.array([9, 10, 11, 12, 13, 32], np.uint32)


def word_shapes(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and shape code of each word of an array of code points."""
    space = (points == 32) | ((points >= 9) & (points <= 13))
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    edges = np.concatenate(([0], edges)) if not space[0] else edges
    starts, ends = edges[::2], edges[1::2]
    n_digits, code = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
    digits = np.flatnonzero((points >= 48) & (points <= 57))
    np.add.at(n_digits, np.searchsorted(starts, digits, "right") - 1, 1)
    marks = np.zeros(len(starts), np.int64)
    for mark, bit in MARKS.items():
        if bit in (1, 6):  # a mark at the word's end belongs to the sentence
            at = np.flatnonzero(points[:-1] == ord(mark))
            at = at[~space[at + 1]]
        else:
            at = np.flatnonzero(points == ord(mark))
        word = np.searchsorted(starts, at, "right") - 1
        np.bitwise_or.at(marks, word, 1 << bit)
    length = ends - starts
    inner = starts + (marks >> 3 & 1)
    bare = length - 2 * (marks >> 3 & 1)
    last = len(points) - 1
    letter = [points[np.minimum(inner + k, last)] for k in range(3)]
    marks |= ((bare == 2) & (letter[0] == ord("a")) & (letter[1] == ord("t"))).astype(np.int64) << CUE_AT
    marks |= ((bare == 3) & (letter[0] == ord("d")) & (letter[1] == ord("o")) & (letter[2] == ord("t"))
              ).astype(np.int64) << CUE_DOT
    some = np.flatnonzero(n_digits | marks)
    wordy = np.ones(len(starts), np.int64)
    for w in some:
        wordy[w] = (points[starts[w]:ends[w]] >= 65).any()
    code = (np.searchsorted(DIGIT_STEPS, n_digits, "right") - 1) * 2 + wordy
    return starts, ends, code << N_FLAG | marks


def features_of(codes: np.ndarray) -> np.ndarray:
    """The 0/1 features that a shape code stands for."""
    digits, wordy = codes >> N_FLAG >> 1, codes >> N_FLAG & 1
    flags = codes[:, None] >> np.arange(N_FLAG) & 1
    return np.concatenate([digits[:, None] == np.arange(N_DIGIT), wordy[:, None], flags], 1).astype(np.float64)


PLAIN = 1 << N_FLAG


class WordField:
    """A linear-chain conditional random field over shape codes of up to two words on either side."""

    def __init__(self, weights: np.ndarray, moves: np.ndarray):
        self.moves = moves
        every = features_of(np.arange(N_CODES))
        self.scores = [every @ w for w in weights]

    def emissions(self, codes: np.ndarray) -> np.ndarray:
        """Score of each label for each word; ``codes`` has ``REACH`` plain words at either end."""
        n = len(codes) - 2 * REACH
        return sum(score[codes[k:k + n]] for k, score in enumerate(self.scores))

    def decode(self, scores: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Best labels of many chains at once; the longest go first and all advance together."""
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = starts[order], lengths[order]
        labels = np.zeros(len(scores), np.int8)
        best, back = scores[starts], []
        for t in range(1, int(lengths[0])):
            live = int(np.searchsorted(-lengths, -t, "left"))
            paths = best[:live, :, None] + self.moves
            back.append(paths.argmax(1).astype(np.int8))
            best[:live] = paths.max(1) + scores[starts[:live] + t]
        label = best.argmax(1)
        labels[starts + lengths - 1] = label
        for t in range(int(lengths[0]) - 1, 0, -1):
            live = len(back[t - 1])
            label[:live] = back[t - 1][np.arange(live), label[:live]]
            labels[starts[:live] + t - 1] = label[:live]
        return labels


def labelled_table(lines: str = LABELLED_LINES, copies: int = 12, seed: int = 7) -> list[tuple[np.ndarray, np.ndarray]]:
    """Shape codes and labels of the labelled lines, each with several draws of its digits."""
    rng, table = np.random.default_rng(seed), []
    for line in lines.strip().splitlines() * copies:
        text, labels = "", []
        for part in re.split(r"(\{.*?\})", line):
            kind = re.match(r"\{(\w+) (.*)\}", part)
            text += kind[2] if kind else part
            labels += [KINDS.index(kind[1]) + 1 if kind else 0] * (len(text) - len(labels))
        text = re.sub("#", lambda _: str(rng.integers(1, 10)), text)
        starts, _, codes = word_shapes(code_points([text])[0])
        table.append((codes, np.array(labels)[starts]))
    return table


@lru_cache(maxsize=1)
def trained_field(steps: int = 300, rate: float = 0.1, decay: float = 1e-4) -> WordField:
    """Fit the field to the labelled table by gradient ascent on its log-likelihood."""
    table, k = labelled_table(), len(KINDS) + 1
    n, longest = len(table), max(len(c) for c, _ in table)
    codes, gold, live = np.full((n, longest + 2 * REACH), PLAIN), np.zeros((n, longest), int), np.zeros((n, longest))
    for row, (c, y) in enumerate(table):
        codes[row, REACH:len(c) + REACH], gold[row, :len(c)], live[row, :len(c)] = c, y, 1
    x = [features_of(codes[:, o:o + longest].ravel()).reshape(n, longest, -1) for o in range(2 * REACH + 1)]
    y = np.eye(k)[gold] * live[..., None]
    pairs = np.einsum("nti,ntj->ij", y[:, :-1], y[:, 1:])
    weights, moves = np.zeros((2 * REACH + 1, N_FEATURES, k)), np.zeros((k, k))
    memory = [np.zeros_like(weights), np.zeros_like(moves)]

    def log_sum(a, axis):
        top = a.max(axis, keepdims=True)
        return (np.log(np.exp(a - top).sum(axis, keepdims=True)) + top).squeeze(axis)

    for _ in range(steps):
        e = sum(x[o] @ weights[o] for o in range(2 * REACH + 1))
        ahead, behind = [e[:, 0]], [np.zeros((n, k))]
        for t in range(1, longest):
            step = log_sum(ahead[-1][:, :, None] + moves, 1) + e[:, t]
            ahead.append(np.where(live[:, t, None] > 0, step, ahead[-1]))
            u = longest - t
            step = log_sum(moves + (e[:, u] + behind[-1])[:, None, :], 2)
            behind.append(np.where(live[:, u, None] > 0, step, 0))
        ahead, behind = np.stack(ahead, 1), np.stack(behind[::-1], 1)
        total = log_sum(ahead[:, -1], 1)
        chance = np.exp(ahead + behind - total[:, None, None]) * live[..., None]
        both = np.exp(ahead[:, :-1, :, None] + moves + (e + behind)[:, 1:, None, :] - total[:, None, None, None])
        slopes = [np.stack([np.einsum("ntf,ntk->fk", x[o], y - chance) for o in range(2 * REACH + 1)]) / n - decay * weights,
                  (pairs - (both * live[:, 1:, None, None]).sum((0, 1))) / n - decay * moves]
        for value, slope, m in zip((weights, moves), slopes, memory, strict=True):
            m += slope * slope
            value += rate * slope / np.sqrt(m + 1e-8)
    field = WordField(weights, moves)
    plain = field.emissions(np.full(64 + 2 * REACH, PLAIN))
    if field.decode(plain, np.array([0]), np.array([64])).any():
        raise RuntimeError("the field must label plain words as ordinary text")
    return field


def luhn(digits: str) -> bool:
    odd = [int(d) for d in digits[::-1]]
    return (sum(odd[::2]) + sum(sum(divmod(2 * d, 10)) for d in odd[1::2])) % 10 == 0


def only_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def base_spans(text: str) -> list[tuple[int, int, int, str]]:
    """Well-formed personal data: ``(start, order of kind, end, kind)``."""
    found = []
    if "@" in text:
        found += [(m.start(), 0, m.end(), "email") for m in EMAIL.finditer(text)]
    found += [(m.start(), 1, m.end(), "ip") for m in IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(d := only_digits(m[0])) <= 19 and luhn(d):
            found.append((m.start(), 2, m.end(), "card"))
    if "+" in text:
        found += [(m.start(), 3, m.end(), "phone") for m in PHONE.finditer(text) if 9 <= len(only_digits(m[0])) <= 15]
    return found


def plausible(kind: str, text: str) -> bool:
    """A last check of what the field found."""
    digits = only_digits(text)
    if kind == "email":
        return bool(re.search(r"@[\w-]+|\bat\b.+\bdot\b", text)) and len(text) <= 254
    if kind == "ip":
        return (bool(re.fullmatch(r"[0-9]{1,3}(?: *[\[(]?(?:\.|dot)[\])]? *[0-9]{1,3}){3}", text))
                and all(int(p) <= 255 for p in re.findall("[0-9]+", text)))
    if kind == "card":
        return 12 <= len(digits) <= 19 and luhn(digits)
    return 9 <= len(digits) <= 15 and not re.search("[^0-9 ().+/-]", text)


def field_spans(texts: list[str], field: WordField) -> list[list[tuple[int, int, int, str]]]:
    """What the field finds in each text."""
    found: list[list[tuple[int, int, int, str]]] = [[] for _ in texts]
    points, at = code_points(texts)
    starts, ends, codes = word_shapes(points)
    if not len(starts) or not (odd := codes != PLAIN).any():
        return found
    # Mode "same" would give more places than words if there are fewer words than weights.
    calm = np.convolve(odd, np.ones(4 * REACH + 1))[2 * REACH:2 * REACH + len(odd)] == 0
    doc = np.searchsorted(at, starts, "right") - 1
    first = np.concatenate(([True], doc[1:] != doc[:-1]))
    pauses = np.flatnonzero(calm)
    block = pauses // CHAIN_WORDS
    first[pauses[np.concatenate(([True], block[1:] != block[:-1]))] if len(pauses) else []] = True
    chains = np.flatnonzero(first)
    lengths = np.diff(np.append(chains, len(starts)))
    some = np.add.reduceat(odd, chains) > 0
    labels = field.decode(field.emissions(np.pad(codes, REACH, constant_values=PLAIN)), chains[some], lengths[some])
    tagged = np.flatnonzero(labels)
    if not len(tagged):
        return found
    new = np.concatenate(([True], (np.diff(tagged) > 1) | (np.diff(labels[tagged]) != 0) | (np.diff(doc[tagged]) != 0)))
    runs = np.flatnonzero(new)
    for a, b in zip(tagged[runs], tagged[np.append(runs[1:], len(tagged)) - 1], strict=True):
        d, kind = int(doc[a]), int(labels[a]) - 1
        s, e = int(starts[a] - at[d]), int(ends[b] - at[d])
        e = s + len(texts[d][s:e].rstrip(".,;:!?\"'"))
        if plausible(KINDS[kind], texts[d][s:e]):
            found[d].append((s, kind, e, KINDS[kind]))
    return found


def find_personal_data(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, the well-formed spans (``base``) and all spans (``spans``), as ``kind:start:end`` lists."""
    trained = trained_field()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            base = [base_spans(t) if t else [] for t in texts]
            more = field_spans(texts, trained)
            every = [b + [s for s in m if not any(s[0] < x[2] and x[0] < s[2] for x in b)]
                     for b, m in zip(base, more, strict=True)]
            counts = [pa.array([sum(s[1] == k for s in b) for b in base], pa.int64()) for k in range(len(KINDS))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *counts, pa.array(map(spans_text, base), pa.string()),
                 pa.array(map(spans_text, every), pa.string())],
                names=["doc_id", *(f"n_{k}" for k in KINDS), "base", "spans"])

    return documents.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text")).mapInArrow(
        scan, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base string, spans string")


def personal_data(spark, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts of well-formed finds, their digest, and all spans."""
    return find_personal_data(read_documents(spark, tables_dir)).select(
        "doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("base", 256).alias("base_sha256"), "spans")
