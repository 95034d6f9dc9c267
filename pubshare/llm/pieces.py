"""SentencePiece encoding and decoding in numpy batches.

The distinct words of a block are encoded together, sorted by length: all that
are long enough advance by one character at a time.  At each position, hashes
of the substrings that end there probe the sorted keys of the pieces.  A piece
can end there only if merging would really have put it next to the piece before
it; of those, the longest is kept as backpointer, and following the pointers
from the end gives the word's pieces.  The ids equal those of the vocabulary's
own encoder, because that rule leaves exactly one way through a word.

A very long word is cut into parts that advance together as if each were a word.
A part's pieces depend on what lies before it only through the backpointers of
the last few characters, so each part is then continued from its predecessor's
until its pointers agree with those it had, and again if the predecessor changes.
Parts of equal text after equal pointers are worked out once.

Characters outside the vocabulary become the ids of their UTF-8 bytes, so that
decoding gives back every text exactly.

Defined cases: a NULL text has NULL ids; an empty text has none; the character
that stands for a space inside pieces (U+2581) decodes as a space.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pubshare.llm.texts import blocks, read_documents

#: Stands for a space inside pieces.
MARK = "▁"
#: A word with the spaces in front of it; a line break stands alone.
WORD = re.compile(rf"\n|{MARK}*[^{MARK}\n]+|{MARK}+")
#: Encoded words that a task remembers.
REMEMBERED = 300_000
#: Longest stretch of a word that is encoded in one go.  Having many divisors, it cuts repetitive words
#: into equal parts.
PART = 720
#: Leading bits of a key that are looked up before the sorted keys are.
FIRST_BITS = 21
BASE = 0x9E3779B97F4A7C15
#: So few words are followed one by one, more of them together.
FEW = 32


class PieceTable:
    """The pieces of a merging SentencePiece model as sorted arrays.

    Pieces are ranked in the order in which they are merged, single characters
    first.  ``left`` and ``right`` hold the two pieces that merging joins last
    to build each piece; a character is its own half.
    """

    def __init__(self, model: bytes):
        p = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(p.get_piece_size())
        self.text_of = [b"" if p.is_control(i) else bytes([int(p.id_to_piece(i)[3:5], 16)]) if p.is_byte(i)
                        else p.id_to_piece(i).encode() for i in ids]
        self.byte_ids = np.zeros(256, np.int32)
        plain = []
        for i in ids:
            if p.is_byte(i):
                self.byte_ids[int(p.id_to_piece(i)[3:5], 16)] = i
            elif not (p.is_control(i) or p.is_unknown(i) or p.is_unused(i)):
                plain.append((len(p.id_to_piece(i)) > 1, -p.get_score(i), i, p.id_to_piece(i)))
        plain.sort()
        rank = {piece: r for r, (*_, piece) in enumerate(plain)}
        halves = [self._halves(piece, rank) for piece in rank]
        self.ids = np.array([i for *_, i, _ in plain], np.int32)
        self.left = np.array([a for a, _ in halves])
        self.right = np.array([b for _, b in halves])
        made = np.array([a >= 0 for a, _ in halves])
        self.longest = max(map(len, rank))
        keys = np.array([substring_key(piece) for piece in rank], np.uint64)
        order = np.argsort(keys)
        order = order[made[order]]
        self.keys, self.ranks = keys[order], order
        self.first_bits = np.zeros(1 << FIRST_BITS, bool)
        self.first_bits[self.keys >> np.uint64(64 - FIRST_BITS)] = True
        joins = sorted((rank[t[:k]] * len(rank) + rank[t[k:]], r) for t, r in rank.items()
                       for k in range(1, len(t)) if t[:k] in rank and t[k:] in rank)
        self.pairs, self.joined = (np.array(x, np.int64) for x in zip(*joins, strict=True))
        self.pair_bits = np.zeros(1 << FIRST_BITS, bool)
        self.pair_bits[pair_place(self.pairs)] = True

    @staticmethod
    def _halves(piece: str, rank: dict[str, int]) -> tuple[int, int]:
        """The last two parts when ``piece`` is merged; -1 if merging never makes it."""
        parts = list(piece)
        while len(parts) > 2:
            r, k = min((rank.get(parts[k] + parts[k + 1], len(rank)), k) for k in range(len(parts) - 1))
            if r == len(rank):
                return -1, -1
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
        return (rank[piece],) * 2 if len(parts) == 1 else tuple(rank.get(x, -1) for x in parts)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where ``keys`` has the key of a piece, and that piece's rank."""
        likely = np.flatnonzero(self.first_bits[keys >> np.uint64(64 - FIRST_BITS)])
        at = np.minimum(np.searchsorted(self.keys, keys[likely]), len(self.keys) - 1)
        hit = self.keys[at] == keys[likely]
        return likely[hit], self.ranks[at[hit]]

    def neighbours(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging leaves ``a`` and ``b`` side by side.

        Takes the two apart again in reverse order of merging; they stay apart
        if no join across their seam was ever due before the merges that built them.
        """
        good = np.ones(len(a), bool)
        live, n = np.arange(len(a)), len(self.ids)
        due = np.full(len(a), n + 1)
        while len(live):
            key = a * n + b
            likely = np.flatnonzero(self.pair_bits[pair_place(key)])
            at = np.minimum(np.searchsorted(self.pairs, key[likely]), len(self.pairs) - 1)
            crossed = np.zeros(len(key), bool)
            crossed[likely] = (self.pairs[at] == key[likely]) & (self.joined[at] < due[likely])
            good[live[crossed]] = False
            inner_a, inner_b = self.right[a], self.left[b]
            # The piece merged later is undone first; a single character can't be undone.
            undo_a = (inner_a != a) & ((a > b) | (inner_b == b))
            undo_b = ~undo_a & (inner_b != b)
            due = np.where(undo_a, a, b + 1)
            a, b = np.where(undo_a, inner_a, a), np.where(undo_b, inner_b, b)
            on = ~crossed & (undo_a | undo_b)
            live, a, b, due = live[on], a[on], b[on], due[on]
        return good

    def advance(self, points: np.ndarray, last: np.ndarray, size: np.ndarray, begin: np.ndarray, length: np.ndarray,
                continued: bool) -> None:
        """Set the last piece and its size at each character of the stretches, given longest first.

        Stretches that are ``continued`` build on the pieces before them, and end
        where the pieces have been the same as before for long enough to stay so.
        """
        calm = np.zeros(len(begin), np.int64)
        for end in range(1, int(length[0]) + 1):
            live = int(np.searchsorted(-length, -end, "right"))
            if not live:
                break
            here = begin[:live] + end - 1
            key = np.zeros(live, np.uint64)
            word, span, piece = [], [], []
            for back in range(self.longest if continued else min(end, self.longest)):
                key = key * np.uint64(BASE) + spread(points[here - back])
                hit, found = self.find(key)
                word.append(hit)
                span.append(np.full(len(hit), back + 1))
                piece.append(found)
            word, span, piece = map(np.concatenate, (word, span, piece))
            before = last[here[word] - span]
            if not continued:
                before = np.where(span < end, before, -1)
            fits = np.ones(len(word), bool)
            joint = before >= 0
            fits[joint] = self.neighbours(before[joint], piece[joint])
            word, span, piece = word[fits], span[fits], piece[fits]
            if continued:
                old = last[here]
                last[here], size[here] = -1, 1
            last[here[word]], size[here[word]] = piece, span
            if continued:
                calm = np.where(last[here] == old, calm[:live] + 1, 0)
                on = calm < self.longest
                begin, length, calm = begin[:live][on], length[:live][on], calm[on]

    def encode_words(self, words: list[str]) -> list[np.ndarray]:
        """The ids of each word."""
        order = sorted(range(len(words)), key=lambda k: -len(words[k]))
        lengths = np.array([len(words[k]) for k in order])
        starts = np.concatenate(([0], np.cumsum(lengths)))
        points = np.frombuffer("".join(words[k] for k in order).encode("utf-32-le", "surrogatepass"), np.uint32)
        last = np.full(len(points), -1)
        size = np.ones(len(points), np.int64)
        parts = -(-lengths // PART)
        nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        begin = np.repeat(starts[:-1], parts) + nth * PART
        length = np.minimum(np.repeat(lengths, parts) - nth * PART, PART)
        longest_first = np.argsort(-length, kind="stable")
        begin, length, nth = begin[longest_first], length[longest_first], nth[longest_first]
        self.advance(points, last, size, begin, length, False)
        later = sorted(zip(begin[nth > 0].tolist(), (begin + length)[nth > 0].tolist(), strict=True))
        known = {}
        while later:
            new = {}
            for low, high in later:
                key = last[low - self.longest:low].tobytes(), points[low:high].tobytes()
                if key in known:
                    last[low:high], size[low:high] = known[key]
                else:
                    new[key] = low, high
            if not new:
                break
            stretches = np.array(sorted(new.values(), key=lambda x: x[0] - x[1]))
            self.advance(points, last, size, stretches[:, 0], stretches[:, 1] - stretches[:, 0], True)
            known.update((key, (last[low:high].copy(), size[low:high].copy())) for key, (low, high) in new.items())
        ids, borders = self.followed(points, last, size, starts)
        result: list[np.ndarray] = [ids[:0]] * len(words)
        for k, low, high in zip(order, borders[:-1].tolist(), borders[1:].tolist(), strict=True):
            result[k] = ids[low:high]
        return result

    def followed(self, points: np.ndarray, last: np.ndarray, size: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in one array, by the backpointers from each word's end, and where each word's begin."""
        ends = np.zeros(len(points), bool)
        first, at = starts[:-1], starts[1:] - 1
        while len(at) > FEW:
            on = at >= first
            first, at = first[on], at[on]
            ends[at] = True
            at = at - size[at]
        for low, here in zip(first.tolist(), at.tolist(), strict=True):
            sizes = size[low:here + 1].tolist()
            while here >= low:
                ends[here] = True
                here -= sizes[here - low]
        ends = np.flatnonzero(ends)
        pieces, width = last[ends], np.ones(len(ends), np.int64)
        strange = pieces < 0
        letters = [chr(c).encode("utf-8", "surrogatepass") for c in points[ends[strange]].tolist()]
        width[strange] = [len(x) for x in letters]
        ids = np.repeat(self.ids[pieces], width)
        ids[np.repeat(strange, width)] = self.byte_ids[np.frombuffer(b"".join(letters), np.uint8)]
        return ids, np.concatenate(([0], np.cumsum(width)))[np.searchsorted(ends, starts)]

    def decode(self, ids: np.ndarray) -> str:
        """The text that ``ids`` were made from."""
        text = b"".join(map(self.text_of.__getitem__, ids.tolist())).decode("utf-8", "replace").replace(MARK, " ")
        return text[1:] if text.startswith(" ") else text


def spread(points: np.ndarray) -> np.ndarray:
    x = (points.astype(np.uint64) + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def pair_place(pairs: np.ndarray) -> np.ndarray:
    """Where a pair of pieces is looked up before the sorted pairs are."""
    return (pairs.astype(np.uint64) * np.uint64(BASE)) >> np.uint64(64 - FIRST_BITS)


def substring_key(piece: str) -> int:
    """The key of a substring, built from its end to its start."""
    key = 0
    for x in spread(np.array([ord(c) for c in piece[::-1]], np.uint32)).tolist():
        key = (key * BASE + x) % (1 << 64)
    return key


@lru_cache(maxsize=1)
def piece_table(model: bytes) -> PieceTable:
    return PieceTable(model)


def encode_texts(texts: list[str | None], table: PieceTable, known: dict[str, bytes]) -> list[np.ndarray | None]:
    """The ids of each text; ``known`` remembers the words' ids, as bytes, from one call to the next."""
    split = [None if t is None else WORD.findall(MARK + t.replace(" ", MARK)) if t else [] for t in texts]
    if len(known) > REMEMBERED:
        known.clear()
    new = list(set().union(*filter(None, split)).difference(known))
    if new:
        known.update((w, ids.tobytes()) for w, ids in zip(new, table.encode_words(new), strict=True))
    return [None if words is None else np.frombuffer(b"".join(map(known.__getitem__, words)), np.int32) for words in split]


def encoded(documents: DataFrame, model: bytes, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, ids`` for every document; ``model`` is the content of a SentencePiece file."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, known = piece_table(model), {}
        for batch in blocks(batches):
            ids = encode_texts(batch.column("text").to_pylist(), table, known)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.list_(pa.int32()))], names=["doc_id", "ids"])

    return documents.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text")).mapInArrow(
        encode, "doc_id long, ids array<int>")


def decoded(encodings: DataFrame, model: bytes, doc_id: str = "doc_id", ids: str = "ids") -> DataFrame:
    """``doc_id, ids, text`` for every row of ids."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = piece_table(model)
        for batch in batches:
            texts = [table.decode(np.asarray(row.values)) if row.is_valid else None for row in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=["doc_id", "ids", "text"])

    return encodings.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{ids}`").alias("ids")).mapInArrow(
        decode, "doc_id long, ids array<int>, text string")


def read_model(folder: str, name: str = "piece_bpe_32k.model") -> bytes:
    with open(os.path.join(folder, name), "rb") as f:
        return f.read()


def document_pieces(spark, tables_dir: str) -> DataFrame:
    """Every document as piece ids, with the digest of the text that they decode to."""
    model = read_model(os.environ["TOKENIZER_DIR"])
    both = decoded(encoded(read_documents(spark, tables_dir), model), model)
    return both.select("doc_id", "ids", F.size("ids").cast("long").alias("n_ids"), F.sha2("text", 256).alias("text_sha256"))
