"""Best-fit packing of tokenised documents into sequences of fixed length.

Each document becomes its token ids and an end mark.  Only longer ones are cut,
into pieces of the full length with the remainder in front.  Pieces are dealt
at random into groups of bounded size; in each group the longest piece goes
first, always into the fullest open sequence that still has room.  A segment
tree over remaining capacities finds that sequence in logarithmic time.

Groups are large, so the few sequences that each of them leaves part-filled
don't count; nothing needs to see the whole corpus at once.

Defined cases: a NULL or empty text is a piece that holds the end mark alone;
repeated rows are packed as often as they occur; texts of any length are encoded
whole; pieces of equal length are taken in order of document and piece; an empty
table gives no pieces; other columns are ignored.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pubshare.llm.texts import blocks, read_documents

SEQUENCE_TOKENS = 2048
#: Id after each document.
END_ID = 0
#: Documents packed together in one group.
GROUP_DOCUMENTS = 50_000
#: White space as that pattern sees it, so long that matching it could overflow the matcher's stack.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")
#: How byte-level vocabularies of this family cut a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def byte_level_encoder(vocabulary_json: str) -> tiktoken.Encoding:
    """An encoder with the ids of a byte-level BPE vocabulary in ``tokenizers``' JSON.

    In these files a byte that prints stands for itself and the others, in
    order, for the characters from U+0100; ids follow the order of merges.
    Added tokens have ids of their own wherever their string stands in a text.
    """
    with open(vocabulary_json, encoding="utf-8") as f:
        content = json.load(f)
    vocabulary = content["model"]["vocab"]
    added = {token["content"]: token["id"] for token in content["added_tokens"]}
    printing = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printing)]
    byte_of = {chr(b): b for b in printing} | {chr(0x100 + k): b for k, b in enumerate(others)}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items()
             if all(c in byte_of for c in token) and token not in added}
    return tiktoken.Encoding("byte_level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=added)


def token_ids(encoder: tiktoken.Encoding, text: str) -> list[int]:
    """The ids of a text of any length.

    White space before a word is merged by itself, but for its last character,
    which may belong to the word.  Very long runs are therefore taken out of the
    text and merged apart, with the same ids.
    """
    ids, at = [], 0
    for run in LONG_SPACE.finditer(text):
        end = run.end()
        if end < len(text) and not text.startswith(tuple(encoder.special_tokens_set), end):
            end -= 1
        ids += encoder.encode(text[at:run.start()], allowed_special="all")
        ids += encoder._encode_single_piece(text[run.start():end])
        at = end
    return ids + encoder.encode(text[at:], allowed_special="all")


def cut(length: int, most: int = SEQUENCE_TOKENS) -> list[tuple[int, int]]:
    """Start and length of each piece of a document; only the first may be shorter."""
    first = (length - 1) % most + 1
    return [(0, first), *((at, most) for at in range(first, length, most))]


class FullestFit:
    """Open sequences by remaining capacity, over a segment tree of capacities."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.open = [[] for _ in range(capacity + 1)]
        self.tree = bytearray(2 * self.size)
        self.capacity, self.made = capacity, 0

    def _mark(self, room: int) -> None:
        node = room + self.size
        self.tree[node] = bool(self.open[room])
        while node > 1:
            node >>= 1
            self.tree[node] = self.tree[2 * node] | self.tree[2 * node + 1]

    def tightest(self, length: int) -> int | None:
        """The least capacity of at least ``length`` that an open sequence has."""
        node = length + self.size
        if self.tree[node]:
            return length
        while node > 1:
            if not node & 1 and self.tree[node + 1]:
                node += 1
                while node < self.size:
                    node = 2 * node if self.tree[2 * node] else 2 * node + 1
                return node - self.size
            node >>= 1
        return None

    def place(self, length: int) -> tuple[int, int]:
        """Put a piece into a sequence; gives the sequence's number and the offset there."""
        room = self.tightest(length)
        if room is None:
            number, room, self.made = self.made, self.capacity, self.made + 1
        else:
            number = self.open[room].pop()
            if not self.open[room]:
                self._mark(room)
        if left := room - length:
            self.open[left].append(number)
            if len(self.open[left]) == 1:
                self._mark(left)
        return number, self.capacity - room


def pack(lengths: np.ndarray, capacity: int = SEQUENCE_TOKENS) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, taking lengths in the order given."""
    fit = FullestFit(capacity)
    places = np.array([fit.place(n) for n in lengths.tolist()], np.int64).reshape(-1, 2)
    return places[:, 0], places[:, 1]


def token_pieces(documents: DataFrame, vocabulary_json: str, doc_id: str = "doc_id", text: str = "text",
                 most: int = SEQUENCE_TOKENS) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32, ids`` for each piece of every document."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_level_encoder(vocabulary_json)
        for batch in blocks(batches):
            rows, ids = [], []
            for key, whole in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                tokens = np.array([*token_ids(encoder, whole or ""), END_ID], "<u4")
                for k, (at, n) in enumerate(cut(len(tokens), most)):
                    part = tokens[at:at + n]
                    rows.append((key, k, at, n, zlib.crc32(part.tobytes())))
                    ids.append(part.view("<i4"))
            keys, *numbers = zip(*rows, strict=True)
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int64()), pa.array(numbers[0], pa.int32()),
                 *(pa.array(x, pa.int64()) for x in numbers[1:]),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "ids"])

    return documents.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text")).mapInArrow(
        encode, "doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>")


def packed(documents: DataFrame, vocabulary_json: str, doc_id: str = "doc_id", text: str = "text",
           most: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every piece — ``doc_id, piece, start, length, ids_crc32`` — with the
    sequence it is packed into (``sequence_id``) and its ``offset`` there."""
    groups = max(1, -(-documents.count() // GROUP_DOCUMENTS))
    pieces = token_pieces(documents, vocabulary_json, doc_id, text, most).drop("ids")

    def fill(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], kind="stable")
        number, offset = pack(rows["length"].to_numpy(), most)
        return rows.assign(sequence_id=number * groups + key[0], offset=offset).drop(columns="pack_group")

    dealt = pieces.withColumn("pack_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema.fields)
    return dealt.groupBy("pack_group").applyInPandas(fill, f"{columns}, sequence_id long, offset long")


def token_sequences(documents: DataFrame, vocabulary_json: str, doc_id: str = "doc_id", text: str = "text",
                    most: int = SEQUENCE_TOKENS) -> DataFrame:
    """The packed sequences themselves, ``sequence_id, ids``; identifiers must be unique."""
    places = packed(documents, vocabulary_json, doc_id, text, most).select("doc_id", "piece", "sequence_id", "offset")
    pieces = token_pieces(documents, vocabulary_json, doc_id, text, most).select("doc_id", "piece", "ids")
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return pieces.join(places, ["doc_id", "piece"]).groupBy("sequence_id").agg(
        F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))


def training_sequences(spark, tables_dir: str) -> DataFrame:
    """Every document's pieces, packed into sequences of 2048 tokens."""
    return packed(read_documents(spark, tables_dir), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
