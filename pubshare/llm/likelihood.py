"""Document scores from a masked language model trained on the corpus itself.

A small network predicts every word from the two words on either side of it.
The logarithms of its conditional probabilities, summed over a document, are
the document's pseudo-likelihood; fluent text scores high per word, junk low.

The network has the same size for every corpus.  A word's vector is put together from
rows of a fixed table, one for each place beside the masked word, which different
bits of the word's hash choose; so nearly every word has a vector of its own.
What is predicted is a word's class, 15 bits of its hash, digit by digit, which keeps
one prediction to three small softmaxes.  The word's probability is that of its
class times the word's share of the class, from exact counts of all words.

These counts grow with the corpus.  They stay in a distributed table and are joined to
the rarer words of each document; the most frequent words, a fixed number, are known
to every task, so no word that many documents share is joined.  Every partition
trains the network on all of its text in numpy, and the partitions' weights are
averaged, a bounded number at a time.

Defined cases: a NULL or blank text has no words, a sum of 0 and a NULL mean;
repeated rows each have a score; a text of any length is scored whole; an empty
table gives no rows; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pubshare.llm.texts import blocks, read_documents, word_hashes
from pubshare.sources.tables import written

#: Places of the words that predict, relative to the masked one.
AROUND = (-2, -1, 1, 2)
WIDTH = 16
#: Rows of embeddings for each place, a power of two, and the bits of a word's hash from which each place takes its row.
ROWS, BITS = 1 << 14, (15, 27, 39, 50)
#: Digits of a class are below this; there are its cube of classes.
BASE = 32
CLASSES = BASE ** 3
#: A word that makes up at least one in so many is known to every task, so there are at most so many of them.
FREQUENT = 1 << 20
#: Words in a training step, and its learning rate.
STEP_WORDS, RATE = 8192, 0.1
#: Bound of the scores that enter a softmax.
LARGEST = 60
#: Models averaged by one task, and rows of weights that travel together.
AVERAGED, PIECE = 64, 4096


def classes(words: np.ndarray) -> np.ndarray:
    return (words & np.uint64(CLASSES - 1)).astype(np.int64)


def counted_words(documents: DataFrame) -> DataFrame:
    """``word, n``: the hash of every word and how often it occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            words, n = np.unique(word_hashes([t or "" for t in batch.column("text").to_pylist()])[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n, pa.int64())], names=["word", "n"])

    return written(documents.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))


def class_sizes(counts: DataFrame) -> np.ndarray:
    """The number of words in each class."""
    sums = counts.groupBy(F.col("word").bitwiseAND(F.lit(CLASSES - 1)).alias("class")).agg(F.sum("n").alias("n")).toArrow()
    sizes = np.zeros(CLASSES)
    sizes[np.asarray(sums.column("class")).astype(np.int64)] = np.asarray(sums.column("n"))
    return sizes


def frequent_words(counts: DataFrame, total: float) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of the frequent words in ascending order, and the logarithms of their counts."""
    often = counts.where(F.col("n") >= total / FREQUENT).toArrow()
    words = np.asarray(often.column("word")).astype(np.int64).view(np.uint64)
    order = np.argsort(words)
    return words[order], np.log(np.asarray(often.column("n")).astype(np.float64))[order]


def grouped(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order that brings equal ids together, the distinct ids, and where each begins.

    Sorts by 16 bits at a time, which is fast.
    """
    order = np.argsort(ids.astype(np.uint16), kind="stable")
    if ids.max() >> 16:
        order = order[np.argsort((ids[order] >> 16).astype(np.uint16), kind="stable")]
    ids = ids[order]
    first = np.flatnonzero(np.concatenate(([True], ids[1:] != ids[:-1])))
    return order, ids[first], first


class WindowModel:
    """The network: summed embeddings of the surrounding words, tanh, a softmax for each digit of the class.

    ``weights`` holds the embeddings for each place, of which the last stands for
    the edge of a text, and then the weights that all words share.
    """

    def __init__(self, weights: np.ndarray | None = None):
        shapes = {"lean": (WIDTH,), "digit0": (WIDTH + 1, BASE), "digit1": (WIDTH + 1, BASE),
                  "digit2": (WIDTH + 1, BASE), "after0": (BASE, BASE), "after1": (BASE ** 2, BASE)}
        self.own = len(AROUND) * (ROWS + 1)
        if weights is None:
            shared = -(-sum(int(np.prod(s)) for s in shapes.values()) // WIDTH)
            weights = np.random.default_rng(1).standard_normal((self.own + shared, WIDTH), np.float32) * np.float32(0.1)
        self.weights, at = weights, 0
        self.parts = {"around": weights[:self.own].reshape(len(AROUND), ROWS + 1, WIDTH)}
        rest = weights[self.own:].reshape(-1)
        for name, shape in shapes.items():
            self.parts[name] = rest[at:at + int(np.prod(shape))].reshape(shape)
            at += int(np.prod(shape))

    @staticmethod
    def around(words: np.ndarray, n: np.ndarray) -> np.ndarray:
        """For each place, the embedding's row of the word that stands there; ``n`` tells how many words each text has."""
        reach = max(AROUND)
        place = np.arange(len(words)) + reach * (1 + np.repeat(np.arange(len(n)), n))
        rows = np.empty((len(AROUND), len(words)), np.int64)
        for k, (away, bit) in enumerate(zip(AROUND, BITS, strict=True)):
            padded = np.full(len(words) + reach * (len(n) + 1), ROWS)
            padded[place] = (words >> np.uint64(bit)) & np.uint64(ROWS - 1)
            rows[k] = padded[place + away]
        return rows

    def predict(self, ids: np.ndarray, around: np.ndarray) -> tuple:
        """Log-probabilities of ``ids``, with what the gradient needs."""
        p = self.parts
        hidden = np.tanh(sum(p["around"][k][a] for k, a in enumerate(around)) + p["lean"])
        upto1 = ids // BASE
        upto0 = upto1 // BASE
        rows, total, errors, ones = np.arange(len(ids)), 0.0, [], np.ones(BASE, np.float32)
        for k, (before, target) in enumerate(((None, upto0), (upto0, upto1 % BASE), (upto1, ids % BASE))):
            scores = hidden @ p[f"digit{k}"][:-1] + p[f"digit{k}"][-1]
            if k:
                scores += p[f"after{k - 1}"][before]
            # Within these bounds no exponential overflows.
            np.clip(scores, -LARGEST, LARGEST, out=scores)
            chosen = scores[rows, target]
            np.exp(scores, out=scores)
            sums = scores @ ones
            total = total + chosen - np.log(sums)
            errors.append((scores, sums, before, target))
        return total, hidden, errors

    def learn(self, ids: np.ndarray, around: np.ndarray, memory: dict[str, np.ndarray]) -> None:
        """One step of gradient ascent on the mean log-probability of ``ids``."""
        p, n, rows = self.parts, len(ids), np.arange(len(ids))
        _, hidden, errors = self.predict(ids, around)
        slopes, back = {}, np.zeros_like(hidden)
        for k, (scores, sums, before, target) in enumerate(errors):
            error = np.multiply(scores, (-1 / sums)[:, None], out=scores)
            error[rows, target] += 1
            slopes[f"digit{k}"] = np.concatenate([hidden.T @ error, error.sum(0, keepdims=True)])
            back += error @ p[f"digit{k}"][:-1].T
            if k == 1:
                slopes["after0"] = (before == np.arange(BASE)[:, None]).astype(np.float32) @ error
            elif k == 2:
                order, some, first = grouped(before)
                self.move(p["after1"], np.add.reduceat(error[order], first, axis=0) / n, memory["after1"], some)
        back *= 1 - hidden * hidden
        slopes["lean"] = back.sum(0)
        for name, slope in slopes.items():
            self.move(p[name], slope / n, memory[name], slice(None))
        for k, a in enumerate(around):
            order, some, first = grouped(a)
            self.move(p["around"][k], np.add.reduceat(back[order], first, axis=0) / n, memory["around"][k], some)

    @staticmethod
    def move(part: np.ndarray, slope: np.ndarray, memory: np.ndarray, where) -> None:
        memory[where] = total = memory[where] + slope * slope
        part[where] += RATE * slope / np.sqrt(total + np.float32(1e-10))


def trained_weights(documents: DataFrame) -> np.ndarray:
    """Weights of the network trained on every document: one pass in each partition, then the mean.

    A partition passes on only the embeddings that its words chose, and they count
    as often as they were chosen there.
    """

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = WindowModel()
        memory = {k: np.zeros(part.shape, np.float32) for k, part in model.parts.items()}
        seen = np.zeros(len(model.weights))
        for batch in blocks(batches):
            words, n = word_hashes([t or "" for t in batch.column("text").to_pylist()])
            ids, around = classes(words), model.around(words, n)
            mixed = np.random.default_rng(int(seen[-1])).permutation(len(ids))
            for at in range(0, len(ids), STEP_WORDS):
                step = mixed[at:at + STEP_WORDS]
                model.learn(ids[step], around[:, step], memory)
            for k, rows in enumerate(around):
                seen[k * (ROWS + 1):(k + 1) * (ROWS + 1)] += np.bincount(rows, minlength=ROWS + 1)
            seen[model.own:] += len(ids)
        rows = np.flatnonzero(seen)
        for piece in np.unique(rows // PIECE):
            some = rows[np.searchsorted(rows, piece * PIECE):np.searchsorted(rows, (piece + 1) * PIECE)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([TaskContext.get().partitionId()], pa.int64()), pa.array([piece], pa.int32()),
                 pa.array([some], pa.list_(pa.int64())), pa.array([seen[some]]), pa.array([model.weights[some].ravel()])],
                names=["model", "piece", "rows", "seen", "weights"])

    def average(models: pd.DataFrame) -> pd.DataFrame:
        order, rows, first = grouped(np.concatenate(models["rows"].to_list()))
        seen = np.concatenate(models["seen"].to_list())[order]
        weights = np.concatenate(models["weights"].to_list()).reshape(len(seen), -1)[order]
        total = np.add.reduceat(seen, first)
        mean = np.add.reduceat(weights * seen[:, None], first, axis=0) / total[:, None]
        return pd.DataFrame({"model": models["model"].iloc[:1] // AVERAGED, "piece": models["piece"].iloc[:1],
                             "rows": [rows], "seen": [total], "weights": [mean.astype(np.float32).ravel()]})

    schema = "model long, piece int, rows array<long>, seen array<double>, weights array<float>"
    models = documents.mapInArrow(train, schema)
    left = documents.rdd.getNumPartitions()
    while left > 0:
        models = models.groupBy((F.col("model") / AVERAGED).cast("long"), "piece").applyInPandas(average, schema)
        left //= AVERAGED
    weights = WindowModel().weights
    for batch in models.select("rows", "weights").toArrow().to_batches():
        rows = np.asarray(batch.column("rows").flatten())
        weights[rows] = np.asarray(batch.column("weights").flatten()).reshape(len(rows), -1)
    return weights


def scored(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_words, log_likelihood, mean_log_likelihood`` for every document."""
    docs = documents.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    texts = docs.select("text")
    counts = counted_words(texts)
    sizes = class_sizes(counts)
    known, log_counts = frequent_words(counts, sizes.sum())
    log_sizes, weights = np.log(np.maximum(sizes, 1)), trained_weights(texts)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trained = WindowModel(weights)
        for batch in blocks(batches):
            words, n = word_hashes([t or "" for t in batch.column("text").to_pylist()])
            ids, around = classes(words), trained.around(words, n)
            chances = np.zeros(len(ids) + 1)
            for at in range(0, len(ids), STEP_WORDS):
                step = slice(at, at + STEP_WORDS)
                chances[1:][step] = trained.predict(ids[step], around[:, step])[0]
            chances[1:] -= log_sizes[ids]
            at = np.minimum(np.searchsorted(known, words), len(known) - 1)
            frequent = known[at] == words if len(known) else np.zeros(len(words), bool)
            chances[1:][frequent] += log_counts[at[frequent]]
            upto, ends = np.cumsum(chances), np.cumsum(n)
            rare = np.concatenate(([0], np.cumsum(~frequent)))
            borders = np.concatenate(([0], rare[ends])).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(upto[ends] - upto[ends - n]),
                 pa.ListArray.from_arrays(pa.array(borders), pa.array(words[~frequent].view(np.int64)))],
                names=["doc_id", "n_words", "known", "rare"])

    rows = written(docs.mapInArrow(score, "doc_id long, n_words long, known double, rare array<long>")
                   .withColumn("row", F.monotonically_increasing_id()))
    rest = rows.select("row", F.explode("rare").alias("word")).join(counts, "word").groupBy("row").agg(F.sum(F.ln("n")).alias("rest"))
    total = F.col("known") + F.coalesce("rest", F.lit(0.0))
    return rows.join(rest, "row", "left").select(
        "doc_id", "n_words", total.alias("log_likelihood"),
        F.when(F.col("n_words") > 0, total / F.col("n_words")).alias("mean_log_likelihood"))


def document_likelihoods(spark, tables_dir: str) -> DataFrame:
    """How well each document's words fit their surroundings, by a model of the whole corpus."""
    return scored(read_documents(spark, tables_dir))
