"""Exact de-duplication by sorting whole texts.

Texts are normalised (a run of white space becomes one space) and dealt out by
range: Spark samples splitters of a short sort key — the text's first bytes, a
64-bit hash of the whole and the document's id — so that equal texts stand next
to each other even where a hot text fills many partitions.  Spark's external
sort then orders each partition, and neighbours are compared in full.  Runs of
equal texts that touch a partition's border are joined with their continuation
in the next partition by their full text.  Of each group, the smallest
identifier stays.

Defined cases: a NULL text counts as the empty text; a NULL identifier counts
as larger than any other; rows that repeat both identifier and text all carry
their group's figures, and ``distinct_documents`` keeps one of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pubshare.llm.texts import read_documents
from pubshare.sources.tables import written

#: Characters of the text in the sampled sort key; the rest is in its hash.
KEY_CHARS = 32
#: Runs of a partition are numbered within so many bits.
RUN_BITS = 40


def normalised(text: Column) -> Column:
    """``text`` with each run of white space replaced by one space; NULL is empty."""
    odd_space = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
    return F.regexp_replace(F.coalesce(text, F.lit("")), odd_space, " ")


def number_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the runs of equal texts in a sorted partition.

    Gives a row ``id, run, text_sha256`` for each document and, for the runs
    that may go on in a neighbouring partition, a row with ``edge_text``.
    Where the input has a column ``row``, only the first document of each run
    is given, with its ``row``.
    """
    base = TaskContext.get().partitionId() << RUN_BITS
    run, last, digest, row_type = -1, None, "", None
    first_key, key, edges, recent = None, None, [], []
    for batch in batches:
        runs, digests, starts = [], [], []
        for at, (text, mark) in enumerate(zip(
                batch.column("whole").to_pylist(), batch.column("mark").to_pylist(), strict=True)):
            if text != last:
                run, last, digest = run + 1, text, hashlib.sha256(text).hexdigest()
                starts.append(at)
                first_key = mark if first_key is None else first_key
                if mark != key:
                    key, recent = mark, []
                (edges if mark == first_key else recent).append((base + run, text))
            runs.append(base + run)
            digests.append(digest)
        columns = {"id": batch.column("id"), "run": pa.array(runs, pa.int64()),
                   "text_sha256": pa.array(digests, pa.string()), "edge_text": pa.nulls(len(runs), pa.binary())}
        if "row" in batch.schema.names:
            row_type = batch.schema.field("row").type
            columns["row"] = batch.column("row")
            yield pa.RecordBatch.from_pydict(columns).take(pa.array(starts, pa.int64()))
        else:
            yield pa.RecordBatch.from_pydict(columns)
    if edges := edges + recent:
        n = len(edges)
        columns = {"id": pa.nulls(n, pa.int64()), "run": pa.array([r for r, _ in edges], pa.int64()),
                   "text_sha256": pa.nulls(n, pa.string()), "edge_text": pa.array([t for _, t in edges], pa.binary())}
        if row_type is not None:
            columns["row"] = pa.nulls(n, row_type)
        yield pa.RecordBatch.from_pydict(columns)


def sorted_runs(documents: DataFrame, doc_id: str, text: str, whole_rows: bool) -> tuple[DataFrame, DataFrame]:
    """The numbered runs of ``documents``, and ``run, joined_run`` for the runs
    that continue one of an earlier partition."""
    whole = documents.select(
        F.col(f"`{doc_id}`").cast("long").alias("id"), normalised(F.col(f"`{text}`")).alias("whole"),
        *([F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("row")] if whole_rows else []))
    keyed = whole.withColumns({"head": F.substring("whole", 1, KEY_CHARS), "mark": F.xxhash64("whole"),
                               "whole": F.encode("whole", "UTF-8")})
    by_id = F.asc_nulls_last("id")
    ordered = keyed.repartitionByRange("head", "mark", by_id).sortWithinPartitions("head", "mark", "whole", by_id)
    given = ordered.drop("head")
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("run", T.LongType()),
                           T.StructField("text_sha256", T.StringType()), T.StructField("edge_text", T.BinaryType()),
                           *(T.StructField("row", f.dataType) for f in given.schema.fields if f.name == "row")])
    rows = written(given.mapInArrow(number_runs, schema))
    # The texts of two hash values a partition at most, so this map stays small.
    joined = rows.where("edge_text IS NOT NULL").select(
        "run", F.min("run").over(Window.partitionBy("edge_text")).alias("joined_run")).where("joined_run < run")
    return rows.where("edge_text IS NULL").drop("edge_text"), joined


def equal_groups(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``id, keep_id, group_size, text_sha256``."""
    docs, joined = sorted_runs(documents, doc_id, text, whole_rows=False)
    docs = docs.join(joined, "run", "left").withColumn("run", F.coalesce("joined_run", "run"))
    sizes = docs.groupBy("run").agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
    return docs.join(sizes, "run").select("id", "keep_id", "group_size", "text_sha256")


def distinct_documents(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` with one row of each group of equal texts, that of the smallest identifier."""
    firsts, joined = sorted_runs(documents, doc_id, text, whole_rows=True)
    return firsts.join(joined, "run", "left_anti").select("row.*")


def exact_copies(spark, tables_dir: str) -> DataFrame:
    """For every document, which document of equal text stays and how many are equal."""
    return equal_groups(read_documents(spark, tables_dir)).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
