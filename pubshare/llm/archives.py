r"""Web archives: pages written as WARC records, read back, and indexed.

Every capture becomes a record of a WARC 1.1 file.  A payload that occurs again
is stored once; the other captures are revisit records that refer to it.  Files are
written and read as text whose lines end with a record, so Spark commits them like
any table, and splits large ones among tasks if they are not compressed.  A block
that holds the beginning of a record itself is cut there into a segmented record.

The index gives the history of each URL.  Each task sorts the captures it has
read into a run that is stored; runs are then cut at common splitters of URL key,
time and page, and a loser tree merges the stretches of all runs within each range.
What one task merges are index rows of one range, never payloads.

Defined cases: a NULL html is an empty payload; a NULL page, URL or time comes back
as NULL and is ordered first; line breaks in a URL are percent-encoded; repeated
pages each have a record; an empty table gives archives without records.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pubshare.sources.tables import written

END = "\r\n\r\n"
#: What every record begins with.
OPENING = "WARC/1.1\r\nWARC-Type: "
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Smaller payloads are stored each time.
MIN_SHARED_BYTES = 1000
HISTORY = ["url_key", "captured_at", "page_id"]
INDEX_SCHEMA = ("url_key string, captured_at timestamp_ntz, page_id long, url string, payload_bytes long, "
                "payload_digest string, record_type string, refers_to long, place long")


def field(name: str, value: Column) -> Column:
    """A header line, left out if ``value`` is NULL."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def record_id(page: str) -> Column:
    return F.concat(F.lit("<urn:capture:"), F.coalesce(F.col(page).cast("string"), F.lit("")), F.lit(">"))


def with_originals(captures: DataFrame, min_bytes: int) -> DataFrame:
    """``captures`` with ``original``, the greatest page of an equal payload; NULL if there is no other."""
    hashed = captures.withColumn("_same", F.when(F.octet_length("payload") >= min_bytes, F.sha2("payload", 256)))
    shared = hashed.where("_same IS NOT NULL").groupBy("_same").agg(
        F.max("page_id").alias("original"), F.count("*").alias("times")).where("times > 1").drop("times")
    return hashed.join(shared, "_same", "left").drop("_same")


def write_archives(captures: DataFrame, path: str, min_bytes: int = MIN_SHARED_BYTES, compression: str = "gzip") -> None:
    """Write ``captures`` (``page_id, url, html, captured_at``) as WARC files below ``path``,
    one for each task, compressed as a whole (``none``: plain)."""
    pages = captures.select(
        F.col("page_id").cast("long").alias("page_id"), F.col("captured_at").cast("timestamp_ntz").cast("string").alias("at"),
        F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")).alias("url"),
        F.coalesce("html", F.lit("")).alias("payload"))
    told = with_originals(pages, min_bytes)
    again = F.col("original").isNotNull() & ~F.col("original").eqNullSafe(F.col("page_id"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html;charset=utf-8\r\nContent-Length: "),
                    F.octet_length("payload").cast("string"), F.lit(END))
    block = F.concat(http, F.when(again, "").otherwise(F.col("payload")))
    # The middle of a beginning of a record, so that no segment holds one.
    cut = F.split("block", r"(?<=WARC/)(?=1\.1\r\nWARC-Type: )", -1)
    segments = F.when(F.contains("block", F.lit(OPENING)), cut).otherwise(F.array("block"))
    cuts = told.select("page_id", "at", "url", "original", again.alias("again"), F.sha1("payload").alias("digest"),
                       block.alias("block")).withColumn("segments", segments)
    each = cuts.select("*", F.posexplode("segments").alias("number", "said")).withColumn("several", F.size("segments") > 1)
    first, last = F.col("number") == 0, F.col("number") == F.size("segments") - 1
    own_id = F.when(first, record_id("page_id")).otherwise(
        F.replace(record_id("page_id"), F.lit(">"), F.concat(F.lit("#"), F.col("number").cast("string"), F.lit(">"))))
    record = F.concat(
        F.lit(OPENING), F.when(~first, "continuation").when(F.col("again"), "revisit").otherwise("response"), F.lit("\r\n"),
        field("WARC-Record-ID", own_id),
        field("WARC-Date", F.concat(F.replace("at", F.lit(" "), F.lit("T")), F.lit("Z"))),
        field("WARC-Target-URI", F.col("url")), field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        field("WARC-Refers-To", F.when(F.col("again"), record_id("original"))),
        field("WARC-Profile", F.when(F.col("again"), REVISIT_PROFILE)),
        field("WARC-Segment-Number", F.when(F.col("several"), (F.col("number") + 1).cast("string"))),
        field("WARC-Segment-Origin-ID", F.when(~first, record_id("page_id"))),
        field("WARC-Segment-Total-Length", F.when(F.col("several") & last, F.octet_length("block").cast("string"))),
        field("Content-Type", F.when(first, "application/http;msgtype=response")),
        F.lit("Content-Length: "), F.octet_length("said").cast("string"), F.lit(END), F.col("said"))
    each.select(record.alias("record")).write.options(lineSep=END, compression=compression).text(path)


def read_archives(spark, path: str) -> DataFrame:
    """``page_id, url, captured_at, record_type, refers_to, payload_digest, payload_bytes, payload``
    of each capture in the WARC files below ``path``; revisits have no payload of their own."""
    records = spark.read.option("lineSep", OPENING).text(path).where("value <> ''")
    head = F.substring_index("value", END, 1)
    parts = records.select(head.alias("head"), F.substring("value", F.length(head) + len(END) + 1, F.length("value")).alias("rest"))

    def told(name: str) -> Column:
        return F.nullif(F.regexp_extract("head", rf"\r\n{name}: ([^\r]*)", 1), F.lit(""))

    def page(name: str) -> Column:
        return F.nullif(F.regexp_extract("head", rf"\r\n{name}: <urn:capture:([^#>]*)", 1), F.lit("")).cast("long")

    block = F.substring(F.col("rest").cast("binary"), F.lit(1), told("Content-Length").cast("int")).cast("string")
    fields = parts.select(
        F.substring_index("head", "\r\n", 1).alias("record_type"), page("WARC-Record-ID").alias("page_id"),
        told("WARC-Target-URI").alias("url"),
        F.rtrim(told("WARC-Date"), F.lit("Z")).cast("timestamp_ntz").alias("captured_at"),
        page("WARC-Refers-To").alias("refers_to"), F.substring_index(told("WARC-Payload-Digest"), ":", -1).alias("digest"),
        told("WARC-Segment-Number").cast("int").alias("number"), block.alias("block"))
    # The digest tells apart the segments of rows that share everything else.
    same = ["page_id", "url", "captured_at", "digest"]
    joined = fields.where("number IS NOT NULL").groupBy(*same).agg(
        F.min(F.when(F.col("number") == 1, F.struct("record_type", "refers_to"))).alias("first"),
        F.array_join(F.transform(F.array_sort(F.collect_set(F.struct("number", "block"))), lambda s: s["block"]), "").alias("block"))
    whole = fields.where("number IS NULL").drop("number").unionByName(joined.select(*same, "first.*", "block"))
    http = F.substring_index("block", END, 1)
    payload = F.when(F.col("record_type") != "revisit", F.substring("block", F.length(http) + len(END) + 1, F.length("block")))
    read = whole.withColumn("payload", payload).withColumn("stated", F.regexp_extract(http, r"\r\nContent-Length: (\d+)", 1).cast("long"))
    return read.select(
        "page_id", "url", "captured_at", "record_type", "refers_to",
        F.coalesce(F.sha1("payload"), "digest").alias("payload_digest"),
        F.coalesce(F.octet_length("payload").cast("long"), "stated").alias("payload_bytes"), "payload")


def url_key(url: Column) -> Column:
    """A key that sorts pages by site: the host's labels from the last to the first, then path and query."""
    host = F.regexp_replace(F.lower(F.regexp_extract(url, r"^[^:/?#]+://(?:[^/?#]*@)?([^/?#:]*)", 1)), r"^www\d*\.", "")
    path = F.lower(F.regexp_replace(url, r"^[^:/?#]+://[^/?#]*|#.*$", ""))
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), path)


def merged(keys: Sequence, starts: Sequence[int]) -> Iterator[int]:
    """Places of ``keys`` in order; ``starts`` are where its ascending runs begin.

    A loser tree keeps at each inner node the run that lost there, so that the
    next key takes one comparison per level.
    """
    k, at, ends = len(starts), list(starts), [*starts[1:], len(keys)]

    def front(run: int) -> tuple:
        return (0, keys[at[run]], run) if at[run] < ends[run] else (1,)

    fronts, losers = [front(run) for run in range(k)], [-1] * k

    def play(run: int, building: bool = False) -> int:
        node = (run + k) // 2
        while node:
            if building and losers[node] < 0:
                losers[node] = run
                return -1
            if fronts[losers[node]] < fronts[run]:
                losers[node], run = run, losers[node]
            node //= 2
        return run

    winner = max([play(run, building=True) for run in range(k)], default=-1)
    while winner >= 0 and fronts[winner][0] == 0:
        yield at[winner]
        at[winner] += 1
        fronts[winner] = front(winner)
        winner = play(winner)


def merge_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The index rows of one range in order, numbered by ``place`` over all ranges."""
    batches = [b for b in batches if b.num_rows]
    if not batches:
        return
    rows = pa.Table.from_batches(batches)
    columns = [rows.column("url_key"), rows.column("captured_at").cast(pa.int64()), rows.column("page_id")]
    keys = list(zip(*([(v is not None, v) for v in c.to_pylist()] for c in columns), strict=True))
    starts = [0, *(i for i in range(1, len(keys)) if keys[i] < keys[i - 1])]
    place = (TaskContext.get().partitionId() << 40) + np.arange(len(keys))
    in_order = rows.take(pa.array(merged(keys, starts), pa.int64())).append_column("place", pa.array(place))
    yield from in_order.combine_chunks().to_batches()


def capture_histories(records: DataFrame) -> DataFrame:
    """The index of ``records`` as :func:`read_archives` gives them: one row per capture,
    without its payload, where ``place`` orders all captures by URL key, time and page."""
    rows = records.select(url_key(F.col("url")).alias("url_key"), "captured_at", "page_id", "url", "payload_bytes",
                          "payload_digest", "record_type", "refers_to")
    runs = written(rows.sortWithinPartitions(*HISTORY))
    return runs.repartitionByRange(*HISTORY).mapInArrow(merge_runs, INDEX_SCHEMA)
