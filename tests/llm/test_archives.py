"""Web archives: round trips, shared payloads and merged histories (pages made up for the tests)."""

import datetime as dt
import hashlib
import random

import pytest

from pubshare.llm import archives

SCHEMA = "page_id long, url string, html string, captured_at timestamp_ntz, head string, place int"
OPENING = "WARC/1.1\r\nWARC-Type: "


def day(n):
    return dt.datetime(2024, 5, 1) + dt.timedelta(days=n, microseconds=n)


def pages():
    inner = f"{OPENING}response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n{OPENING}"
    texts = [None, "", "é" * 499, "é" * 500, "x" * 1000, "\r\n\r\n", f"a{inner}b\r\n", OPENING, f"{inner * 90}", "word " * 300_000,
             "\n", "WARC/1.1\r\n", "日本 😀"]
    urls = [None, "http://www.A.example.com:80/Q?x=1#top", "https://b.example.com/\r\nX: y", "nonsense", "http://a.example.com/q?x=1"]
    rows = [(i, urls[i % 5], texts[i % len(texts)], day(-i % 7), "h", 1) for i in range(3 * len(texts))]
    return [*rows, (None, None, "no page", None, None, None), rows[3]]


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_archives_come_back_as_they_were(spark, tmp_path, compression):
    rows, path = pages(), str(tmp_path / "warc")
    archives.write_archives(spark.createDataFrame(rows, SCHEMA).repartition(4), path, compression=compression)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        got = archives.read_archives(spark, path).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    payloads = [(r[2] or "").encode() for r in rows]
    keeper = {}
    for r, p in zip(rows, payloads):
        if len(p) >= 1000:
            keeper[p] = max(keeper.get(p, -1), r[0])
    want = []
    for r, p in zip(rows, payloads):
        again = keeper.get(p, r[0]) != r[0]
        want.append((r[0], r[1] and r[1].replace("\r", "%0D").replace("\n", "%0A"), r[3], "revisit" if again else "response",
                     keeper[p] if again else None, hashlib.sha1(p).hexdigest(), len(p), None if again else p.decode()))
    assert sorted(map(repr, map(tuple, ((r["page_id"], r["url"], r["captured_at"], r["record_type"], r["refers_to"],
                                         r["payload_digest"], r["payload_bytes"], r["payload"]) for r in got)))) == sorted(map(repr, want))


def test_histories_are_in_order_over_all_parts(spark, tmp_path):
    path = str(tmp_path / "warc")
    archives.write_archives(spark.createDataFrame(pages(), SCHEMA).repartition(7), path)
    rows = archives.capture_histories(archives.read_archives(spark, path)).orderBy("place").collect()
    keys = [tuple((v is not None, v) for v in (r["url_key"], r["captured_at"], r["page_id"])) for r in rows]
    assert keys == sorted(keys) and len(keys) == len(pages()) == len({r["place"] for r in rows})
    assert {r["url_key"] for r in rows} >= {"com,example,a)/q?x=1", None}
    archives.write_archives(spark.createDataFrame([], SCHEMA), str(tmp_path / "none"))
    assert archives.capture_histories(archives.read_archives(spark, str(tmp_path / "none"))).count() == 0


def test_loser_tree_merges_any_number_of_runs():
    draw = random.Random(3)
    for runs in [0, 1, 2, 3, 5, 8, 13]:
        parts = [sorted(draw.choices(range(50), k=draw.randint(1, 30))) for _ in range(runs)]
        starts = [sum(map(len, parts[:i])) for i in range(runs)]
        keys = sum(parts, [])
        places = list(archives.merged(keys, starts))
        assert [keys[i] for i in places] == sorted(keys) and sorted(places) == list(range(len(keys)))
