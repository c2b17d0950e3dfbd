"""Captures read back from their archives as they were written, in one global order."""

import gzip
import hashlib
import random

from pyspark.sql import functions as F

from handloom.llm.web_archive import (archive_records, capture_history, index_runs, merge_sorted,
                                      sort_key, url_key, write_archives)


def test_merge_equals_a_sort():
    pick = random.Random(5)
    for k in range(9):
        runs = [sorted([(pick.choice("abc"), pick.choice([None, 1, 2]), pick.randrange(9))
                        for _ in range(pick.randrange(6))], key=sort_key) for _ in range(k)]
        assert list(merge_sorted(runs)) == sorted(sum(runs, []), key=sort_key)


def test_archives_round_trip(spark, tmp_path):
    # Made-up payloads: copies, tiny copies, nulls and one that looks like records itself.
    record = "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nab\r\n\r\n"
    payloads = ["é" * 600, "é" * 600, "small", "small", None, "", record * 40, record * 40, "x" * 10**6]
    rows = [(i, f"http://www.b{i % 2}.org/p\n", i % 3, p) for i, p in enumerate(payloads)]
    rows += [(100 + i, "https://hot.org/", i, "é" * 600) for i in range(300)]
    rows.append((999, None, None, "no url and no time"))
    df = spark.createDataFrame(rows, "capture_id long, url string, t long, payload string").select(
        "*", F.timestamp_seconds("t").alias("captured_at"), F.lit(1).alias("refers_to"))
    path = str(tmp_path / "archives")
    write_archives(df.repartition(5), path)
    found = capture_history(index_runs(spark, path)).collect()
    assert len(found) == len(rows)
    by_id = {r["capture_id"]: r for r in found}
    last = {p: i for i, _, _, p in rows}
    for i, _, _, payload in rows:
        data = (payload or "").encode()
        shared = len(data) >= 1000 and last[payload] != i
        r = by_id[i]
        assert (r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) == (
            len(data), hashlib.sha1(data).hexdigest(), "revisit" if shared else "response",
            last[payload] if shared else None)
    keys = [(r["url_key"].encode(), r["captured_at"] is not None, r["captured_at"] or 0,
             r["capture_id"]) for r in found]
    assert keys == sorted(keys)


def test_archives_with_a_gzip_member_for_each_record():
    # Made-up records of another writer, which leaves no space after a header's colon.
    record = "WARC/1.0\r\nWARC-Type:warcinfo\r\nContent-Length: {}\r\n\r\n{}\r\n\r\n"
    blocks = ["a", "", "ccc\r\n"]
    content = b"".join(gzip.compress(record.format(len(b), b).encode()) for b in blocks)
    assert [(h["WARC-Type"], b.decode()) for h, b in archive_records(content)] == [
        ("warcinfo", b) for b in blocks]


def test_no_captures(spark, tmp_path):
    df = spark.createDataFrame(
        [], "capture_id long, url string, captured_at timestamp, payload string")
    write_archives(df, str(tmp_path / "none"))
    assert capture_history(index_runs(spark, str(tmp_path / "none"))).count() == 0


def test_url_keys():
    assert url_key("http://www.A.example.org/b?q#top") == "org,example,a)/b?q"
    assert url_key("") == ")"
