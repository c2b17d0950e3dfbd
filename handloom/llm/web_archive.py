"""Web archives: write captures as WARC records, read them back, and merge their indexes.

Captures with equal payloads are stored once: of those, the one with the
largest id is a response and the others are revisits that name it.  Payloads
under MIN_SHARED_BYTES are always stored.  Archives are written by Spark's text
writer, so they may lie in any store it knows, one gzip file a task.

Reading gives each archive's index as a run sorted by URL key and time.  The
index rows are dealt out by ranges of the same key, and each range merges the
pieces of all runs with a loser tree, so the whole result is one ordered
capture history.

Defined results: a null payload is empty; a null URL is empty; captures equal
in URL key and time are ordered by id; a payload may contain anything, record
headers included; an empty table gives an empty history.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import bound_batches

MIN_SHARED_BYTES = 1000
RECORDS_PER_FILE = 4000
LINE = "\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = ("url_key string, captured_at timestamp, capture_id long, url string, record_type string, "
         "payload_bytes long, payload_digest string, refers_to long")
ORDER = ["url_key", "captured_at", "capture_id"]


def write_archives(captures: DataFrame, path: str,
                   min_shared_bytes: int = MIN_SHARED_BYTES) -> None:
    """Write a record for each row of capture_id, url, captured_at and payload below ``path``."""
    rows = captures.select(
        "capture_id", "captured_at",
        F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "").alias("url"),
        F.coalesce("payload", F.lit("")).alias("payload"))
    size, digest = F.octet_length("payload"), F.sha1(F.col("payload").cast("binary"))
    # Only ids and digests are grouped; copies of one payload are combined before the shuffle.
    large = rows.filter(size >= min_shared_bytes).select("capture_id", digest.alias("digest"))
    shared = large.groupBy("digest").agg(F.max("capture_id").alias("refers_to"),
                                         F.count(F.lit(1)).alias("n")).filter("n > 1")
    revisits = large.join(shared, "digest").filter("capture_id != refers_to").select(
        "capture_id", "refers_to")
    record_type = F.when(F.col("refers_to").isNull(), "response").otherwise("revisit")
    http = F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}{LINE}")
    block = F.concat(http, F.when(F.col("refers_to").isNull(), F.col("payload")).otherwise(""))
    when = F.date_format("captured_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    headers = [
        ("WARC-Type", record_type), ("WARC-Record-ID", _urn("capture_id")),
        ("WARC-Target-URI", F.col("url")), ("WARC-Date", when),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), digest)),
        ("WARC-Payload-Length", size.cast("string")),
        ("WARC-Refers-To", _urn("refers_to")),
        ("WARC-Profile", F.when(F.col("refers_to").isNotNull(), PROFILE)),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", F.octet_length(block).cast("string")),
    ]
    # A header without a value is null, and concat_ws leaves it out.
    record = F.concat_ws(LINE, F.lit("WARC/1.1"), *[
        F.concat(F.lit(f"{name}: "), value) for name, value in headers], F.lit(""), block)
    (rows.join(revisits, "capture_id", "left").select(record.alias("value"))
     .write.option("lineSep", LINE * 2).option("compression", "gzip")
     .option("zlib.compress.level", "BEST_SPEED")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def _urn(column: str):
    return F.concat(F.lit("<urn:capture:"), F.col(column).cast("string"), F.lit(">"))


def archive_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record; lengths, not separators, tell where records end."""
    # An archive may be one gzip member or have one for each record.
    data = gzip.GzipFile(fileobj=io.BytesIO(content)).read() if content else b""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        named = (line.partition(":") for line in data[at:end].decode().split(LINE)[1:])
        headers = {name: value.strip() for name, _, value in named}
        at = end + 4 + int(headers["Content-Length"])
        yield headers, data[end + 4:at]
        at += 4


def url_key(url: str) -> str:
    """Host in reverse order without www, then path and query, lower case: the captures' sort key."""
    rest = url.lower().partition("://")[2] or url.lower()
    host, slash, path = rest.partition("#")[0].partition("/")
    return ",".join(reversed(host.removeprefix("www.").split("."))) + ")" + slash + path


def index_row(headers: dict[str, str], block: bytes) -> tuple:
    """The values of INDEX; a stored payload is measured, a revisit's comes from its headers."""
    number = lambda name: int(headers[name].strip("<>").rpartition(":")[2])
    if headers["WARC-Type"] == "response":
        payload = block[block.index(b"\r\n\r\n") + 4:]
        size, digest, refers_to = len(payload), hashlib.sha1(payload).hexdigest(), None
    else:
        size, refers_to = int(headers["WARC-Payload-Length"]), number("WARC-Refers-To")
        digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    url = headers["WARC-Target-URI"]
    when = headers.get("WARC-Date")
    return (url_key(url), pd.Timestamp(when[:-1]) if when else None, number("WARC-Record-ID"), url,
            headers["WARC-Type"], size, digest, refers_to)


def sort_key(row: tuple) -> tuple:
    """Order of INDEX rows; a capture without a time comes first for its URL."""
    return row[0].encode(), row[1] is not None, row[1] or 0, row[2]


def index_runs(spark: SparkSession, path: str) -> DataFrame:
    """INDEX and run, the archive's file: the sorted index of every archive below ``path``."""
    bound_batches(spark)

    def runs(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            for name, content in zip(frame["path"], frame["content"], strict=True):
                rows = sorted((index_row(*r) for r in archive_records(content)), key=sort_key)
                yield as_frame(rows).assign(run=name)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("path", "content").mapInPandas(runs, f"{INDEX}, run string")


def as_frame(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=[part.split()[0] for part in INDEX.split(", ")])
    return frame.astype({"captured_at": "datetime64[us]", "refers_to": "Int64"})


def merge_sorted(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: each row costs one match a level, however many runs.

    Inner nodes 1 to k - 1 hold the run that lost there; node 0 holds the winner.
    """
    k = len(runs)
    heads = [iter(run) for run in runs]
    rows = [next(h, None) for h in heads]
    keys = [(r is None, r and sort_key(r)) for r in rows]
    wins = [0] * k + list(range(k))
    losers = [0] * k
    for node in range(k - 1, 0, -1):
        a, b = wins[2 * node], wins[2 * node + 1]
        wins[node], losers[node] = (a, b) if not keys[b] < keys[a] else (b, a)
    winner = wins[1] if k > 1 else 0
    while k and rows[winner] is not None:
        yield rows[winner]
        rows[winner] = row = next(heads[winner], None)
        keys[winner] = (row is None, row and sort_key(row))
        node = (winner + k) // 2
        while node:
            if keys[losers[node]] < keys[winner]:
                winner, losers[node] = losers[node], winner
            node //= 2


def capture_history(runs: DataFrame) -> DataFrame:
    """INDEX in global order of URL key, time and id, merged from all runs.

    Ranges include the time and the id, so one URL with very many captures is
    split over several tasks; a task holds the index rows of its range only.
    """
    def merge(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces: dict[str, list[tuple]] = {}
        for frame in frames:
            frame = frame.astype(object).where(frame.notna(), None)
            for row in frame.itertuples(index=False, name=None):
                pieces.setdefault(row[-1], []).append(row[:-1])
        # A run's rows keep their order on the way here unless a fetch was retried; sorting
        # rows in order costs one pass.
        merged = list(merge_sorted([sorted(p, key=sort_key) for p in pieces.values()]))
        for at in range(0, len(merged), 10_000):
            yield as_frame(merged[at:at + 10_000])

    return runs.repartitionByRange(*ORDER).mapInPandas(merge, INDEX)
