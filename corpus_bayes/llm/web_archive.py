"""Web pages as WARC archives, and a merged index of their captures.

Each task writes its records to archive files of bounded size. Pages with the
same payload are stored once; the others become revisit records that refer to
it. Reading an archive back gives a run of captures sorted by URL key and time.
Runs are dealt to ranges of keys, and each range merges its runs with a loser
tree, so the whole index is the ordered history of every URL.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections import defaultdict
from collections.abc import Iterable, Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpus_bayes.llm.tables import small, stored
from corpus_bayes.session import fresh_dir

#: Payloads below so many bytes are stored every time.
LEAST_SHARED = 1000
ARCHIVE_BYTES = 32 << 20
#: Captures that one task merges.
RANGE = 200_000
END = "\r\n\r\n"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def url_key(url: Column) -> Column:
    """The host's parts in reverse order, then path and query, lower-cased and
    without a leading ``www.``: all captures of a site sort together."""
    url = F.lower(F.coalesce(url, F.lit("")))
    host = F.regexp_extract(url, r"^[^:]*://(?:www\.)?([^/?#]*)", 1)
    rest = F.regexp_extract(url, r"^[^:]*://[^/?#]*([^#]*)", 1)
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.when(rest == "", "/").otherwise(rest))


def write_archives(pages: DataFrame) -> str:
    """A folder of gzip-compressed WARC files with one record for each row of
    ``pages (page_id, url, html, captured_at)``.

    The payload is the page's html in UTF-8, empty for NULL. Of equal payloads
    of at least ``LEAST_SHARED`` bytes the page with the largest page_id (any
    one of equals; NULL only if there is no other) is a response record."""
    payload = F.coalesce("html", F.lit(""))
    pages = pages.withColumns({"row": F.monotonically_increasing_id(), "html": payload, "bytes": F.octet_length(payload), "digest": F.sha1(payload)})
    pages = stored(pages.select("row", "page_id", "url", "html", "captured_at", "bytes", "digest"), "pages")
    shared = pages.where(F.col("bytes") >= LEAST_SHARED).groupBy("digest").agg(
        F.max(F.struct("page_id", "row")).alias("first"), F.count("*").alias("n")).where("n > 1")
    shared = small(stored(shared.select("digest", "first"), "shared"), 100)
    pages = pages.join(shared, "digest", "left")
    revisit = F.coalesce(F.col("first.row") != F.col("row"), F.lit(False))

    def name(page_id: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))

    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "bytes", F.lit(END))
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))
    headers = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), name(F.col("page_id"))),
        F.concat(F.lit("WARC-Date: "), F.date_format("captured_at", "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]", "")),
        F.concat(F.lit("WARC-URL-Key: "), F.regexp_replace(url_key(F.col("url")), r"[\r\n]", "")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.when(revisit, F.concat(F.lit(f"WARC-Profile: {REVISIT}\r\nWARC-Refers-To: "), name(F.col("first.page_id")))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block)),
    )
    mean = pages.agg(F.avg("bytes")).first()[0] or 0
    path = fresh_dir(pages.sparkSession, "archives")
    writer = pages.select(F.concat(headers, F.lit(END), block).alias("value")).write
    writer.option("lineSep", END).option("compression", "gzip").option("maxRecordsPerFile", max(1, int(ARCHIVE_BYTES / (mean + 600)))).text(path)
    return path


def records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of a compressed archive."""
    with gzip.open(io.BytesIO(archive)) as file:
        while line := file.readline():
            if line.startswith(b"WARC/"):
                headers = {}
                while (line := file.readline()) not in (b"\r\n", b""):
                    key, _, value = line.decode().rstrip("\r\n").partition(": ")
                    headers[key] = value
                yield headers, file.read(int(headers["Content-Length"]))


_CAPTURE = "url_key string, captured_at string, page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
_RUN = _CAPTURE + ", run string, at long"


def _page(name: str | None) -> int | None:
    return int(name[10:-1]) if name and len(name) > 11 else None


def _capture(headers: dict[str, str], block: bytes) -> tuple:
    """One index row; size and digest come from the payload if it is there."""
    http, _, payload = block.partition(END.encode())
    size, digest = len(payload), hashlib.sha1(payload).hexdigest()
    if headers["WARC-Type"] == "revisit":
        size, digest = int(http.rpartition(b": ")[2]), headers["WARC-Payload-Digest"][5:]
    return (headers["WARC-URL-Key"], headers.get("WARC-Date", ""), _page(headers["WARC-Record-ID"]), size, digest,
            headers["WARC-Type"], _page(headers.get("WARC-Refers-To")))


class LoserTree:
    """Merges sorted runs: each inner node keeps the loser of its match, so the
    next smallest row takes one match per level."""

    def __init__(self, runs: Iterable[Iterable[tuple]]):
        self.runs = [iter(r) for r in runs]
        self.size = len(self.runs)
        self.heads = [self._next(i) for i in range(self.size)]
        self.losers = [-1] * self.size
        for i in range(self.size):
            self._play(i)

    def _next(self, i: int) -> tuple:
        row = next(self.runs[i], None)
        return (row is None, row and row[:2], i, row)  # an ended run loses to all

    def _play(self, winner: int) -> None:
        node = (winner + self.size) // 2
        while node:
            other = self.losers[node]
            if other < 0:  # the first to arrive waits for its opponent
                self.losers[node] = winner
                return
            if self.heads[other][:3] < self.heads[winner][:3]:
                self.losers[node], winner = winner, other
            node //= 2
        self.losers[0] = winner

    def __iter__(self) -> Iterator[tuple]:
        while self.size and not self.heads[self.losers[0]][0]:
            winner = self.losers[0]
            yield self.heads[winner][3]
            self.heads[winner] = self._next(winner)
            self._play(winner)


def read_captures(spark, path: str) -> DataFrame:
    """The capture index of an archive folder: url_key, captured_at, page_id,
    payload_bytes and payload_digest (of the full payload, for revisits too),
    record_type and refers_to, in order of URL key and time."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)

    def packed(rows: list[tuple], columns: str) -> pa.RecordBatch:
        types = {"long": pa.int64(), "string": pa.string()}
        fields = [(name, types[kind]) for name, kind in (c.split() for c in columns.split(", "))]
        cells = zip(*rows, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, (_, kind) in zip(cells, fields, strict=True)], [n for n, _ in fields])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1), strict=True):
                run = sorted((_capture(*r) for r in records(content.as_py())), key=lambda r: r[:2])
                if run:
                    yield packed([(*row, name.as_py(), i) for i, row in enumerate(run)], _RUN)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = defaultdict(list)
        for batch in batches:
            for *row, run, at in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                runs[run].append((at, tuple(row)))
        if runs:  # the exchange deals a run's rows out of order; their numbers restore it
            ordered = ([row for _, row in sorted(rows, key=itemgetter(0))] for _, rows in sorted(runs.items()))
            yield packed(list(LoserTree(ordered)), _CAPTURE)

    runs = stored(files.select("path", "content").mapInArrow(read, _RUN), "runs")
    ranges = -(-runs.count() // RANGE) or 1
    return runs.repartitionByRange(ranges, "url_key", "captured_at").mapInArrow(merge, _CAPTURE)
