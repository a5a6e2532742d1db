"""Web archives (WARC 1.1): writing pages and reading records back in parallel.

An archive has no index, and its record separator may also occur inside a
page, so a task that starts in the middle of a file can't tell a record from
text that looks like one. Every task therefore reports each place that could be a record
and where its successor would have to be. Following those links from the start
of the file, twice as far in every step, leaves exactly the true records.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ridelens.sources.storage import new_work_dir, snapshot

MAGIC, END = "WARC/1.1\r\n", "\r\n\r\n"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + END
#: Smaller payloads are always stored in full.
REVISIT_BYTES = 100
RECORD_NAME = "urn:page:"
RECORD = "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload binary"


def write_archives(pages: DataFrame, path: str, date: str, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> None:
    """Writes a record for every page to archive files under ``path``.

    Of pages with equal payloads of at least ``REVISIT_BYTES`` bytes, the one with the smallest id is
    a ``response`` that holds it; the others are ``revisit`` records that refer to it. The payload is
    the page in UTF-8, and a NULL page is empty. ``date`` is the time of the crawl (ISO 8601).
    Line breaks in an address are escaped; a page with a NULL address has no target line.
    Of rows that repeat id and payload, all are responses.
    """
    html = F.coalesce(F.col(html_column), F.lit(""))
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), html.alias("html"), F.sha2(html, 256).alias("digest"))
    names = rows.where(F.octet_length("html") >= REVISIT_BYTES).select("id", "digest")
    firsts = names.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first")
    revisits = names.join(firsts, "digest").where("id > first").select(F.col("id").alias("_id"), F.col("digest").alias("_digest"), "first").distinct()
    # Stored, so that Spark knows its size and moves the pages only if there are many revisits.
    found = rows.join(snapshot(revisits, "revisits"), (F.col("id") == F.col("_id")) & (F.col("digest") == F.col("_digest")), "left")

    def line(name: str, *value) -> F.Column:
        return F.concat(F.lit(name + ": "), *value, F.lit("\r\n"))

    again = F.col("first").isNotNull()
    block = F.concat(F.lit(HTTP_HEAD), F.when(again, "").otherwise(F.col("html")))
    uri = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    revisit = F.concat(line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")), line("WARC-Refers-To", F.lit(f"<{RECORD_NAME}"), F.col("first").cast("string"), F.lit(">")))
    record = F.concat(
        F.lit(MAGIC),
        line("WARC-Type", F.when(again, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.lit(f"<{RECORD_NAME}"), F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit(">")),
        line("WARC-Date", F.lit(date)),
        F.coalesce(line("WARC-Target-URI", uri), F.lit("")),
        line("WARC-Payload-Digest", F.lit("sha256:"), F.col("digest")),
        F.when(again, revisit).otherwise(""),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
        block,
    )
    found.select(record.alias("value")).write.option("lineSep", END).text(path)


def _header(piece: bytes) -> tuple[dict[str, str], int] | None:
    """Fields of the header that ``piece`` begins with and where its block starts; None if it has none."""
    stop = piece.find(END.encode())
    fields = {}
    for text in bytes(piece[:stop]).decode(errors="replace").split("\r\n") if stop >= 0 else []:
        name, colon, value = text.partition(":")
        if not colon:
            return None
        fields[name.strip().lower()] = value.strip()
    return (fields, stop + len(END)) if fields.get("content-length", "").isdecimal() else None


def _numbered(rows: Iterator[Row]) -> Iterator[tuple[str, int, int, bytes]]:
    """File, split, number within the split and bytes of each piece."""
    at, number = None, 0
    for piece, file, split in rows:
        at, number = (file, split), (number + 1 if at == (file, split) else 0)
        yield file, split, number, piece


def _outline(rows: Iterator[Row]) -> Iterator[tuple]:
    """Size of each piece, and how long a record that begins there would be (-1: it can't be one)."""
    for file, split, number, piece in _numbered(rows):
        found = _header(piece)
        yield file, split, number, len(piece), found[1] + int(found[0]["content-length"]) + len(END) if found else -1


def _follow(pieces: pa.Table) -> pa.Table:
    """The pieces of one file that are not a record by themselves: the record they are part of, or none."""
    pieces = pieces.sort_by([("split", "ascending"), ("number", "ascending")])
    size, span = pieces["size"].to_numpy(), pieces["span"].to_numpy()
    n = len(size)
    stop = np.cumsum(size + len(MAGIC))
    start = np.append(0, stop[:-1]) - len(MAGIC)  # where the separator before the piece begins; below 0 for what comes before the first
    end = start + len(MAGIC) + span
    successor = np.searchsorted(start, end)
    real = (span >= 0) & (end <= stop[-1] - len(MAGIC))
    linked = real & (successor < n) & (start[np.minimum(successor, n - 1)] == end)
    jump = np.append(np.where(linked, successor, n), n)
    reached = np.zeros(n + 1, bool)
    reached[1:2] = size[0] == 0
    for _ in range(n.bit_length()):
        reached[jump[np.flatnonzero(reached)]] = True
        jump = jump[jump]
    records = np.flatnonzero(reached[:n] & real)
    owner, place = np.full(n, -1), np.arange(n)
    if len(records):
        last = np.searchsorted(records, place, "right") - 1
        own = records[np.maximum(last, 0)]
        owner = np.where((last >= 0) & (start < end[own]), own, -1)
    alone = (owner == place) & (np.append(owner[1:], -1) != place)
    left = pieces.select(["file", "split", "number"]).append_column("record", pa.array(owner)).append_column("part", pa.array(place - owner))
    return left.filter(pa.array(~alone))


def _parse(pieces: DataFrame) -> DataFrame:
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for piece in batch.column(0).to_pylist():
                fields, begin = _header(piece)
                block = piece[begin : begin + int(fields["content-length"])]
                head = block.find(END.encode()) + len(END) if fields.get("content-type", "").startswith("application/http") else 0
                named = (fields.get(f"warc-{name}") for name in ("record-id", "type", "target-uri", "refers-to", "payload-digest"))
                out.append((*named, block[head:]))
            columns = [pa.array(c, t) for c, t in zip(zip(*out, strict=True), [pa.string()] * 5 + [pa.binary()], strict=True)] if out else []
            if out:
                yield pa.RecordBatch.from_arrays(columns, [f.split()[0] for f in RECORD.split(", ")])

    return pieces.mapInArrow(parse, RECORD)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all uncompressed archive files under ``path``, with their payloads.

    Files are read in splits of any size. Separators inside a payload are part
    of it. Reading a file ends at a damaged record; what follows it is left out.
    """
    pieces = spark.read.option("lineSep", MAGIC).text(path).select(F.col("value").cast("binary"), "_metadata.file_path", "_metadata.file_block_start")
    fixed = pieces.rdd  # its splits stay the same for both passes, even if executors come and go
    outline = spark.createDataFrame(fixed.mapPartitions(_outline), "file string, split long, number long, size long, span long")
    fate = snapshot(outline.groupBy("file").applyInArrow(_follow, "file string, split long, number long, record long, part long"), "record-parts")

    numbered = spark.createDataFrame(fixed.mapPartitions(_numbered), "file string, split long, number long, piece binary")
    judged = numbered.join(fate, ["file", "split", "number"], "left")
    whole = judged.where("record IS NULL").select("piece")
    parts = judged.where("record >= 0").groupBy("file", "record").agg(F.sort_array(F.collect_list(F.struct("part", "piece"))).alias("parts"))
    joined = parts.select(F.expr(f"aggregate(slice(parts, 2, size(parts)), parts[0].piece, (all, next) -> concat(all, CAST('{MAGIC.strip()}\\r\\n' AS BINARY), next.piece))").alias("piece"))
    return _parse(whole.union(joined))


def archive_pages(pages: DataFrame, date: str) -> DataFrame:
    """Writes all pages to new archives in the shared folder, reads them back and returns the records."""
    path = new_work_dir(pages.sparkSession, "archives")
    write_archives(pages, path, date)
    return read_archives(pages.sparkSession, path)
