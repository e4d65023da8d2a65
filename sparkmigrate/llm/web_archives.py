"""Web pages as WARC archives: deterministic shards of compressed records, written and read back.

Pages are sorted by id into ranges whose bounds depend on the pages alone, so the same pages give the same
files. Each range is written as one or more files, a new one wherever the compressed size reaches a
limit. A payload that an earlier page has too is stored once; later pages *revisit* it. Files are written under
temporary names, renamed once their task has succeeded, and listed in a manifest, which is written last.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmigrate.session import new_run_folder, stage_table

#: Least bytes of html per range of pages, and the number of ranges beyond which they grow instead.
RANGE_BYTES, RANGES = 32 << 20, 20_000
#: Compressed size at which a range starts another file.
FILE_BYTES = 256 << 20
#: Payloads below this many bytes are stored with every page.
SHARED_BYTES = 100
#: Page ids looked at per range to choose its bounds.
SAMPLED = 50
#: Begins the id of every record; the page id and the payload's digest follow.
RECORD_ID = "urn:x-page:"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_SCHEMA = "range long, temporary string, path string, first_id long, n_records long, n_bytes long, sha256 string"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", path))


def warc_record(page_id: int | None, url: str | None, payload: bytes, first_id: int | None = None, date: str = "1970-01-01T00:00:00Z",
                copy: int = 0) -> bytes:
    """An uncompressed record with new headers and digests.

    With ``first_id`` it revisits the equal payload of that page and holds its HTTP header alone. ``copy`` numbers
    rows that repeat both id and payload. An address is escaped where WARC forbids its characters; without one the
    record's own id stands for it.
    """
    digest = hashlib.sha256(payload).hexdigest()
    name = f"{RECORD_ID}{'' if page_id is None else page_id}:{digest[:16]}" + (f":{copy}" if copy else "")
    address = re.sub(r"[\x00-\x20\x7f<>]", lambda c: f"%{ord(c[0]):02X}", url or "") or name
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = [("WARC-Type", "response" if first_id is None else "revisit"), ("WARC-Record-ID", f"<{name}>"),
               ("WARC-Date", date), ("WARC-Target-URI", address), ("WARC-Payload-Digest", f"sha256:{digest}")]
    if first_id is None:
        block += payload
    else:
        headers += [("WARC-Profile", REVISIT), ("WARC-Refers-To", f"<{RECORD_ID}{first_id}:{digest[:16]}>")]
    headers += [("WARC-Block-Digest", f"sha256:{hashlib.sha256(block).hexdigest()}"),
                ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in headers), "\r\n"]).encode() + block + b"\r\n\r\n"


def _gzip(data: bytes) -> bytes:
    """One gzip member without a time stamp."""
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def _write(folder: str, date: str, file_bytes: int):
    """Write each range of sorted pages to files under temporary names.

    A page whose payload an earlier one has is preceded by a row that names the earlier page.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = _open(folder)
        attempt, file, seen, done = uuid.uuid4().hex, None, None, []
        number = size = records = copies = 0
        part = first = marked = None

        def close() -> None:
            nonlocal file
            file.close()
            done.append({"range": part, "temporary": f"temporary/{attempt}-{len(done)}", "path": f"pages-{part:08d}-{number:05d}.warc.gz",
                         "first_id": first, "n_records": records, "n_bytes": size, "sha256": whole.hexdigest()})
            file = None

        for batch in batches:
            columns = [batch.column(i).to_pylist() for i in (0, 1, 2, 4, 5)]
            for row, (range_id, page_id, digest, url, first_id) in enumerate(zip(*columns)):
                if first_id is not None:
                    marked = page_id, digest, first_id
                    continue
                payload = (batch.column(3)[row].as_py() or "").encode()
                copies = copies + 1 if seen == (range_id, page_id, digest) else 0
                seen = range_id, page_id, digest
                earlier = marked[2] if marked and marked[:2] == (page_id, digest) else None
                if copies and len(payload) >= SHARED_BYTES and earlier is None:
                    earlier = page_id
                data = _gzip(warc_record(page_id, url, payload, earlier, date, copies))
                if file and (range_id != part or size >= file_bytes):
                    close()
                if not file:
                    number = number + 1 if range_id == part else 0
                    part, first, size, records, whole = range_id, page_id, 0, 0, hashlib.sha256()
                    system.create_dir(f"{base}/temporary", recursive=True)
                    file = system.open_output_stream(f"{base}/temporary/{attempt}-{len(done)}", compression=None)
                file.write(data)
                whole.update(data)
                size += len(data)
                records += 1
        if file:
            close()
        if done:
            yield pa.RecordBatch.from_pylist(done)

    return run


def _publish(folder: str):
    """Give finished files their names; one that has it already was renamed by an earlier attempt."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = _open(folder)
        for batch in batches:
            for temporary, path in zip(batch.column("temporary").to_pylist(), batch.column("path").to_pylist()):
                if system.get_file_info(f"{base}/{path}").type == fs.FileType.NotFound:
                    system.move(f"{base}/{temporary}", f"{base}/{path}")
            yield batch.drop_columns(["temporary"])

    return run


def _ranges(bounds: np.ndarray):
    """Put the number of its range before each page, and rows that mark revisits in the same range."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).fill_null(-(2**63)).to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(np.searchsorted(bounds, ids, "right")), *batch.columns],
                                             ["range", *batch.schema.names])

    return run


def write_archives(pages: DataFrame, folder: str | None = None, date: str = "1970-01-01T00:00:00Z",
                   range_bytes: int = RANGE_BYTES, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``), sorted by ``page_id``.

    Of pages with equal html of ``SHARED_BYTES`` or more, the one with the smallest id holds it and the others refer
    to it. A null html is an empty payload, a page without an id sorts first and holds its own payload, and rows that repeat an id each get a record; they
    share a range. ``date`` is the capture date written to all records. ``folder`` must be new and shared
    by all executors; by default it lies below the checkpoint folder. Returns the manifest, one row
    per file with its ``path``, range, first page, records, bytes and SHA-256; it is also stored as ``manifest``
    in the folder, and files it does not list do not count.
    """
    spark = pages.sparkSession
    folder = folder or new_run_folder(spark, "web_archives")
    pages = pages.select(F.col("page_id").cast("long"), F.sha2(F.coalesce("html", F.lit("")), 256).alias("digest"), "html", "url")
    size = F.octet_length("html")
    narrow = stage_table(pages.select("page_id", "digest", F.coalesce(size, F.lit(0)).alias("size")), "page_digests")
    ranges = min(int((narrow.agg(F.sum("size")).first()[0] or 0) // range_bytes) + 1, RANGES)
    sample = narrow.select(F.coalesce("page_id", F.lit(-(2**63))).alias("page_id")) \
        .orderBy(F.xxhash64("page_id"), "page_id").limit(SAMPLED * ranges if ranges > 1 else 1).toPandas()["page_id"].to_numpy()
    bounds = np.unique(np.sort(sample)[[len(sample) * i // ranges for i in range(1, ranges)]])

    shared = narrow.where(f"size >= {SHARED_BYTES}")
    repeated = shared.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    revisits = shared.join(repeated, "digest").where("page_id > first_id") \
        .select("page_id", "digest", F.lit(None).cast("string").alias("html"), F.lit(None).cast("string").alias("url"), "first_id")
    rows = pages.withColumn("first_id", F.lit(None).cast("long")).union(revisits)
    columns = "range long, page_id long, digest string, html string, url string, first_id long"
    sorted_rows = rows.mapInArrow(_ranges(bounds), columns).repartitionById(len(bounds) + 1, F.col("range").cast("int")) \
        .sortWithinPartitions("range", "page_id", "digest", F.col("first_id").isNull(), "url")
    written = stage_table(sorted_rows.mapInArrow(_write(folder, date, file_bytes), _SCHEMA), "web_archive_files")
    named = written.repartition("path").mapInArrow(_publish(folder), _SCHEMA.replace("temporary string, ", ""))
    named.withColumn("path", F.concat(F.lit(folder + "/"), "path")).write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def records(file) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record of an uncompressed binary stream."""
    data = bytearray()

    def fill(size: int) -> bool:
        while len(data) < size and (more := file.read(max(1 << 20, size - len(data)))):
            data.extend(more)
        return len(data) >= size

    while fill(1):
        while (end := data.find(b"\r\n\r\n")) < 0:
            if not fill(len(data) + 1):
                raise ValueError("a record's header is cut off")
        version, *lines = data[:end].decode().split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"a record begins with {version[:20]!r}")
        headers = {k.lower(): v.strip() for k, v in (line.split(":", 1) for line in lines)}
        start, stop = end + 4, end + 4 + int(headers["content-length"])
        if not fill(stop + 4):
            raise ValueError("a record's block is cut off")
        yield headers, bytes(data[start:stop])
        del data[: stop + 4]


def _page(uri: str) -> int | None:
    number = uri.strip("<>").removeprefix(RECORD_ID).split(":")[0]
    return int(number) if number else None


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "html"]
    types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()]
    schema = pa.schema(list(zip(names, types)))
    for batch in batches:
        for path in batch.column(0).to_pylist():
            system, name = _open(path)
            rows, held = [], 0
            with system.open_input_stream(name, compression="gzip") as file:
                for headers, block in records(file):
                    head, _, payload = block.partition(b"\r\n\r\n")
                    revisit = headers["warc-type"] == "revisit"
                    digest = headers["warc-payload-digest"].removeprefix("sha256:")
                    if f"sha256:{hashlib.sha256(block).hexdigest()}" != headers["warc-block-digest"] \
                            or not revisit and hashlib.sha256(payload).hexdigest() != digest:
                        raise ValueError(f"{path}: {headers['warc-record-id']} is damaged")
                    url = headers["warc-target-uri"]
                    rows.append((_page(headers["warc-record-id"]), None if url.startswith(RECORD_ID) else url,
                                 int(re.search(rb"(?i)content-length: *(\d+)", head)[1]), digest, headers["warc-type"],
                                 _page(headers["warc-refers-to"]) if revisit else None, None if revisit else payload.decode()))
                    held += len(block)
                    if held > 8 << 20:
                        yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in rows], schema)
                        rows, held = [], 0
            yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in rows], schema)


def read_archives(manifest: DataFrame) -> DataFrame:
    """One row per record of the files that ``manifest`` lists, each checked against its digests.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, also of a revisit, whose ``html`` is null and
    whose ``refers_to`` names the page that holds it.
    """
    files = manifest.select("path")
    return files.repartition(max(files.count(), 1), "path").mapInArrow(
        _read, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, html string")
