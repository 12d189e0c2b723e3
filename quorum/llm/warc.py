"""Web archives (WARC) packed in ZIP files: a writer that stores equal payloads once, and a reader.

A package holds ``archive/data.warc.gz``, one gzip member for each record, and ``indexes/index.cdx``, which names
the offset and length of each. Both are stored without further compression, so a record can be read in
place: the reader parses the package's central directory (with its ZIP64 extension), finds where the two
members begin, and then reads single ranges. Nothing is extracted. Packages are read and written through
Arrow's file systems, in a folder that all executors share.
"""

from __future__ import annotations

import base64
import hashlib
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quorum.session import fresh_work_dir, write_and_reread

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.cdx"
PACKAGE_BYTES = 8_000_000
#: Records read at once by one task.
RECORDS_PER_TASK = 2000
RECORD_URN = "urn:record:"


def payload_digest(payload: bytes) -> str:
    """The SHA-1 of a payload in base32, as WARC files name it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One gzipped record: a response with its payload, or a revisit that names the record which has it."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    block = http + (payload if refers_to is None else b"")
    target = "".join((url or "").split()) or "about:blank"
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{RECORD_URN}{page_id}>",
            f"WARC-Date: {date}", f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{payload_digest(payload)}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{RECORD_URN}{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + block + b"\r\n\r\n") + packer.flush()


def read_record(member: bytes) -> dict:
    """What a gzipped record says: ids, type, digest, and the length of the full payload."""
    head, block = zlib.decompress(member, 31).split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, payload = block[:int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    response = fields["WARC-Type"] == "response"
    if response and payload_digest(payload) != digest:
        raise ValueError(f"{fields['WARC-Record-ID']}: the payload doesn't match its digest")
    number = {k: int(v.strip("<>").removeprefix(RECORD_URN)) for k, v in fields.items() if k in ("WARC-Record-ID", "WARC-Refers-To")}
    length = next(int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:"))
    return {"page_id": number["WARC-Record-ID"], "payload_bytes": len(payload) if response else length, "payload_digest": digest,
            "record_type": fields["WARC-Type"], "refers_to": number.get("WARC-Refers-To"), "payload": payload if response else None}


def stored_members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Where each stored member of a ZIP file begins, and its length, by the central directory."""
    def at(offset: int, size: int) -> bytes:
        file.seek(offset)
        return file.read(size)

    tail_at = max(0, file.size() - 22 - 65535)
    tail = at(tail_at, file.size() - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file")
    entries, size, start = struct.unpack_from("<HII", tail, end + 10)
    if (entries == 0xFFFF or size == 0xFFFFFFFF or start == 0xFFFFFFFF) and end >= 20 and tail[end - 20:end - 16] == b"PK\x06\x07":
        entries, size, start = struct.unpack_from("<QQQ", at(struct.unpack_from("<Q", tail, end - 12)[0], 56), 32)
    directory, place, found = at(start, size), 0, {}
    for _ in range(entries):
        method, = struct.unpack_from("<H", directory, place + 10)
        packed, plain, name_size, extra_size, comment_size = struct.unpack_from("<IIHHH", directory, place + 20)
        header, = struct.unpack_from("<I", directory, place + 42)
        name = directory[place + 46:place + 46 + name_size].decode()
        extra = directory[place + 46 + name_size:place + 46 + name_size + extra_size]
        while len(extra) >= 4:
            kind, length = struct.unpack_from("<HH", extra)
            if kind == 1:  # the 64-bit values of those fields that are full
                wide = iter(struct.unpack_from(f"<{length // 8}Q", extra, 4))
                plain, packed, header = (next(wide) if x == 0xFFFFFFFF else x for x in (plain, packed, header))
            extra = extra[4 + length:]
        if method == 0:
            found[name] = header + 30 + sum(struct.unpack("<HH", at(header + 26, 4))), packed
        place += 46 + name_size + extra_size + comment_size
    return found


def write_packages(pages: DataFrame, folder: str, date: str) -> DataFrame:
    """Write rows (page_id, url, html, refers_to) into packages in ``folder``; returns their paths as ``package``.

    A task that runs again writes new packages. Only those of the attempt that counts are in the returned
    table, which is saved before use.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        records, index, size = [], [], 0

        def finish() -> pa.RecordBatch:
            name = f"{uuid.uuid4().hex}.wacz"
            with store.open_output_stream(f"{root}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
                package.writestr(ARCHIVE, b"".join(records))
                package.writestr(INDEX, "".join(index))
            return pa.RecordBatch.from_arrays([pa.array([name])], ["package"])

        for batch in batches:
            for row in batch.to_pylist():
                record = warc_record(row["page_id"], row["url"], (row["html"] or "").encode(), row["refers_to"], date)
                index.append(json.dumps({"offset": size, "length": len(record), "filename": ARCHIVE}) + "\n")
                records.append(record)
                size += len(record)
                if size >= PACKAGE_BYTES:
                    yield finish()
                    records, index, size = [], [], 0
        if records:
            yield finish()

    return write_and_reread(pages.select("page_id", "url", "html", "refers_to").mapInArrow(write, "package string"), "package-list")


def read_packages(packages: DataFrame, folder: str) -> DataFrame:
    """Every record of the packages (names in ``package``) in ``folder``, with its payload if it holds one."""
    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column("package").to_pylist():
                with store.open_input_file(f"{root}/{name}") as file:
                    members = stored_members(file)
                    start, size = members[INDEX]
                    file.seek(start)
                    lines = [json.loads(line) for line in file.read(size).splitlines()]
                for k in range(0, len(lines), RECORDS_PER_TASK):
                    part = lines[k:k + RECORDS_PER_TASK]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name]), pa.array([[members[x["filename"]][0] + x["offset"] for x in part]]), pa.array([[x["length"] for x in part]])],
                        ["package", "offsets", "lengths"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_file(f"{root}/{row['package']}") as file:
                    found = [read_record(file.read_at(length, offset)) for offset, length in zip(row["offsets"], row["lengths"], strict=True)]
                for k in range(0, len(found), 200):
                    yield pa.RecordBatch.from_pylist(found[k:k + 200], schema)

    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])
    # The lists of offsets are small, so Spark would put them all into one task if the number were left to it.
    ranges = write_and_reread(packages.mapInArrow(locate, "package string, offsets array<long>, lengths array<long>"), "record-ranges")
    return ranges.repartition(max(1, ranges.count()), F.col("package"), F.col("offsets")[0]).mapInArrow(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary")


def with_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Add ``refers_to`` to rows (page_id, url, html): the largest page id with the same payload, null for that page.

    Payloads of fewer than ``least_bytes`` bytes are never shared. A null html is an empty payload.
    """
    html = F.coalesce("html", F.lit(""))
    digests = pages.where(F.octet_length(html) >= least_bytes).select("page_id", F.unhex(F.sha2(html, 256)).alias("digest"))
    first = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("copies")).where("copies > 1")
    revisits = digests.join(first, "digest").where("page_id != refers_to").select("page_id", "refers_to").distinct()
    return pages.join(revisits, "page_id", "left")


def whole_address(spark, folder: str) -> str:
    """The folder with the scheme of the store that Spark takes it to be in."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    address = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()
    return address.replace("file:/", "file:///", 1) if address.startswith("file:/") and not address.startswith("file://") else address


def archived_pages(spark, tables_dir: str) -> DataFrame:
    """Write all pages into packages and read every record back."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html")
    folder = whole_address(spark, fresh_work_dir(spark, "packages"))
    return read_packages(write_packages(with_revisits(pages), folder, "2024-01-01T00:00:00Z"), folder).drop("payload")
