"""WARC archives: one gzip member per record, read back in parallel byte ranges."""

from __future__ import annotations

import base64
import hashlib
import math
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.session import checkpoint_root, cut_lineage, workspace
from lakeworks.sources.tables import read_table

MAGIC = b"\x1f\x8b\x08"
READ_BYTES = 1 << 20
RANGE_BYTES = 32 << 20
BATCH_BYTES = 8 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI, for tasks that write or read plain bytes."""
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", re.sub(r"^file:/(?!//)", "file:///", uri)))


def write_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member. A revisit keeps the HTTP header of its page but not the payload.

    A page without an id gets a random record id, so that every record has one of its own.
    """
    name = f"unnumbered-{uuid.uuid4().hex}" if page_id is None else page_id
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:page:{name}>", "WARC-Date": date,
              "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    if url is not None:
        fields["WARC-Target-URI"] = quote(url, safe="!#$%&'()*+,/:;=?@[]~")
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": PROFILE}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    packer = zlib.compressobj(wbits=31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Write every page as a WARC record; returns the files (``path``, ``bytes``) that hold them.

    Of pages whose payloads (the html in UTF-8; null counts as empty) are equal and at least
    ``min_revisit_bytes`` long, the one with the largest ``page_id`` is a response and the others are
    revisits of it. Rows that repeat the largest id are all responses, and so are pages without an id
    if no page with one has their payload.

    Each attempt of a task writes a file of its own, and only those of finished tasks are listed, so a
    repeated task leaves no record twice. ``folder`` must be one that every executor can reach.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    held = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("sha1", F.sha1("html"))
    repeated = (held.filter(F.octet_length("html") >= min_revisit_bytes).groupBy("sha1")
                .agg(F.max("page_id").alias("newest"), F.count("*").alias("n")).filter("n > 1").drop("n"))

    def write(batches):
        store, root = open_store(folder)
        store.create_dir(root, recursive=True)
        name, size, out = f"{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            for page_id, url, html, sha1, newest in zip(*(batch[c] for c in ("page_id", "url", "html", "sha1", "newest"))):
                refers_to = None if newest is None or newest == page_id else int(newest)
                digest = base64.b32encode(bytes.fromhex(sha1)).decode()
                out = out or store.open_output_stream(f"{root}/{name}", compression=None)
                size += out.write(write_record(None if page_id is None else int(page_id), url, html.encode(), digest, refers_to, date))
        if out:
            out.close()
            yield pd.DataFrame({"path": [f"{folder}/{name}"], "bytes": [size]})

    # Ids travel as strings, as pandas turns integers beside nulls into floats.
    ids = [F.col(c).cast("string").alias(c) for c in ("page_id", "newest")]
    return cut_lineage(held.join(repeated, "sha1", "left").select("url", "html", "sha1", *ids).mapInPandas(write, "path string, bytes long"))


class MemberReader:
    """Gzip members of a file from a byte position on, read in steps."""

    def __init__(self, stream, at: int):
        self.stream, self.at, self.buffer = stream, at, b""
        stream.seek(at)

    def _more(self) -> bool:
        data = self.stream.read(READ_BYTES)
        self.buffer += data
        return bool(data)

    def _skip(self, count: int) -> None:
        self.buffer, self.at = self.buffer[count:], self.at + count

    def next_start(self, end: int) -> int | None:
        """Position of the next gzip magic before ``end``."""
        while self.at < end:
            found = self.buffer.find(MAGIC)
            if found >= 0:
                self._skip(found)
                return self.at if self.at < end else None
            self._skip(max(0, len(self.buffer) - len(MAGIC) + 1))
            if not self._more():
                break
        return None

    def member(self) -> bytes | None:
        """Contents of the WARC record that starts here, or None if these bytes only look like one."""
        unpack, parts, used, size = zlib.decompressobj(wbits=31), [], 0, 0
        while not unpack.eof:
            if used == len(self.buffer) and not self._more():
                return None
            try:
                part = unpack.decompress(self.buffer[used:used + READ_BYTES])
            except zlib.error:
                return None
            used = min(len(self.buffer), used + READ_BYTES)
            parts.append(part)
            size += len(part)
            if size >= 7 and not b"".join(parts[:8]).startswith(b"WARC/1."):
                return None
        record = b"".join(parts)
        head, _, rest = record.partition(b"\r\n\r\n")
        length = re.search(rb"\r\ncontent-length:\s*(\d+)", head, re.I)
        if not record.startswith(b"WARC/1.") or not length or len(rest) < int(length[1]):
            return None
        self._skip(used - len(unpack.unused_data))
        return record

    def records(self, end: int) -> Iterator[bytes]:
        """Records that start before ``end``, wherever they finish."""
        while self.next_start(end) is not None:
            record = self.member()
            if record is None:
                self._skip(1)
            else:
                yield record


def parse_record(record: bytes) -> tuple | None:
    """A row of :data:`RECORDS`; None for records that hold no page."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])}
    kind, page = fields.get("warc-type"), re.fullmatch(r"<urn:page:(?:(-?\d+)|unnumbered-[0-9a-f]{32})>", fields.get("warc-record-id", ""))
    if kind not in ("response", "revisit") or not page:
        return None
    http, _, payload = rest[:int(fields["content-length"])].partition(b"\r\n\r\n")
    if kind == "response":
        size, digest, refers_to = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), None
        if fields.get("warc-payload-digest") not in (None, f"sha1:{digest}"):
            raise ValueError(f"the payload of record {fields['warc-record-id']} doesn't match its digest")
    else:
        size = int(re.search(rb"\r\ncontent-length:\s*(\d+)", http, re.I)[1])
        digest, payload = fields["warc-payload-digest"].removeprefix("sha1:"), None
        refers_to = int(re.fullmatch(r"<urn:page:(-?\d+)>", fields["warc-refers-to"])[1])
    return None if page[1] is None else int(page[1]), fields.get("warc-target-uri"), kind, refers_to, size, digest, payload


def read_archives(files: DataFrame, range_bytes: int = RANGE_BYTES, with_payload: bool = True) -> DataFrame:
    """Records of WARC files (``path``, ``bytes``), one row each as in :data:`RECORDS`.

    Files are cut into ranges of ``range_bytes``, each read by a task of its own. A task looks for
    gzip members in its range, checks that they hold a WARC record, and reads those that start there
    to their end. Damaged members are skipped up to the next record. No files give no rows.
    """
    total = files.agg(F.sum(F.ceil(F.col("bytes") / range_bytes))).first()[0] or 1
    ranges = files.filter("bytes > 0").select("path", "bytes", F.explode(F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(range_bytes).cast("long"))).alias("start"))

    def read(batches):
        rows, held = [], 0
        for batch in batches:
            for path, size, start in zip(batch["path"], batch["bytes"], batch["start"]):
                store, name = open_store(path)
                with store.open_input_file(name) as stream:
                    for record in MemberReader(stream, start).records(min(size, start + range_bytes)):
                        if (row := parse_record(record)) is None:
                            continue
                        rows.append(row if with_payload else (*row[:-1], None))
                        held += len(record) if with_payload else 200
                        if held > BATCH_BYTES:
                            yield _frame(rows)
                            rows, held = [], 0
        yield _frame(rows)

    return ranges.repartition(math.ceil(total)).mapInPandas(read, RECORDS)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=[c.split()[0] for c in RECORDS.split(", ")], dtype=object).astype({"page_id": "Int64", "refers_to": "Int64", "payload_bytes": "int64"})


def run_archive_pages(spark, root: str) -> DataFrame:
    """Archive all pages in the shared folder, then list the records as read back."""
    checkpoint_root(spark)
    files = write_archives(read_table(spark, root, "pages"), workspace(spark, "warc"))
    return read_archives(files, with_payload=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
