"""Web archives: WARC 1.1 files of single Zstandard frames that share a dictionary.

The writer builds a dictionary from records of the archive, puts it into a
skippable frame at the start of each file and compresses each record as a
frame of its own with it, so a reader can begin at any record. A page whose
payload another page has as well is written once, as the response of the page
with the smallest id; the others become revisit records that refer to it.

Defined results: a null payload is empty. Rows that repeat the smallest id of
a payload are responses, too. A page without id never stands for others
unless all pages with its payload lack one. Control characters and spaces in
addresses are percent-encoded; a null address leaves its header out. An empty
table gives no files.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import io
import itertools
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.files import file_folder, new_file, stored

#: Magic number of the skippable frame that holds a dictionary.
DICTIONARY_FRAME = 0x184D2A5D
#: Records that a dictionary is built from, and its largest size.
SAMPLE_RECORDS = 1000
SAMPLE_BYTES = 16_384  # of each of them, at most
DICTIONARY_BYTES = 112_640
#: Payloads, by their number of pages, whose first page every task knows.
FREQUENT = 1000
#: A file is closed at this many compressed bytes.
FILE_BYTES = 1_000_000_000

_PAGE = "tag:ledgerline.example,2025:page/"  # record ids: unique for a page
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_SAFE = "".join(map(chr, range(0x21, 0x7F)))


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page: object, url: str | None, payload: bytes | None, size: int, digest: str, refers_to: object,
           date: str) -> bytes:
    """One WARC record: a response, or a revisit if refers_to names the page that has the payload.

    size is the payload's; a revisit doesn't need the payload itself.
    """
    revisit = refers_to is not None
    block = _HTTP.format(size).encode() + (b"" if revisit else payload)
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
            f"WARC-Record-ID: <{_PAGE}{'' if page is None else page}>", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response",
            f"Content-Length: {len(block)}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe=_SAFE)}")
    if revisit:
        head += [f"WARC-Refers-To: <{_PAGE}{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def build_dictionary(samples: list[bytes]) -> bytes:
    """A Zstandard dictionary, or nothing where there are too few records to build one."""
    size = min(DICTIONARY_BYTES, sum(map(len, samples)) // 10)
    while size >= 1024:
        try:
            return zstandard.train_dictionary(size, samples).as_bytes()
        except zstandard.ZstdError:
            size //= 2
    return b""


def _with_first_pages(rows: DataFrame) -> DataFrame:
    """The pages with their payload's size and digest, and with the page that a revisit refers to."""
    rows = rows.withColumn("size", F.length("payload")).withColumn("digest", F.sha1("payload"))
    shared = stored(rows.groupBy("digest").agg(F.min("page_id").alias("first_page"), F.count("*").alias("n"))
                    .where("n > 1"), "shared-payloads")
    frequent = shared.orderBy(F.desc("n"), "digest").limit(FREQUENT).select(
        "digest", F.col("first_page").alias("known_page"), F.lit(True).alias("known"))

    def other(page: str) -> Column:
        return F.when(~F.col("page_id").eqNullSafe(F.col(page)), F.col(page))

    rows = (rows.join(F.broadcast(frequent), "digest", "left").withColumn("known_page", other("known_page"))
            .withColumn("payload", F.when(F.col("known_page").isNull(), F.col("payload")))
            # Pages with a known answer find no partner below; their keys only spread them.
            .withColumn("key", F.when(F.col("known"), F.xxhash64("page_id", "url").cast("string"))
                        .otherwise(F.col("digest"))))
    rest = shared.select(F.col("digest").alias("key"), "first_page")
    return rows.join(rest, "key", "left").select(
        "page_id", "url", "payload", "size", "digest", F.coalesce("known_page", other("first_page")).alias("refers_to"))


def write_archives(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html",
                   date: dt.datetime | None = None, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Writes a record for each page; returns the list of files: path, records, bytes.

    The smallest page of each payload comes from a count by digest. For the
    FREQUENT payloads that most pages share, every task knows that page, so
    their revisits lose the payload before the shuffle and spread over all
    tasks; each other payload has less than one in FREQUENT of all pages. The
    dictionary's sample is bounded: SAMPLE_RECORDS records, taken evenly by a
    hash of the page id, of SAMPLE_BYTES each.
    """
    date = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    folder = file_folder(pages.sparkSession, "archives")
    rows = pages.select(pages[page_id].alias("page_id"), pages[url].alias("url"),
                        F.coalesce(F.encode(pages[html], "UTF-8"), F.lit(b"")).alias("payload"))
    sample = (rows.withColumn("payload", F.substring("payload", 1, SAMPLE_BYTES))
              .orderBy(F.xxhash64("page_id")).limit(SAMPLE_RECORDS).toArrow().to_pylist())
    dictionary = build_dictionary([record(r["page_id"], r["url"], r["payload"], len(r["payload"]),
                                          payload_digest(r["payload"]), None, date) for r in sample])
    linked = _with_first_pages(rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trained = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        if trained:
            trained.precompute_compress(level=3)
        compress = zstandard.ZstdCompressor(dict_data=trained, write_checksum=True) if trained else \
            zstandard.ZstdCompressor(write_checksum=True)
        pages_in = (r for batch in batches for at in range(0, batch.num_rows, 256)
                    for r in zip(*(c.to_pylist() for c in batch.slice(at, 256).columns), strict=True))
        while (one := next(pages_in, None)) is not None:
            address, system, path = new_file(folder, ".warc.zst")
            with system.open_output_stream(path, compression=None) as out:
                size = records = 0
                if dictionary:
                    frame = zstandard.compress(dictionary)
                    out.write(struct.pack("<II", DICTIONARY_FRAME, len(frame)) + frame)
                    size = 8 + len(frame)
                for page, address_of, payload, length, digest, refers_to in itertools.chain([one], pages_in):
                    digest = base64.b32encode(bytes.fromhex(digest)).decode()
                    frame = compress.compress(record(page, address_of, payload, length, digest, refers_to, date))
                    out.write(frame)
                    size, records = size + len(frame), records + 1
                    if size >= file_bytes:
                        break
            yield pa.record_batch([[address], [records], [size]], ["path", "records", "bytes"])

    return stored(linked.mapInArrow(run, "path string, records long, bytes long"), "archive-list")


def read_records(file: io.RawIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and content of each record of an open archive."""
    magic, dictionary = file.read(8), None
    if len(magic) == 8 and struct.unpack("<I", magic[:4])[0] == DICTIONARY_FRAME:
        dictionary = zstandard.ZstdCompressionDict(zstandard.decompress(file.read(struct.unpack("<I", magic[4:])[0])))
        magic = b""
    reader = zstandard.ZstdDecompressor(dict_data=dictionary) if dictionary else zstandard.ZstdDecompressor()
    source = _Joined(magic, file)
    with io.BufferedReader(reader.stream_reader(source, read_across_frames=True), 1 << 20) as lines:
        while lines.readline():  # the version
            headers = {}
            while (line := lines.readline().rstrip(b"\r\n").decode()):
                name, _, value = line.partition(": ")
                headers[name] = value
            content = lines.read(int(headers["Content-Length"]))
            lines.read(4)
            yield headers, content


class _Joined(io.RawIOBase):
    """A file with bytes already read from it put back in front."""

    def __init__(self, first: bytes, rest):
        self.first, self.rest = first, rest

    def read(self, size: int = -1) -> bytes:
        out, self.first = self.first, b""
        return out or self.rest.read(size)


def read_archives(archives: DataFrame, with_payload: bool = True, id_type: str = "bigint") -> DataFrame:
    """One row per record: page_id, url, payload_bytes, payload_digest, record_type, refers_to and the payload.

    The digest of each response is computed from its payload and must equal
    the record's header. A revisit has the length and digest of the payload
    that it refers to, and a null payload.
    """
    schema = (f"page_id string, url string, payload_bytes long, payload_digest string, record_type string, "
              f"refers_to string{', payload binary' if with_payload else ''}")

    def page(value: str | None) -> str | None:
        return value[len(_PAGE) + 1:-1] or None if value else None

    def rows(path: str) -> Iterator[tuple]:
        system, name = fs.FileSystem.from_uri(path)
        with system.open_input_stream(name, compression=None) as file:
            for headers, content in read_records(file):
                http, _, payload = content.partition(b"\r\n\r\n")
                digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                response = headers["WARC-Type"] == "response"
                if response and payload_digest(payload) != digest:
                    raise ValueError(f"{path}: {headers['WARC-Record-ID']} doesn't match its digest")
                size = int(http.rpartition(b"Content-Length: ")[2])
                yield (page(headers["WARC-Record-ID"]), headers.get("WARC-Target-URI"), size, digest,
                       headers["WARC-Type"], page(headers.get("WARC-Refers-To")), payload if response else None)

    def run(batches):
        names = [f.split()[0] for f in schema.split(", ")]
        types = [pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.binary()]
        for batch in batches:
            for path in batch.column(0).to_pylist():
                for some in itertools.batched(rows(path), 500):
                    columns = list(zip(*some, strict=True))[:len(names)]
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names)

    found = archives.select("path").repartition(max(1, archives.count()), "path").mapInArrow(run, schema)
    return found.withColumns({c: F.col(c).cast(id_type) for c in ("page_id", "refers_to")})
