"""Web archives (WARC) compressed record by record with a Zstandard dictionary of their own."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.batches import slices

#: A skippable frame with this number holds an archive's dictionary.
DICTIONARY_FRAME = 0x184D2A5D
#: How much of a page serves to build the dictionary.
SAMPLE_BYTES = 1 << 15
#: An empty skippable frame, which readers pass over. It ends each record in the file.
EMPTY_FRAME = "P*M\x18\0\0\0\0"
_DATE = "1970-01-01T00:00:00Z"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def skippable(number: int, content: bytes) -> bytes:
    return number.to_bytes(4, "little") + len(content).to_bytes(4, "little") + content


def build_dictionary(records: list[bytes], size: int = 1 << 16) -> bytes:
    """A Zstandard dictionary from sample records; their own end where they are too few to train on."""
    try:
        return zstandard.train_dictionary(size, records).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(records)[-size:]


def record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record: a response with its payload, or a revisit with the HTTP headers alone."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
            f"WARC-Date: {_DATE}", f"WARC-Target-URI: {quote(url or '', safe=':/?#[]@!$&()*+,;=%~')}",
            f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response"]
    if refers_to is not None:
        head += [f"WARC-Profile: {_PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join([*head, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """The record's headers by lower-case name, its HTTP headers likewise, and its payload."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    fields = {k.lower(): v for k, v in fields.items()}
    block = rest[:int(fields["content-length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    answer = dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])
    return {"fields": fields, "http": {k.lower(): v for k, v in answer.items()}, "payload": payload}


def records_of(content: bytes) -> Iterator[bytes]:
    """The records of one archive, each decompressed alone, with the archive's own dictionary."""
    at, reader = 0, zstandard.ZstdDecompressor()
    view = memoryview(content)
    while at < len(content):
        number = int.from_bytes(view[at:at + 4], "little")
        if number & 0xFFFFFFF0 == 0x184D2A50:
            size = int.from_bytes(view[at + 4:at + 8], "little")
            if number == DICTIONARY_FRAME and size:
                reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(bytes(view[at + 8:at + 8 + size])))
            at += 8 + size
            continue
        frame = reader.decompressobj()
        out = [frame.decompress(view[at:at + 65536])]
        end = at + 65536
        while not frame.eof:
            if end >= len(content):
                raise ValueError("the archive ends inside a record")
            out.append(frame.decompress(view[end:end + 65536]))
            end += 65536
        at = min(end, len(content)) - len(frame.unused_data)
        yield b"".join(out)


def with_revisits(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """``page_id, url, payload, digest, refers_to`` for each page.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with the largest id
    stays; ``refers_to`` of the others names it. Payloads meet as digests only, counted before the
    shuffle, and what is found returns to the pages by page id and digest, so a payload that very
    many pages share burdens no single task. Rows that share an id keep what each of them holds;
    equal rows with the largest id all stay."""
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                         F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload")).withColumn("digest", F.sha1("payload"))
    large = pages.where(F.length("payload") >= least_bytes).select("page_id", "digest")
    kept = large.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("pages")).where("pages > 1")
    revisits = large.join(kept, "digest").where("page_id < refers_to").distinct()
    return pages.join(revisits, ["page_id", "digest"], "left")


def write_archives(pages: DataFrame, folder: str, sample_rows: int = 1000, least_bytes: int = 1000) -> None:
    """Write ``pages`` (``page_id, url, html``) as compressed archives into the new folder ``folder``.

    The first :data:`SAMPLE_BYTES` of about ``sample_rows`` pages train the dictionary. Every task writes one archive: a skippable
    frame with the dictionary, then a frame per record. Spark's text writer puts the frames in
    place, so archives appear whole or not at all, in any file system that Spark writes to. A null
    ``html`` is an empty payload; no pages give archives without records."""
    share = min(1.0, sample_rows / max(1, pages.count()))
    start = F.substring(F.coalesce(F.col("html").cast("binary"), F.lit(b"")), 1, SAMPLE_BYTES).alias("start")
    shown = pages.sample(share, seed=3).limit(2 * sample_rows).select("page_id", F.left(F.col("url").cast("string"), F.lit(SAMPLE_BYTES)).alias("url"), start)
    samples = [record(r["page_id"], r["url"], bytes(r["start"]), hashlib.sha1(r["start"]).hexdigest(), None) for r in shown.collect()]
    dictionary = build_dictionary(samples)
    shared = pages.sparkSession.sparkContext.broadcast(dictionary)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        writer = zstandard.ZstdCompressor(level=6, dict_data=zstandard.ZstdCompressionDict(known) if known else None)
        yield pa.RecordBatch.from_pydict({"frame": pa.array([skippable(DICTIONARY_FRAME, known)], pa.binary())})
        for batch in slices(batches, 256):
            frames = [writer.compress(record(*row)) for row in zip(*(c.to_pylist() for c in batch.columns))]
            yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["frame"])

    rows = with_revisits(pages, least_bytes).select("page_id", "url", "payload", "digest", "refers_to")
    rows.mapInArrow(run, "frame binary").select(F.col("frame").cast("string")).write.option(
        "lineSep", EMPTY_FRAME).option("compression", "none").text(folder)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record: ``page_id, payload_bytes, payload_digest, record_type, refers_to, payload``.

    A response's length and digest are worked out from the payload that was read, and must agree
    with the record's headers. A revisit has no payload; its headers tell the original's."""
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]

    def page(urn: str | None) -> int | None:
        number = (urn or "").strip("<>").rpartition(":")[2]
        return int(number) if number else None

    def row(data: bytes) -> tuple:
        found = parse_record(data)
        fields, payload = found["fields"], found["payload"]
        size, digest = int(found["http"]["content-length"]), fields["warc-payload-digest"].removeprefix("sha1:")
        response = fields["warc-type"] == "response"
        if response and (len(payload), hashlib.sha1(payload).hexdigest()) != (size, digest):
            raise ValueError(f"the payload of {fields['warc-record-id']} is damaged")
        return (page(fields["warc-record-id"]), size, digest, fields["warc-type"], page(fields.get("warc-refers-to")),
                payload if response else None)

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            rows = []
            for data in records_of(batch["content"][0].as_py()):
                rows.append(row(data))
                if len(rows) == 256:
                    yield batch_of(rows)
                    rows = []
            if rows:
                yield batch_of(rows)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(
        run, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary")


def archived(pages: DataFrame, shared_folder: str) -> DataFrame:
    """Write ``pages`` to a new folder below ``shared_folder`` and read the archives back."""
    folder = f"{shared_folder}/warc-{uuid.uuid4().hex}"
    write_archives(pages, folder)
    return read_archives(pages.sparkSession, folder)
