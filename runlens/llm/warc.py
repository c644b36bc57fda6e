"""Web archives (WARC 1.1) written and read as tables of payload chunks.

A payload of any size travels as rows of (record id, chunk number, bytes), so
neither the writer nor the reader holds more than one chunk of it.  The reader
carries a running SHA-256 along; the last chunk of a record has the digest of
the whole payload.  Pages with the payload of an earlier one are written as
``revisit`` records, which have the HTTP header but no payload.

``WarcSource`` is a Spark data source: ``df.write.format("warc")`` and
``spark.read.format("warc")``, after ``spark.dataSource.register(WarcSource)``.
"""

from __future__ import annotations

import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage

from runlens.llm.texts import cut_lineage, utf8

CHUNK_BYTES = 1 << 20
# Payloads below this size are stored again rather than referred to.
LEAST_REVISIT_BYTES = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
GZIP_LEVEL = 4
BATCH_BYTES = 8 << 20
ID_PREFIX = "urn:page:"

CHUNKS = """record_id string, target_uri string, record_type string, refers_to string, payload_bytes long,
            payload_sha256 string, chunk_no int, chunks int, data binary"""
READ_CHUNKS = """record_id string, target_uri string, record_type string, refers_to string, payload_bytes long,
                 declared_sha256 string, chunk_no int, data binary, bytes_so_far long, sha256_so_far string, last boolean"""


def archive_records(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
    least_revisit: int = LEAST_REVISIT_BYTES, chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Chunk rows of one record per page, ready for the ``warc`` writer.

    Of equal payloads of ``least_revisit`` bytes or more, the page with the
    smallest id is a ``response`` and the others revisit it; all else is a
    ``response``.

    * A null payload is an empty one; a null URL is written as an empty URI.
    * A page without id is always a ``response`` and never referred to.
    * Copies of a whole row are records of the same kind under the same id.
    """
    page = pages.select(
        F.col(id_col).cast("long").alias("id"),
        F.coalesce(F.col(url_col).cast("string"), F.lit("")).alias("target_uri"),
        utf8(payload_col).alias("payload"),
    ).withColumn("payload_sha256", F.sha2("payload", 256))
    large = cut_lineage(page.filter(F.octet_length("payload") >= least_revisit).select("id", "payload_sha256"))
    firsts = large.groupBy("payload_sha256").agg(F.min("id").alias("first")).filter(F.col("first").isNotNull())
    revisits = large.join(firsts, "payload_sha256").filter(F.col("id") != F.col("first")).distinct()
    n = F.greatest(F.lit(1), F.ceil(F.octet_length("payload") / chunk_bytes)).cast("int")
    record = page.join(revisits, ["id", "payload_sha256"], "left").select(
        F.concat(F.lit(ID_PREFIX), F.coalesce(F.col("id").cast("string"), F.lit("none"))).alias("record_id"),
        "target_uri",
        F.when(F.col("first").isNull(), "response").otherwise("revisit").alias("record_type"),
        F.concat(F.lit(ID_PREFIX), F.col("first").cast("string")).alias("refers_to"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        "payload_sha256",
        F.when(F.col("first").isNull(), F.col("payload")).otherwise(F.lit(b"")).alias("payload"),
        F.when(F.col("first").isNull(), n).otherwise(1).alias("chunks"),
    )
    return record.select("*", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk_no")).select(
        *[c.name for c in record.schema if c.name not in ("payload", "chunks")],
        "chunk_no",
        "chunks",
        F.substring("payload", F.col("chunk_no") * chunk_bytes + 1, F.lit(chunk_bytes)).alias("data"),
    )


def write_archives(records: DataFrame, path: str) -> None:
    """Write chunk rows as ``.warc.gz`` files into the new folder ``path``.

    The chunks of a record must be neighbours in order, as ``archive_records``
    gives them.
    """
    records.sparkSession.dataSource.register(WarcSource)
    records.write.format("warc").mode("append").save(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Chunk rows of all archives in a folder, with running sizes and digests."""
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").load(path)


def payloads_read(chunks: DataFrame) -> DataFrame:
    """One row per record from its last chunk: the size and digest of the payload.

    Revisits take both from their headers, since their payload is elsewhere.
    """
    revisit = F.col("record_type") == "revisit"
    return chunks.filter("last").select(
        F.expr(f"try_cast(substring(record_id, {len(ID_PREFIX) + 1}) AS long)").alias("page_id"),
        F.when(revisit, F.col("payload_bytes")).otherwise(F.col("bytes_so_far")).alias("payload_bytes"),
        F.when(revisit, F.col("declared_sha256")).otherwise(F.col("sha256_so_far")).alias("payload_digest"),
        "record_type",
        F.expr(f"try_cast(substring(refers_to, {len(ID_PREFIX) + 1}) AS long)").alias("refers_to"),
        "target_uri",
    )


def _http_header(payload_bytes: int) -> bytes:
    return b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % payload_bytes


def _header(row: dict) -> bytes:
    http = _http_header(row["payload_bytes"])
    revisit = row["record_type"] == "revisit"
    fields = {
        "WARC-Type": row["record_type"],
        "WARC-Record-ID": f"<{row['record_id']}>",
        "WARC-Target-URI": " ".join(row["target_uri"].split()),
        "WARC-Date": "1970-01-01T00:00:00Z",  # the pages carry no time of capture
        "WARC-Payload-Digest": f"sha256:{row['payload_sha256']}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(http) + (0 if revisit else row["payload_bytes"])),
    }
    if revisit:
        fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<{row['refers_to']}>"}
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + http


@dataclass
class Written(WriterCommitMessage):
    name: str


@dataclass
class Archive(InputPartition):
    name: str


class WarcSource(DataSource):
    """Data source ``warc``: a folder of compressed archives, one member per record."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return READ_CHUNKS

    def reader(self, schema) -> DataSourceReader:
        return WarcReader(self.options["path"], int(self.options.get("chunkbytes", CHUNK_BYTES)))

    def writer(self, schema, overwrite: bool) -> DataSourceArrowWriter:
        return WarcWriter(self.options["path"])


class WarcWriter(DataSourceArrowWriter):
    """Every task writes one file; only files of successful tasks get their final names."""

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        fs, folder = pa.fs.FileSystem.from_uri(self.path)
        fs.create_dir(folder, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.gz"
        with fs.open_output_stream(f"{folder}/_{name}", compression=None) as out:
            for batch in iterator:
                for i in range(batch.num_rows):
                    row = {n: batch.column(n)[i].as_py() for n in batch.schema.names}
                    if row["chunk_no"] == 0:
                        member = zlib.compressobj(GZIP_LEVEL, wbits=31)
                        out.write(member.compress(_header(row)))
                    out.write(member.compress(row["data"]))
                    if row["chunk_no"] == row["chunks"] - 1:
                        out.write(member.compress(b"\r\n\r\n") + member.flush())
        return Written(name)

    def commit(self, messages: list[Written | None]) -> None:
        fs, folder = pa.fs.FileSystem.from_uri(self.path)
        for written in filter(None, messages):
            fs.move(f"{folder}/_{written.name}", f"{folder}/{written.name}")

    def abort(self, messages: list[Written | None]) -> None:
        fs, folder = pa.fs.FileSystem.from_uri(self.path)
        for written in filter(None, messages):
            fs.delete_file(f"{folder}/_{written.name}")


class WarcReader(DataSourceReader):
    """Reads each archive front to back, one chunk at a time."""

    def __init__(self, path: str, chunk_bytes: int):
        self.path, self.chunk_bytes = path, chunk_bytes

    def partitions(self) -> list[Archive]:
        fs, folder = pa.fs.FileSystem.from_uri(self.path)
        found = fs.get_file_info(pa.fs.FileSelector(folder, allow_not_found=True))
        return [Archive(f.path) for f in found if f.base_name.endswith(".warc.gz") and not f.base_name.startswith("_")]

    def read(self, partition: Archive | None) -> Iterator[pa.RecordBatch]:
        if partition is None:  # a folder without archives
            return
        schema = self._schema()
        fs, _ = pa.fs.FileSystem.from_uri(self.path)
        rows, size = [], 0
        with fs.open_input_stream(partition.name, compression=None) as raw:
            for row in self._chunks(Members(raw)):
                rows.append(row)
                size += len(row["data"]) + 500
                if size >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    @staticmethod
    def _schema() -> pa.Schema:
        kinds = {"string": pa.string(), "long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "boolean": pa.bool_()}
        return pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in READ_CHUNKS.split(","))])

    def _chunks(self, file: io.BufferedReader) -> Iterator[dict]:
        while line := file.readline():
            if not line.startswith(b"WARC/"):
                continue
            fields = _fields(file)
            left = int(fields["content-length"])
            http = b""
            while left > len(http) and not http.endswith(b"\r\n\r\n"):
                http += file.readline()
            left -= len(http)
            head = _fields(io.BytesIO(http.partition(b"\r\n")[2]))
            row = {
                "record_id": fields["warc-record-id"].strip("<>"),
                "target_uri": fields.get("warc-target-uri"),
                "record_type": fields["warc-type"],
                "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
                "payload_bytes": int(head.get("content-length", left)),
                "declared_sha256": fields.get("warc-payload-digest", "").removeprefix("sha256:") or None,
            }
            digest, done, number = hashlib.sha256(), 0, 0
            while True:
                data = file.read(min(left - done, self.chunk_bytes))
                digest.update(data)
                done += len(data)
                if not data and done < left:
                    raise ValueError(f"the archive ends inside record {row['record_id']}")
                yield row | {
                    "chunk_no": number, "data": data, "bytes_so_far": done,
                    "sha256_so_far": digest.copy().hexdigest(), "last": done == left,
                }
                if done == left:
                    break
                number += 1


def _fields(file) -> dict[str, str]:
    """Header lines up to an empty one, by lower-case name."""
    found = {}
    while (line := file.readline()) not in (b"\r\n", b"\n", b""):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


class Members(io.BufferedReader):
    """Uncompressed bytes of concatenated gzip members, read as a stream."""

    def __init__(self, raw):
        import gzip

        super().__init__(gzip.GzipFile(fileobj=raw), 1 << 18)
