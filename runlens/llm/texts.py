"""Helpers shared by the corpus operators: Arrow batches of texts, hashed words."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Hashable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from runlens.session import ensure_checkpoint_dir, output_root

# Rows turned into Python objects at a time, whatever the size of Spark's batches.
SLICE_ROWS = 128
# Bits that tell ids apart before a join.
ID_BITS = 2**26


def utf8(column: str | Column) -> Column:
    """The text's UTF-8 bytes; a null text counts as empty."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(column.cast("string"), F.lit("")).cast("binary")


def slices(batch: pa.RecordBatch, text: str, size: int) -> Iterator[pa.RecordBatch]:
    """Parts of a batch, of ``SLICE_ROWS`` rows or of more with up to ``size`` bytes of text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = before = 0
    while start < batch.num_rows:
        end = min(batch.num_rows, max(start + SLICE_ROWS, int(np.searchsorted(ends, before + size, "right"))))
        yield batch.slice(start, end - start)
        start, before = end, ends[end - 1]


def map_texts(
    df: DataFrame, schema: str, make: Callable[[], Callable[[list[bytes]], dict[str, list]]], text: str = "text",
    bytes_at_once: int = 0,
) -> DataFrame:
    """Add columns computed from the binary column ``text``, which is dropped.

    ``make`` runs once per task and returns a function from a list of texts to
    the new columns' values, declared in ``schema``.  All other columns of
    ``df`` are carried through.  The function gets ``SLICE_ROWS`` texts at a time,
    or more as long as they have no more than ``bytes_at_once`` in all.
    """
    kept = [field for field in df.schema if field.name != text]
    out = df.sparkSession.createDataFrame([], schema).schema
    for field in reversed(kept):
        out.fields.insert(0, field)
        out.names.insert(0, field.name)
    names = [field.name for field in kept]
    kinds = {field.name: to_arrow_type(field.dataType) for field in out.fields[len(kept) :]}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        WORKER_STATE.asked = False
        work = make()
        WORKER_STATE.drop_unless_asked()
        for batch in batches:
            for rows in slices(batch, text, bytes_at_once):
                new = work(rows.column(text).to_pylist())
                added = {n: pa.array(new[n], kind) for n, kind in kinds.items()}
                yield pa.RecordBatch.from_pydict({n: rows.column(n) for n in names} | added)

    return df.mapInArrow(run, out)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Store ``df`` in the shared checkpoint folder and read it from there."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


class Scratch:
    """Intermediate tables of one run in the shared output folder, by name.

    A table stays readable until another one is stored under its name, so a loop
    takes up no more room than its last round.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = f"{output_root(spark)}/scratch/{uuid.uuid4().hex}"
        self.paths: dict[str, str] = {}

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df``, which may read the table stored before, and return it as stored."""
        path = f"{self.folder}/{name}-{uuid.uuid4().hex}"
        df.write.parquet(path)
        if name in self.paths:
            self.drop(name)
        self.paths[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Delete a table that this run has stored."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.paths.pop(name))
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def likely_in(rows: DataFrame, ids: DataFrame, column: str = "doc_id") -> DataFrame:
    """Rows whose ``column`` is in that of ``ids``, and some others.

    Goes before a join with ``ids``, so that it need not shuffle most rows that it drops.
    Every id sets one of ``ID_BITS`` bits, which take 8 MB however many ids there are.
    Of other rows one in 20 stays with 3 million ids, half with 46 million.
    """
    if rows.schema[column].dataType != ids.schema[column].dataType:
        return rows  # equal ids of different types have different hashes
    bit = F.pmod(F.xxhash64(column), F.lit(ID_BITS))
    found = ids.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("bucket"))
    bits = found.agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    place = F.bitmap_bit_position(bit).cast("int")
    byte = F.conv(F.hex(F.substring("bits", F.shiftright(place, 3) + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.getbit(byte, place % 8) == 1
    return rows.join(F.broadcast(bits), (F.bitmap_bucket_number(bit) == F.col("bucket")) & is_set).select(*rows.columns)


def keep_marked(docs: DataFrame, marked: DataFrame, fingerprint: Column, id_col: str = "doc_id") -> DataFrame:
    """Rows of ``docs`` that ``marked`` keeps, with all their columns.

    ``marked`` has ``doc_id``, ``fingerprint`` of the text and ``kept``;
    ``fingerprint`` computes the same from ``docs``.  Of rows that agree in both,
    one stays.
    """
    kept = marked.filter("kept").select(F.xxhash64("doc_id", "fingerprint").alias("key"), F.col("doc_id").alias("kept_id"), F.col("fingerprint").alias("kept_text"))
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), fingerprint.alias("of_text")).withColumn("key", F.xxhash64("id", "of_text"))
    # Both steps are keyed by the same hash, so the texts are shuffled once.
    same = (rows["key"] == kept["key"]) & F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("of_text") == F.col("kept_text"))
    return rows.join(kept, same, "left_semi").dropDuplicates(["key", "id", "of_text"]).select("row.*")


def words_of(text: bytes) -> list[bytes]:
    """Words of a text: runs without ASCII white space, A-Z in lower case.

    ``bytes`` methods know ASCII only, so other letters and spaces stay as they are.
    """
    return text.lower().split()


class WordHashes(dict):
    """64-bit hashes of words, remembered up to a bounded number of words."""

    LIMIT = 500_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.LIMIT:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


class WorkerState:
    """One object that a worker keeps from task to task, such as a tokenizer.

    Workers outlive their stages.  An object goes as soon as a task of another
    operator starts, so that memory does not add up along a chain of them.
    """

    def __init__(self) -> None:
        self.key: Hashable = None
        self.value: object = None
        self.asked = False

    def get(self, key: Hashable, make: Callable[[], object]):
        self.asked = True
        if self.key != key:
            self.value = None
            self.key, self.value = key, make()
        return self.value

    def drop_unless_asked(self) -> None:
        if not self.asked and self.key is not None:
            self.key = self.value = None
            pa.default_memory_pool().release_unused()


WORKER_STATE = WorkerState()
WORD_HASHES = WordHashes()


def mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hash pairs of 64-bit hashes; the order of the two matters."""
    x = (a * np.uint64(0x9E3779B97F4A7C15)) ^ (b + np.uint64(0x7F4A7C159E3779B9))
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x
