"""Token files: documents as token ids in a compact, quickly decoded binary form.

A data set is a folder of Parquet files in ascending order of document id, one row a
document: ``id``, ``n``, ``control`` and ``data``. Tokens are numbered by how often the
corpus uses them, so most numbers fit one byte. ``data`` holds each number in one to four
bytes, the lowest first; ``control`` holds the lengths, less one, of four numbers a byte,
two bits each from the lowest. The folder ``ranks`` beside the files lists the token of
each number.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.llm import text
from contrail.llm.pieces import PieceEncoder
from contrail.llm.tables import saved

END_ID = 2
#: Texts are encoded in pieces of about this size: the tokenizer needs its memory beside them.
ENCODE_BYTES = 1 << 18

#: For each control byte, the lengths of its four numbers.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def pack(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Numbers to data bytes, the length of each, and the lengths' cumulated sum."""
    numbers = numbers.astype(np.uint32)
    size = 1 + (numbers > 0xFF) + (numbers > 0xFFFF) + (numbers > 0xFFFFFF)
    used = np.arange(4) < size[:, None]
    return numbers.view(np.uint8).reshape(-1, 4)[used], size, np.cumsum(size)


def control_bytes(size: np.ndarray) -> bytes:
    codes = np.zeros(-(-len(size) // 4) * 4, np.uint8)
    codes[:len(size)] = size - 1
    return (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8).tobytes()


def unpack(control: np.ndarray, data: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` numbers of one document."""
    size = LENGTHS[control].ravel()[:n]
    at = np.cumsum(size) - size
    data = np.append(data, np.zeros(3, np.uint8)).astype(np.uint32)
    out = data[at]
    for j in (1, 2, 3):
        more = np.flatnonzero(size > j)
        out[more] |= data[at[more] + j] << np.uint32(8 * j)
    return out


def _encode(definition: str, kind: type):
    @text.task
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        encoder = PieceEncoder(definition)
        for part in text.chunks(batches, "text", ENCODE_BYTES):
            ids, counts = encoder.encode(part.column("text"))
            ends = np.cumsum(counts)
            closed = np.insert(ids.astype(kind), ends, END_ID)
            starts = np.concatenate([np.zeros(1, np.int64), ends + np.arange(1, len(ends) + 1)])
            size = np.dtype(kind).itemsize
            packed = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(counts), [
                None, pa.py_buffer(starts * size), pa.py_buffer(closed)]).cast(pa.binary())
            yield pa.RecordBatch.from_arrays([part.column("id"), packed], ["id", "ids"])
    return run


def _count(kind: type):
    @text.task
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            new = np.bincount(text.utf8_bytes(batch.column("ids")).view(kind), minlength=len(total))
            new[:len(total)] += total
            total = new
        token = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(token), pa.array(total[token])], ["token", "n"])
    return run


def _write(rank: np.ndarray, kind: type):
    @text.task
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, control, data = [], [], []
            for value in batch.column("ids"):
                bytes_, size, _ = pack(rank[np.frombuffer(value.as_buffer(), kind)])
                n.append(len(size))
                control.append(control_bytes(size))
                data.append(bytes_.tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(n, pa.int64()), pa.array(control, pa.binary()),
                 pa.array(data, pa.binary())], ["id", "n", "control", "data"])
    return run


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, id_column: str = "doc_id",
                      text_column: str = "text") -> None:
    """Encode every whole text, close it with :data:`END_ID` and write the data set ``path``.

    ``tokenizer_file`` is the JSON file of a byte-level BPE tokenizer. A null or empty text
    has only the end id. Rows that repeat an id are all written, side by side.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    kind = np.uint16 if PieceEncoder(definition).tokenizer.get_vocab_size() < 1 << 16 else np.uint32
    own = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    ids = saved(own.mapInArrow(_encode(definition, kind), "id long, ids binary"), "token-ids")
    # At most one row for each token of the vocabulary.
    ranks = (ids.select("ids").mapInArrow(_count(kind), "token long, n long").groupBy("token")
             .agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "token").toPandas())
    docs.sparkSession.createDataFrame(ranks.rename_axis("rank").reset_index(), "rank long, token long, n long") \
        .coalesce(1).write.parquet(f"{path}/ranks")
    rank = np.zeros(int(ranks.token.max()) + 1 if len(ranks) else 1, np.uint32)
    rank[ranks.token] = np.arange(len(ranks))
    (ids.repartitionByRange("id").sortWithinPartitions("id", F.xxhash64("ids"))
     .mapInArrow(_write(rank, kind), "id long, n long, control binary, data binary")
     .write.parquet(f"{path}/documents"))


def _read(tokens: np.ndarray):
    @text.task
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            value = lambda name, i: np.frombuffer(batch.column(name)[i].as_buffer(), np.uint8)
            ids = [tokens[unpack(value("control", i), value("data", i), batch.column("n")[i].as_py())]
                   for i in range(batch.num_rows)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("id", "n", "file", "row")),
                 pa.array([zlib.crc32(x.astype("<u4")) for x in ids], pa.int64())],
                ["id", "n", "file", "row", "crc"])
    return run


def token_file_summary(spark: SparkSession, path: str) -> DataFrame:
    """Read a data set back: ``id``, ``start`` (tokens before the document), ``n_tokens`` and
    ``ids_crc32``, the checksum of the decoded ids as little-endian 32-bit numbers."""
    ranks = spark.read.parquet(f"{path}/ranks").toPandas().sort_values("rank")
    stored = spark.read.parquet(f"{path}/documents").select(
        "*", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
    found = stored.mapInArrow(_read(ranks.token.to_numpy(np.uint32)), "id long, n long, file string, row long, crc long")
    # One row for each file; each holds a range of ids.
    files = stored.groupBy("file").agg(F.sum("n").alias("n"))
    before = lambda w: F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = files.select("file", before(Window.orderBy("file")).alias("offset"))
    return (found.withColumn("start", before(Window.partitionBy("file").orderBy("row")))
            .join(offsets, "file")
            .select("id", (F.col("start") + F.col("offset")).alias("start"),
                    F.col("n").alias("n_tokens"), F.col("crc").alias("ids_crc32")))
