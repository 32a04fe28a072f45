"""Removal of lines that many documents repeat, by way of a sharded perfect-hash index.

1. Count the documents that hold each line key (a 64-bit hash) and find the smallest id
   among them. Keys of two or more documents form the index.
2. Cut the index into shards by key. A shard is a minimal perfect hash with three arrays:
   fingerprint, document count and first document.
3. Documents send their keys, packed by shard, past the shard's arrays. Only the numbers of
   the lines to drop come back; no line is joined with another.

A false match would drop text, so the fingerprint is the whole 64-bit key.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from contrail.llm import text
from contrail.llm.perfect_hash import PerfectHash
from contrail.llm.tables import saved

MIN_LENGTH = 10
SHARD_KEYS = 250_000
# Each shard is copied at least so many times, so that a line of very many documents spreads out,
# and once for so much text that asks it.
COPIES, COPY_BYTES = 4, 256 << 20

_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def line_keys(column: pa.Array, min_length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, line number and key hash of every line whose key, stripped of white space
    and in lower case, has at least ``min_length`` characters."""
    data, offsets = text.utf8(column)
    first, end = text.runs((data != 10) & ~_SPACE[data], offsets)  # words between white space
    breaks = np.concatenate([np.zeros(1, np.int64), np.cumsum(data == 10)])
    line = breaks[first]
    doc = np.repeat(np.arange(len(column)), np.diff(np.searchsorted(first, offsets)))
    new = np.ones(len(first), bool)
    new[1:] = (line[1:] != line[:-1]) | (doc[1:] != doc[:-1])
    at = np.flatnonzero(new)
    first, end = first[at], end[np.append(at[1:], len(end)) - 1] if len(at) else end[:0]
    letters = np.concatenate([np.zeros(1, np.int64), np.cumsum((data & 0xC0) != 0x80)])
    long_ = letters[end] - letters[first] >= min_length
    first, end, doc, line = first[long_], end[long_], doc[at][long_], line[at][long_]
    return doc, line - breaks[offsets[doc]], text.span_hash(text.LOWER[data], first, end)


def _keys(min_length: int):
    @text.task
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text.chunks(batches, "text"):
            doc, _, key = line_keys(part.column("text"), min_length)
            pairs = np.unique(np.stack([key.view(np.int64), doc]), axis=1)
            ids = part.column("id").to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(ids[pairs[1]])], ["key", "id"])
    return run


def _shard(key: np.ndarray, shards: int) -> np.ndarray:
    """The same as ``pmod(key, shards)`` in Spark, for keys as signed numbers."""
    return key.view(np.int64) % shards


def _index(shards: int):
    def run(keys: pa.Table) -> pa.Table:
        key = keys.column("key").to_numpy().view(np.uint64)
        table = PerfectHash.build(key)
        slot = table.slots(key)
        arrays = []
        for values in (key, keys.column("n").to_numpy().astype(np.int64), keys.column("first").to_numpy()):
            array = np.empty(len(key), values.dtype)
            array[slot] = values
            arrays.append(pa.array([array.tobytes()], pa.binary()))
        shard = pa.array([int(_shard(key[:1], shards)[0])], pa.int32())
        return pa.table([shard, pa.array([table.to_bytes()], pa.binary()), *arrays],
                        names=["shard", "hash", "key", "n", "id"])
    return run


def _probes(min_length: int, shards: int, copies: int):
    """Documents to one row for each shard they need: keys, ids and line numbers, packed."""
    @text.task
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text.chunks(batches, "text"):
            doc, line, key = line_keys(part.column("text"), min_length)
            if not len(key):
                continue
            ids = part.column("id").to_numpy(zero_copy_only=False)[doc]
            shard = _shard(key, shards)
            order = np.argsort(shard, kind="stable")
            cuts = np.flatnonzero(np.append(True, np.diff(shard[order]) != 0))
            groups = np.split(order, cuts[1:])
            pack = lambda x: pa.array([x[g].tobytes() for g in groups], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(shard[order][cuts], pa.int32()), pa.array([int(key[0] % np.uint64(copies))] * len(groups), pa.int32()),
                 pa.nulls(len(groups), pa.binary()), pack(key), pack(line), pack(ids)],
                ["shard", "copy", "hash", "key", "n", "id"])
    return run


@text.task
def _probe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted rows, each shard's arrays first: the lines to drop, by document."""
    shard, index = None, None
    for batch in batches:
        out = []
        for row in range(batch.num_rows):
            value = lambda name, kind: np.frombuffer(batch.column(name)[row].as_buffer(), kind)
            if batch.column("hash")[row].is_valid:
                shard = batch.column("shard")[row].as_py()
                index = (PerfectHash.from_bytes(batch.column("hash")[row].as_py()),
                         value("key", np.uint64).copy(), value("id", np.int64).copy())
            elif batch.column("shard")[row].as_py() == shard:
                table, prints, first = index
                key, ids = value("key", np.uint64), value("id", np.int64)
                slot = table.slots(key)
                drop = (slot >= 0) & (prints[slot] == key) & (first[slot] != ids)
                out.append(np.stack([ids[drop], value("n", np.int64)[drop]]))
        found = np.concatenate(out, axis=1) if out else np.zeros((2, 0), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1], pa.int32())], ["id", "line"])


def drop_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                        min_length: int = MIN_LENGTH) -> DataFrame:
    """Replace every text by its kept lines and add ``n_lines`` and ``n_dropped``.

    Lines are compared stripped of white space and with ASCII letters in lower case. Lines
    of at least ``min_length`` characters that stand in several documents stay only in the
    one with the smallest id, there as often as they occur. A null or empty text is one
    empty line. Rows that share an id count as one document; those without an id keep all their
    lines and count for no other. All other columns stay.
    """
    own = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id is not null")
    read = Observation("text-read")
    measured = own.observe(read, F.sum(F.octet_length("text")).alias("bytes"))
    repeated = saved(measured.mapInArrow(_keys(min_length), "key long, id long").groupBy("key")
                     .agg(F.count("*").alias("n"), F.min("id").alias("first"), F.max("id").alias("last"))
                     .where("first < last").drop("last"), "line-keys")
    shards = repeated.count() // SHARD_KEYS + 1
    copies = max(COPIES, (read.get["bytes"] or 0) // (shards * COPY_BYTES) + 1)
    index = (repeated.withColumn("shard", F.pmod("key", F.lit(shards)))
             .groupBy("shard").applyInArrow(_index(shards), "shard int, hash binary, key binary, n binary, id binary"))
    copied = index.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    asked = own.mapInArrow(_probes(min_length, shards, copies),
                           "shard int, copy int, hash binary, key binary, n binary, id binary")
    drops = (asked.unionByName(copied).repartition("shard", "copy")
             .sortWithinPartitions("shard", "copy", F.col("hash").isNull())
             .mapInArrow(_probe, "id long, line int")
             .groupBy("id").agg(F.collect_set("line").alias("_drop")))
    lines = F.split(F.coalesce(F.col(text_column), F.lit("")), "\n", -1)
    # An array of one, so that a text is split once and not for every line.
    kept = F.transform(F.array(lines), lambda own: F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(own) - 1), F.col("_drop")), lambda i: F.get(own, i)))[0]
    named = drops.withColumnRenamed("id", "_of")
    return (docs.join(named, docs[id_column].cast("long") == F.col("_of"), "left")
            .withColumns({text_column: F.when(F.col("_drop").isNull(), F.coalesce(F.col(text_column), F.lit("")))
                          .otherwise(F.array_join(kept, "\n")),
                          "n_lines": F.size(lines).cast("long"),
                          "n_dropped": F.coalesce(F.size("_drop"), F.lit(0)).cast("long")})
            .drop("_drop", "_of"))
