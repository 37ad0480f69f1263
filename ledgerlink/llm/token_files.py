"""Token ids on disk in patched frame-of-reference blocks.

A segment holds whole documents back to back.  Its ids are cut into blocks of
``BLOCK`` values.  A block stores its least value and the differences to it,
packed at the width that fits ``FIT`` per cent of them; the high bits of the few
larger ones stand in an exception list.  The header indexes where each block's
bits start, so one block can be read alone.

Layout (little-endian): ``magic, documents, ids, exceptions`` as unsigned 32-bit
integers; document ids (64 bits) and lengths (32); per block its least value
(32), width (8) and first byte (32); exception positions and high bits (32 each);
packed bits.  Segments are rows of Parquet files, which any file system that
Spark reaches can hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlink.llm.vocabulary import library_ids, text_slices, vocabulary_path
from ledgerlink.session import new_run_dir

MAGIC = 0x31524F46
BLOCK = 128
FIT = 90
#: Ids after which a segment is closed; a longer document makes a longer segment.
SEGMENT_IDS = 1 << 20
END_OF_TEXT = 1
SEGMENT = "part long, number long, before long, n_ids long, data binary"
#: Stands for a null key in a segment.
NO_KEY = -(1 << 63)


def bit_length(values: np.ndarray) -> np.ndarray:
    """Bits needed by each unsigned 32-bit value."""
    return np.frexp(values.astype(np.float64))[1].astype(np.int64)


def pack_segment(doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> bytes:
    n_blocks = -(-len(ids) // BLOCK)
    padded = np.zeros(n_blocks * BLOCK, np.uint32)
    padded[:len(ids)] = ids
    if n_blocks:
        padded[len(ids):] = ids[-1]
    blocks = padded.reshape(n_blocks, BLOCK)
    least = blocks.min(axis=1) if n_blocks else np.zeros(0, np.uint32)
    rest = blocks - least[:, None]
    bits = bit_length(rest)
    width = np.partition(bits, BLOCK * FIT // 100, axis=1)[:, BLOCK * FIT // 100] if n_blocks else np.zeros(0, np.int64)
    over = bits > width[:, None]
    places = np.flatnonzero(over).astype(np.uint32)
    high = (rest[over] >> np.broadcast_to(width[:, None], rest.shape)[over].astype(np.uint32)).astype(np.uint32)
    sizes = width * BLOCK // 8
    starts = np.cumsum(sizes) - sizes
    body = np.zeros(int(sizes.sum()), np.uint8)
    for w in np.unique(width[width > 0]).tolist():
        own = np.flatnonzero(width == w)
        cut = (rest[own][:, :, None] >> np.arange(w, dtype=np.uint32)) & 1
        packed = np.packbits(cut.astype(np.uint8).reshape(len(own), -1), axis=1, bitorder="little")
        body[starts[own][:, None] + np.arange(packed.shape[1])] = packed
    head = np.array([MAGIC, len(doc_ids), len(ids), len(places)], "<u4")
    parts = [head, doc_ids.astype("<i8"), lengths.astype("<u4"), least.astype("<u4"), width.astype("u1"),
             starts.astype("<u4"), places.astype("<u4"), high.astype("<u4"), body]
    return b"".join(p.tobytes() for p in parts)


def unpack_segment(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document ids, their lengths, and all ids."""
    at = 0

    def take(kind: str, n: int) -> np.ndarray:
        nonlocal at
        out = np.frombuffer(data, kind, n, at)
        at += out.nbytes
        return out

    magic, n_docs, n_ids, n_over = take("<u4", 4).tolist()
    if magic != MAGIC:
        raise ValueError("not a token segment")
    n_blocks = -(-n_ids // BLOCK)
    doc_ids, lengths = take("<i8", n_docs), take("<u4", n_docs)
    least, width, starts = take("<u4", n_blocks), take("u1", n_blocks).astype(np.int64), take("<u4", n_blocks)
    places, high = take("<u4", n_over), take("<u4", n_over)
    body = np.frombuffer(data, np.uint8, -1, at)
    rest = np.zeros((n_blocks, BLOCK), np.uint32)
    for w in np.unique(width[width > 0]).tolist():
        own = np.flatnonzero(width == w)
        packed = body[starts[own][:, None].astype(np.int64) + np.arange(w * BLOCK // 8)]
        cut = np.unpackbits(packed, axis=1, bitorder="little").reshape(len(own), BLOCK, w)
        value = np.zeros((len(own), BLOCK), np.uint32)
        for b in range(w):
            value |= cut[:, :, b].astype(np.uint32) << np.uint32(b)
        rest[own] = value
    flat = rest.reshape(-1)
    flat[places] |= high << width[places // BLOCK].astype(np.uint32)
    return doc_ids, lengths, (rest + least[:, None]).reshape(-1)[:n_ids]


def write_token_files(df: DataFrame, path: str, key: str = "doc_id", text: str = "text",
                      vocabulary: str | None = None, end_id: int = END_OF_TEXT) -> None:
    """Encode every text, append ``end_id``, and write segments under ``path`` in ascending order of ``key``.

    Files cover disjoint ranges of ``key``.  A null or empty text is its end id
    alone; rows that repeat a key are all written; an empty table gives no segment.
    """
    tokens = vocabulary_path(vocabulary)
    ordered = df.select(F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)).alias("doc_id"), F.col(text).alias("text")).repartitionByRange(
        "doc_id").sortWithinPartitions("doc_id")

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, part, number = library_ids(tokens), TaskContext.get().partitionId(), 0
        keys: list[np.ndarray] = []
        held: list[np.ndarray] = []
        size = before = 0

        def close() -> pa.RecordBatch:
            lengths = np.fromiter(map(len, held), np.int64, len(held))
            data = pack_segment(np.concatenate(keys), lengths, np.concatenate(held))
            return pa.RecordBatch.from_pydict({"part": [part], "number": [number], "before": [before], "n_ids": [int(lengths.sum())], "data": [data]})

        for batch, texts in text_slices(batches, "text"):
            doc_ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            lo = 0
            for i, ids in enumerate(ids_of(texts)):
                held.append(np.append(ids, np.uint32(end_id)).astype(np.uint32))
                size += len(ids) + 1
                if size >= SEGMENT_IDS:
                    keys.append(doc_ids[lo:i + 1])
                    yield close()
                    before += size
                    keys, held, size, lo, number = [], [], 0, i + 1, number + 1
            keys.append(doc_ids[lo:])
        if held:
            yield close()

    ordered.mapInArrow(segments, SEGMENT).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, ids`` per document: its place in the whole stream of ids, and its ids as 32-bit integers."""
    stored = spark.read.schema(SEGMENT).parquet(path)
    # A segment knows the ids before it in its file.  What lies before the file takes one small row per file, so
    # sending those to every task is cheap at any size, and the packed ids stay where they are.
    files = stored.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("file_start"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, data in zip(batch.column("start").to_pylist(), batch.column("data")):
                doc_ids, lengths, ids = unpack_segment(data.as_buffer().to_pybytes())
                ends = np.cumsum(lengths, dtype=np.int64)
                raw, cuts = ids.astype("<u4").tobytes(), (4 * np.append(0, ends)).tolist()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids), pa.array(begin + ends - lengths),
                     pa.array([raw[a:b] for a, b in zip(cuts, cuts[1:])], pa.binary())], ["doc_id", "start", "ids"])

    placed = stored.join(F.broadcast(files), "part").select((F.col("file_start") + F.col("before")).alias("start"), "data")
    return placed.mapInArrow(
        documents, "doc_id long, start long, ids binary").withColumn("doc_id", F.nullif("doc_id", F.lit(NO_KEY)))


def token_file_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token files, read them back, and list where each document lies, with a checksum."""
    path = new_run_dir(spark, "token-files")
    write_token_files(spark.read.parquet(f"{sf_dir}/documents.parquet"), path)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
