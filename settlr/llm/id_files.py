"""Token ids packed into 64-bit words, stored in document order and read back.

A word holds a 4-bit selector and 60 bits of payload; the selector says how many ids
share the payload evenly, and the encoder always takes as many as fit.  Selector 0 is
the escape: the following word holds one value of more than 60 bits in full.  Ids are
packed in blocks of :data:`BLOCK`, and the offset of each block's first word is kept,
so blocks are packed and unpacked side by side with array operations.

The files are Parquet.  A row is a run of whole documents: their ids, their token
counts, the words and the block offsets; ``part`` and ``seq`` give the order of rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from settlr.llm.tree_bpe import encoder
from settlr.llm.words import slices, texts

#: Values in a word and the bits of each, by selector; 0 is the escape.
PER_WORD = np.array([1, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = np.array([64, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
BLOCK, ROW = 512, 1 << 18


def _taken(values: np.ndarray) -> np.ndarray:
    """The selector of a word that starts at each place: the one that holds most values."""
    n = len(values)
    best = np.zeros(n, dtype=np.int8)
    for selector in range(len(BITS) - 1, 0, -1):
        bits, count = int(BITS[selector]), int(PER_WORD[selector])
        if count > n:
            break
        fits, width = values < np.uint64(1 << bits), 1
        while width < count:  # whether this many values from each place on are small enough
            step = min(width, count - width)
            fits = fits[:-step] & fits[step:]
            width += step
        if not fits.any():
            break
        best[:n - count + 1][fits] = selector
    return best


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words and the offset of each block's first word, with the end of the last block added."""
    values = np.ascontiguousarray(values, dtype=np.uint64)
    blocks = -(-len(values) // BLOCK)
    if not blocks:
        return np.empty(0, np.uint64), np.zeros(1, np.int64)
    best = np.concatenate([_taken(values), np.zeros(1, np.int8)])
    begin = np.arange(blocks) * BLOCK
    end = np.minimum(begin + BLOCK, len(values))
    padded = np.concatenate([values, np.zeros(64, np.uint64)])
    lanes, at, steps = np.arange(blocks), begin.copy(), []
    while len(lanes):  # one word of every unfinished block at a time
        selector = best[at[lanes]].astype(np.int64)
        left = end[lanes] - at[lanes]
        over = PER_WORD[selector] > left  # the word would reach into the next block
        while over.any():
            selector[over] += 1
            over = PER_WORD[selector] > left
        steps.append((lanes, at[lanes], selector))
        at[lanes] += PER_WORD[selector]
        lanes = lanes[at[lanes] < end[lanes]]
    lane, start, selector = (np.concatenate(x) for x in zip(*steps, strict=True))
    order = np.argsort(start, kind="stable")
    lane, start, selector = lane[order], start[order], selector[order]
    width = 1 + (selector == 0)
    place = np.cumsum(width) - width
    words = np.zeros(int(width.sum()), np.uint64)
    for s in np.unique(selector):
        which = selector == s
        if s == 0:
            words[place[which] + 1] = values[start[which]]
            continue
        first = start[which]
        word = np.full(len(first), s, np.uint64)
        for k in range(PER_WORD[s]):
            word |= padded[first + k] << np.uint64(4 + k * BITS[s])
        words[place[which]] = word
    return words, np.concatenate([place[np.searchsorted(lane, np.arange(blocks))], [len(words)]]).astype(np.int64)


def unpack(words: np.ndarray, offsets: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` values that were packed; all blocks are read at once."""
    out = np.zeros(count + 64, np.uint64)
    at, stop = offsets[:-1].copy(), offsets[1:]
    to, lanes = np.arange(len(at)) * BLOCK, np.arange(len(at))
    starts, places = [], []
    while len(lanes):
        selector = (words[at[lanes]] & np.uint64(15)).astype(np.int64)
        starts.append(at[lanes])
        places.append(to[lanes])
        at[lanes] += 1 + (selector == 0)
        to[lanes] += PER_WORD[selector]
        lanes = lanes[at[lanes] < stop[lanes]]
    if starts:
        start, place = np.concatenate(starts), np.concatenate(places)
        selector = (words[start] & np.uint64(15)).astype(np.int64)
        for s in np.unique(selector):
            which = selector == s
            if s == 0:
                out[place[which]] = words[start[which] + 1]
                continue
            mask, first, word = np.uint64((1 << int(BITS[s])) - 1), place[which], words[start[which]]
            for k in range(PER_WORD[s]):
                out[first + k] = word >> np.uint64(4 + k * BITS[s]) & mask
    return out[:count]


FILE_SCHEMA = "part int, seq int, doc_ids array<long>, n_tokens array<long>, words binary, offsets binary"


def write_ids(documents: DataFrame, tokenizer: str, path: str, end_id: int = 0) -> None:
    """Encode ``documents(doc_id, text)``, add ``end_id`` to each, and write them in ascending doc_id order.

    NULL ids come first; rows with the same id are ordered by their text; NULL and
    empty texts give the end id alone; other columns are not read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, part, seq = encoder(tokenizer), TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u4").tobytes()
        held: list[tuple[int | None, bytes]] = []

        def row() -> pa.RecordBatch:
            words, offsets = pack(np.frombuffer(b"".join(x for _, x in held), "<u4"))
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([seq], pa.int32()),
                 pa.array([[i for i, _ in held]], pa.list_(pa.int64())),
                 pa.array([[len(x) // 4 for _, x in held]], pa.list_(pa.int64())),
                 pa.array([words.astype("<u8").tobytes()], pa.binary()),
                 pa.array([offsets.astype("<i8").tobytes()], pa.binary())],
                ["part", "seq", "doc_ids", "n_tokens", "words", "offsets"])

        size = 0
        for batch in slices(batches):
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), bpe.encode(texts(batch)), strict=True):
                held.append((doc_id, ids + end))
                size += len(held[-1][1]) // 4
                if size >= ROW:
                    yield row()
                    held, size, seq = [], 0, seq + 1
        if held:
            yield row()

    ordered = documents.selectExpr("cast(doc_id as long) doc_id", "text").repartitionByRange("doc_id")
    ordered.sortWithinPartitions("doc_id", "text").mapInArrow(run, FILE_SCHEMA).write.parquet(path)


def read_ids(spark: SparkSession, path: str, digests: bool = False) -> DataFrame:
    """Documents of the files: ``doc_id, start, n_tokens`` and ``ids``, or ``ids_crc32`` with ``digests``.

    ``start`` counts the ids of all documents before.
    """
    last = "ids_crc32 long" if digests else "ids array<long>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ends = np.cumsum(row["n_tokens"])
                ids = unpack(np.frombuffer(row["words"], "<u8"), np.frombuffer(row["offsets"], "<i8"), int(ends[-1]))
                pieces = np.split(ids.astype("<u4"), ends[:-1])
                found = (pa.array([zlib.crc32(x.tobytes()) for x in pieces], pa.int64()) if digests
                         else pa.array([x.astype(np.int64) for x in pieces], pa.list_(pa.int64())))
                n = len(pieces)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["part"]] * n, pa.int32()), pa.array([row["seq"]] * n, pa.int32()),
                     pa.array(row["doc_ids"], pa.int64()), pa.array(ends - row["n_tokens"], pa.int64()),
                     pa.array(row["n_tokens"], pa.int64()), found],
                    ["part", "seq", "doc_id", "__start", "n_tokens", last.split()[0]])

    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    sums = files.selectExpr("part", "seq", "aggregate(n_tokens, 0L, (a, x) -> a + x) n")
    parts = sums.groupBy("part").agg(F.sum("n").alias("n"))
    before = lambda w: F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("part", before(Window.orderBy("part")).alias("__part"))
    rows = sums.withColumn("__row", before(Window.partitionBy("part").orderBy("seq"))).join(parts, "part")
    documents = files.mapInArrow(run, f"part int, seq int, doc_id long, __start long, n_tokens long, {last}")
    return documents.join(rows.drop("n"), ["part", "seq"]).select(
        "doc_id", (F.col("__part") + F.col("__row") + F.col("__start")).alias("start"), "n_tokens", last.split()[0])
