"""Removes passages that occur earlier in the corpus, found by super-k-mer partitioning.

A window is a fixed number of consecutive words.  Its minimiser is the word triple in
it with the smallest hash, so neighbouring windows mostly share one.  Such a run of
windows, a super-k-mer, travels as one packed string to the bucket of its minimiser.
Equal windows have equal minimisers and meet there, where sorting finds the first.

Each batch first settles the windows that repeat within it and sends only the first of
each.  Triples that very many documents hold rank last as minimisers: the windows
around a common passage then go to the buckets of their own rare words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlr.llm.words import mixed, slices, texts, window_codes, word_codes
from settlr.sinks.tables import materialize

GRAM = 3
#: A triple ranks last if it occurs once in so many documents, on average.  Bounds the list by the mean text's length.
COMMON = 200
#: Bytes of text handled at once, and bytes in a bucket.
PIECE, BUCKET = 2_000_000, 4_000_000
LAST = np.uint64(1 << 63)


def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, list[bytes]]]:
    """Documents in runs of bounded size: ids, tags and texts, sorted by id; NULL ids come last."""
    for batch in slices(batches, PIECE):
        data = texts(batch)
        ids = np.array([np.iinfo(np.int64).max if i is None else i for i in batch.column("doc_id").to_pylist()], np.int64)
        tags = np.array(batch.column("tag").to_pylist(), np.int32)
        order = np.argsort(ids, kind="stable")
        yield ids[order], tags[order], [data[k] for k in order]


def triples(codes: np.ndarray) -> np.ndarray:
    return window_codes(codes, GRAM) & ~LAST


def common_triples(documents: DataFrame) -> np.ndarray:
    """Triples that occur at least once in :data:`COMMON` documents on average, sorted."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = word_codes()
        for _, _, data in pieces(batches):
            found, times = np.unique(np.concatenate([triples(codes.of(t.split())) for t in data]), return_counts=True)
            # A triple that reaches the share overall reaches it in some run of documents.
            often = times * COMMON >= len(data)
            often &= times > 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(found[often].astype(np.int64)), pa.array(times[often].astype(np.int64))], ["gram", "n"])

    number = documents.count()
    counted = documents.mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    rows = counted.where(F.col("n") * COMMON >= number).select("gram").collect()
    return np.sort(np.array([r[0] for r in rows], dtype=np.uint64))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:len(values) - step], values[step:])
        done += step
    return values


def repeats(windows: np.ndarray, place: np.ndarray, order: np.ndarray, codes: np.ndarray, width: int) -> np.ndarray:
    """Which windows equal one with a smaller ``place``.

    ``windows`` are window hashes, ``order`` sorts them by hash and place, and the window's
    words have ``codes[i:i + width]``.  Windows with equal hashes are compared word by word.
    """
    found = np.zeros(len(windows), dtype=bool)
    ranked = windows[order]
    first = np.ones(len(ranked), dtype=bool)
    first[1:] = ranked[1:] != ranked[:-1]
    head = order[first][np.cumsum(first) - 1]
    later = place[order] > place[head]
    found[order[later]] = True
    a, b = order[later], head[later]
    for k in range(width):
        if (wrong := codes[a + k] != codes[b + k]).any():
            found[a[wrong]] = False
    return found


def runs(flags: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each run of true ``flags`` that no break splits; ``breaks[i]`` parts i-1 from i."""
    begin = flags.copy()
    begin[1:] &= ~flags[:-1] | breaks[1:]
    end = flags.copy()
    end[:-1] &= ~flags[1:] | breaks[1:]
    return np.flatnonzero(begin), np.flatnonzero(end)


def covered(documents: DataFrame, width: int) -> DataFrame:
    """``doc_id, tag, begin, end``: runs of windows, by first word, that occur earlier in the corpus."""
    common = common_triples(documents)
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1024, 3 * total // BUCKET)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, zstd = word_codes(), zstandard.ZstdCompressor(level=1)
        for ids, tags, data in pieces(batches):
            words = [t.split() for t in data]
            lengths = np.array([len(w) for w in words])
            words = [w for ws in words for w in ws]
            n = len(words) - width + 1
            if n <= 0:
                continue
            codes = coder.of(words)
            document = np.repeat(np.arange(len(data)), lengths)
            start = np.arange(len(words)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            inside = document[:n] == document[width - 1:]
            window = window_codes(codes, width)
            # Texts stand in order of id, so a window's place in the run tells which is earlier.
            _, same = np.unique(ids, return_inverse=True)
            place = (same[document[:n]].astype(np.int64) << 32) + start[:n]
            real = np.flatnonzero(inside)
            order = real[np.argsort(window[real], kind="stable")]
            if (np.diff(ids) == 0).any():
                order = real[np.lexsort((place[real], window[real]))]
            known = repeats(window, place, order, codes, width)
            new_text = np.diff(document[:n], prepend=-1) != 0
            a, b = runs(known, new_text)
            local = [ids[document[a]], tags[document[a]], start[a], start[b]]

            grams = triples(codes)
            if len(common):
                at = np.minimum(np.searchsorted(common, grams), len(common) - 1)
                grams = np.where(common[at] == grams, grams | LAST, grams)
            least = sliding_min(grams, width - GRAM + 1)
            a, b = runs(inside & ~known, new_text | (np.diff(least, prepend=least[:1]) != 0))
            bucket = mixed(least[a]) % np.uint64(buckets)
            order = np.argsort(bucket, kind="stable")
            a, b = a[order], b[order]
            cuts = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
            text = b" ".join(words)
            size = np.fromiter(map(len, words), np.int64, len(words))
            stop = np.cumsum(size + 1) - 1
            packed = [text[x:y] for x, y in zip((stop[a] - size[a]).tolist(), stop[b + width - 1].tolist(), strict=True)]
            head = np.stack([ids[document[a]], tags[document[a]], start[a]], axis=1).astype("<i8")
            filled = np.flatnonzero(np.diff(cuts))
            share = np.linspace(0, len(local[0]), len(filled) + 1).astype(int) if len(filled) else [0]
            if not len(filled):
                filled, share = np.zeros(1, np.int64), [0, len(local[0])]
            known_rows = np.stack(local, axis=1).astype("<i8")
            yield pa.RecordBatch.from_arrays(
                [pa.array(filled.astype(np.int64)),
                 pa.array([zstd.compress(b"\n".join(packed[cuts[k]:cuts[k + 1]])) for k in filled], pa.binary()),
                 pa.array([zstd.compress(head[cuts[k]:cuts[k + 1]].T.tobytes()) for k in filled], pa.binary()),
                 pa.array([known_rows[x:y].tobytes() for x, y in zip(share, share[1:], strict=False)], pa.binary())],
                ["bucket", "texts", "heads", "known"])

    def meet(group: pa.Table) -> pa.Table:
        coder, zstd = word_codes(), zstandard.ZstdDecompressor()
        found = [np.frombuffer(b"".join(group.column("known").to_pylist()), "<i8").reshape(-1, 4)]
        packed = [x for t in group.column("texts").to_pylist() for x in zstd.decompress(t).split(b"\n") if x]
        if packed:
            heads = np.concatenate([np.frombuffer(zstd.decompress(h), "<i8").reshape(3, -1)
                                    for h in group.column("heads").to_pylist()], axis=1)
            words = [p.split(b" ") for p in packed]
            lengths = np.array([len(w) for w in words])
            codes = coder.of([w for ws in words for w in ws])
            n = len(codes) - width + 1
            owner = np.repeat(np.arange(len(packed)), lengths)
            start = np.arange(len(codes)) - np.repeat(np.cumsum(lengths) - lengths - heads[2], lengths)
            window = window_codes(codes, width)
            _, same = np.unique(heads[0], return_inverse=True)
            place = (same[owner[:n]].astype(np.int64) << 32) + start[:n]
            real = np.flatnonzero(owner[:n] == owner[width - 1:])
            known = repeats(window, place, real[np.lexsort((place[real], window[real]))], codes, width)
            a, b = runs(known, np.diff(owner[:n], prepend=-1) != 0)
            found.append(np.stack([heads[0][owner[a]], heads[1][owner[a]], start[a], start[b]], axis=1))
        rows = np.concatenate(found)
        return pa.table({"doc_id": rows[:, 0], "tag": rows[:, 1].astype(np.int32),
                         "begin": rows[:, 2].astype(np.int32), "end": rows[:, 3].astype(np.int32)})

    packed = documents.mapInArrow(deal, "bucket long, texts binary, heads binary, known binary")
    return packed.groupBy("bucket").applyInArrow(meet, "doc_id long, tag int, begin int, end int")


SCHEMA = "doc_id long, n_words long, n_removed long, kept string"
DIGESTS = "doc_id long, n_words long, n_removed long, kept_sha256 string"


def remove_repeats(documents: DataFrame, width: int = 20, digests: bool = False) -> DataFrame:
    """What stays of each row of ``documents(doc_id, text)`` without words in windows that occur earlier.

    Earlier means at a smaller doc_id, or in the same document at an earlier word; a row
    without doc_id comes after all others, and rows with one doc_id count as the same
    document.  ``kept`` joins the words that stay by one space; with ``digests`` its
    SHA-256 is returned.  NULL, empty and short texts have no window and stay whole.
    Other columns are not read.
    """
    tagged = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                              F.hash(F.coalesce("text", F.lit(""))).alias("tag"))
    spans = materialize(covered(tagged, width), "repeats").groupBy("doc_id", "tag").agg(
        F.collect_list("begin").alias("begins"), F.collect_list("end").alias("ends"))
    spans = spans.withColumnsRenamed({"doc_id": "__id", "tag": "__tag"})
    last = F.lit(int(np.iinfo(np.int64).max))
    joined = tagged.join(spans, (F.coalesce("doc_id", last) == F.col("__id")) & (F.col("tag") == F.col("__tag")), "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for data, begins, ends in zip(texts(batch), batch.column("begins").to_pylist(),
                                          batch.column("ends").to_pylist(), strict=True):
                words = data.split()
                kept = words
                if begins:
                    depth = np.zeros(len(words) + 1, np.int64)
                    np.add.at(depth, np.array(begins), 1)
                    np.add.at(depth, np.array(ends) + width, -1)
                    kept = [words[k] for k in np.flatnonzero(np.cumsum(depth)[:-1] == 0)]
                text = b" ".join(kept)
                rows.append((len(words), len(words) - len(kept), hashlib.sha256(text).hexdigest() if digests else text.decode()))
            counts, removed, kept = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                [c.split()[0] for c in (DIGESTS if digests else SCHEMA).split(", ")])

    return joined.select("doc_id", "text", "begins", "ends").mapInArrow(cut, DIGESTS if digests else SCHEMA)
