"""Quality rules: compression ratios must lie in a band that depends on the text's length.

Repetitive text compresses far better than prose, and encoded or random text far
worse.  Both the whole document and its fixed chunks are compressed with
zstandard; a chunk shows a bad stretch that the rest of a long document hides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from settlr.llm.words import texts, window_codes, word_codes

#: (bytes from which the band holds, lowest ratio, highest ratio) of a whole document.
#: Short texts carry the frame's fixed cost and share little, so their band lies higher.  The highest ratio lies
#: between prose (0.72 at 500 bytes, 0.44 at 20,000) and base64, which has 6 bits in 8 and its spaces (0.82 and 0.72).
DOCUMENT_BANDS = ((0, 0.0, 9.9), (200, 0.20, 0.81), (300, 0.20, 0.80), (500, 0.20, 0.75), (1_000, 0.16, 0.70),
                  (5_000, 0.12, 0.68), (20_000, 0.08, 0.66))
#: Bytes in a chunk, its lowest and highest ratio, and the share of chunks that may lie outside.
CHUNK, CHUNK_LOW, CHUNK_HIGH, CHUNK_SHARE = 4096, 0.12, 0.68, 0.5

MIN_WORDS, MAX_REPEATED_PERCENT = 50, 50

SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, kept boolean, ratio double, bad_chunks double")


def repeated_words(codes: np.ndarray) -> int:
    """Words that lie in a 3-word window found at least twice in the text."""
    windows = window_codes(codes, 3)
    if len(windows) < 2:
        return 0
    order = np.argsort(windows, kind="stable")
    same = windows[order][1:] == windows[order][:-1]
    twice = np.zeros(len(windows), dtype=bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    covered = np.zeros(len(codes), dtype=bool)
    for k in range(3):
        covered[k:k + len(twice)] |= twice
    return int(covered.sum())


class Rules:
    """Measures texts and judges them; one instance serves one task."""

    def __init__(self):
        self.codes = word_codes()
        self.zstd = zstandard.ZstdCompressor(level=3)

    def ratio(self, data: bytes) -> float:
        return len(self.zstd.compress(data)) / len(data) if data else 1.0

    def measure(self, data: bytes) -> tuple:
        words = data.split()
        lines = [x for x in data.split(b"\n") if x.strip()]
        repeated = repeated_words(self.codes.of(words))
        failed = len(words) < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * len(words)
        ratio = self.ratio(data)
        low, high = next((a, b) for least, a, b in reversed(DOCUMENT_BANDS) if len(data) >= least)
        # The last piece is joined to the one before it, so that no chunk is short.
        cuts = range(0, max(1, len(data) - CHUNK + 1), CHUNK)
        chunks = [data[c:c + CHUNK] if c + 2 * CHUNK <= len(data) else data[c:] for c in cuts]
        ratios = [self.ratio(c) for c in chunks] if len(chunks) > 1 else []
        bad = sum(not CHUNK_LOW <= r <= CHUNK_HIGH for r in ratios) / max(1, len(ratios))
        kept = not failed and low <= ratio <= high and bad <= CHUNK_SHARE
        return (len(words), len(b"".join(words).decode()), len(data) - len(data.translate(None, b"#*$%&|<>")),
                len(lines) - len(set(lines)), repeated, failed, kept, ratio, bad)


def judge(documents: DataFrame) -> DataFrame:
    """One row of measures and the verdict for each row of ``documents(doc_id, text)``.

    NULL and empty texts have no words and fail; repeated rows are judged alike;
    other columns are not read.  An empty table gives an empty result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules = Rules()
        for batch in batches:
            rows = [rules.measure(t) for t in texts(batch)]
            columns = [pa.array(c) for c in zip(*rows, strict=True)] if rows else []
            if columns:
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], NAMES)

    return documents.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, SCHEMA)


def keep_good(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` that pass, with all their columns; needs a ``text`` column only."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules = Rules()
        for batch in batches:
            yield batch.filter(pa.array([rules.measure(t)[6] for t in texts(batch)], pa.bool_()))

    return documents.mapInArrow(run, documents.schema)


NAMES = [c.split()[0] for c in SCHEMA.split(", ")]
