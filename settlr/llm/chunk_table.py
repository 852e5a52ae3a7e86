"""SentencePiece encoding by tables of distinct chunks.

SentencePiece writes each space as a marker and puts one before the text.  Where no
piece of the model holds a marker after another character, a text falls apart at its
markers: a chunk is a run of markers with what follows them.  Most chunks recur, so a
block of documents keeps a table of its distinct chunks and, for every position, the
number of the chunk that stands there.  Each chunk in the table is segmented once, and
its ids are joined back by position.  Blocks need nothing from each other, so no text moves.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from settlr.llm.words import kept, slices, texts

MARKER = "▁"

_CHUNK = re.compile(rb" ( *[^ ]*)")


def model(path: str) -> SentencePieceProcessor:
    """The process's copy of a model file."""
    return kept(path, lambda: SentencePieceProcessor(model_file=path))


def crossing_pieces(pieces: SentencePieceProcessor) -> list[str]:
    """Pieces with a marker after another character; the method needs a model without any."""
    names = map(pieces.id_to_piece, range(pieces.get_piece_size()))
    return [p for p in names if MARKER in p.lstrip(MARKER)]


def chunks(text: bytes) -> list[bytes]:
    """The text's chunks, each without its first marker; joined by spaces they give the text again."""
    if not text:
        return []
    return _CHUNK.findall(b" " + text.replace(MARKER.encode(), b" "))


def segment(pieces: SentencePieceProcessor, found: list[str]) -> tuple[list[list[int]], list[str]]:
    """Ids of each chunk and the text they decode to."""
    # The library puts the first marker before any text but an empty one.
    lone = [pieces.piece_to_id(MARKER)]
    ids = [i or lone for i in pieces.encode(found, num_threads=1)]
    return ids, pieces.decode(ids, num_threads=1)


SCHEMA = "doc_id long, n_tokens long, ids array<int>, decoded string"
DIGESTS = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


def encode_documents(documents: DataFrame, path: str, digests: bool = False) -> DataFrame:
    """Ids, with the end id, and decoded text of each row of ``documents(doc_id, text)``.

    With ``digests``, the SHA-256 of the decimal ids joined by spaces and of the decoded
    text instead.  ``path`` is a model file that every process can open; a model with a
    piece that crosses a marker is refused.  NULL and empty texts have the end id alone;
    a very long text is a block of its own; repeated rows stay; other columns are not read.
    """
    if crossing := crossing_pieces(model(path)):
        raise ValueError(f"pieces cross white space markers: {crossing[:5]}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = model(path)
        end = pieces.eos_id()
        for batch in slices(batches):
            data = texts(batch)
            table: defaultdict[bytes, int] = defaultdict()
            table.default_factory = table.__len__
            places = [np.fromiter(map(table.__getitem__, chunks(t)), np.int32) for t in data]
            ids, decoded = segment(pieces, [c.decode() for c in table])
            sizes = np.fromiter(map(len, ids), np.int64, len(ids))
            if digests:
                ids = ["".join([f"{i} " for i in c]) for c in ids]
            counts, left, right = [], [], []
            for where in places:
                own = where.tolist()
                text = " ".join([decoded[k] for k in own])
                counts.append(int(sizes[where].sum()) + 1)
                if digests:
                    left.append(hashlib.sha256(("".join([ids[k] for k in own]) + str(end)).encode()).hexdigest())
                    right.append(hashlib.sha256(text.encode()).hexdigest())
                else:
                    left.append([i for k in own for i in ids[k]] + [end])
                    right.append(text)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(left, pa.string() if digests else pa.list_(pa.int32())),
                 pa.array(right, pa.string())], [c.split()[0] for c in (DIGESTS if digests else SCHEMA).split(", ")])

    return documents.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, DIGESTS if digests else SCHEMA)
