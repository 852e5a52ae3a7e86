"""SentencePiece ids by distinct chunks against the library on whole texts."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from settlr.llm import chunk_table


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def made_up_texts() -> list[str | None]:
    pick = random.Random(5)
    parts = ["a", "the", "ing", " ", "  ", " ", "▁", "\t", "\n", "\r", "\0", " ", "　", "é", "日本", "😀", "</s>", "<0x0A>", "12"]
    texts = ["".join(pick.choices(parts, k=pick.randint(1, 40))) for _ in range(1500)]
    return [*texts, None, "", " ", "  ", "word " * 30_000, "x" * 50_000, "same text", "same text"]


def test_ids_and_text_match_the_library(spark, path):
    library, texts = SentencePieceProcessor(model_file=path), made_up_texts()
    rows = [*enumerate(texts), (7, "a repeated id"), (None, "no id")]
    documents = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, chunk string").repartition(3)
    ids = [library.encode(t or "", add_eos=True) for _, t in rows]
    expected = [(i, len(k), k, library.decode(k)) for (i, _), k in zip(rows, ids, strict=True)]
    order = lambda r: (r[0] is None, r[0] or 0, r[3])
    found = sorted(map(tuple, chunk_table.encode_documents(documents, path).collect()), key=order)
    assert found == sorted(expected, key=order)
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    digests = {tuple(r) for r in chunk_table.encode_documents(documents, path, digests=True).collect()}
    assert digests == {(i, n, digest(" ".join(map(str, k))), digest(t)) for i, n, k, t in expected}


def test_no_documents(spark, path):
    assert chunk_table.encode_documents(spark.createDataFrame([], "doc_id long, text string"), path).count() == 0
