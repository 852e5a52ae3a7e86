"""Byte-pair encoding of whole texts, exact and fast, and decoding.

White space separates a text into pieces that are encoded independently, and most
pieces recur, so their ids are remembered.  For byte-level vocabularies, marks after
letters separate pieces too.  A long piece that nothing splits is cut
into halves, and these again, until they are short.  The leaves are encoded in
parallel.  Each join is then repaired: a window around it is encoded anew and grows
until it agrees with both sides on a token; what lies between the two tokens comes
from the window.  Any two neighbouring tokens of the result then stand together in
an encoding of real text, which makes the result the encoding of the whole.
"""

from __future__ import annotations

import hashlib
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from settlr.llm.words import kept, slices, texts

LEAF, WINDOW, REMEMBERED = 512, 16, 300_000

_STOPS = (b".", b",")
#: Marks that never share a token with a letter before them; special tokens hold none of these.
_MARKS = b"!\"#$%&'()*,./:;?"
#: Kinds of bytes.  The last two are the ends of white space outside ASCII and what stands before them.
_SPACE, _BREAK, _LETTER, _MARK, _WIDE_END, _WIDE = 1, 2, 4, 8, 16, 32
_KINDS = bytes(
    _SPACE * (b in b" \t\n\v\f\r") | _BREAK * (b in b"\t\n\v\f\r") | _LETTER * bytes([b]).isalpha() | _MARK * (b in _MARKS)
    | _WIDE_END * (0x80 <= b <= 0x8A or b in b"\x9f\xa0\xa8\xa9\xaf") | _WIDE * (b in b"\xc2\x9a\x80\x81") for b in range(256))


def piece_starts(text: bytes) -> np.ndarray:
    """Whether a piece that a byte-level tokenizer encodes independently starts at each byte of a UTF-8 text.

    Pieces start at white space after something else, at a mark after a letter, and at
    a letter after a single line break or tab.
    """
    data, kinds = np.frombuffer(text, np.uint8), np.frombuffer(text.translate(_KINDS), np.uint8)
    starts, space, letter = np.ones(len(data), bool), kinds & _SPACE != 0, kinds & _LETTER != 0
    wide, lead = np.zeros(len(data), bool), data == 0xC3
    if not text.isascii():
        wide[1:] = (kinds[1:] & _WIDE_END != 0) & (kinds[:-1] & _WIDE != 0)
        letter[1:] |= lead[:-1] & (data[1:] != 0x97) & (data[1:] != 0xB7)  # ends of the letters from \u00c0 to \u00ff
    starts[1:] = space[1:] & ~(space | wide)[:-1] | (kinds[1:] & _MARK != 0) & letter[:-1]
    starts[1:] |= (kinds[1:] & _LETTER != 0 | lead[1:]) & (kinds[:-1] & _BREAK != 0) & starts[:-1]
    return starts


def _tokens(tokenizer: Tokenizer, parts: list[str], starts: list[int]) -> list[list[tuple[int, int, int]]]:
    """(id, start, end) of each token of each part, placed in the text the parts come from."""
    found = tokenizer.encode_batch(parts, add_special_tokens=False)
    return [[(i, a + at, b + at) for i, (a, b) in zip(e.ids, e.offsets, strict=True)]
            for e, at in zip(found, starts, strict=True)]


def _clear(tokens: list[tuple[int, int, int]]) -> dict[tuple[int, int, int], int]:
    """Where each token stands, but for characters that several tokens share."""
    return {t: k for k, t in enumerate(tokens)
            if (k == 0 or tokens[k - 1][1:] != t[1:]) and (k + 1 == len(tokens) or tokens[k + 1][1:] != t[1:])}


def _joined(tokenizer: Tokenizer, text: str, left: list, right: list, begin: int, at: int, end: int) -> list:
    """Tokens of ``text[begin:end]`` from those of its two parts, which meet at ``at``."""
    reach = WINDOW
    places_left, places_right = _clear(left), _clear(right)
    while True:
        start = max((t[1] for t in places_left if t[1] <= at - reach), default=begin)
        stop = min((t[2] for t in places_right if t[2] >= at + reach), default=end)
        window = _tokens(tokenizer, [text[start:stop]], [start])[0]
        clear = _clear(window)
        first = (0, 0) if start == begin else max(
            ((k, places_left[t] ) for t, k in clear.items() if t[2] <= at and t in places_left), default=None)
        last = (len(window), len(right)) if stop == end else min(
            ((k, places_right[t]) for t, k in clear.items() if t[1] >= at and t in places_right), default=None)
        if first and last:
            return left[:first[1]] + window[first[0]:last[0]] + right[last[1]:]
        reach *= 2


def encode_unsplit(tokenizer: Tokenizer, text: str, leaf: int = LEAF) -> list[int]:
    """Ids of a long text, from its halves' halves, joined two by two."""
    parts = max(1, 1 << (max(0, len(text) - 1) // leaf).bit_length())
    cuts = [len(text) * k // parts for k in range(parts + 1)]
    found = _tokens(tokenizer, [text[a:b] for a, b in zip(cuts, cuts[1:], strict=False)], cuts[:-1])
    while len(found) > 1:
        found = [_joined(tokenizer, text, found[k], found[k + 1], cuts[k], cuts[k + 1], cuts[k + 2])
                 for k in range(0, len(found), 2)]
        cuts = cuts[::2]
    return [t[0] for t in found[0]]


def byte_letters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves, the others for the code points from 256 on.
    """
    seen = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in seen]
    letters = {b: chr(b) for b in seen} | {b: chr(256 + k) for k, b in enumerate(rest)}
    return [letters[b] for b in range(256)]


class Encoder(dict):
    """Encodes texts with one tokenizer file; remembers the ids of pieces as bytes of unsigned 32-bit integers.

    ``spaced`` tokenizers keep white space in their tokens, others drop it.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.spaced = self.tokenizer.decoder is not None
        self.model = self.tokenizer.model
        self.letters = byte_letters()
        self.space = self.letters[0x20]
        size = self.tokenizer.get_vocab_size()
        self.packed = [i.to_bytes(4, "little") for i in range(size)]
        self.strings = [(self.tokenizer.id_to_token(i) or "").encode() for i in range(size)]

    def __missing__(self, piece: bytes) -> bytes:
        core = piece[1:] if self.spaced and piece[:1] == b" " else piece
        if core.isalpha():  # letters of ASCII alone, which the model takes as they are
            word = core.decode() if self.spaced else core.lower().decode()
            found = self.model.tokenize(word if core is piece else self.space + word)
            ids = b"".join([self.packed[t.id] for t in found])
        elif piece[-1:] in _STOPS and piece[-2:-1].isalpha():  # a letter and a full stop or comma never share a token
            ids = self[piece[:-1]] + self[piece[-1:]]
        else:
            text = piece.decode()
            if len(text) > LEAF:
                found = encode_unsplit(self.tokenizer, text)
            elif word := self.plain_word(text):
                found = [t.id for t in self.model.tokenize("".join(map(self.letters.__getitem__, word.encode())))]
            else:
                found = self.tokenizer.encode(text, add_special_tokens=False).ids
            ids = b"".join([self.packed[i] for i in found])
        if len(self) < REMEMBERED and len(piece) < 64:
            self[piece] = ids
        return ids

    def plain_word(self, text: str) -> str:
        """The piece as the model gets it if it is letters alone, which need no further splitting, else nothing."""
        if self.spaced:
            return text if text[text[:1] == " ":].isalpha() else ""
        if "\u03a3" in text or not unicodedata.is_normalized("NFC", text):
            return ""
        text = text.lower()
        return text if text.isalpha() else ""

    def encode(self, data: list[bytes]) -> list[bytes]:
        """Ids of each UTF-8 text, as little-endian unsigned 32-bit integers."""
        if not self.spaced:
            return [b"".join(map(self.__getitem__, text.split())) for text in data]
        whole = b"".join(data)
        ends = np.cumsum([0, *map(len, data)])
        starts = np.append(piece_starts(whole), True)
        starts[ends] = True
        offsets = np.flatnonzero(starts)
        pieces = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(whole)]).dictionary_encode()
        # Each distinct piece is looked up once; its ids are then copied to all its places.
        ids = pa.array(map(self.__getitem__, pieces.dictionary.to_numpy(zero_copy_only=False)), pa.large_binary()).take(pieces.indices)
        _, places, found = ids.buffers()
        cuts = np.frombuffer(places, np.int64)[np.searchsorted(offsets, ends)].tolist()
        found = memoryview(found) if found else b""
        return [bytes(found[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]

    def decode(self, ids: bytes) -> bytes:
        """The text of the ids, special tokens included."""
        numbers = np.frombuffer(ids, dtype="<u4").tolist()
        if self.spaced:
            return self.tokenizer.decode(numbers, skip_special_tokens=False).encode()
        return b" ".join(map(self.strings.__getitem__, numbers))


def encoder(path: str) -> Encoder:
    """The process's encoder for a tokenizer file; later tasks of a worker find it filled."""
    return kept(path, lambda: Encoder(path))


SCHEMA = "doc_id long, n_tokens long, ids binary, decoded string"
DIGESTS = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


def encode_documents(documents: DataFrame, tokenizer: str, digests: bool = False) -> DataFrame:
    """Ids and decoded text of each row of ``documents(doc_id, text)``; with ``digests``, their SHA-256 instead.

    ``tokenizer`` is the path of a tokenizer file that every executor can open.  NULL
    and empty texts have no tokens; repeated rows stay; other columns are not read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(tokenizer)
        for batch in slices(batches):
            counts, ids, decoded = [], [], []
            for found in bpe.encode(texts(batch)):
                text = bpe.decode(found)
                counts.append(len(found) // 4)
                ids.append(hashlib.sha256(found).hexdigest() if digests else found)
                decoded.append(hashlib.sha256(text).hexdigest() if digests else text.decode())
            kind = pa.string() if digests else pa.binary()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids, kind), pa.array(decoded, pa.string())],
                [c.split()[0] for c in (DIGESTS if digests else SCHEMA).split(", ")])

    return documents.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, DIGESTS if digests else SCHEMA)
