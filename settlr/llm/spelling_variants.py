"""Groups spelling variants: words that differ by one inserted, deleted or replaced character.

Two such words agree in their first half or in their last half, halves being measured on
the shorter of them.  Words are dealt by the halves they could share, and each task indexes
its words in an FM-index: the text of all words between delimiters, of which only the sorted
order of suffixes is kept.  A search matches one half exactly, from the word's end inwards,
and extends across the other half allowing one error; a range of ranks stands for all words
that still fit.  An index of words read backwards serves the first halves in the same way.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlr.llm.blocks import counts_here, pair_blocks
from settlr.llm.words import texts
from settlr.sinks.tables import materialize

#: Letters of a word: ASCII and the upper half of Latin-1.
RUN = re.compile("[a-zÀ-ÿ]+")
#: Characters in half a block and in a task.
BLOCK, TASK = 500_000, 1_000_000


class SuffixRanks:
    """An FM-index of distinct words, sorted, with a delimiter between any two of them.

    The text of all words is a circle.  Row ``k`` of its sorted suffixes begins with the
    delimiter before word ``k``, for every ``k`` below the number of words.
    """

    def __init__(self, words: list[str]):
        self.words = words
        letters = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le"), np.uint32)
        self.symbols, text = np.unique(letters, return_inverse=True)
        size = self.size = len(text)
        ends = text == 0
        rank = np.where(ends, np.cumsum(ends) % len(words), text + len(words))
        step, top = 1, max(map(len, words), default=0) + 1
        while step < top:
            later = np.zeros(size, np.int64)
            later[:size - step] = rank[step:]
            _, rank = np.unique(rank * (size + len(self.symbols) + 1) + np.where(ends, 0, later), return_inverse=True)
            step *= 2
        before = np.empty(size, np.int64)
        before[rank] = np.roll(text, 1)
        self.rows = np.sort(before * (size + 1) + np.arange(size))

    def code(self, words: list[str]) -> np.ndarray:
        """Words of one length as a matrix of symbols."""
        letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        return np.searchsorted(self.symbols, letters).reshape(len(words), -1)

    def before(self, symbol: np.ndarray | int, ranks: np.ndarray) -> np.ndarray:
        """Where a range's edge moves when ``symbol`` is put before what it matches."""
        return np.searchsorted(self.rows, symbol * (self.size + 1) + ranks)

    def branches(self, low: np.ndarray, high: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, ...]:
        """Every letter but ``own`` that stands before a range: which range it is, and the new ranges."""
        spans, which = np.unique(low * (self.size + 1) + high, return_inverse=True)
        start, stop = spans // (self.size + 1), spans % (self.size + 1)
        letters = np.arange(1, len(self.symbols))[:, None]
        starts, stops = self.before(letters, start), self.before(letters, stop)
        symbol, range_of = np.nonzero((starts < stops)[:, which] & (letters != own))
        return range_of, starts[symbol, which[range_of]], stops[symbol, which[range_of]]


def one_error(index: SuffixRanks, queries: list[str], exact: int, shorter: bool) -> tuple[np.ndarray, np.ndarray]:
    """(query, word) for the words that end like a query and differ by one error before that.

    All ``queries`` have one length and agree with the found words in the last ``exact``
    characters.  With ``shorter`` the found words lack a character, else they have another
    one or one more.  Errors in a row of equal characters count at its first place, so each
    word is found once.
    """
    text = index.code(queries)
    none = [np.empty(0, np.int64)] * 3
    # The query and its range of ranks: searches without an error so far, and those with one.
    number, low, high = np.arange(len(queries)), np.zeros(len(queries), np.int64), np.full(len(queries), len(index.words))
    wrong = none
    for at in range(text.shape[1] - 1, -1, -1):
        own = text[number, at]
        instead, inserted = none, none
        if at < text.shape[1] - exact:
            if shorter:
                first = text[number, at - 1] != own if at else np.ones(len(number), bool)
                instead = [number[first], low[first], high[first]]
            else:
                which, start, stop = index.branches(low, high, own)
                instead = inserted = [number[which], start, stop]
        # Words that have their error by now must agree from here on.
        who, start, stop = map(np.concatenate, zip(wrong, inserted, strict=True))
        letter = text[who, at]
        start, stop = index.before(letter, start), index.before(letter, stop)
        wrong = [np.concatenate([a[start < stop], b]) for a, b in zip((who, start, stop), instead, strict=True)]
        low, high = index.before(own, low), index.before(own, high)
        more = high - low > 1  # else only the query itself ends like this
        number, low, high = number[more], low[more], high[more]
        if not len(number) and not len(wrong[0]):
            break
    if not shorter:
        which, start, stop = index.branches(low, high, np.zeros(len(low), np.int64))
        wrong = [np.concatenate([a, b]) for a, b in zip(wrong, (number[which], start, stop), strict=True)]
    who, start, stop = wrong
    start, stop = index.before(0, start), index.before(0, stop)
    return who[start < stop], start[start < stop]


def nearest(rows: pd.DataFrame) -> pd.DataFrame:
    """For each of a task's ``rows`` the near words that it is to find: how many, and the one that occurs most.

    A row is a word, the length of the shorter word in its pairs and the half that they share.
    """
    found = [pd.DataFrame({"word": [], "form_n": [], "form": []}).astype({"form_n": "int64"})]
    cut = rows["hi"] > 0
    whole = [g for _, g in rows[~cut].groupby("last")]
    for group in [*whole, *(g for _, g in rows[cut].groupby(["last", "half", "lo", "hi"]))]:
        last, in_parts = bool(group["last"].iloc[0]), group["hi"].iloc[0] > 0
        turned = lambda words, last=last: [w if last else w[::-1] for w in words]
        held = group.drop_duplicates("word")
        held = held.assign(turned=turned(held["word"])).sort_values("turned")
        words, times, parts = (held[c].to_numpy() for c in ("word", "n", "part"))
        index = SuffixRanks(held["turned"].tolist())
        for (length, least), some in group.groupby([group["word"].str.len(), "least"]):
            head = least // 2
            own, part = some["word"].to_numpy(), some["part"].to_numpy()
            who, near = one_error(index, turned(own), least - head if last else head, least < length)
            if last:  # words that agree in the first half as well are found by it
                other = np.array([a[:head] != b[:head] for a, b in zip(own[who], words[near], strict=True)], bool)
                who, near = who[other], near[other]
            if in_parts:
                lo, hi = int(some["lo"].iloc[0]), int(some["hi"].iloc[0])
                here = (part[who] != parts[near]) | np.array([counts_here(p, lo, hi) for p in part[who]], bool)
                who, near = who[here], near[here]
            found.append(pd.DataFrame({"word": own[who], "form_n": times[near], "form": words[near]}))
    pairs = pd.concat(found).sort_values(["word", "form_n", "form"], ascending=[True, False, True])
    return pairs.groupby("word", sort=False).agg(
        near=("form", "size"), form_n=("form_n", "first"), form=("form", "first")).reset_index()


def count_words(documents: DataFrame) -> DataFrame:
    """``word, n``: how often each run of letters occurs in ``documents(text)``, with A-Z in lower case."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter[str] = Counter()
            for text in texts(batch):
                counts.update(RUN.findall(text.lower().decode()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    return documents.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for each row of ``forms(word, form)``: the last word that forms lead to.

    Each step doubles how far a word sees, and words that have arrived take no part in it.
    """
    ahead = materialize(forms.select("word", F.col("form").alias("root"), F.lit(False).alias("done")), "roots")
    while not ahead.where("not done").isEmpty():
        onward = ahead.select(F.col("word").alias("__word"), F.col("root").alias("__root"), F.col("done").alias("__done"))
        moved = ahead.where("not done").join(onward, F.col("root") == F.col("__word"), "left").select(
            "word", F.coalesce("__root", "root").alias("root"), F.coalesce("__done", F.lit(True)).alias("done"))
        ahead = materialize(ahead.where("done").unionByName(moved), "roots")
    return ahead.select("word", "root")


def group_variants(counts: DataFrame, shortest: int = 5, least: int = 3, ratio: int = 2) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each word of ``counts(word, n)`` that is long and frequent enough.

    ``n_near`` counts the words one error away.  The one of these that occurs most, the
    first in code-point order among equals, is the word's ``form`` if it occurs at least
    ``ratio`` times as often, which must be more than once; ``root`` follows forms to the last.
    ``word`` is unique and not NULL and holds no NUL character.  Words of any length are compared whole.
    """
    kept = materialize(counts.where((F.char_length("word") >= shortest) & (F.col("n") >= least)).select("word", "n"), "words")
    # The shorter word of a pair is as long as this one or one character less.
    sides = kept.withColumn("length", F.char_length("word")).withColumn(
        "least", F.explode(F.filter(F.array(F.col("length"), F.col("length") - 1), lambda k: k >= shortest))).withColumn(
        "last", F.explode(F.array(F.lit(True), F.lit(False))))
    shared = F.when(F.col("last"), F.expr("right(word, least - int(least / 2))")).otherwise(F.expr("left(word, int(least / 2))"))
    sides = sides.withColumn("half", F.xxhash64("least", "last", shared)).withColumn("weight", F.col("length") + 1).drop("length")
    dealt = pair_blocks(sides, "half", "word", "weight", BLOCK, TASK)
    found = dealt.groupBy("task").applyInPandas(nearest, "word string, near long, form_n long, form string")
    best = found.groupBy("word").agg(F.sum("near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("n"), "form")).alias("best"))
    often = -F.col("best.n") >= ratio * F.col("n")
    joined = materialize(kept.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(often, F.col("best.form")).alias("form"),
        F.when(often, -F.col("best.n")).alias("form_n")), "forms")
    return joined.join(roots(joined.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
