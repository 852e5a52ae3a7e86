"""Scores texts with a log-bilinear neural model.

The model predicts each token from the ones before: the context's word vectors, each
scaled by weights for its distance, add up to a vector, and its product with a
candidate's vector plus a bias is the candidate's score.  Training contrasts every
token with noise tokens, so no normaliser is needed there; each task trains on its
documents from the same start, and the parameters are averaged.  For scoring, the
probability of a candidate is that of its group times its own inside the group, so two
short products for each token normalise over all candidates.

Candidates are all held words, the end of a text among them, and classes of the rarer
words by their last letters.  Inside a class, a word's probability follows its count,
with one added, and each class keeps one count for unknown words.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlr.llm.words import texts
from settlr.sinks.tables import materialize

END = b""  # no word is empty
CLASSES = 64
#: Words that have vectors and whose counts every task holds; the counts of rarer ones are joined.
HELD = 1 << 18
WIDTH, CONTEXT, NOISE, STEP, RATE = 16, 4, 32, 2048, 0.1
#: Squared slope that each parameter starts with; a word that a step meets once has slopes of about 1 / STEP.
FIRST = 1e-6
#: Tokens scored at once; their products with a group fit a processor's cache.
CACHED = 256
#: Rows of parameters that are averaged together.
ROWS = 256


def word_class(word: bytes) -> int:
    return zlib.crc32(word[-3:]) % CLASSES


def count_tokens(documents: DataFrame) -> DataFrame:
    """``word, n, class`` for each distinct token; batches count before the shuffle."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter()
            for data in texts(batch):
                counts.update(data.lower().split())
            counts[END] = batch.num_rows
            yield pa.RecordBatch.from_arrays(
                [pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    counted = documents.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    # The same class as word_class gives.
    return counted.withColumn("class", (F.crc32(F.substring("word", -3, 3)) % CLASSES).cast("int"))


class Lexicon(dict):
    """Number of each held word; other words get a negative number that tells their class."""

    def __missing__(self, word: bytes) -> int:
        return -1 - word_class(word)


@dataclass
class Tokens:
    """What every task knows of the corpus: sums, held words and their counts, and the candidates."""

    total: int
    distinct: int
    lexicon: Lexicon
    counts: np.ndarray      # of held words
    candidate: np.ndarray   # of held words, then, by negative number, of the classes
    share: np.ndarray       # of each candidate among all tokens
    mass: np.ndarray        # counts in each class with one added for each word

    @classmethod
    def of(cls, counts: DataFrame) -> Tokens:
        total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
        # How many words have each count tells the count above which at most HELD words lie.
        rows = counts.groupBy("n").count().orderBy(F.desc("n")).limit(HELD).collect()
        sizes = np.cumsum([r[1] for r in rows]) if rows else np.zeros(0)
        fits = int((sizes <= HELD).sum())
        least = rows[fits - 1][0] if fits else total + 1
        held = counts.where(F.col("n") >= least).select("word", "n", "class").toArrow().to_pydict()
        order = sorted(range(len(held["word"])), key=lambda k: (-held["n"][k], held["word"][k]))
        words, numbers = [held["word"][k] for k in order], np.array([held["n"][k] for k in order], np.int64)
        classes = np.array([held["class"][k] for k in order], np.int32)
        sums = {r[0]: r[1:] for r in counts.groupBy("class").agg(F.sum("n"), F.count("*")).collect()}
        rest, kinds = (np.array([sums.get(k, (0, 0))[i] for k in range(CLASSES)], np.float64) for i in (0, 1))
        rest -= np.bincount(classes, numbers, CLASSES)
        mass = rest + kinds - np.bincount(classes, minlength=CLASSES) + 1
        share = np.concatenate([rest, numbers])
        share = (share + 1) / (share + 1).sum()
        return cls(total, distinct, Lexicon({w: k for k, w in enumerate(words)}), numbers,
                   np.concatenate([CLASSES + np.arange(len(words)), np.arange(CLASSES)[::-1]]).astype(np.int32), share, mass)

    def numbers(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.lexicon.__getitem__, words), np.int32, len(words))


class Model:
    """One row of parameters for each candidate, each group of candidates and each distance.

    A row holds a context vector, a target vector and a bias; groups have no context, and
    distances have their weights in its place.  Groups are runs of candidates; the rarer these
    are, the more a group has, which makes the products of a token shortest on average.
    """

    def __init__(self, share: np.ndarray):
        """Predicts each candidate's share of all tokens, whatever the context."""
        self.number, run = len(share), np.cumsum(np.sqrt(share)).astype(np.int64)
        begin = np.flatnonzero(np.diff(run, prepend=-1))
        self.begin, self.group = np.append(begin, len(share)), np.repeat(np.arange(len(begin)), np.diff(begin, append=len(share)))
        self.shares = share, np.add.reduceat(share, begin)
        random, both = np.random.default_rng(5), np.concatenate(self.shares)
        self.values = np.zeros((len(both) + CONTEXT, 2 * WIDTH + 1), np.float32)
        self.values[:len(share), :WIDTH] = random.normal(0, 0.3, (len(share), WIDTH))
        self.values[:len(both), WIDTH:-1] = random.normal(0, 0.01, (len(both), WIDTH))
        self.values[:len(both), -1] = np.log(both)
        self.values[len(both):, :WIDTH] = 1

    def predicted(self, tokens: np.ndarray) -> np.ndarray:
        """The vector expected at each place from :data:`CONTEXT` on."""
        vectors, weight = self.values.take(tokens, axis=0)[:, :WIDTH], self.values[-CONTEXT:, :WIDTH]
        n = len(tokens) - CONTEXT
        return sum(vectors[CONTEXT - 1 - k:CONTEXT - 1 - k + n] * weight[k] for k in range(CONTEXT))

    def log_shares(self, expected: np.ndarray, aim: np.ndarray, begin: int, end: int) -> np.ndarray:
        """Natural logarithm of the probability of each row ``aim`` among those from ``begin`` to ``end``."""
        # The bias is one more element, so that the product adds it.
        target = np.ascontiguousarray(self.values[begin:end, WIDTH:].T)
        expected = np.column_stack([expected, np.ones(len(expected), np.float32)])
        found, ones = np.empty(len(aim)), np.ones(end - begin, np.float32)
        for k in range(0, len(aim), CACHED):
            scores = expected[k:k + CACHED] @ target
            found[k:k + CACHED] = scores[np.arange(len(scores)), aim[k:k + CACHED] - begin]
            with np.errstate(over="ignore"):
                whole = np.exp(scores, out=scores) @ ones
            fits = (whole > 1e-30) & (whole < 1e30)
            found[k:k + CACHED] -= np.log(np.where(fits, whole, 1))
            odd = np.flatnonzero(~fits)
            if len(odd):  # out of a float's range: the largest score is taken off first
                scores = (expected[k + odd] @ target).astype(np.float64)
                found[k + odd] -= np.logaddexp.reduce(scores, axis=1)
        return found

    def log_probabilities(self, tokens: np.ndarray) -> np.ndarray:
        """Natural logarithm of the probability of each token from :data:`CONTEXT` on."""
        expected, aim = self.predicted(tokens), tokens[CONTEXT:]
        group = self.group[aim]
        found = self.log_shares(expected, self.number + group, self.number, len(self.values) - CONTEXT)
        order = np.argsort(group, kind="stable")
        for places in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
            if len(places):
                begin, end = self.begin[group[places[0]]:][:2]
                found[places] += self.log_shares(expected[places], aim[places], begin, end)
        return found


class Trainer:
    """Noise-contrastive estimation with step sizes that adapt to each parameter."""

    def __init__(self, model: Model, seed: int):
        self.model, self.random = model, np.random.default_rng(seed)
        self.sums, self.steps = np.full_like(model.values, FIRST), np.zeros(len(model.values), np.int64)
        self.until = [np.cumsum(s) for s in model.shares]
        self.offset = np.log(NOISE * np.concatenate(model.shares)).astype(np.float32)

    def contrast(self, expected: np.ndarray, aim: np.ndarray, noise: np.ndarray, real: np.ndarray) -> tuple:
        """Slopes of the expected vectors, and of the target vectors and biases of ``aim`` and ``noise``."""
        aims, noises = (self.model.values.take(x, axis=0)[:, WIDTH:] for x in (aim, noise))
        (aims, bias), (noises, noise_bias) = ((x[:, :-1], x[:, -1]) for x in (aims, noises))
        true = np.einsum("ij,ij->i", expected, aims) + bias - self.offset[aim]
        false = expected @ noises.T
        false += noise_bias - self.offset[noise]
        with np.errstate(over="ignore"):  # an infinite power gives the slope 0
            true = real / (1 + np.exp(true))
            np.negative(false, out=false)
            np.exp(false, out=false)
        false += 1
        np.divide(-real[:, None], false, out=false)
        return (true[:, None] * aims + false @ noises, np.column_stack([true[:, None] * expected, true]),
                np.column_stack([false.T @ expected, false.sum(axis=0)]))

    def learn(self, tokens: np.ndarray, real: np.ndarray) -> None:
        """One step over the places from :data:`CONTEXT` on that ``real`` marks; changes only rows that it meets."""
        m, n = self.model, len(tokens) - CONTEXT
        aim, expected = tokens[CONTEXT:], m.predicted(tokens)
        noise, noise_group = (np.minimum(np.searchsorted(u, self.random.random(NOISE)), len(u) - 1) for u in self.until)
        group, noise_group = m.number + m.group[aim], m.number + noise_group
        pull, aims, noises = self.contrast(expected, aim, noise, real)
        more, groups, noise_groups = self.contrast(expected, group, noise_group, real)
        pull += more
        rows = np.concatenate([tokens, group, noise, noise_group, np.arange(len(m.values) - CONTEXT, len(m.values))])
        slopes = np.zeros((len(rows), 2 * WIDTH + 1), np.float32)
        slopes[CONTEXT:-CONTEXT, WIDTH:] = np.concatenate([aims, groups, noises, noise_groups])
        vectors, weight = m.values.take(tokens, axis=0)[:, :WIDTH], m.values[-CONTEXT:, :WIDTH]
        for k in range(CONTEXT):
            at = slice(CONTEXT - 1 - k, CONTEXT - 1 - k + n)
            slopes[at, :WIDTH] += pull * weight[k]
            slopes[k - CONTEXT, :WIDTH] = np.einsum("ij,ij->j", pull, vectors[at])
        order = np.argsort(rows, kind="stable")
        rows = rows[order]
        begin = np.flatnonzero(np.diff(rows, prepend=-1))
        met, slope = rows[begin], np.add.reduceat(slopes.take(order, axis=0), begin) / np.float32(n)
        self.sums[met] = total = self.sums.take(met, axis=0) + slope * slope
        m.values[met] += RATE * slope / np.sqrt(total)
        self.steps[met] += 1


def sequence(data: list[bytes], tokens: Tokens) -> tuple[np.ndarray, np.ndarray, list[bytes], np.ndarray]:
    """Texts one after another: word numbers, which are real, the words and each text's length.

    Each text is led by ends, which stand for its missing context, and closed by one.
    """
    words, lengths = [], []
    for text in data:
        found = text.lower().split()
        words += [*[END] * CONTEXT, *found, END]
        lengths.append(len(found) + 1)
    real = np.ones(len(words), bool)
    begin = np.cumsum([0, *(n + CONTEXT for n in lengths[:-1])])
    for k in range(CONTEXT):
        real[begin + k] = False
    return tokens.numbers(words), real, words, np.array(lengths)


def train(documents: DataFrame, tokens: Tokens) -> Model:
    """The average of the models that the tasks train on their documents, each row by the steps that met it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = Trainer(Model(tokens.share), 11)
        for batch in batches:
            data = texts(batch)
            for a in range(0, len(data), 500):
                numbers, real, _, _ = sequence(data[a:a + 500], tokens)
                places = tokens.candidate[numbers]
                for k in range(0, len(places) - CONTEXT, STEP):
                    part = slice(k, k + STEP + CONTEXT)
                    trainer.learn(places[part], real[part][CONTEXT:].astype(np.float32))
        met = np.flatnonzero(trainer.steps)
        for part in np.split(met, np.flatnonzero(np.diff(met // ROWS)) + 1) if len(met) else []:
            yield pa.RecordBatch.from_pydict({
                "block": pa.array([part[0] // ROWS], pa.int32()), "place": [part.tobytes()],
                "steps": [trainer.steps[part].tobytes()], "row": [trainer.model.values[part].tobytes()]})

    def average(group: pd.DataFrame) -> pd.DataFrame:
        total, steps = np.zeros((ROWS, 2 * WIDTH + 1)), np.zeros((ROWS, 1))
        for place, n, row in zip(group["place"], group["steps"], group["row"], strict=True):
            at, n = np.frombuffer(place, np.int64) % ROWS, np.frombuffer(n, np.int64)[:, None]
            total[at] += n * np.frombuffer(row, np.float32).reshape(len(n), -1)
            steps[at] += n
        met = np.flatnonzero(steps)
        return pd.DataFrame({"place": [(met + int(group["block"].iloc[0]) * ROWS).tobytes()],
                             "row": [(total[met] / steps[met]).astype(np.float32).tobytes()]})

    found = documents.select("text").mapInArrow(run, "block int, place binary, steps binary, row binary").groupBy(
        "block").applyInPandas(average, "place binary, row binary").collect()
    model = Model(tokens.share)
    for place, row in found:
        model.values[np.frombuffer(place, np.int64)] = np.frombuffer(row, np.float32).reshape(-1, 2 * WIDTH + 1)
    return model


def score(documents: DataFrame, held_out: Column) -> DataFrame:
    """Log10 probability of each row of ``documents(doc_id, text)``, learnt from those not ``held_out``.

    Words are compared with A-Z in lower case; the end of a text is a token too.  Besides
    the model's ``score`` there is ``base_score``, from counts alone: a token's count plus
    one over all counts, their number and one.  ``n_known`` tells how many tokens the
    training texts hold, which have ``train_tokens`` tokens.  NULL and empty texts have
    the end alone; repeated rows are scored alike; other columns are not read.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                            F.coalesce(held_out, F.lit(False)).alias("held_out"))
    learnt = rows.where(~F.col("held_out"))
    counts = materialize(count_tokens(learnt), "tokens")
    tokens = Tokens.of(counts)
    model = train(learnt, tokens)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # By word number; classes stand at the end and are reached by negative numbers.
        known = np.concatenate([np.log10(tokens.counts + 1), np.zeros(CLASSES)])
        inside = np.concatenate([np.zeros(len(tokens.counts)), -np.log10(tokens.mass)[::-1]])
        for batch in batches:
            data, base, scores, lengths, held, rare = texts(batch), [], [], [], [], []
            for a in range(0, len(data), 500):
                numbers, real, words, length = sequence(data[a:a + 500], tokens)
                found = model.log_probabilities(tokens.candidate[numbers]) / np.log(10) + inside[numbers[CONTEXT:]]
                found = np.concatenate([np.zeros(CONTEXT), found])[real]
                numbers, begin = numbers[real], np.cumsum(length) - length
                base.append(np.add.reduceat(known[numbers], begin))
                scores.append(np.add.reduceat(found, begin))
                held.append(np.add.reduceat((numbers >= 0).astype(np.int64), begin))
                lengths.append(length)
                places = np.flatnonzero(real)
                missing = np.flatnonzero(numbers < 0)
                cuts = np.searchsorted(missing, begin[1:])
                rare += [[words[places[k]] for k in part] for part in np.split(missing, cuts)]
            if data:
                lengths = np.concatenate(lengths)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), batch.column("held_out"), pa.array(lengths), pa.array(np.concatenate(held)),
                     pa.array(np.concatenate(base) - lengths * np.log10(tokens.total + tokens.distinct + 1)),
                     pa.array(np.concatenate(scores)), pa.array(rare, pa.list_(pa.binary()))],
                    ["doc_id", "held_out", "n_tokens", "held", "base", "score", "rare"])

    scored = rows.mapInArrow(run, "doc_id long, held_out boolean, n_tokens long, held long, base double, score double, "
                                  "rare array<binary>").withColumn("row", F.monotonically_increasing_id())
    scored = materialize(scored, "scores")
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts, "word").groupBy("row").agg(
        F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("logs"))
    more = lambda c: F.coalesce(c, F.lit(0))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("held") + more("more")).alias("n_known"),
        F.lit(int(tokens.total)).cast("long").alias("train_tokens"),
        (F.col("base") + more("logs")).alias("base_score"), (F.col("score") + more("logs")).alias("score"))
