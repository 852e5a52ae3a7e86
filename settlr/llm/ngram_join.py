"""N-gram Jaccard join: blocked sparse products of the document by n-gram matrix.

Row ``d`` of the matrix marks the n-grams of document ``d``; the product with its
transpose counts the n-grams that two documents share.  Blocks are chosen so that
every pair at or above the threshold meets in one.  A document's n-grams are dealt
into more parts than such a pair can differ in n-grams, so some part is equal in both;
documents with an equal part go to the same cluster, and clusters are cut into blocks
of bounded weight.  A block yields links that connect it, not its pairs.

A passage that very many documents share, such as a footer, can chain documents into one
large cluster although none is similar to another.  Its blocks would number as the square of
the documents, so a cluster heavier than a block is first split by how rare its n-grams are.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from settlr.llm.blocks import pair_blocks
from settlr.llm.components import connected_components
from settlr.llm.words import mixed, shingles, slices, texts, word_codes
from settlr.sinks.tables import materialize

#: Weight of a block's half and of a task; a document weighs its n-grams and DOCUMENT for its row in the product.
BLOCK, TASK, DOCUMENT = 500_000, 2_000_000, 300
#: N-grams in a part on average below which small parts are left out, and how often a set is dealt for that at most.
SMALL, DEALS = 5, 32
#: Codes of parts that are sorted at once.
CODES = 1_000_000
#: Cells of the dense piece of the matrix that is multiplied at once.
CELLS = 4_000_000


def size_classes(size: int, share: Fraction) -> list[tuple[int, int, int, int]]:
    """(class, most, parts, deals) for each size class in which a set of ``size`` can be linked.

    A class spans sizes ``[low, high)``.  If the smaller of two linked sets lies in it,
    the sets differ in at most ``most`` elements, fewer than there are parts, and the
    larger lies in it or just above it.  Where so many parts would be small, there are
    more of them, and more than one deal, so that :func:`part_codes` can leave out the smallest.
    """
    number, low, high = 0, 1, 9
    found = []
    while low * share <= size:
        if size < high or size * share < high:
            parts = int((high - 1) * (1 - share) / share) + 1
            spare = parts < high // 2 and high - 1 < SMALL * parts
            found.append((number, int(min(size, high - 1) * (1 - share) / share),
                          high // 2 if spare else parts, DEALS if spare else 1))
        number, low, high = number + 1, high, high * 5 // 4 + 1
        if low > size:
            break
    return found


def part_codes(grams: np.ndarray, share: Fraction) -> np.ndarray:
    """A code for the n-grams in each part of a document's set, for each of its size classes.

    An empty part, or one with a single common n-gram, is equal in very many documents.
    If more parts hold two n-grams or more than linked sets can differ in, one of these is
    equal in both, and they suffice.  Otherwise the set is dealt anew as well, and after
    the last deal all its parts count.
    """
    found = []
    spread = mixed(grams)
    for number, most, parts, deals in size_classes(len(grams), share):
        for deal in range(deals):
            dealt = mixed(spread + np.uint64(deal)) if deal else spread
            part = (dealt >> np.uint64(20)) % np.uint64(parts)
            order = np.argsort(part, kind="stable")
            held, begin = np.unique(part[order], return_index=True)
            sums = np.zeros(parts, dtype=np.uint64)
            sums[held.astype(np.int64)] = np.add.reduceat(spread[order], begin)
            codes = mixed(sums + np.arange(parts, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
                          + np.uint64(number + (deal << 32)))
            if deals > 1:
                large = np.bincount(part.astype(np.int64), minlength=parts) > 1
                found.append(codes[large])
                if large.sum() > most:
                    break
        else:
            found.append(codes)
    return np.concatenate(found) if found else grams


def describe(documents: DataFrame, width: int, share: Fraction) -> DataFrame:
    """``doc_id, n_shingles, digest, parts``: the set's size, a digest of it and its parts' codes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = word_codes()
        for batch in slices(batches):
            sets = [shingles(codes.of(t.lower().split()), width) for t in texts(batch)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(map(len, sets), pa.int64()),
                 pa.array([xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                 pa.array([part_codes(s, share).tobytes() for s in sets], pa.binary())],
                ["doc_id", "n_shingles", "digest", "parts"])

    return documents.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, digest binary, parts binary")


def stars(codes: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Join the nodes that share a code to the smallest of them.

    Returns each code once with its smallest node, and the links (node, smallest).
    """
    order = np.lexsort((nodes, codes))
    codes, nodes = codes[order], nodes[order]
    first = np.ones(len(codes), dtype=bool)
    first[1:] = codes[1:] != codes[:-1]
    head = nodes[first][np.cumsum(first) - 1]
    other = head != nodes
    pairs = np.unique(np.stack([nodes[other], head[other]]), axis=1) if other.any() else np.empty((2, 0), np.int64)
    return codes[first], nodes[first], pairs[0], pairs[1]


def shared_parts(described: DataFrame) -> DataFrame:
    """Edges ``src, dst`` that join all documents with an equal part.

    Each batch joins its own documents and sends on one document for each code, packed
    by bucket, so a part that very many documents share reaches its bucket a few times.
    """
    total = described.agg(F.sum(F.length("parts"))).first()[0] or 0
    buckets = max(1024, total // 8 // 200_000)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 8 * CODES):
            parts = batch.column("text").to_pylist()
            nodes = np.repeat(np.array(batch.column("doc_id").to_pylist(), np.int64), [len(p) // 8 for p in parts])
            codes, heads, src, dst = stars(np.frombuffer(b"".join(parts), np.uint64), nodes)
            bucket = (codes >> np.uint64(8)) % np.uint64(buckets)
            order = np.argsort(bucket, kind="stable")
            cuts = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
            codes, heads = codes[order], heads[order]
            links = np.linspace(0, len(src), buckets + 1).astype(int)
            filled = np.flatnonzero(np.diff(cuts) + np.diff(links))
            pack = lambda x, at: [x[at[k]:at[k + 1]].tobytes() for k in filled]
            yield pa.RecordBatch.from_arrays(
                [pa.array(filled.astype(np.int32)), *(pa.array(pack(x, at), pa.binary()) for x, at in (
                    (codes, cuts), (heads, cuts), (src, links), (dst, links)))], ["bucket", "codes", "heads", "src", "dst"])

    def meet(group: pa.Table) -> pa.Table:
        whole = {n: np.frombuffer(b"".join(group.column(n).to_pylist()), np.int64) for n in group.column_names[1:]}
        _, _, src, dst = stars(whole["codes"], whole["heads"])
        return pa.table({"src": np.concatenate([whole["src"], src]), "dst": np.concatenate([whole["dst"], dst])})

    packed = described.where("doc_id is not null and n_shingles > 0").selectExpr("doc_id", "parts text").mapInArrow(
        deal, "bucket int, codes binary, heads binary, src binary, dst binary")
    return packed.groupBy("bucket").applyInArrow(meet, "src long, dst long")


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two sets share: the product of the incidence matrix with its transpose."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1  # a column with one mark adds nothing off the diagonal
    number = np.cumsum(shared) - 1
    marks = shared[column]
    owner, column = owner[marks], number[column[marks]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.zeros((len(sets), len(sets)), dtype=np.float32)
    step = max(1, CELLS // len(sets))
    width = int(shared.sum())
    cuts = np.searchsorted(column, np.arange(0, width + step, step))
    for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
        block = np.zeros((len(sets), min(step, width - k * step)), dtype=np.float32)
        block[owner[a:b], column[a:b] - k * step] = 1
        total += block @ block.T
    return total.astype(np.int64)


def components_of(linked: np.ndarray) -> np.ndarray:
    """The first row that each row of a symmetric link matrix can reach."""
    label = np.arange(len(linked))
    linked = linked | np.eye(len(linked), dtype=bool)
    while True:
        lower = np.where(linked, label, len(label)).min(axis=1)
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def similar(sets: list[np.ndarray], share: Fraction) -> np.ndarray:
    """Which two sets have a Jaccard similarity of at least ``share``."""
    sizes = np.array([len(s) for s in sets])
    # |A and B| >= share * |A or B| is the same as a bound on the overlap that follows from the sizes alone.
    least = share.numerator * (sizes[:, None] + sizes)
    return (share.numerator + share.denominator) * overlaps(sets) >= least


def rare_links(sets: DataFrame, share: Fraction) -> DataFrame:
    """Edges ``src, dst`` that join each two rows of ``sets(doc_id, grams)`` that can be linked, and few others.

    Two linked sets have at least ``share`` of either's n-grams in common.  So a set with fewer that
    occur elsewhere links with nothing; and if both are put in one order, the first common
    n-gram comes before the last ``share`` of either.  With the rarest first, a passage that many
    documents hold joins only those that hardly have anything else.
    """
    rows = sets.select("doc_id", F.size("grams").alias("n"), F.explode("grams").alias("gram"))
    often = rows.groupBy("gram").agg(F.count("*").alias("times")).where("times > 1")
    least = F.ceil(F.col("n") * share.numerator / F.lit(share.denominator)).cast("int")
    first = rows.join(often, "gram").groupBy("doc_id", "n").agg(
        F.sort_array(F.collect_list(F.struct("times", "gram"))).alias("shared")).where(F.size("shared") >= least).select(
        "doc_id", F.explode(F.slice("shared", F.lit(1), F.size("shared") - least + 1)["gram"]).alias("gram"))
    first = materialize(first, "rare")
    return first.join(first.groupBy("gram").agg(F.min("doc_id").alias("dst")), "gram").select(
        F.col("doc_id").alias("src"), "dst").where("src <> dst")


def split_heavy(items: DataFrame, found: DataFrame, width: int, share: Fraction) -> DataFrame:
    """``items(doc_id, digest, cluster, weight, total)`` with each cluster heavier than a block split by :func:`rare_links`.

    ``found(doc_id, digest, total, text)`` has their texts.  Items that can link with nothing are left out.
    """
    heavy = items.where(F.col("total") > BLOCK)
    if heavy.isEmpty():
        return items

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = word_codes()
        for batch in batches:
            for part in slices(iter([batch])):
                sets = [shingles(codes.of(t.lower().split()), width) for t in texts(part)]
                same = pa.array([xxh3_128_digest(s.tobytes()) == d for s, d in zip(
                    sets, part.column("digest").to_pylist(), strict=True)], pa.bool_())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("digest"), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))],
                    ["doc_id", "digest", "grams"]).filter(same)

    sets = found.where(F.col("total") > BLOCK).select("doc_id", "digest", "text").mapInArrow(
        run, "doc_id long, digest binary, grams array<long>").dropDuplicates(["doc_id", "digest"])
    finer = connected_components(rare_links(materialize(sets, "heavy"), share))
    return items.where(F.col("total") <= BLOCK).unionByName(
        heavy.join(finer, F.col("doc_id") == F.col("node")).withColumn("cluster", F.col("component")).select(*items.columns))


def link(documents: DataFrame, width: int = 3, share: Fraction = Fraction(9, 10)) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``documents(doc_id, text)``.

    Words are compared with A-Z in lower case.  A text with fewer than ``width`` words
    is one n-gram; NULL and empty texts have none and link with nothing.  Documents link
    at a Jaccard similarity of at least ``share``; ``component_id`` is the smallest
    doc_id that links reach.  Rows with the same doc_id are one document for the links.
    A row without doc_id links with nothing and has no component.  Other columns are not read.
    """
    described = materialize(describe(documents, width, share), "shingles")
    clusters = connected_components(shared_parts(described))

    # Equal sets travel as one document.
    same = materialize(described.where("n_shingles > 0 and doc_id is not null").groupBy("digest").agg(
        F.min("doc_id").alias("head"), F.max("n_shingles").alias("n_shingles")), "sets")
    items = same.join(clusters, F.col("head") == F.col("node")).select(
        F.col("head").alias("doc_id"), "digest", F.col("component").alias("cluster"),
        (F.col("n_shingles") + DOCUMENT).alias("weight"))
    items = materialize(items.join(items.groupBy("cluster").agg(F.sum("weight").alias("total"), F.count("*").alias("n")).where(
        "n > 1").drop("n"), "cluster"), "clustered")
    # Dealt by document at any size, so that the list of documents is never held in one place.
    found = materialize(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(
        items.select("doc_id", "digest", "total").hint("merge"), "doc_id"), "texts")
    items = split_heavy(items, found, width, share)
    dealt = materialize(pair_blocks(items, "cluster", "digest", "weight", BLOCK, TASK), "blocks")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        codes = word_codes()
        group["grams"] = [shingles(codes.of(t.encode().lower().split()), width) for t in group["text"]]
        # Rows that repeat a doc_id with another text belong to another item.
        group = group[[xxh3_128_digest(g.tobytes()) == d for g, d in zip(group["grams"], group["digest"], strict=True)]]
        found = [pd.DataFrame({"src": [], "dst": []}, dtype="int64")]
        for _, block in group.groupby(["cluster", "lo", "hi"], sort=False):
            block = block.drop_duplicates("digest").sort_values("doc_id")
            label = components_of(similar(list(block["grams"]), share))
            nodes = block["doc_id"].to_numpy()
            found.append(pd.DataFrame({"src": nodes, "dst": nodes[label]}))
        links = pd.concat(found)
        return links[links["src"] != links["dst"]]

    links = found.join(dealt.drop("total").hint("merge"), ["doc_id", "digest"]).select(
        "task", "cluster", "lo", "hi", "doc_id", "digest", "text").groupBy("task").applyInPandas(
        compare, "src long, dst long")
    reached = materialize(connected_components(links), "components")
    same = same.join(reached, F.col("head") == F.col("node"), "left").select(
        F.col("digest").alias("__digest"), F.coalesce("component", "head").alias("__component"))
    return described.select("doc_id", "n_shingles", "digest").join(
        same, F.col("digest") == F.col("__digest"), "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNull(), None).otherwise(
            F.coalesce("__component", "doc_id")).alias("component_id"))


def without_copies(documents: DataFrame, width: int = 3, share: Fraction = Fraction(9, 10)) -> DataFrame:
    """``documents`` with one document of each linked group, the one with the smallest doc_id.

    Rows without doc_id stay.
    """
    copies = link(documents.select("doc_id", "text"), width, share).where("doc_id <> component_id")
    copies = materialize(copies.select(F.col("doc_id").alias("__copy")).distinct(), "copies")
    return documents.join(copies, documents["doc_id"] == copies["__copy"], "left_anti")
