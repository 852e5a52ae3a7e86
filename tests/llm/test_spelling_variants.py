"""Spelling variants against a comparison of all pairs of made-up words."""

from __future__ import annotations

import random

import pytest

from settlr.llm import spelling_variants


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def expected(counts: dict[str, int]) -> set[tuple]:
    kept = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in kept if one_apart(w, v)] for w in kept}
    best = {w: min(vs, key=lambda v: (-kept[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if kept[v] >= 2 * kept[w]}

    def root(word: str) -> str:
        while word in form:
            word = form[word]
        return word

    return {(w, form.get(w), root(w), n, len(near[w]), kept[form[w]] if w in form else None) for w, n in kept.items()}


@pytest.mark.parametrize("block", [spelling_variants.BLOCK, 60])
def test_variants_match_all_pairs(spark, monkeypatch, block):
    """Few letters, so that runs of equal ones and many near words occur; with small blocks, groups are cut."""
    monkeypatch.setattr(spelling_variants, "BLOCK", block)
    pick = random.Random(3)
    counts = {"".join(pick.choices("abé", k=pick.randint(4, 8))): pick.choice([2, 3, 4, 7, 20, 100]) for _ in range(900)}
    counts |= {"x" * 3000: 9, "x" * 3001: 20, "x" * 1500 + "y" + "x" * 1499: 5, "alone": 4}
    found = spelling_variants.group_variants(spark.createDataFrame(list(counts.items()), "word string, n long"))
    rows = [tuple(r) for r in found.select("word", "form", "root", "n", "n_near", "form_n").collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == expected(counts)


def test_long_chains_of_forms(spark):
    chain = [(f"w{k}", f"w{k + 1}") for k in range(37)]
    found = dict(map(tuple, spelling_variants.roots(spark.createDataFrame(chain, "word string, form string")).collect()))
    assert found == {f"w{k}": "w37" for k in range(37)}


def test_words_of_odd_texts(spark):
    texts = ["Häuser HÄUSER häuser,häuser", "naïve-naïve\nNAïVE x2y", None, "", "naïve"]
    documents = spark.createDataFrame([(t, "clash") for t in texts], "text string, word string")
    counts = dict(map(tuple, spelling_variants.count_words(documents).collect()))
    # Only A-Z change their case.
    assert counts == {"häuser": 3, "hÄuser": 1, "naïve": 4, "x": 1, "y": 1}
    none = documents.where("false")
    assert spelling_variants.group_variants(spelling_variants.count_words(none)).count() == 0
