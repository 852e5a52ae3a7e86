"""Text operators against brute force on small made-up documents, odd rows included."""

from __future__ import annotations

import base64
import collections
import os
import random
import re
from fractions import Fraction

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from settlr.llm import (
    compression_bands,
    disclosure,
    id_files,
    language_model,
    ngram_join,
    repeated_windows,
    source_mix,
    tree_bpe,
    url_filter,
)
from settlr.llm.words import shingles, word_codes
from settlr.sources.raw import work_dir

SCHEMA = "doc_id long, text string, source string, n_chars long, size string"


def made_up_rows() -> list[tuple]:
    """Copies, near copies, shared passages, NULLs, empty and long texts, repeated rows and ids."""
    pick = random.Random(4)
    vocabulary = [f"w{k}" for k in range(300)] + ["Été,", "the", "The", "a b"]
    text = lambda n: " ".join(pick.choices(vocabulary, k=n))
    passage, base = text(40), pick.sample([f"x{k}" for k in range(400)], 200)
    rows = [(k, f"{text(30)} {passage}\n{text(30)}", f"s{k % 3}") for k in range(12)]
    for k in range(12, 30):
        changed = list(base)
        changed[pick.randrange(200)] = f"y{k}"
        rows.append((k, " ".join(changed), "s0"))
    rows += [(30, None, None), (31, "", "s1"), (32, " \n\t ", "s1"), (33, "one two", "s2"), (34, "ONE two", None),
             (35, text(20_000), "s0"), (None, passage, "s1"), (36, passage, "s2"), (36, passage, "s2")]
    # Columns whose names operators use themselves must not disturb them.
    return [(i, t, s, None, "clash") for i, t, s in rows]


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_unsplit_text_is_encoded_as_a_whole(name):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    pick = random.Random(1)
    parts = ["a", "the", "ing", "'s", "'", "é", "é", "0", "12", "!", "?!", "日本", "😀", "re", "ABC", "<|endoftext|>"]
    for _ in range(200):
        text = "".join(pick.choices(parts, k=pick.randint(1, 60)))
        whole = tokenizer.encode(text, add_special_tokens=False).ids
        assert tree_bpe.encode_unsplit(tokenizer, text, leaf=8) == whole


def test_encoding_and_decoding(documents, rows, nothing):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    found = tree_bpe.encode_documents(documents, path).collect()
    ids = [tokenizer.encode(t or "", add_special_tokens=False).ids for _, t, *_ in rows]
    expected = [(r[0], len(i), np.array(i, "<u4").tobytes(), tokenizer.decode(i, skip_special_tokens=False))
                for r, i in zip(rows, ids, strict=True)]
    key = lambda r: (r[0] is None, r[0] or 0, bytes(r[2]))
    assert sorted(((r[0], r[1], bytes(r[2]), r[3]) for r in found), key=key) == sorted(expected, key=key)
    assert tree_bpe.encode_documents(nothing, path).count() == 0


def test_packed_ids_round_trip():
    pick = random.Random(2)
    for size in (0, 1, 511, 512, 513, 3000):
        values = np.array([pick.getrandbits(pick.choice([1, 5, 16, 33, 61, 64])) for _ in range(size)], np.uint64)
        assert (id_files.unpack(*id_files.pack(values), size) == values).all()


def test_id_files_keep_document_order(spark, documents, rows):
    path, out = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), work_dir(spark, "ids")
    tokenizer = Tokenizer.from_file(path)
    id_files.write_ids(documents, path, out)
    found = sorted(id_files.read_ids(spark, out).collect(), key=lambda r: r["start"])
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))
    start = 0
    for got, (doc_id, text, *_) in zip(found, ordered, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert (got["doc_id"], got["start"], got["n_tokens"], got["ids"]) == (doc_id, start, len(ids), ids)
        start += len(ids)


def test_similar_documents(documents, rows, nothing):
    sets = {}
    for doc_id, text, *_ in rows:
        w = [x.lower() for x in words(text)]
        sets[doc_id] = {tuple(w[k:k + 3]) for k in range(max(1, len(w) - 2))} if w else set()
    group = {i: i for i in sets if i is not None}
    for _ in group:
        for a in group:
            for b in group:
                if len(sets[a] & sets[b]) * 10 >= 9 * len(sets[a] | sets[b]) > 0:
                    group[a] = group[b] = min(group[a], group[b])
    found = ngram_join.link(documents).collect()
    assert len(found) == len(rows)
    assert {(r[0], r[1], r[2]) for r in found} == {(i, len(s), group.get(i)) for i, s in sets.items()}
    kept = {r[0] for r in ngram_join.without_copies(documents).collect()}
    assert kept == {i for i in sets if i is None or group[i] == i}
    assert ngram_join.link(nothing).count() == 0


def test_pipeline_drops_copies_with_a_passage_replaced(spark):
    """A replaced passage of 20 in 300 words leaves 0.85 of the runs of five words, and 0.86 of the triples."""
    base = [f"w{k}" for k in range(300)]
    changed = base[:100] + [f"x{k}" for k in range(20)] + base[120:]
    more = base[:100] + [f"y{k}" for k in range(40)] + base[140:]
    documents = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate((base, changed, more))], "doc_id long, text string")
    assert {r[0] for r in corpus_pipeline.near_duplicates(spark, documents, "").collect()} == {0, 2}
    assert ngram_join.without_copies(documents).count() == 3


def test_a_common_footer_does_not_deal_documents_to_many_blocks(spark, monkeypatch):
    """Documents that share a fifth of their words are told apart before they are dealt to blocks; near copies stay linked."""
    pick = random.Random(5)
    footer = [f"f{k}" for k in range(60)]
    texts = [[f"w{pick.randrange(10**9)}" for _ in range(240)] + footer for _ in range(400)]
    texts += [t[:100] + ["changed"] + t[101:] for t in texts[:40]]
    documents = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    dealt, pair_blocks = [], ngram_join.pair_blocks

    def counted(*args):
        blocks = pair_blocks(*args)
        dealt.append(blocks.count())
        return blocks

    monkeypatch.setattr(ngram_join, "pair_blocks", counted)
    monkeypatch.setattr(ngram_join, "BLOCK", 10_000)
    found = {r[0]: r[2] for r in ngram_join.link(documents, 5, Fraction(4, 5)).collect()}
    assert found == {k: k if k < 400 else k - 400 for k in range(440)}
    assert sum(dealt) <= len(texts)


@pytest.mark.parametrize("share", [Fraction(9, 10), Fraction(4, 5), Fraction(1, 2)])
def test_linked_sets_share_a_part(share):
    """Sets that differ as much as the threshold allows still have an equal part."""
    pick = np.random.default_rng(3)
    for size in (4, 7, 10, 19, 95, 300, 2000):
        for _ in range(30):
            common = pick.integers(0, 1 << 62, size).astype(np.uint64)
            extra = pick.integers(0, 1 << 62, int(size * (1 - share) / share)).astype(np.uint64)
            cut = pick.integers(0, len(extra) + 1)
            # Either one set holds the other, or both hold elements of their own.
            a, b = (np.unique(np.concatenate([common, x])) for x in (extra[:cut], extra[cut:]))
            assert len(np.intersect1d(ngram_join.part_codes(a, share), ngram_join.part_codes(b, share)))


def test_unrelated_sets_share_no_part():
    pick = np.random.default_rng(4)
    codes = [np.unique(ngram_join.part_codes(np.unique(pick.integers(0, 1 << 62, pick.integers(50, 500)).astype(np.uint64)),
                                             Fraction(4, 5))) for _ in range(500)]
    assert len(np.unique(np.concatenate(codes))) == sum(map(len, codes))


def test_repeated_passages(documents, rows, nothing):
    seen, expected = {}, collections.Counter()
    for doc_id, text, *_ in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        w = words(text)
        gone = set()
        for k in range(len(w) - 19):
            if seen.setdefault(tuple(w[k:k + 20]), (doc_id, k)) != (doc_id, k):
                gone |= set(range(k, k + 20))
        kept = b" ".join(x for k, x in enumerate(w) if k not in gone).decode()
        expected[(doc_id, len(w), len(gone), kept)] += 1
    found = repeated_windows.remove_repeats(documents)
    assert collections.Counter(tuple(r) for r in found.collect()) == expected
    assert repeated_windows.remove_repeats(nothing).count() == 0


def test_source_mix(documents, rows, nothing):
    found = source_mix.mix(documents).collect()
    sizes = collections.Counter()
    for _, text, source, *_ in rows:
        sizes[source] += len(words(text))
    total = sum(sizes.values())
    assert sum(r["taken"] for r in found) == pytest.approx(1.5 * total, abs=len(sizes))
    assert all(r["taken"] <= 2 * r["size"] and r["target"] <= 2 * r["source_size"] for r in found)
    assert collections.Counter(r["size"] for r in found) == collections.Counter(len(words(t)) for _, t, *_ in rows)
    copies = source_mix.mixed_documents(documents)
    assert copies.columns == documents.columns
    assert sum(len(words(r["text"])) for r in copies.collect()) == pytest.approx(1.5 * total, abs=len(rows))
    assert source_mix.mix(nothing).count() == 0


def test_quality_rules(documents, rows, nothing):
    found = {r["doc_id"]: r for r in compression_bands.judge(documents).collect()}
    for doc_id, text, *_ in rows:
        w = words(text)
        times = collections.Counter(tuple(w[k:k + 3]) for k in range(len(w) - 2))
        repeated = {k + d for k in range(len(w) - 2) if times[tuple(w[k:k + 3])] > 1 for d in range(3)}
        row = found[doc_id]
        assert (row["n_words"], row["n_repeat_words"]) == (len(w), len(repeated))
        assert row["base_failed"] == (len(w) < 50 or 100 * len(repeated) > 50 * len(w))
    rules = compression_bands.Rules()
    prose = " ".join(f"{a}{b}" for a in ("tion", "ing", "er", "an", "ou", "ea") for b in "abcdefghijklmnopqrst").encode()
    assert rules.measure(prose)[6]
    assert not rules.measure(b" ".join(b"%d" % (k % 7 + k // 5000) for k in range(20_000)))[6]
    assert compression_bands.judge(nothing).count() == 0


def test_encoded_text_is_rejected_at_every_length(data_dir):
    """Prose passes and base64, made up from random bytes, does not; nor does prose with a long encoded stretch."""
    prose = " ".join(t for t in pq.read_table(f"{data_dir}/sf0.01/documents.parquet")["text"].to_pylist() if t).encode()
    rules, pick = compression_bands.Rules(), random.Random(7)
    plain = lambda size: prose[:size].decode(errors="ignore").encode()

    def encoded(size: int) -> bytes:
        data, width = base64.b64encode(pick.randbytes(size)), min(12, size // 52 - 1)
        return b" ".join(data[k:k + width] for k in range(0, size, width))[:size]

    for size in (250, 299, 400, 499, 700, 999, 1_000, 1_999, 4_999, 5_000, 9_000, 19_999, 20_000, 60_000):
        assert not rules.measure(encoded(size))[6]
        assert size < 400 or rules.measure(plain(size))[6]
    assert not rules.measure(plain(16_000) + encoded(26_000))[6]


def test_personal_data(spark):
    # Invented addresses and numbers.
    texts = ["Write to ann.lee@mail.example.com or +1 (555) 010-9999 now", "4111 1111 1111 1111 from 10.0.0.255, not 10.0.0.256",
             "4111 1111 1111 1112", "a@b.c_x@d.ee 1.2.3.4.5", "é é x@y.zz", "", None, "9" * 30_000 + "@" * 5]
    found = disclosure.report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    spans = {r["doc_id"]: r["spans"] for r in found.collect()}
    assert spans == {0: "email:9:33,phone:37:54", 1: "card:0:19,ip:25:35", 2: "", 3: "email:0:5,email:5:12,ip:13:20",
                     4: "email:4:10", 5: "", 6: "", 7: ""}


def plain_spans(text: str) -> str:
    """Places of personal data, found one pattern at a time with Python's matcher."""
    digits = lambda v: [int(d) for d in v if d.isdigit()]
    luhn = lambda d: sum(n if k % 2 == 0 else (2 * n - 9 if n > 4 else 2 * n) for k, n in enumerate(reversed(d))) % 10 == 0
    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(n) <= 255 for n in v.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda v: 12 <= len(digits(v)) <= 19 and luhn(digits(v))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(digits(v)) <= 15)]
    spans = [(m.start(), rank, f"{kind}:{m.start()}:{m.end()}") for rank, (kind, pattern, sound) in enumerate(rules)
             for m in re.finditer(pattern, text) if sound(m.group())]
    return ",".join(name for *_, name in sorted(spans))


def test_values_are_found_as_by_plain_patterns(spark):
    """Random texts of invented values, among them one with thousands of values."""
    rng = random.Random(5)
    parts = ["a@b.cc", "@", ".", "-", " ", "+1", "4111111111111111", "4111 1111 1111 1111", "10.0.0.1", "256", "é", "😀", "(555)", "x", "0", "\n", "_"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(2_000)]
    texts.append("".join(rng.choices(parts, k=60_000)))
    found = disclosure.report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for r in found:
        base = ",".join(s for s in r["spans"].split(",") if not s.startswith("term"))
        assert base == plain_spans(texts[r["doc_id"]])


def test_many_values_are_replaced(spark):
    # An invented list of addresses, longer than a block of spans, two of them side by side.
    text = "".join(f"é{k}: a{k}@b.cc, " for k in range(1_000)) + "c@d.ee_f@g.hh end"
    clean = disclosure.sanitised(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()["text"]
    assert clean == "".join(f"é{k}: <email>, " for k in range(1_000)) + "<email><email> end"


def test_terms_that_reveal_a_value(spark):
    # An invented name that always stands near one invented address.
    near = [(k, f"word{k} Quillon x{k}@none wrote ann@mail.example.com thing{k}") for k in range(5)]
    other = [(k, f"plain words without any data number {k} thing") for k in range(5, 60)]
    documents = spark.createDataFrame([*near, *other, (60, "Quillon was here")], "doc_id long, text string")
    clean = {r["doc_id"]: r["text"] for r in disclosure.sanitised(documents).collect()}
    assert clean[60] == "<term> was here"
    assert "ann@" not in clean[0] and clean[7] == other[2][1]


def test_parts_of_an_address_reveal_nothing(spark):
    # An invented address in several texts, and its parts as ordinary words.
    rows = [(k, f"note{k} from ann@mail.example.com") for k in range(6)] + [(k, f"an example by mail {k}") for k in range(6, 9)]
    clean = disclosure.sanitised(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["text"] for r in clean if r["doc_id"] > 5} == {t for k, t in rows if k > 5}


def test_a_directory_does_not_pair_terms_with_values(spark, monkeypatch):
    """Editions of an invented directory: 60 addresses and 3,000 names, all in the same texts."""
    sizes = {}
    store = disclosure.materialize

    def counted(frame, purpose):
        out = store(frame, purpose)
        sizes[purpose] = out.count()
        return out

    monkeypatch.setattr(disclosure, "materialize", counted)
    letters = lambda k: "".join(chr(97 + int(d)) for d in str(k))
    entries = " ".join(f"q{letters(k)} x{k % 60}@mail.example.com" for k in range(3_000))
    rows = [(k, f"edition {k} {entries}") for k in range(4)] + [(k, f"plain text {k}") for k in range(4, 60)]
    assert disclosure.report(spark.createDataFrame(rows, "doc_id long, text string")).count() == 60
    assert sizes["pairs"] <= 3_001


def test_columns_of_any_name_pass_the_pipeline(spark):
    names = ["terms", "row_key", "__key", "base", "spans", "row", "size", "taken", "known_key", "copy", "a.b", "__copy"]
    schema = ", ".join(["doc_id long", "text string", "source string", "n_chars long", *(f"`{n}` string" for n in names)])
    prose = "Some plain words, and more of them\nwrite to ann@mail.example.com today"
    docs = spark.createDataFrame([(k, f"{prose} {k}", "s", None, *names) for k in range(20)], schema)
    for stage in (corpus_pipeline.near_duplicates, corpus_pipeline.personal_data, corpus_pipeline.source_weights):
        found = stage(spark, docs, "").collect()
        assert found and all(list(r)[4:] == names for r in found)
        assert all("\n" in r["text"] for r in found if len(r["text"]) > 40)


def test_terms_far_from_the_value_and_short_ones(spark):
    # An invented short name, always a few lines away from one invented address.
    far = [(k, f"Lee asked for part{k}\n" + f"and line{k} of the letter went on\n" * 4 + "Kind regards\nann@mail.example.com") for k in range(5)]
    other = [(k, f"Kind regards, she asked for part {k} and line {k} of the letter went on") for k in range(5, 80)]
    documents = spark.createDataFrame([*far, *other, (80, "Lee was here")], "doc_id long, text string")
    clean = {r["doc_id"]: r["text"] for r in disclosure.sanitised(documents).collect()}
    assert clean[80] == "<term> was here"
    assert clean[0].startswith("<term> asked for part0\n") and clean[7] == other[2][1]


def test_language_model(spark):
    """Two made-up languages: earlier words tell which words can follow, which counts alone do not."""
    pick = random.Random(5)
    text = lambda k: " ".join(f"{'ab'[k % 2]}{pick.randrange(40)}" for _ in range(60))
    rows = [(k, text(k)) for k in range(600)] + [(600, None), (601, ""), (None, "unseen words")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = language_model.score(documents, documents["doc_id"] % 7 == 2).collect()
    assert len(found) == len(rows)
    held_out = [r for r in found if r["held_out"]]
    assert sum(r["score"] for r in held_out) > sum(r["base_score"] for r in held_out)
    assert all(r["n_tokens"] == len(words(dict(rows)[r["doc_id"]])) + 1 for r in found)


def test_language_model_learns_every_word(spark):
    """Two made-up languages of 400 words each, whose words end alike: only a word's own vectors tell them apart."""
    pick = random.Random(8)
    rows = [(k, " ".join(f"{'ab'[k % 2]}{pick.randrange(400):03d}" for _ in range(300))) for k in range(4200)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    found = [r for r in language_model.score(documents, documents["doc_id"] % 7 == 2).collect() if r["held_out"]]
    # Knowing the language doubles each word's probability.
    gain = sum(r["score"] - r["base_score"] for r in found) / sum(r["n_tokens"] for r in found)
    assert gain > 0.6 * np.log10(2)


def test_model_probabilities_add_up():
    share = np.random.default_rng(9).dirichlet(np.ones(700))
    model = language_model.Model(share)
    model.values[:, :-1] *= 20
    context = [5, 600, 31, 2]
    found = [model.log_probabilities(np.array([*context, k]))[0] for k in range(700)]
    assert np.exp(found).sum() == pytest.approx(1, abs=1e-4)


def test_url_rules(spark):
    rules = [("org/", "allow"), ("example.org/es/", "block"), ("com/de/", "block")]
    urls = ["http://Www.Example.org/es/1?x=/en", "https://a.org/b#c", "ftp://x.com/de/", "http://xorg/", "no scheme", None,
            "http://com/de/1", "http://a.org?x"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r["page_id"]: (r["host"], r["path"], r["rule"]) for r in url_filter.judge(pages, rules).collect()}
    assert found == {0: ("www.example.org", "/es/1", "example.org/es/"), 1: ("a.org", "/b", "org/"), 2: ("x.com", "/de/", "com/de/"),
                     3: ("xorg", "/", None), 4: ("", "", None), 5: ("", "", None), 6: ("com", "/de/1", "com/de/"), 7: ("a.org", "", None)}


def test_url_filter_learns_from_labels(spark):
    """Held-out accuracy on made-up URLs whose kind shows in their form."""
    pick = random.Random(6)
    good = lambda: f"https://news{pick.randrange(50)}.example.net/en/{pick.randrange(999)}"
    bad = lambda: f"http://win-big-{pick.randrange(50)}.example.net/{pick.getrandbits(60)}?a=1&b=2&c={pick.getrandbits(40)}"
    labels = spark.createDataFrame([(good(), 0) if k % 2 else (bad(), 1) for k in range(600)], "url string, label int")
    pages = spark.createDataFrame([(k, good() if k % 2 else bad()) for k in range(200)], "page_id long, url string")
    found = url_filter.judge(pages, [], labels).collect()
    assert sum((r["verdict"] == "allow") == bool(r["page_id"] % 2) for r in found) >= 190


def test_url_trees_learn_form_under_unseen_suffixes(spark):
    """Made-up URLs whose form tells the label nine times in ten, each under a suffix of its own."""
    pick = random.Random(9)

    def url(bad: bool) -> str:
        tail = f"{pick.getrandbits(60)}?a=1&b={pick.getrandbits(40)}" if bad else f"news/{pick.choice(['home', 'world', 'sport'])}"
        return f"http://site.{pick.getrandbits(50):x}.example/{tail}"

    kinds = [pick.random() < 0.5 for _ in range(3000)]
    labels = spark.createDataFrame([(url(k), int(k != (pick.random() < 0.1))) for k in kinds], "url string, label int")
    kinds = [pick.random() < 0.5 for _ in range(400)]
    pages = spark.createDataFrame([(k, url(bad)) for k, bad in enumerate(kinds)], "page_id long, url string")
    found = url_filter.judge(pages, [], labels).collect()
    assert sum((r["verdict"] == "block") == kinds[r["page_id"]] for r in found) >= 0.95 * len(kinds)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_every_kind_of_white_space_is_encoded_alike(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    tokenizer, encoder, pick = Tokenizer.from_file(path), tree_bpe.Encoder(path), random.Random(3)
    parts = ["a", "the", "Word", ".", "'s", "1", "é", " ", " ", "\n", "\n", "\t", "\r", "\x0b", "\x0c", "\x1c", "\x1f", "\x85",
             "\xa0", "\u1680", "\u2003", "\u200b", "\u2028", "\u202f", "\u205f", "\u3000", "\0"]
    for _ in range(8000):
        text = "".join(pick.choices(parts, k=pick.randint(1, 14)))
        assert np.frombuffer(encoder.encode([text.encode()])[0], "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_texts_are_encoded_together_as_each_alone():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, encoder, pick = Tokenizer.from_file(path), tree_bpe.Encoder(path), random.Random(5)
    parts = ["a", "Word", "É", "é", "÷", "×", "e\u0301", "ж", "7", *"!\"#$%&'()*+,-./:;<=>?@[]^_`{|}~", "'s", "'ll", "...", "<|endoftext|>",
             " ", " ", "\n", "\t", "\xa0", "\u2003", "\u3000", "\x85", "\0"]
    texts = ["", "", *("".join(pick.choices(parts, k=pick.randint(0, 14))) for _ in range(20_000)), "\n", "É" * 2000, ""]
    found = encoder.encode([t.encode() for t in texts])
    for text, ids, whole in zip(texts, found, tokenizer.encode_batch(texts, add_special_tokens=False), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == whole.ids, text
    assert encoder.encode([]) == [] and encoder.encode([b"", b""]) == [b"", b""]


def test_word_is_encoded_once_whatever_marks_follow(monkeypatch):
    encoder, looked_up = tree_bpe.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")), []
    missing = tree_bpe.Encoder.__missing__
    monkeypatch.setattr(tree_bpe, "REMEMBERED", 0)
    monkeypatch.setattr(tree_bpe.Encoder, "__missing__", lambda self, piece: looked_up.append(piece) or missing(self, piece))
    encoder.encode([b" word word, word. word!! word", b" word*** word"])
    assert sorted(looked_up) == [b" word", b"!!", b"***", b",", b"."]


def test_short_text_is_one_shingle():
    assert len(shingles(word_codes().of([b"a", b"b"]), 3)) == 1
    assert not len(shingles(word_codes().of([]), 3))
