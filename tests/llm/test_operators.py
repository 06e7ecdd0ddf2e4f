"""Each operator on small made-up rows against a plain recount, an exact round trip or known classes."""

from __future__ import annotations

import hashlib
import os
import re
import tracemalloc
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from accesslens.llm import (
    byte_bpe, components, exact_dedup, language_id, license_scan, neighbours, packing, secret_scan, simhash, subwords, toxicity, url_filter,
)

#: Made-up texts with what is odd about real ones: null, empty, blank, one word, repeats, other scripts, a long one.
ODD = [
    None, "", " \t\n", "word", "Word", "the same line", "the  same\nline ", "a b", "naïve İstanbul ǰ é", "日本語 テスト", "x\x1cy z",
    "don't 'Tis 12,5 %% !!", " ".join(f"w{i % 997}" for i in range(9000)), "Licensed under CC BY-NC 4.0.",
]


@pytest.fixture
def docs(spark):
    """The odd texts with one of them twice in full, and columns whose names the operators use inside."""
    rows = [(i, t, "en", f"src{i % 3}", i, "x") for i, t in enumerate(ODD)]
    return spark.createDataFrame([*rows, rows[5]], "doc_id long, text string, lang string, source string, row long, digest string")


def values(df, *columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=repr)


def test_licence_phrases_and_notices(spark):
    notice = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    texts = ["GNU General Public License! gnu general public license", f"{'pad ' * 45}{notice}", "apache\u00a0license", "cc by sa", None, "license mit"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = values(license_scan.scan_licenses(docs), "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels")
    assert got == [
        (0, 8, 2, 0, 4, "gpl", "gpl"),
        (1, 61, 0, None, None, "", "mit"),
        (2, 1, 0, None, None, "", ""),  # a no-break space is part of a word
        (3, 3, 1, 0, 0, "cc-by", "cc-by"),
        (4, 0, 0, None, None, "", ""),
        (5, 2, 0, None, None, "", ""),
    ]


def test_licence_blocks_find_what_a_scan_of_all_blocks_finds(spark):
    template = "redistribution and use in source and binary forms with or without modification are permitted".split()
    rng = np.random.default_rng(1)
    texts = [" ".join(w for w in ["pad"] * int(rng.integers(0, 70)) + template if rng.random() > 0.12) for _ in range(40)]
    notice = license_scan.Template("bsd", " ".join(template))
    got = values(license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), [], [notice]), "doc_id", "labels")
    def held(words):
        blocks = [set(words[i : i + 64]) for i in range(0, max(len(words), 1), 32)]
        return max(len(b & set(template)) for b in blocks) >= 0.8 * len(set(template))
    want = [(i, "bsd" if held(t.split()) else "") for i, t in enumerate(texts)]
    assert got == sorted(want, key=repr) and len({label for _, label in want}) == 2


def test_byte_bpe_equals_the_library_and_decodes_back(docs):
    import tiktoken

    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=dict(byte_bpe.read_ranks(ranks)), special_tokens={})
    rows = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).collect()
    assert len(rows) == len(ODD) + 1
    for r in rows:
        text = ODD[r["doc_id"]] or ""
        assert r["ids"] == library.encode_ordinary(text) and bytes(r["decoded"]) == text.encode()


def test_fingerprints_link_at_three_bits(spark):
    rng = np.random.default_rng(2)
    base = rng.integers(0, 2**63, 12, dtype=np.int64)
    points = {int(b) for b in base}
    for b in base:
        for _ in range(12):
            for bit in rng.choice(64, int(rng.integers(1, 6)), replace=False):
                b = np.int64(np.uint64(b) ^ np.uint64(1) << np.uint64(bit))
            points.add(int(b))
    points = sorted(points)
    near = lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= 3
    want = {(a, b) for i, a in enumerate(points) for b in points[i + 1 :] if near(a, b)}
    got = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in points], "fp long"))
    assert {tuple(r) for r in got.collect()} == want and want


def test_near_duplicates_of_odd_rows(docs):
    got = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    assert [got[i]["component_id"] for i in (0, 1, 2)] == [0, 0, 0] and got[0]["fingerprint"] == "0" * 16
    assert got[4]["component_id"] == 3 and got[6]["component_id"] == 5  # case and white space don't matter
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {1, 2, 4, 6}.isdisjoint(r["doc_id"] for r in kept.collect())


def test_one_near_duplicate_stays_when_ids_repeat_or_are_missing(spark):
    near = ["one and the same line", "One and the same line", "one and  the same LINE"]
    rows = [*((None, t) for t in near), *((3, t.replace("line", "page")) for t in near[:2]), (3, "something else"), (3, "something else"), (None, "Something else")]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r["doc_id"]), r["text"].lower().split()[-1]) for r in kept) == [("3", "else"), ("3", "page"), ("None", "line")]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(10, 60)] + [(7, 7)]
    got = dict(map(tuple, components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {i: 100 for i in range(100, 161)} | {i: 5 for i in [5, *range(10, 60)]}


def joins_without_broadcast(monkeypatch, module):
    """Stored steps of a module from now on fail if their plan collects a table on the driver."""
    real = module.stored

    def checked(df, name):
        assert "BroadcastExchange" not in df._jdf.queryExecution().executedPlan().toString(), name
        return real(df, name)

    monkeypatch.setattr(module, "stored", checked)


def test_groups_are_not_collected_on_the_driver(spark, docs, monkeypatch):
    joins_without_broadcast(monkeypatch, components)
    joins_without_broadcast(monkeypatch, simhash)
    links = spark.range(40).selectExpr("id a", "id - id % 4 b")
    assert components.connected_components(links).count() == 40
    found = simhash.near_duplicates(docs)
    assert "BroadcastExchange" not in found._jdf.queryExecution().executedPlan().toString()


def test_url_rules_and_model(spark):
    urls = ["http://X.Example.org/es/1?q", "https://a.example.org/en/12#t", "a.example.org/en/1", None, "http://b.com/de/3", "http://b.com", "http://notexample.org/es/", "ftp://b.net/de/9"]
    rules = [url_filter.Rule(*r.split()) for r in ("allow org/", "block example.org/es/", "block example.org/en/1", "block com/de/")]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["page_id"]: r for r in url_filter.filter_urls(pages, rules).collect()}
    assert [(got[i]["host"], got[i]["path"], got[i]["rule"]) for i in range(8)] == [
        ("x.example.org", "/es/1", "example.org/es/"), ("a.example.org", "/en/12", "example.org/en/1"), ("", "", None), ("", "", None),
        ("b.com", "/de/3", "com/de/"), ("b.com", "", None), ("notexample.org", "/es/", "org/"), ("b.net", "/de/9", None),
    ]
    assert got[7]["verdict"] == "block"  # like the German pages that a rule blocks


def test_url_model_judges_unseen_addresses(spark):
    rows = [(f"h{i}.example", f"/{'shop' if i % 2 else 'docs'}/{i}", "block" if i % 2 else "allow") for i in range(200)]
    model = url_filter.fit_url_model(spark.createDataFrame(rows, "host string, path string, verdict string"))
    new = spark.createDataFrame([("new.example", "/shop/x"), ("new.example", "/docs/x")], "host string, path string")
    shop, paper = [r[0] for r in new.select(url_filter.block_probability(model, F.col("host"), F.col("path"))).collect()]
    assert shop > 0.5 > paper


def test_url_training_rows_are_different_addresses(spark):
    rows = [(f"h{i % 2}.example", f"/{'shop' if i % 2 else 'docs'}/{i}", "block" if i % 2 else "allow") for i in range(60)]
    often = min(rows[1::2], key=lambda r: spark.range(1).select(F.xxhash64(F.lit(r[0]), F.lit(r[1]))).first()[0])
    labelled = spark.createDataFrame(rows, "host string, path string, verdict string")
    copies = spark.createDataFrame([often], labelled.schema).join(spark.range(2 * url_filter.ADDRESSES_PER_VERDICT)).drop("id")
    assert url_filter.fit_url_model(labelled.union(copies)).weights == pytest.approx(url_filter.fit_url_model(labelled).weights, abs=1e-6)


def test_secrets_and_copied_examples(spark):
    # Made-up credentials.
    live, copied = "eyJabcdefgh1.abcdefghi2.abcdefghi3", "eyJabcdefgh9.abcdefghi9.abcdefghi9"
    texts = [f"é password: hunter22 {live}", "token: a1 secret=token=abcdef", "AKIA" + "Z" * 16, "f" * 24 + "g" + "0" * 23, None, *[copied] * 6]
    rows = [(i, t, f"src{i}") for i, t in enumerate(texts)]
    found = {r["doc_id"]: [tuple(s) for s in r["found"]] for r in secret_scan.scan_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert found[0] == [(2, 20, "assign", True), (21, 21 + len(live), "web_token", False)]
    assert found[1] == [(10, 29, "assign", True)] and found[2] == [(0, 20, "access", True)] and found[3] == [(0, 24, "hex", True)]
    assert all(found[i] == [] for i in range(4, 11))


def test_examples_in_many_repositories_of_few_owners_are_copied(spark):
    # Made-up credentials.
    copied, live = "eyJabcdefgh9.abcdefghi9.abcdefghi9", "eyJabcdefgh1.abcdefghi2.abcdefghi3"
    rows = [(i, copied, f"src{i % 2}") for i in range(400)] + [(400 + i, live, "src0") for i in range(3)]
    found = secret_scan.scan_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert values(found.where("n_live > 0"), "doc_id", "held") == [(i, [(1, 3)]) for i in (400, 401, 402)]


def test_masking_keeps_everything_else(spark):
    rows = [(1, "a password: hunter22 b " + "0" * 30 + " c", "s", 0), (2, "clean", "s", 0), (3, None, None, 0), (4, "token=" + "a" * 30, "s", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, at long")
    masked = secret_scan.mask_secrets(docs)
    assert masked.columns == docs.columns
    assert values(masked, "doc_id", "text") == [(1, "a [secret] b [secret] c"), (2, "clean"), (3, None), (4, "[secret]")]


def test_masking_of_rows_that_share_an_id_or_have_none(spark):
    # Made-up credentials.
    texts = ["password: hunter22 and more", "clean text of the same length", "so is token: abcdef12 this"]
    want = ["[secret] and more", texts[1], "so is [secret] this"]
    docs = spark.createDataFrame([(i, t, "s") for i in (None, 7) for t in texts], "doc_id long, text string, source string")
    assert values(secret_scan.mask_secrets(docs), "doc_id", "text") == sorted([(i, t) for i in (None, 7) for t in want], key=repr)


def test_neighbours_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 100)
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.normal(size=16)]) for i in range(600)]
    rows += [(i, rows[40][1]) for i in range(600, 660)]  # one vector many times
    odd = [(1000, None), (1020, [0.0] * 16), (1040, [float("nan")] * 16), (1060, [1.0, None] * 8)]
    found = defaultdict(list)
    for r in neighbours.nearest_neighbours(spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, k=10).orderBy("rank").collect():
        found[r["query_id"]].append((r["vec_id"], r["score"]))
    ids, x = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    hits = 0
    for q in ids[ids % 20 == 0]:
        scores = (x * x[np.flatnonzero(ids == q)[0]]).sum(1)
        best = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:10]
        hits += len({int(ids[i]) for i in best} & {i for i, _ in found[int(q)]})
        assert len(found[int(q)]) == 10 and all(abs(s - scores[np.flatnonzero(ids == i)[0]]) < 1e-9 for i, s in found[int(q)])
    assert set(found) == {int(q) for q in ids if q % 20 == 0} and hits >= 0.9 * 10 * len(found)


def test_a_query_visits_only_cells_that_may_hold_a_better_one():
    rng = np.random.default_rng(13)
    centres = rng.normal(size=(16, 12))
    centres *= 30 / np.sqrt((centres**2).sum(1, keepdims=True))
    x = np.repeat(centres, 100, 0) + 0.1 * rng.normal(size=(1600, 12))
    longest = np.sqrt((x**2).sum(1).max())
    points = neighbours.project(x, longest)
    cells = neighbours.Cells.fit(points, 16)
    home = cells.find(points)
    assert (cells.low[home] <= points).all() and (points <= cells.high[home]).all() and np.bincount(home).min() >= 50
    queries, scale = neighbours.project_queries(x[::20], longest)
    kth = np.sort(x[::20] @ x.T, 1)[:, -10]
    near = cells.gaps(queries) <= (neighbours.chi_square_quantile(0.999) * (2 * longest**2 - 2 * scale * kth))[:, None]
    assert near.mean() < 0.3


def test_neighbours_of_whole_number_vectors_tie_by_id(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 200)
    x = np.random.default_rng(10).integers(-2, 3, (900, 4))
    table = spark.createDataFrame([(i, [float(c) for c in v]) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = defaultdict(list)
    for r in neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=10).orderBy("rank").collect():
        got[r["query_id"]].append(r["vec_id"])
    some, ids = x.any(1), np.arange(len(x))
    want = {q: [int(i) for i in np.lexsort((ids, -(x @ x[q]))) if i != q and some[i]][:10] for q in range(0, 900, 20) if some[q]}
    assert got == want


def test_long_pieces_take_the_same_merges():
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    bpe = byte_bpe.ByteBpe(byte_bpe.read_ranks(ranks))
    rng = np.random.default_rng(11)
    for letters in ("ab", "etaoin", "the ing"):
        piece = "".join(rng.choice(list(letters), 3000))
        ids, _ = bpe.encode([piece.replace(" ", "")])
        assert bpe.merge_queued(piece.replace(" ", "").encode()) == ids.tolist()


def test_long_texts_take_time_in_proportion(spark):
    """Made-up texts whose time once grew with the square of their length; each would take minutes then."""
    word, tokens, path = "etaoinshrdlu" * 20_000, "eyJhbGciOiJIUzI1NiJ9" * 40_000, "/abc" * 50_000
    secrets = "token: " + " token: ".join(f"abcdef{i}" for i in range(60_000))
    docs = spark.createDataFrame([(1, word, "s"), (2, tokens, "s"), (3, secrets, "s")], "doc_id long, text string, source string")
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    decoded = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks)
    assert {r["doc_id"]: bytes(r["decoded"]) for r in decoded.collect()}[1] == word.encode()
    masked = {r["doc_id"]: r["text"] for r in secret_scan.mask_secrets(docs).collect()}
    assert masked[1] == word and masked[3] == " ".join(["[secret]"] * 60_000)
    pages = spark.createDataFrame([(1, "http://a.example" + path)], "page_id long, url string")
    assert url_filter.filter_urls(pages, [url_filter.Rule("allow", "example/")]).first()["verdict"] == "allow"


def made_up_docs(spark, n=400):
    """Texts of random syllables of four languages; some of them hold an insult, inflected at random."""
    rng = np.random.default_rng(4)
    parts = {"en": "the ing tion wh sh ou th".split(), "de": "sch ung keit ein ü ä ß".split(), "fr": "eau eux oi ç é è qu".split(), "es": "ción ado ñ os ll í ue".split()}
    rows, labels = [], []
    for i in range(n):
        lang = list(parts)[i % 4]
        words = ["".join(rng.choice(parts[lang], int(rng.integers(1, 4)))) for _ in range(int(rng.integers(5, 80)))]
        toxic = int(rng.random() < 0.3)
        if toxic:
            words[int(rng.integers(0, len(words)))] = "blorf" + str(rng.choice(parts[lang]))
        rows.append((i, " ".join(words), lang))
        labels.append((i, toxic))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string"), spark.createDataFrame(labels, "doc_id long, toxic int")


def test_language_of_held_out_texts(spark, docs):
    known, _ = made_up_docs(spark)
    model = language_id.fit(known, F.col("doc_id") < 300)
    right = language_id.identify_languages(known.where("doc_id >= 300"), model).join(known, "doc_id").where("lang = lang_pred").count()
    assert right >= 95
    odd = {r["doc_id"]: r["lang_pred"] for r in language_id.identify_languages(docs, model).collect()}
    assert [i for i, lang in odd.items() if lang == "und"] == [0, 1, 2]
    assert language_id.keep_identified(docs, model).count() == len(ODD) + 1 - 3
    assert language_id.fit(known.where("false"), F.lit(True)) is None


def test_missing_languages_are_filled_in(spark):
    known, _ = made_up_docs(spark)
    model = language_id.fit(known, F.lit(True))
    missing = known.withColumn("lang", F.when(F.col("doc_id") % 2 == 0, F.col("lang")))
    kept = language_id.keep_identified(missing, model)
    assert kept.columns == known.columns and kept.join(known, ["doc_id", "text", "lang"]).count() >= 395


def test_texts_with_letters_stay_without_a_model(spark, docs):
    assert language_id.keep_identified(docs, None).count() == len(ODD) + 1 - 3
    undetermined = language_id.LanguageModel(["some words", "other words"], ["und", "und"])
    assert language_id.keep_identified(docs, undetermined).count() == len(ODD) + 1 - 3


def test_training_rows_fill_up_with_long_texts_and_counts_an_id_once(spark):
    rows = [(i, "x" * (5 if i % 10 == 0 else 50 + i), "mixed") for i in range(100)]
    rows += [(100 + i, "y" * (30 + i), "long") for i in range(20)] + [(200, "z" * 5, "same")] * 50 + [(201, "z", "same"), (202, " ", "same"), (203, None, "same")]
    docs = spark.createDataFrame(rows, "doc long, text string, label string")
    want = [*range(0, 100, 10), *range(100, 106), 200, 201]  # 30 + ... + 35 characters are no more than 10 times 20
    for rows in (
        subwords.training_rows(docs, 10, 20, r"\p{L}"),
        subwords.training_rows(docs.drop("label"), 10, 20, r"\p{L}", docs.select("doc", "label")),
    ):
        assert [r.doc for r in rows] == want


def test_toxicity_of_held_out_texts(spark, docs):
    known, labels = made_up_docs(spark)
    model = toxicity.fit(known, labels, F.col("doc_id") < 300)
    judged = toxicity.score_toxicity(known.where("doc_id >= 300"), model).join(labels, "doc_id")
    assert judged.where("predicted = toxic").count() >= 92
    odd = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, model).collect()}
    assert odd[0] == odd[1] == odd[2] == 0 and all(0 <= s <= 1 for s in odd.values())


def test_toxicity_fit_holds_little_for_each_word():
    rng = np.random.default_rng(5)
    known = ["".join(w) for w in rng.choice(list("abcdefgh"), (3000, 6))]
    texts = [" ".join(rng.choice(known, 2000)) for _ in range(200)]
    tracemalloc.start()
    try:
        toxicity.ToxicityModel(texts, [0, 1] * 100)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert most < 170 * 200 * 2000


def test_pieces_equal_the_library_and_fill_sequences(spark, docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    pieces = packing.tokenize_pieces(docs, path, 512)
    rows = packing.pack(pieces, ["doc_id", "piece"], 512).collect()
    sequences, whole = defaultdict(list), defaultdict(dict)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        whole[r["doc_id"]][r["start"]] = np.frombuffer(r["ids"], "<u4").tolist()
        assert r["start"] == 512 * r["piece"] and r["length"] == len(r["ids"]) // 4
    for i, text in enumerate(ODD):
        assert sum((ids for _, ids in sorted(whole[i].items())), []) == [*library.encode(text or "", add_special_tokens=False).ids, 1]
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))] and sum(n for _, n in places) <= 512
    assert len(sequences) == -(-sum(r["length"] for r in rows) // 512)


def test_words_in_use_stay_known(monkeypatch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, encode, split = Tokenizer.from_file(path), packing.Parts.encode, []
    monkeypatch.setattr(packing, "KNOWN_WORDS", 100)
    monkeypatch.setattr(packing.Parts, "encode", lambda parts, text: split.append(text) or encode(parts, text))
    tokenizer = packing.WordTokenizer(library.to_str())
    rng = np.random.default_rng(5)
    for _ in range(20):  # made-up words, most of them new in each text
        text = " ".join(["3.5", "(Été)", *("".join(w) for w in rng.choice(list("abcdeéßжA,'"), (60, 6)))])
        assert np.frombuffer(tokenizer.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    assert split.count("3.5") == 1


def test_exact_duplicates_against_a_recount(spark):
    rng = np.random.default_rng(5)
    texts = [None if rng.random() < 0.05 else " " * int(rng.integers(0, 3)) + "x" * int(rng.integers(0, 12)) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), i))
    want = [(i, min(g)[1], len(g), i == min(g)[1], hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for _, i in g]
    for known in (F.col("doc_id") < 100, F.lit(True), F.lit(False)):
        got = exact_dedup.find_exact_duplicates(docs, known)
        assert values(got, "doc_id", "keep_id", "group_size", "kept", "text_sha256") == sorted(want, key=repr)
        assert exact_dedup.drop_exact_duplicates(docs, known).count() == len(groups)


def test_new_documents_are_dealt_out_without_a_history(spark):
    few, many = spark.range(3), spark.range(5 * exact_dedup.BUCKET_DIGESTS)
    assert [exact_dedup.bucket_count(*sides) for sides in ((few, many), (many, few), (few.where("false"), few))] == [5, 5, 1]


def test_repeated_rows_and_ids_lose_no_text(spark):
    rows = [(1, "a b"), (1, "a b"), (2, "ab"), (3, "c"), (3, "ab"), (None, "d"), (None, "ab"), (None, None), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for known in (F.col("doc_id") < 3, F.lit(False)):
        kept = exact_dedup.drop_exact_duplicates(docs, known)
        assert values(kept, "doc_id", "text") == sorted([(1, "a b"), (3, "c"), (None, "d"), (4, "")], key=repr)
    kept = {r["text"] for r in simhash.drop_near_duplicates(docs).collect()}
    assert {"a b", "c", "d"} <= kept


def test_perfect_hash_numbers_every_digest_once():
    digests = np.frombuffer(b"".join(hashlib.sha256(str(i).encode()).digest() for i in range(3000)), "<u8").reshape(-1, 4)
    assert sorted(exact_dedup.PerfectHash(digests).slots(digests)) == list(range(3000))


def test_empty_tables_stay_empty(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string, source string, toxic int, embedding array<float>, vec_id long, url string, page_id long")
    ranks, words = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_multi_50k.tiktoken", "word_bpe_49k.json"))
    for df in (
        license_scan.scan_licenses(none), byte_bpe.decode(byte_bpe.encode(none, ranks), ranks), simhash.near_duplicates(none),
        url_filter.filter_urls(none, [url_filter.Rule("allow", "org/")]), secret_scan.scan_secrets(none),
        neighbours.nearest_neighbours(none, F.lit(True)), toxicity.score_toxicity(none, toxicity.fit(none, none, F.lit(True))),
        packing.pack(packing.tokenize_pieces(none, words), ["doc_id"]), language_id.identify_languages(none, language_id.fit(none, F.lit(True))),
        exact_dedup.find_exact_duplicates(none, F.lit(True)),
    ):
        assert df.count() == 0
