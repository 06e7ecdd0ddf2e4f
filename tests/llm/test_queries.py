"""The queries over a folder of corpus tables: their digests and columns against plain recounts of the same tables."""

from __future__ import annotations

import hashlib
import os
import re
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
import xxhash
from support import data_dir, duckdb_rows

from accesslens.llm import byte_bpe, queries

FOLDER = "sf0.001"
WORD = r"[^\x20\x09-\x0D]+"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts():
    return {i: t or "" for i, t in duckdb_rows(data_dir(FOLDER), "SELECT doc_id, text FROM documents")}


def rows(df) -> dict:
    found = {r[0]: r.asDict() for r in df.collect()}
    assert len(found) == df.count()
    return found


def test_licence_phrases(spark, texts):
    phrases = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    got = rows(queries.license_scans(spark, data_dir(FOLDER)))
    for i, text in texts.items():
        lower = text.translate({c: c + 32 for c in range(65, 91)})
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = [(at, label) for p, label in phrases.items() for at in range(len(words)) if words[at : at + len(p.split())] == p.split()]
        starts, labels = [at for at, _ in places], sorted({label for _, label in places})
        want = (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(labels))
        assert tuple(got[i][c] for c in ("n_words", "n_base", "first_word", "last_word", "base_labels")) == want
        assert set(labels) <= set(got[i]["labels"].split(",")) and 0 <= got[i]["score"] <= 1


def test_token_digests(spark, texts):
    import tiktoken

    ranks = dict(byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")))
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = rows(queries.byte_bpe_round_trip(spark, data_dir(FOLDER)))
    for i, text in texts.items():
        ids = library.encode_ordinary(text)
        assert tuple(got[i].values())[1:] == (len(ids), sha(",".join(map(str, ids))), sha(text))


def test_fingerprints_and_groups(spark, texts):
    prints = {}
    for i, text in texts.items():
        words = re.findall(WORD, text.translate({c: c + 32 for c in range(65, 91)}))
        size = min(3, len(words))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[k : k + size]).encode(), 42) for k in range(len(words) - size + 1)] if words else []
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    root = {i: i for i in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in prints:
        for b in prints:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= 3:
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    got = rows(queries.simhash_near_duplicates(spark, data_dir(FOLDER)))
    assert {i: (r["fingerprint"], r["component_id"]) for i, r in got.items()} == {i: (f"{p:016x}", find(i)) for i, p in prints.items()}


def test_secret_spans(spark, texts):
    kinds = (
        ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20), ("hex", re.compile("[0-9a-f]+"), 0, 24),
    )
    got = rows(queries.secret_scans(spark, data_dir(FOLDER)))
    for i, text in texts.items():
        spans = [(m.start(), k, m.end()) for k, (_, p, group, least) in enumerate(kinds) for m in p.finditer(text) if len(m[group]) >= least]
        listed = ",".join(f"{kinds[k][0]}:{a}:{b}" for a, k, b in sorted(spans))
        counts = tuple(sum(k == kind for _, k, _ in spans) for kind in range(3))
        assert tuple(got[i][c] for c in ("n_assign", "n_access", "n_hex", "base_sha256")) == (*counts, sha(listed))
        assert set(filter(None, listed.split(","))) <= set(got[i]["spans"].split(","))


def test_packed_pieces(spark, texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    places, got = defaultdict(list), defaultdict(dict)
    for r in queries.packed_sequences(spark, data_dir(FOLDER)).collect():
        got[r.doc_id][r.piece] = (r.start, r.length, r.ids_crc32)
        places[r.sequence_id].append((r.offset, r.length))
    for i, text in texts.items():
        ids = np.array([*library.encode(text, add_special_tokens=False).ids, 1], "<u4")
        assert got[i] == {n: (at, len(ids[at : at + 4096]), crc32(ids[at : at + 4096].tobytes())) for n, at in enumerate(range(0, len(ids), 4096))}
    for own in places.values():
        ends = np.cumsum([0, *(n for _, n in sorted(own))])
        assert [at for at, _ in sorted(own)] == ends[:-1].tolist() and ends[-1] <= 4096


def test_copies(spark, texts):
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[re.sub(r"[\x20\x09-\x0D]", "", text)].append((-len(text), i))
    got = rows(queries.exact_duplicates(spark, data_dir(FOLDER)))
    want = {i: (min(g)[1], len(g), i == min(g)[1], sha(t)) for t, g in groups.items() for _, i in g}
    assert {i: tuple(r[c] for c in ("keep_id", "group_size", "kept", "text_sha256")) for i, r in got.items()} == want


def test_held_out_accuracy(spark):
    folder = data_dir("sf0.01")
    known = dict(duckdb_rows(folder, "SELECT doc_id, lang FROM documents WHERE lang IS NOT NULL AND text IS NOT NULL"))
    languages = [r.lang_pred == known[r.doc_id] for r in queries.document_languages(spark, folder).collect() if r.held_out and r.doc_id in known]
    assert np.mean(languages) >= 0.97 and len(languages) > 100
    toxic = dict(duckdb_rows(folder, "SELECT doc_id, toxic FROM labels WHERE toxic IS NOT NULL"))
    judged = [(toxic[r.doc_id], r.predicted) for r in queries.toxicity_scores(spark, folder).collect() if r.held_out and r.doc_id in toxic]
    assert np.mean([a == b for a, b in judged]) >= 0.9 and sum(a & b for a, b in judged) >= 3
