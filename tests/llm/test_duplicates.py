"""Near-duplicate texts, repeated passages and close vectors against brute force.

All texts and vectors are made up for the tests.
"""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from carespark.llm import links, repeats, simhash, vectors, wordhash

DOCS = "doc_id bigint, text string, fingerprint string, n_words int"


def _groups(pairs: list[tuple[int, int]], ids: list[int]) -> dict[int, int]:
    """The smallest id reachable from each, by repeated relabelling."""
    label = {i: i for i in ids}
    while True:
        before = dict(label)
        for a, b in pairs:
            label[a] = label[b] = min(label[a], label[b])
        if label == before:
            return label


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    rng = random.Random(4)
    words = ["river", "stone", "Cloud", "lamp", "to", "the", "a", "winter,", "road", "salt"]
    rows = [(i, " ".join(rng.choices(words, k=rng.randint(1, 60)))) for i in range(60)]
    long = " ".join(rng.choices(words, k=3000))
    rows += [(100, None), (101, ""), (102, " \t\n"), (103, long), (104, long.replace("lamp", "lamps", 1)),
             (105, long), (106, rows[3][1] + " " + rows[4][1]), (7, rows[7][1]), (None, rows[8][1])]
    return [(i, t, "other", 5) for i, t in rows]


def test_components(spark):
    pairs = [(i, i + 1) for i in range(1, 40)] + [(50, 60), (60, 55), (70, 70), (90, 3)]
    df = spark.createDataFrame(pairs, "a bigint, b bigint").repartition(7)
    got = {r.node: r.component for r in links.components(df).collect()}
    apart = [p for p in pairs if p[0] != p[1]]
    want = _groups(apart, sorted({x for p in apart for x in p}))
    assert got == want
    assert links.components(df.limit(0)).count() == 0


@pytest.mark.parametrize("crowd", [1, 128])
def test_all_close_fingerprints_are_connected(spark, crowd):
    rng = random.Random(1)
    base = [rng.getrandbits(63) for _ in range(30)]
    prints = sorted({b ^ f for b in base for f in [0] + [
        (1 << rng.randrange(63)) | (1 << rng.randrange(63)) for _ in range(12)]})
    found = simhash.near_links(spark.createDataFrame([(p,) for p in prints], "f bigint"), 2, crowd).collect()
    pairs = [(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 2]
    assert all((r.a ^ r.b).bit_count() <= 2 for r in found)
    assert _groups([tuple(r) for r in found], prints) == _groups(pairs, prints)


def test_near_duplicate_documents(spark, texts):
    df = spark.createDataFrame(texts, DOCS)
    got = [(r.doc_id, r.fingerprint, r.component_id) for r in simhash.near_duplicates(df).collect()]
    assert len(got) == len(texts)
    prints = {f for _, f, _ in got}
    label = _groups([(a, b) for a in prints for b in prints if (a ^ b) & (2**64 - 1) and
                     ((a ^ b) & (2**64 - 1)).bit_count() <= 2], sorted(prints))
    lowest = {}
    for i, f, _ in got:
        if i is not None:
            lowest[label[f]] = min(i, lowest.get(label[f], i))
    assert all(c == lowest[label[f]] for _, f, c in got)
    by_id = {i: (f, c) for i, f, c in got}
    assert by_id[100] == by_id[101] == by_id[102] == (0, 100) and by_id[105][1] == 103
    kept = simhash.drop_near_duplicates(df)
    assert kept.columns == df.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter(
        {i for i, _, c in got if i == c} | {i for i, _, _ in got if i is None})
    assert simhash.near_duplicates(df.limit(0)).count() == 0


def test_words_of_repeated_passages_go(spark, texts):
    width = 6
    got = repeats.remove_repeats(spark.createDataFrame(texts, DOCS), width=width, groups=5).collect()
    rows = [(i, t, (t or "").encode().split()) for i, t, *_ in texts]
    seen = Counter(tuple(w[k:k + width]) for _, _, w in rows for k in range(len(w) - width + 1))
    want = Counter()
    for i, text, words in rows:
        gone = {k + j for k in range(len(words) - width + 1) if seen[tuple(words[k:k + width])] > 1
                for j in range(width)}
        kept = None if text is None else b" ".join(w for k, w in enumerate(words) if k not in gone)
        want[i, kept, len(words), len(gone)] += 1
    assert Counter((r.doc_id, None if r.text is None else b" ".join(r.text.encode().split()),
                    r.n_words, r.n_removed) for r in got) == want
    untouched = {r.doc_id: r.text for r in got if r.n_removed == 0}
    assert untouched[102] == " \t\n"
    empty = repeats.remove_repeats(spark.createDataFrame([], DOCS))
    assert empty.columns == ["doc_id", "text", "fingerprint", "n_words", "n_removed"] and empty.count() == 0


def test_repeats_whose_short_hash_is_shared(spark):
    words = [f"w{i}" for i in range(400_000)]
    hashes = wordhash.windows(wordhash.word_hashes(wordhash.split(pa.array([" ".join(words)]))), 1)
    short = hashes >> np.uint64(31)
    order = np.argsort(short)
    at = np.flatnonzero(np.diff(short[order]) == 0)[0]
    first, second = words[order[at]], words[order[at + 1]]
    df = spark.createDataFrame([(1, f"{first} a {second} b c {second} b d", "", 8)], DOCS)
    row = repeats.remove_repeats(df, width=2, groups=1).first()
    assert row.text.split() == [first, "a", "c", "d"] and row.n_removed == 4


def test_close_vectors(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 16))
    rows = [(int(i), (centres[i % 40] + rng.normal(size=16) * 0.05).tolist(), "x") for i in range(150)]
    rows += [(200, None, ""), (201, [0.0] * 16, ""), (202, [float("nan")] * 16, ""), (203, [None] * 16, ""),
             (204, [], ""), (205, rows[5][1], ""), (206, [float("inf")] + [1.0] * 15, "")]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, component string")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vectors.near_vectors(df).collect()}
    unit = {i: np.float32(v).astype(float) for i, v, _ in rows[:150] + [rows[155]]}
    unit = {i: v / np.linalg.norm(v) for i, v in unit.items()}
    pairs = [(a, b) for a in unit for b in unit if a < b and unit[a] @ unit[b] >= 0.9]
    label = _groups(pairs, [i for i, *_ in rows])
    degree = Counter(x for p in pairs for x in p)
    assert got == {i: (degree[i], label[i], label[i] == i) for i, *_ in rows}
    assert vectors.near_vectors(df.limit(0)).count() == 0


def test_lone_pairs_are_found_among_many_vectors(spark):
    rng = np.random.default_rng(8)
    one, turn, others = (rng.normal(size=(n, 64)) for n in (4000, 4000, 32_000))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    turn -= (turn * one).sum(axis=1, keepdims=True) * one
    turn /= np.linalg.norm(turn, axis=1, keepdims=True)
    rows = np.concatenate([one, 0.901 * one + np.sqrt(1 - 0.901 ** 2) * turn, others, others[:1].repeat(50, axis=0)])
    table = pa.table({"vec_id": np.arange(len(rows)), "embedding": list(rows.astype(np.float32))})
    got = vectors.near_vectors(spark.createDataFrame(table)).toPandas().sort_values("vec_id")
    links, group = got["n_links"].to_numpy(), got["component_id"].to_numpy()
    found = group[4000:8000] == np.arange(4000)
    assert found.mean() >= 0.997 and (links[:8000] == np.tile(found, 2)).all()
    assert links[8000] == 50 and (links[8001:40_000] == 0).all()
    assert (links[40_000:] == 50).all() and (group[40_000:] == 8000).all()
