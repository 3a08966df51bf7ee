"""Secret scans: patterns, the tagging model and its decoding.  All secrets here are made up for the test."""

from __future__ import annotations

import itertools
import random
import re
import string

import numpy as np
import pyarrow as pa
import pytest

from carespark.llm import secrets

PLAIN = "the report of may 2021 says call 555-123-4567 or write to ann.lee@example.org about item 48213 and more".split()


def made_up_secret(pick: random.Random) -> str:
    drawn = pick.choices(string.ascii_letters + string.digits, k=26) + pick.choices(string.digits, k=3)
    return "".join(pick.sample(drawn, len(drawn)))


def corpus(pick: random.Random, count: int) -> list[tuple[int, str]]:
    rows = []
    for key in range(count):
        words = pick.choices(PLAIN, k=80)
        if key % 3 == 0:
            words[40] = pick.choice(['token = "{}"', "password={}", "API_KEY: {}"]).format(
                "".join(pick.choices("0123456789abcdef", k=pick.choice([18, 40]))))
        rows.append((key, " ".join(words)))
    return rows


def test_patterns_on_odd_texts():
    found = lambda text: [(kind, start, end) for start, _, kind, end, _ in secrets.pattern_spans(text)]
    assert found("é PassWord :  'abcdef' x") == [("assign", 2, 21)]
    assert found("token=abcde token=token=abc") == [("assign", 12, 27)]
    assert found("apikey=" + "a1" * 12) == [("assign", 0, 31), ("hex", 7, 31)]
    assert found("AKIA" + "Z" * 15) == [] and found("AKIA" + "Z" * 16) == [("access", 0, 20)]
    assert found("f" * 23) == [] and found("xf" + "0" * 30 + "g") == [("hex", 1, 32)]
    assert found("ſecret=abcdefg") == []  # a long s is no ASCII letter


@pytest.mark.parametrize("seed", range(5))
def test_decoding_finds_the_best_of_all_taggings(seed):
    rng = np.random.default_rng(seed)
    steps = rng.normal(0, 1, (3, 3))
    first = np.array([0, 0, 5, 6, 12])
    scores = rng.normal(0, 1, (12, 3)) + [2, 0, 0]
    found = secrets.best_tags(scores, steps, first)
    for i, j in zip(first, first[1:]):
        def value(tags):
            whole = (0, *tags, 0)
            return sum(steps[a, b] for a, b in zip(whole, whole[1:])) + sum(scores[i + t, k] for t, k in enumerate(tags))
        if j > i:
            best = max(itertools.product(range(3), repeat=j - i), key=value)
            assert value(found[i:j]) == pytest.approx(value(best))


def test_expectations_sum_over_all_taggings():
    rng = np.random.default_rng(1)
    steps, scores = rng.normal(0, 1, (3, 3)), rng.normal(0, 1, (2, 4, 3))
    tag, pairs, total = secrets.expected(scores, steps)
    wanted, wanted_pairs = np.zeros((2, 4, 3)), np.zeros((3, 3))
    for n in range(2):
        weights = {}
        for tags in itertools.product(range(3), repeat=4):
            whole = (0, *tags, 0)
            weights[tags] = np.exp(sum(steps[a, b] for a, b in zip(whole, whole[1:]))
                                   + sum(scores[n, t, k] for t, k in enumerate(tags)))
        assert total[n] == pytest.approx(np.log(sum(weights.values())))
        for tags, weight in weights.items():
            share = weight / sum(weights.values())
            for t, k in enumerate(tags):
                wanted[n, t, k] += share
            for a, b in zip((0, *tags), (*tags, 0)):
                wanted_pairs[a, b] += share
    assert np.allclose(tag, wanted) and np.allclose(pairs, wanted_pairs)


def test_model_finds_secrets_without_a_pattern(spark):
    pick = random.Random(5)
    docs = spark.createDataFrame(corpus(pick, 600), "doc_id bigint, text string")
    model = secrets.fit_secret_model(docs)
    hidden = [(key, made_up_secret(pick)) for key in range(50)]
    rows = [(key, f"{' '.join(pick.choices(PLAIN, k=20))} é {secret}, {' '.join(pick.choices(PLAIN, k=20))}")
            for key, secret in hidden] + [(key + 100, " ".join(pick.choices(PLAIN, k=60))) for key in range(200)]
    rows += [(-1, None), (-2, ""), (-2, ""), (-3, "word " * 300_000)]
    found = secrets.find_secrets(spark.createDataFrame(rows, "doc_id bigint, text string"), model).collect()
    assert len(found) == len(rows)
    texts, spans = dict(rows), {x.doc_id: x.secrets for x in found}
    caught = sum([texts[key][s.start:s.end] for s in spans[key]] == [secret] for key, secret in hidden)
    wrong = sum(bool(s) for key, s in spans.items() if key >= 100 or key < 0)
    assert caught >= 45 and wrong <= 4


def test_no_pattern_in_the_corpus_means_no_model(spark):
    docs = spark.createDataFrame([(1, "plain words"), (2, None)], "doc_id bigint, text string")
    assert secrets.fit_secret_model(docs) is None and secrets.fit_secret_model(docs.limit(0)) is None
    assert [x.secrets for x in secrets.find_secrets(docs, None).collect()] == [[], []]


def test_document_digests(spark, medium):
    from hashlib import sha256

    from carespark.llm.queries import document_secrets
    rows = {x.doc_id: x for x in document_secrets(spark, medium).collect()}
    for doc in spark.read.parquet(f"{medium}/documents.parquet").collect():
        text, spans = doc.text or "", []
        for at, (kind, pattern, least) in enumerate((
                ("assign", r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
                ("access", "(AKIA[A-Z0-9]+)", 20), ("hex", "([0-9a-f]+)", 24))):
            spans += [(m.start(), at, kind, m.end()) for m in re.finditer(pattern, text) if len(m[1]) >= least]
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans))
        row = rows.pop(doc.doc_id)
        assert row.base_sha256 == sha256(listed.encode()).hexdigest()
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(
            sum(x[1] == at for x in spans) for at in range(3))
        assert ",".join(x for x in row.spans.split(",") if not x.startswith("model")) == listed
    assert not rows
