"""Mined phrases against counting every phrase of every text."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from carespark.llm import phrasebook
from tests.conftest import data_dir


def count_all(docs, least: int, longest: int, top: int) -> list[tuple]:
    counts, words = {}, Counter()
    for text, lang in docs:
        lang = "und" if lang is None else lang
        found = counts.setdefault(lang, Counter())
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\v\f\r]", lowered):
            piece = re.findall("[^ \t]+", piece)
            words[lang] += len(piece)
            for size in range(1, longest + 1):
                found.update(tuple(piece[i:i + size]) for i in range(len(piece) - size + 1))
    rows = []
    for lang, found in counts.items():
        often = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        inner = set()
        for p, a in often.items():
            inner.update(p[i:j] for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                         if j - i < len(p) and found[p[i:j]] == a)
        ranked = []
        for p, a in often.items():
            if p not in inner:
                score, _, l, r = min((1000 * a * words[lang] // (found[p[:k]] * found[p[k:]]), k, found[p[:k]],
                                      found[p[k:]]) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), l, r))
        rows += [(lang, i, p.decode(), -a, l, r, words[lang], -score)
                 for i, (score, a, p, l, r) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(rows)


def test_phrases_equal_counting_all(spark):
    pick = random.Random(3)
    vocabulary = ["to", "be", "Or", "not", "é", "\x1c", "x" * 300, "the", "cat", "CAT", "of"]
    docs = [("".join(pick.choice(vocabulary) + pick.choice(["  ", " ", " ", "\t", ", ", "\r", " . "])
                     for _ in range(pick.choice([0, 1, 40, 400]))), pick.choice(["en", "fr", None, "und"]))
            for _ in range(60)]
    docs += [("san francisco bay area", "en")] * 30 + [(None, "en"), ("", None), ("...", "xx"), (" ", "yy")]
    table = spark.createDataFrame(docs, "text string, lang string").repartition(5)
    found = phrasebook.mine_phrases(table, least=12, top=25)
    assert sorted(map(tuple, found.collect())) == count_all(docs, 12, 5, 25)
    assert phrasebook.mine_phrases(table.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_documents_of_a_folder(spark, folder):
    from carespark.llm.queries import language_phrases
    root = data_dir(folder)
    docs = [tuple(x) for x in spark.read.parquet(f"{root}/documents.parquet").select("text", "lang").collect()]
    assert sorted(map(tuple, language_phrases(spark, root).collect())) == count_all(docs, 100, 5, 2000)


def test_scores_stay_exact_beyond_64_bits(spark):
    big = 4_000_000_000_000
    row = spark.createDataFrame([(big, 3 * big + 1, [big + 7], [big + 9])], "a bigint, n bigint, lefts array<bigint>, rights array<bigint>")
    assert phrasebook._scored(row).first().score == 1000 * big * (3 * big + 1) // ((big + 7) * (big + 9))
