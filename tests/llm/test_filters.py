"""The filter audit against counting document by document."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from carespark.llm import filters

COLUMNS = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost",
           "toxic_lost", "shapley"]


def plain_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return (len(words), len(set(words)), len(re.findall("[A-Z]", text)), len(text), len(re.findall(r"[#$%&*|]", text)))


def one_by_one(docs: list[tuple], labels: dict) -> set[tuple]:
    """Applies every order of the filters to the documents one after another."""
    first, failed = {}, []
    for key, text, part in docs:
        first[text or ""] = min(first.get(text or "", key), key)
    for key, text, part in docs:
        words, distinct, capitals, points, symbols = plain_counts(text)
        failed.append((part or "", labels.get(key, (0, 0)), {
            "A": words < 50, "B": 100 * distinct < 65 * words, "C": 100 * capitals > 5 * points,
            "D": symbols > 0, "E": key > first[text or ""]}))
    rows, removals = {}, Counter()
    for order in map("".join, permutations("ABCDE")):
        for part in {x[0] for x in failed}:
            left = [x for x in failed if x[0] == part]
            gone: list = []
            for step, name in enumerate(order, 1):
                out = [x for x in left if x[2][name]]
                redundant = sum(x[2][name] for x in gone)
                left, gone = [x for x in left if not x[2][name]], gone + out
                removals[part, name] += len(out)
                rows[part, order, step] = (
                    len(left), len(out), redundant,
                    sum(x[2][name] and sum(x[2].values()) == 1 for x in failed if x[0] == part),
                    sum(x[1][0] == 1 for x in out), sum(x[1][1] == 1 for x in out))
    return {(*key, *found, removals[key[0], key[1][key[2] - 1]]) for key, found in rows.items()}


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="aB #|\t\n\x1c é€😀", max_size=12)), max_size=6))
def test_counts_equal_regular_expressions(texts):
    found = filters.count_texts(pa.array(texts, pa.string()))
    assert list(zip(*(x.tolist() for x in found[:5]))) == [plain_counts(x) for x in texts]
    assert len(set(found.digests)) == len({x or "" for x in texts})


def test_every_order_equals_filtering_one_by_one(spark):
    words = [f"w{i}" for i in range(60)]
    good, capitals, repeated = " ".join(words), " ".join(words).upper(), "again and " * 40
    docs = [(1, good, "a"), (2, good, "a"), (3, good, None), (4, "short", ""), (5, None, "a"), (6, "", "b"),
            (7, capitals, "b"), (8, repeated, "b"), (9, good + " 5%", "a"), (10, repeated + "#", None),
            (11, "short", "b"), (12, "x" * 70_000 + " " + good, "b")]
    labels = [(2, 1, 0), (3, 1, 1), (4, 0, 1), (9, 1, None), (77, 1, 1)]
    table = spark.createDataFrame(docs, "doc_id bigint, text string, source string").repartition(3)
    marks = spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")
    found = filters.filter_interactions(table, marks).select(COLUMNS)
    assert {tuple(x) for x in found.collect()} == one_by_one(docs, {k: (q, t) for k, q, t in labels})
    assert filters.filter_interactions(table.limit(0), marks).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_documents_of_a_folder(spark, folder):
    from carespark.llm.queries import filter_interactions
    from tests.conftest import data_dir
    root = data_dir(folder)
    docs = [tuple(x) for x in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "source").collect()]
    labels = {x.doc_id: (x.quality, x.toxic) for x in spark.read.parquet(f"{root}/labels.parquet").collect()}
    found = {tuple(x) for x in filter_interactions(spark, root).select(COLUMNS).collect()}
    assert found == one_by_one(docs, labels)
