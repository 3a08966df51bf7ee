"""Mixing, packing, fingerprints, preference pairs and the whole pipeline.

All texts and chat turns are made up for the tests.
"""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from carespark.llm import mixing, packing, phrases, preferences

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(9)
    words = {"en": "the house of stone stands by a quiet road", "de": "das haus aus stein steht an der straße"}
    rows = []
    for i in range(300):
        lang = rng.choice(["en", "de"])
        text = " ".join(rng.choices(words[lang].split(), k=rng.randint(5, 200)))
        rows.append((i, text, lang, rng.choice(["a", "a", "a", "b", "c", None]), len(text)))
    rows += [(900, None, "en", "a", None), (901, "", None, "b", 0), (902, "12 34 !", None, None, 7), rows[5]]
    return spark.createDataFrame(rows, DOCS)


def _targets(sizes: list[int]) -> list[float]:
    """Shares out what limited sources leave, again and again."""
    weights, total = [[5, 2, 1][i % 3] for i in range(len(sizes))], 1.5 * sum(sizes)
    full: set[int] = set()
    while True:
        free = [i for i in range(len(sizes)) if i not in full]
        rest = total - sum(2 * sizes[i] for i in full)
        share = {i: rest * weights[i] / sum(weights[j] for j in free) for i in free}
        over = {i for i in free if share[i] > 2 * sizes[i]}
        if not over:
            return [2 * sizes[i] if i in full else share[i] for i in range(len(sizes))]
        full |= over


@pytest.mark.parametrize("sizes", [[100, 100, 100], [10, 500, 900, 20], [0, 50], [7], [0, 0]])
def test_targets(spark, sizes):
    df = spark.createDataFrame([(f"s{i}", n) for i, n in enumerate(sizes)], "source string, size bigint")
    got = {r.source: r.target for r in mixing.source_targets(df).collect()}
    assert [got[f"s{i}"] for i in range(len(sizes))] == pytest.approx(_targets(sizes))


def test_mix_meets_its_targets(spark, docs):
    drawn = mixing.draw_copies(docs).collect()
    assert len(drawn) == docs.count() and sorted(drawn) == sorted(mixing.draw_copies(docs).collect())
    longest = max(r["size"] for r in drawn)
    for source in {r.source for r in drawn}:
        own = [r for r in drawn if r.source == source]
        assert abs(sum(r.copies * r["size"] for r in own) - own[0].target) <= 2 * longest
        assert all(0 <= r.copies <= 2 for r in own)
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in drawn)
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_packed_tokens_are_those_of_whole_texts(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    odd = [(950, "It's O'Neil's, isn't it?! naïve Straße ΣΑΣ <|endoftext|> 3.14 ...", None, None, 0),
           (951, "a b c é İx don't.stop,now ABC.", None, None, 0)]
    rows = docs.union(spark.createDataFrame(odd, DOCS))
    length = 64
    pieces = sorted(packing.pack(rows, path, length=length).collect(), key=lambda r: (r.sequence_id, r.offset))
    model, whole = Tokenizer.from_file(path), {}
    for r in rows.collect():
        whole[r.doc_id] = [*model.encode(r.text or "", add_special_tokens=False).ids, 2]
    at = {}
    for r in pieces:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert ids == whole[r.doc_id][r.start:r.start + r.length] and r.doc_tokens == len(whole[r.doc_id])
        assert r.offset == at.get(r.sequence_id, 0)
        at[r.sequence_id] = r.offset + r.length
    assert sum(at.values()) == sum(len(whole[r.doc_id]) for r in rows.collect())
    assert sorted(at) == list(range(len(at))) and all(n & (n - 1) == 0 for n in at.values())
    assert packing.pack(docs.limit(0), path).count() == 0


def test_tail_needs_no_padding():
    assert packing.tail_cuts(4096 * 3, 4096) == []
    assert packing.tail_cuts(4096 + 1029, 4096) == [4096 + 1024, 4096 + 1028, 4096 + 1029]


def test_phrases():
    assert phrases.phrase_ends("") == []
    assert phrases.phrase_ends("aababcab") == [1, 3, 6, 8]
    rng = random.Random(1)
    for _ in range(50):
        text, known, want, at = "".join(rng.choices("abc", k=80)), set(), [], 0
        while at < len(text):
            end = next((e for e in range(at + 1, len(text) + 1) if text[at:e] not in known), len(text))
            known.add(text[at:end])
            want.append(end)
            at = end
        assert phrases.phrase_ends(text) == want


def test_likeness_follows_shared_text(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(400)]
    text, other = (" ".join(rng.choices(words[i:i + 200], k=400)) for i in (0, 200))
    rows = [(1, text, text), (2, text, text[:2000] + other[:800]), (3, text, other), (4, "", None), (5, "x", "y")]
    df = phrases.with_fingerprints(spark.createDataFrame(rows, "i int, a string, b string"), {"a": "fa", "b": "fb"})
    got = {r.i: r.near for r in df.select("i", phrases.phrase_likeness("fa", "fb").alias("near")).collect()}
    assert got[1] == 1 and got[4] == 1 and got[5] == 0
    assert 0.35 < got[2] < 1 and got[3] < 0.25


def test_preferences(spark):
    turn = lambda role, text: {"role": role, "text": text}
    a, b, c = turn("user", "Which tea?"), turn("assistant", "Green."), turn("assistant", None)
    rows = [(1, [a, b], [a, c]), (2, [a, b], [a, b]), (3, [a], [a, b]), (4, None, [a]), (5, None, None),
            (6, [turn(None, None)], []), (7, [a, b, a, b], [a, b, a, c])]
    df = spark.createDataFrame(rows, "pair_id int, chosen array<struct<role:string,text:string>>, "
                                     "rejected array<struct<role:string,text:string>>")
    got = {r.pair_id: r for r in preferences.format_preferences(df).collect()}
    assert {i: r.shared_turns for i, r in got.items()} == {1: 1, 2: 2, 3: 1, 4: 0, 5: 0, 6: 0, 7: 3}
    first = got[1]
    assert first.prompt == "<|user|>\nWhich tea?<|end|>\n"
    assert first.chosen == "<|assistant|>\nGreen.<|end|>\n" and first.rejected == "<|assistant|>\n<|end|>\n"
    assert [tuple(m) for m in first.chosen_mask] == [(14, False), (14, True)]
    for r in got.values():
        for text, mask in ((r.chosen, r.chosen_mask), (r.rejected, r.rejected_mask)):
            assert sum(m.length for m in mask) == len(text)
    plan = preferences.format_preferences(df)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan


def test_pipeline_stages_keep_the_columns(spark, docs):
    import corpus_pipeline

    left = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, "")
        assert left.columns == docs.columns
    packed = corpus_pipeline.STAGES[-1][1](spark, left, "")
    ids = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert ids and ids <= set(range(300))


def test_pipeline_keeps_documents_when_none_names_its_language(spark, docs):
    import corpus_pipeline

    unnamed = docs.withColumn("lang", F.lit(None).cast("string"))
    left = corpus_pipeline.keep_known_languages(spark, unnamed, "")
    assert left.columns == docs.columns and left.where("lang IS NOT NULL").count() == 0
    assert sorted(r.doc_id for r in left.collect()) == sorted([*range(300), 5])
    for _, stage in corpus_pipeline.STAGES[1:]:
        left = stage(spark, left, "")
    assert left.count() > 0


@pytest.mark.parametrize("alphabet", ["aB.,!İIıßÉ×÷é ", "a'sT .,)(-1²½̇≮;", "日本ñÑ. ,|&x\n"])
def test_word_ids_equal_the_tokenizers(alphabet):
    pick = random.Random(4)
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    texts = ["ALİ, VELİ.", "EFENDİ!", "", None] + ["".join(pick.choices(alphabet, k=pick.randint(1, 12))) for _ in range(8000)]
    ids, ends = packing.WordTokenizer(path).encode(texts)
    want = Tokenizer.from_file(path).encode_batch([x or "" for x in texts], add_special_tokens=False)
    wrong = [x for x, w, i, j in zip(texts, want, ends, ends[1:]) if w.ids != ids[i:j].tolist()]
    assert not wrong, (len(wrong), wrong[:5])
