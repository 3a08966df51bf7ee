"""Secrets in texts: known patterns, and a sequence model that finds others like them.

Three patterns find passwords and tokens that are assigned to a name, access
keys and long hexadecimal numbers.  A linear-chain conditional random field
learns from what they find in a sample of the corpus how secrets look and
what stands around them, and tags every token of every text as the begin of
a secret, its inside, or outside.  Spans that the patterns found stay as they
are; the model adds those that touch none of them.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carespark.llm import wordhash
from carespark.llm.filters import portions

#: Kind, pattern, the group that holds the secret, and its least length.
PATTERNS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.I | re.A), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
)
#: The kind of spans that only the model finds.
MODEL = "model"
#: Texts to learn from: at most so many with a pattern's match, and as many of any kind.
SAMPLE = 300
#: Longest text to learn from, in characters.
SAMPLE_CHARS = 10_000
OUTSIDE, BEGIN, INSIDE = range(3)
#: Tokens in a row that are learned from at a time.
CHAIN = 50
#: Such rows of tokens without a secret to learn from, at most.
PLAIN_CHAINS = 4000
#: Buckets for the words on either side of a token.
NEAR = 1024
#: Values of each feature: length and turns, kinds of characters, words before and after, gap, whole text.
SIZES = (6 * 4, 2 ** 5, NEAR, NEAR, 4, 16)
#: Bytes of tokens: ASCII letters and digits, ``_``, ``+``, ``-`` and all other letters.
TOKEN = np.isin(np.arange(256), list((string.ascii_letters + string.digits + "_+-").encode())) | (np.arange(256) > 127)
DIGIT, UPPER, LOWER = ((np.arange(256) >= a) & (np.arange(256) <= b) for a, b in ((48, 57), (65, 90), (97, 122)))
HEX = DIGIT | ((np.arange(256) >= 97) & (np.arange(256) <= 102))
ASSIGNS, QUOTES = (np.isin(np.arange(256), list(x)) for x in (b":=", b"\"'`"))


class SecretModel(NamedTuple):
    """Scores of the three tags by feature, and of each tag after each other."""

    weights: np.ndarray
    steps: np.ndarray


def pattern_spans(text: str) -> list[tuple[int, int, str, int, int]]:
    """Start, place among the patterns, kind, end and start of the secret itself, in order."""
    return sorted((m.start(), at, kind, m.end(), m.start(group)) for at, (kind, pattern, group, least)
                  in enumerate(PATTERNS) for m in pattern.finditer(text) if len(m[group]) >= least)


def features(column: pa.Array) -> tuple[wordhash.Words, np.ndarray]:
    """The tokens of a text column, and for each the numbers of its features.

    They are its shape (length, kinds of characters and how often letters and
    digits alternate), the words before and after it, what separates it from
    the one before, and how many digits and assignments its whole text holds.
    """
    words = wordhash.split(column, TOKEN)
    count = len(words.starts)
    if not count:
        return words, np.empty((0, len(SIZES)), np.int64)
    distinct, ids = wordhash.number_words(words)
    ends = np.frombuffer(distinct.buffers()[1], np.int64)[:len(distinct) + 1]
    data = np.frombuffer(distinct.buffers()[2], np.uint8)[:ends[-1]]
    total = lambda values: np.add.reduceat(values.astype(np.int32), ends[:-1])
    length, digits = np.diff(ends), total(DIGIT[data])
    turns = np.append(DIGIT[data][1:] != DIGIT[data][:-1], False)
    turns[ends[1:] - 1] = False
    shape = np.searchsorted([6, 12, 16, 24, 32], length, "right") * 4 + np.searchsorted([1, 3, 6], total(turns), "right")
    kinds = (total(HEX[data]) == length).astype(np.int64)
    for table in (DIGIT, UPPER, LOWER, np.arange(256) > 127):
        kinds = kinds * 2 + (total(table[data]) > 0)
    lowered = wordhash.Words(np.where(UPPER[data], data + 32, data).astype(np.uint8), ends, ends[:-1], ends[1:], ends)
    near = 1 + (wordhash.word_hashes(lowered) % np.uint64(NEAR - 1)).astype(np.int64)[ids]
    sizes = np.diff(words.first)
    heads, tails = words.first[:-1][sizes > 0], words.first[1:][sizes > 0] - 1
    before, after = np.roll(near, 1), np.roll(near, -1)
    before[heads], after[tails] = 0, 0

    def held(table: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        places = np.flatnonzero(table[words.data])
        return np.searchsorted(places, high) - np.searchsorted(places, low)

    since = np.append(0, words.ends[:-1])
    since[heads] = words.texts[:-1][sizes > 0]
    gap = (held(ASSIGNS, since, words.starts) > 0) + 2 * (held(QUOTES, since, words.starts) > 0)
    numbers = np.diff(np.concatenate([[0], np.cumsum(digits[ids] > 0)])[words.first])
    share = lambda part: np.searchsorted([0.02, 0.1, 0.3], part / np.maximum(sizes, 1), "right")
    whole = share(numbers) * 4 + share(held(ASSIGNS, words.texts[:-1], words.texts[1:]))
    found = np.stack([shape[ids], kinds[ids], before, after, gap, np.repeat(whole, sizes)], 1)
    return words, found + np.cumsum([0, *SIZES[:-1]])


def _sum(values: np.ndarray, axis: int) -> np.ndarray:
    """Adds numbers given by their logarithms."""
    top = values.max(axis, keepdims=True)
    return np.log(np.exp(values - top).sum(axis)) + top.squeeze(axis)


def expected(scores: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For chains of tag scores, between tokens outside: each tag's probability, expected steps, and log sums."""
    chains, length, tags = scores.shape
    ahead, behind = np.empty_like(scores), np.empty_like(scores)
    ahead[:, 0], behind[:, -1] = steps[OUTSIDE] + scores[:, 0], steps[:, OUTSIDE]
    for t in range(1, length):
        ahead[:, t] = _sum(ahead[:, t - 1, :, None] + steps, 1) + scores[:, t]
        behind[:, -t - 1] = _sum(steps + (scores[:, -t] + behind[:, -t])[:, None], 2)
    total = _sum(ahead[:, -1] + steps[:, OUTSIDE], 1)
    tag = np.exp(ahead + behind - total[:, None, None])
    pairs = np.exp(ahead[:, :-1, :, None] + steps + (scores + behind)[:, 1:, None] - total[:, None, None, None]).sum((0, 1))
    pairs[OUTSIDE] += tag[:, 0].sum(0)
    pairs[:, OUTSIDE] += tag[:, -1].sum(0)
    return tag, pairs, total


def train(found: np.ndarray, tags: np.ndarray, rounds: int = 60, rate: float = 0.15, decay: float = 2e-3) -> SecretModel:
    """Fits the model to tokens in a row by gradient steps on the likelihood of their tags."""
    more = -len(tags) % CHAIN
    real = (np.arange(len(tags) + more) < len(tags)).reshape(-1, CHAIN)
    found = np.concatenate([found, np.zeros((more, found.shape[1]), np.int64)]).reshape(-1, CHAIN, found.shape[1])
    tags = np.append(tags, np.zeros(more, np.int64)).reshape(-1, CHAIN)
    plain = np.flatnonzero(~tags.any(1))
    used = np.union1d(np.flatnonzero(tags.any(1)), plain[::-(-len(plain) // PLAIN_CHAINS) or 1])
    real, found = real[used].ravel(), found[used].reshape(-1, found.shape[2])
    chains = np.eye(3)[tags[used]]
    truth = chains.reshape(-1, 3)
    edge = np.zeros((len(chains), 1, 3))
    edge[..., OUTSIDE] = 1
    closed = np.concatenate([edge, chains, edge], 1)
    seen = np.einsum("nti,ntj->ij", closed[:, :-1], closed[:, 1:])
    values = np.zeros((sum(SIZES) + 3, 3))  # the last three rows are the steps
    values[:SIZES[0] + SIZES[1], OUTSIDE] = 1  # stays so for shapes that the sample does not hold
    speed, scale = np.zeros_like(values), np.zeros_like(values)
    for n in range(1, rounds + 1):
        scores = sum(values[column] for column in found.T).reshape(chains.shape)
        tag, pairs, _ = expected(scores, values[-3:])
        off = (tag.reshape(-1, 3) - truth) * real[:, None]
        slope = np.stack([sum(np.bincount(column, off[:, k], len(values)) for column in found.T) for k in range(3)], 1)
        slope[-3:] = pairs - seen
        slope = slope / len(chains) + decay * values
        speed, scale = 0.9 * speed + 0.1 * slope, 0.99 * scale + 0.01 * slope ** 2
        values -= rate * (speed / (1 - 0.9 ** n)) / (np.sqrt(scale / (1 - 0.99 ** n)) + 1e-8)
    return SecretModel(values[:-3].astype(np.float32), values[-3:].astype(np.float32))


def _variants(text: str, pick: random.Random) -> list[tuple[str, list[tuple[int, int]]]]:
    """The text with its secrets, and with others in their place: other alphabets, sometimes without a name before."""
    spans, last = [], 0
    for start, _, _, end, value in pattern_spans(text):
        if start >= last:
            spans.append((start, value, end))
            last = end
    if not spans:
        return [(text, [])]
    rows = []
    for fresh in (False, True, True):
        parts, places, size, at = [], [], 0, 0
        for start, value, end in spans:
            alphabet = pick.choice([string.ascii_letters + string.digits, string.ascii_lowercase + string.digits,
                                    string.ascii_letters + string.digits + "_-", string.hexdigits.lower()])
            drawn = pick.choices(alphabet, k=pick.randint(16, 42)) + pick.choices(string.digits, k=2)
            pick.shuffle(drawn)
            secret = "".join(drawn) if fresh else text[value:end]
            lead = text[at:start] if fresh and pick.random() < 0.5 else text[at:value]
            places.append((size + len(lead), size + len(lead) + len(secret)))
            parts += [lead, secret]
            size, at = places[-1][1], end
        rows.append(("".join(parts) + text[at:], places))
    return rows


def fit_secret_model(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = SAMPLE,
                     chars: int = SAMPLE_CHARS) -> SecretModel | None:
    """Learns from ``sample`` texts in which a pattern matches and ``sample`` others, of at most ``chars`` characters.

    Texts are counted first; those whose id has a hash below a share that
    gives about twice as many are fetched, however large the corpus is.
    Without a match there is nothing to learn, and no model.
    """
    short = docs.select(F.col(f"`{text_col}`").alias("text"), F.xxhash64(f"`{id_col}`").alias("h")).where(
        F.char_length("text") <= chars)
    hint = (r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?[A-Za-z0-9+/_.=-]{6}"
            r"|AKIA[A-Z0-9]{16}|[0-9a-f]{24}")
    hit = F.col("text").rlike(hint)
    below = lambda count: F.col("h") <= int(min(1, 2 * sample / max(count, 1)) * (2 ** 64 - 1)) - 2 ** 63
    hits, count = short.agg(F.count_if(hit), F.count(F.lit(1))).first()
    texts = {row.text: None for rows in (short.where(below(hits) & hit), short.where(below(count)))
             for row in sorted(rows.limit(4 * sample).collect(), key=lambda row: row.h)[:sample]}
    pick = random.Random(1)
    made = [variant for text in texts for variant in _variants(text, pick)]
    if not any(places for _, places in made):
        return None
    words, found = features(pa.array([text for text, _ in made], pa.string()))
    tags = np.zeros(len(found), np.int64)
    for row, (text, places) in enumerate(made):
        first, last = words.first[row], words.first[row + 1]
        starts = words.starts[first:last] - words.texts[row]
        for a, b in places:
            i, j = np.searchsorted(starts, [len(text[:a].encode()), len(text[:b].encode())])
            tags[first + i:first + j] = INSIDE
            tags[first + i:first + min(i + 1, j)] = BEGIN
    return train(found, tags)


def best_tags(scores: np.ndarray, steps: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The most likely tags of every text (Viterbi); text ``i`` has the tokens from ``first[i]`` on.

    A token whose own scores favour ``OUTSIDE`` by more than any two steps
    can make up for is outside on every best path, so only the stretches
    between such tokens are searched, all of them side by side.
    """
    tags = np.zeros(len(scores), np.int8)
    slack = 2 * (steps.max() - steps.min())
    open_ = scores[:, OUTSIDE] - scores[:, 1:].max(1) <= slack
    begins = open_.copy()
    begins[1:] &= ~open_[:-1]
    heads = first[:-1][first[:-1] < len(scores)]
    begins[heads] = open_[heads]
    starts = np.flatnonzero(begins)
    places = np.flatnonzero(open_)
    if not len(starts):
        return tags
    sizes = np.diff(np.append(np.searchsorted(places, starts), len(places)))
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = starts[order], sizes[order]
    came = np.zeros((len(scores), 3), np.int8)
    score = np.full((len(starts), 3), -np.inf)
    score[:, OUTSIDE] = 0
    live = np.searchsorted(-sizes, -np.arange(sizes[0]), "left")  # stretches longer than t
    for t, n in enumerate(live):
        ways = score[:n, :, None] + steps
        came[starts[:n] + t] = ways.argmax(1)
        score[:n] = ways.max(1) + scores[starts[:n] + t]
    now = (score + steps[:, OUTSIDE]).argmax(1)
    for t in reversed(range(len(live))):
        n = live[t]
        at = starts[:n] + t
        tags[at] = now[:n]
        now[:n] = came[at, now[:n]]
    return tags


def model_spans(model: SecretModel, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, start and end, in code points, of every secret that the model sees."""
    words, found = features(column)
    scores = np.zeros((len(found), 3), np.float32)
    for values in found.T:
        scores += model.weights[values]
    tags = best_tags(scores, model.steps, words.first)
    rows = np.repeat(np.arange(len(column)), np.diff(words.first))
    fresh = (tags == BEGIN) | ((tags == INSIDE) & (np.append(OUTSIDE, tags[:-1]) == OUTSIDE))
    fresh |= (tags != OUTSIDE) & (np.diff(rows, prepend=-1) != 0)
    begin = np.flatnonzero(fresh)
    inside = np.flatnonzero(tags != OUTSIDE)
    last = inside[np.append(np.searchsorted(inside, begin)[1:], len(inside)) - 1] if len(begin) else begin
    later = np.flatnonzero(words.data >> 6 == 2)  # later bytes of a code point
    row = rows[begin]
    points = lambda at: at - np.searchsorted(later, at)
    zero = points(words.texts[row])
    return row, points(words.starts[begin]) - zero, points(words.ends[last]) - zero


def find_secrets(docs: DataFrame, model: SecretModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id of each row with ``secrets``: kind, start and end, in code points, of all spans by start.

    Null and empty texts have none; repeated rows are read each.  Without a
    model only the patterns' spans are found.  Whole texts are read, some
    megabytes of them at a time.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in portions(batch):
                texts = pc.fill_null(rows["text"], "")
                spans = [[(start, at, kind, end) for start, at, kind, end, _ in pattern_spans(text)]
                         for text in texts.to_pylist()]
                if model:
                    base = [list(found) for found in spans]
                    for row, start, end in zip(*(x.tolist() for x in model_spans(model, texts))):
                        if all(end <= a or start >= b for a, _, _, b in base[row]):
                            spans[row].append((start, len(PATTERNS), MODEL, end))
                found = [[{"kind": kind, "start": start, "end": end} for start, _, kind, end in sorted(row)]
                         for row in spans]
                kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
                yield pa.RecordBatch.from_arrays([rows["id"], pa.array(found, kind)], ["id", "secrets"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
            .mapInArrow(read, f"id {kind}, secrets array<struct<kind:string,start:bigint,end:bigint>>")
            .withColumnRenamed("id", id_col))


def span_list(secrets: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
