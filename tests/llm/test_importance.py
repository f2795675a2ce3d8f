"""Importance resampling and the radix sort against plain Python versions."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from tallywick.llm.importance import rank_by_importance, resample
from tallywick.llm.radix_order import ranked

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@pytest.mark.parametrize("kind", ["wide", "equal", "one", "none"])
def test_ranks(spark, kind):
    rng = random.Random(2)
    wide = [(rng.randrange(-50, 50), rng.randrange(-(2**63), 2**63)) for _ in range(3000)]
    keys = {"wide": wide, "equal": [(5, 5)] * 40, "one": [(1, 2)], "none": []}[kind]
    table = spark.createDataFrame([(a, b, "x") for a, b in keys], "a long, b long, __digits string").repartition(5)
    got = sorted(ranked(table, ["a", "b"]).collect(), key=lambda r: r["rank"])
    assert [r["rank"] for r in got] == list(range(1, len(keys) + 1))
    assert [(r.a, r.b) for r in got] == sorted(keys)


def plain_ranks(documents, target, percent, min_words, buckets, seed):
    def features(text):
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        words = WORD.findall(lower)
        return len(words), [zlib.crc32(x.encode()) % buckets for x in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]

    corpus, other = Counter(), Counter()
    for _, text in documents:
        corpus.update(features(text)[1])
    for text in target:
        other.update(features(text)[1])
    n, m = sum(corpus.values()) + buckets, sum(other.values()) + buckets
    gains = [math.floor(1000 * math.log((other[b] + 1) * n / ((corpus[b] + 1) * m))) for b in range(buckets)]
    rows = []
    for i, text in documents:
        n_words, found = features(text)
        weight = sum(gains[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        score = None if i is None else weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((i, len(found), weight, score, n_words))
    fit = sorted((r for r in rows if r[0] is not None and r[4] >= min_words), key=lambda r: (-r[3], r[0]))
    drawn = [(*r[:4], k + 1) for k, r in enumerate(fit[: percent * len(fit) // 100])]
    left = Counter((*r[:4], None) for r in rows) - Counter((*r[:4], None) for r in drawn)
    return Counter(drawn) + left


def test_importance(spark):
    rng = random.Random(8)
    vocabulary = ["".join(rng.choices("aeiostÉß9Z", k=rng.randint(1, 7))) for _ in range(300)]
    rows = [(i, " ".join(rng.choices(vocabulary[: rng.choice([30, 300])], k=rng.choice([3, 25, 60]))), "r") for i in range(200)]
    rows += [(1000, None, None), (1001, "", None), (1002, "y" * 64 + " " + "z" * 65 + "-" + "É" * 5000, None), (None, rows[0][1], None), rows[5], rows[5]]
    target = [" ".join(rng.choices(vocabulary[:30], k=40)) for _ in range(5)] + [None]
    table = spark.createDataFrame(rows, "doc_id long, text string, rank string").repartition(3)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    got = Counter(map(tuple, rank_by_importance(table, wanted, 25, 20, 1000, 3).collect()))
    assert got == plain_ranks([r[:2] for r in rows], target, 25, 20, 1000, 3)
    drawn = resample(table, wanted, 25, 20, 1000, 3)
    assert drawn.columns == table.columns and {r.doc_id for r in drawn.collect()} == {r[0] for r in got if r[4]}
    assert rank_by_importance(table.where("false"), wanted).count() == 0
    assert rank_by_importance(table, wanted.where("false")).count() == len(rows)
