"""Runs of repeated words against a plain search over all periods."""

import hashlib
import random

import pytest

from tallywick.llm.periodic_runs import describe_runs, find_runs


def plain_runs(words, min_words, min_repeats):
    found = {}
    for q in range(1, len(words) // min_repeats + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j - i + q >= max(min_words, min_repeats * q):
                found.setdefault((i, j - i + q), q)
            i = max(i + 1, j)
    return sorted((i, n, q) for (i, n), q in found.items())


def looping_texts(count):
    rng = random.Random(4)
    texts = [None, "", " \n\t ", "one", "a b c d e f", "Ünï " * 5000, "a b " * 3000 + "c", "x\ty\nx y  x y x y z"]
    for _ in range(count):
        words = rng.choices("abcde"[: rng.choice([1, 2, 3, 5])], k=rng.choice([1, 10, 40, 90]))
        if rng.random() < 0.5:
            a = rng.randrange(len(words))
            p = 1 + (len(words) - a) // rng.randint(3, 10)
            words = [w if i < a else words[a + (i - a) % p] for i, w in enumerate(words)]
        texts.append(rng.choice([" ", "\n", "\t "]).join(words))
    return texts


@pytest.mark.parametrize("min_words, min_repeats", [(6, 4), (4, 2), (2, 2), (7, 3)])
def test_runs_and_collapsed_texts(spark, min_words, min_repeats):
    rows = [(i, t, "x") for i, t in enumerate(looping_texts(200))]
    rows += [rows[20], (None, "go go go go go go go", "y")]
    table = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)
    want = []
    for i, t, _ in rows:
        words = (t or "").split()
        runs = plain_runs(words, min_words, min_repeats)
        gone = {k for a, n, q in runs for k in range(a + q, a + n)}
        want.append((i, runs, " ".join(w for k, w in enumerate(words) if k not in gone)))
    got = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in find_runs(table, min_words, min_repeats).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_description(spark):
    # the second and the third run repeat equally often
    text = "a a a a a a b c d b c d b c d b c d b c d b c d b c d e f g e f g e f g e f g e f g e f g e f g"
    table = spark.createDataFrame([(1, text), (2, "plain words"), (3, None)], "doc_id long, text string")
    rows = {r.doc_id: r for r in describe_runs(table).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert tuple(rows[1])[1:] == (3, 6, 21, 3, 7000, sha("0,6,1\n6,21,3\n27,21,3\n"), sha("a b c d e f g"))
    assert tuple(rows[2])[1:] == (0, None, None, None, None, sha(""), sha("plain words"))
    assert tuple(rows[3])[1:] == (0, None, None, None, None, sha(""), sha(""))
    assert describe_runs(table.where("false")).count() == 0
