"""Token files against plain calls of the tokenizer."""

import os
import random
import zlib

import numpy as np
import pytest

from tallywick.llm.token_files import TokenFile, token_digests, write_token_files

tokenizers = pytest.importorskip("tokenizers")
MARKS = [" ", "  ", "\n", "\t", "a", "It's", "'s", "12", "é", ".", "<|endoftext|>", " the", "x y", "　", "\x1c", "\x85", "​", "\x00", "Größe"]


@pytest.fixture(scope="module")
def tokenizer_path():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no tokenizers")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    made = ["".join(rng.choices(MARKS, k=rng.randint(0, 30))) for _ in range(300)]
    made += [None, "", " ", "one", "many words " * 30_000, made[3], made[3]]
    ids = rng.sample(range(-50, 5000), len(made))
    return [(i, t, "x") for i, t in zip(ids, made)]


def test_digests(spark, rows, tokenizer_path):
    plain, start, want = tokenizers.Tokenizer.from_file(tokenizer_path), 0, []
    for doc_id, text, _ in sorted(rows, key=lambda r: r[0]):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    table = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(3)
    assert sorted(map(tuple, token_digests(table, tokenizer_path).collect())) == want
    assert token_digests(table.where("false"), tokenizer_path).count() == 0


def test_repeated_and_missing_ids(spark, tokenizer_path):
    table = spark.createDataFrame([(None, "b"), (4, "a a"), (4, "a a"), (4, None), (None, "b")], "doc_id long, text string")
    found = token_digests(table, tokenizer_path).orderBy("start").collect()
    assert [r.doc_id for r in found] == [None, None, 4, 4, 4] and sorted(r.n_tokens for r in found) == [1, 2, 2, 3, 3]


def test_random_access(spark, rows, tokenizer_path, tmp_dir):
    plain = tokenizers.Tokenizer.from_file(tokenizer_path)
    texts = {i: t for i, t, _ in rows}
    files = write_token_files(spark.createDataFrame(rows, "doc_id long, text string, x string"), f"{tmp_dir}/ids", tokenizer_path).collect()
    assert sum(f.n_docs for f in files) == len(rows)
    for f in files:
        tokens = TokenFile(f.file)
        for k in (0, len(tokens.doc_ids) // 2, len(tokens.doc_ids) - 1):
            want = plain.encode(texts[int(tokens.doc_ids[k])] or "", add_special_tokens=False).ids
            assert tokens.read(int(tokens.starts[k]), int(tokens.starts[k + 1])).tolist() == [*want, 2]
