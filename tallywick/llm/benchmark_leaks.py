"""Test items that leaked into training documents.

The items form a small inverted index with BM25 weights, whose term statistics
come from the training documents.  Every passage of
every document is a query against it; block-max WAND returns all items that
reach the threshold, without scoring those whose upper bounds stay below it.
An item counts as leaked if the text around such a passage also holds its
question and its answer.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywick.llm.blocks import NOT_LETTERS_OR_DIGITS, HashTable, SubstringHashes, mix, text_blocks, text_bytes, words

K1, B = 1.2, 0.75
POSTING_BLOCK = 16
RANGES = 128
SMALL_WEIGHT = 0.001


@dataclass(frozen=True)
class LeakSettings:
    """``threshold`` is a share of the BM25 score that a part of an item reaches against itself."""

    passage_words: int = 64
    threshold: float = 0.6
    shingle_words: int = 5
    overlap: float = 0.8
    index_bytes: int = 32 << 20


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(first word of each text and the total, hash of each word); case and punctuation don't count."""
    offsets, data = text_bytes(column)
    start, end, first = words(offsets, data, NOT_LETTERS_OR_DIGITS)
    return first, mix(SubstringHashes(data, fold=True).of(start, end))


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words, or of the whole sequence if it is shorter."""
    size = min(size, len(hashes))
    h = np.full(len(hashes) - size + 1 if size else 0, size, np.uint64)
    for k in range(size):
        h = mix(h * np.uint64(31) + hashes[k : k + len(h)])
    return h


def share_found(part: np.ndarray, text: np.ndarray, size: int) -> float:
    """The share of a part's shingles that a text holds; 1 for a part without words."""
    size = min(size, len(part))
    return float(np.isin(shingles(part, size), shingles(text, size)).mean()) if size and len(text) >= size else float(not size)


class ItemIndex:
    """Postings of test items by term, in blocks with their highest weight."""

    def __init__(self, questions: list[str], answers: list[str], settings: LeakSettings):
        """The index with equal term weights; :meth:`weigh` sets those of a corpus."""
        first, hashes = word_hashes(pa.array([f"{q} {a}" for q, a in zip(questions, answers)], pa.string()))
        self.n_words = np.diff(first)
        # Items longer than half a passage are indexed in parts, so that some passage holds each part whole.
        step = settings.passage_words // 2
        parts = -(-self.n_words // step)
        self.item_of = np.repeat(np.arange(len(questions)), parts)
        number = np.arange(len(hashes)) - np.repeat(first[:-1], self.n_words)
        item = np.repeat(np.cumsum(parts) - parts, self.n_words) + number * np.repeat(parts, self.n_words) // np.repeat(self.n_words, self.n_words)
        self.part_length = np.bincount(item, minlength=len(self.item_of))
        pairs, self.counts = np.unique(np.rec.fromarrays([hashes, item]), return_counts=True)
        terms, self.term = np.unique(pairs["f0"], return_inverse=True)
        self.part = pairs["f1"]
        self.table = HashTable(terms)
        self.texts = [[word_hashes(pa.array([t], pa.string()))[1] for t in (q, a)] for q, a in zip(questions, answers)]

    def weigh(self, occurrences: np.ndarray, total: int, passage_words: int) -> None:
        """Weigh terms by how few of the corpus's passages hold them, given how often each occurs among ``total`` words.

        Each part's weights add up to 1, so scores are shares of what it scores against itself.
        """
        passages = max(total / passage_words, 1)
        df = passages * -np.expm1(-occurrences / passages)
        idf = np.log1p((passages - df + 0.5) / (df + 0.5))
        norm = K1 * (1 - B + B * self.part_length[self.part] / self.part_length.mean())
        weight = idf[self.term] * self.counts * (K1 + 1) / (self.counts + norm)
        weight /= np.bincount(self.part, weight)[self.part]
        ends = np.cumsum(np.bincount(self.term))
        self.items, self.weights = np.split(self.part, ends[:-1]), np.split(weight, ends[:-1])
        self.block_max = [np.maximum.reduceat(w, np.arange(0, len(w), POSTING_BLOCK)) for w in self.weights]
        self.term_max = np.array([w.max() for w in self.weights])
        # The same parts in at most RANGES ranges, with each term's highest weight in each range it occurs in.
        span = -(-len(self.part_length) // RANGES)
        key, at = np.unique(self.term * RANGES + self.part // span, return_index=True)
        highest = np.maximum.reduceat(weight, at)
        # Frequent words weigh next to nothing; what they could add together is allowed for in ``slack``.
        key = key[highest > SMALL_WEIGHT]
        self.range, self.range_max = key % RANGES, highest[highest > SMALL_WEIGHT]
        self.slack = SMALL_WEIGHT * passage_words
        self.range_start = np.searchsorted(key, np.arange(len(ends) + 1) * RANGES)

    def bounds(self, piece: np.ndarray, term: np.ndarray, n_pieces: int) -> np.ndarray:
        """For each piece of text, the most that its terms could add up to in any part of each range."""
        n = np.diff(self.range_start)[term]
        row = np.arange(n.sum()) + np.repeat(self.range_start[term] - np.cumsum(n) + n, n)
        return np.bincount(np.repeat(piece, n) * RANGES + self.range[row], self.range_max[row], minlength=n_pieces * RANGES).reshape(-1, RANGES)

    def search(self, terms: np.ndarray, threshold: float) -> list[tuple[int, float]]:
        """All (item part, score) of at least ``threshold`` for a query of distinct terms, by block-max WAND."""
        found, at = [], {int(t): 0 for t in terms}
        while at:
            order = sorted(at, key=lambda t: self.items[t][at[t]])
            bound, pivot = 0.0, -1
            for n, t in enumerate(order):
                bound += self.term_max[t]
                if bound >= threshold:
                    pivot = n
                    break
            if pivot < 0:
                break
            item = self.items[order[pivot]][at[order[pivot]]]
            while pivot + 1 < len(order) and self.items[order[pivot + 1]][at[order[pivot + 1]]] == item:
                pivot += 1
            lead, rest = order[: pivot + 1], order[pivot + 1 :]
            bound, until = 0.0, self.items[rest[0]][at[rest[0]]] if rest else np.inf
            for t in lead:
                k = int(np.searchsorted(self.items[t], item))
                if k < len(self.items[t]):
                    block = k // POSTING_BLOCK
                    bound += self.block_max[t][block]
                    last = min((block + 1) * POSTING_BLOCK, len(self.items[t])) - 1
                    until = min(until, self.items[t][last] + 1)
            if bound >= threshold:
                score = 0.0
                for t in lead:
                    k = int(np.searchsorted(self.items[t], item))
                    if k < len(self.items[t]) and self.items[t][k] == item:
                        score += self.weights[t][k]
                if score >= threshold:
                    found.append((int(item), float(score)))
                until = item + 1
            for t in lead:
                at[t] = int(np.searchsorted(self.items[t], max(until, item + 1)))
                if at[t] == len(self.items[t]):
                    del at[t]
        return found


def split_item(text: str | None) -> tuple[str, str]:
    """(question, answer) of an item given as one text: the last sentence answers the ones before it."""
    parts = re.split(r"(?<=[.!?])\s+", (text or "").strip())
    return (" ".join(parts[:-1]), parts[-1]) if len(parts) > 1 else (parts[0], "")


def find_leaks(documents: DataFrame, items: DataFrame, settings: LeakSettings = LeakSettings()) -> DataFrame:
    """(doc_id, item_id, score, question_overlap, answer_overlap) of each item found in each row of ``documents``.

    ``items`` has ``item_id`` and ``text``, or ``question`` and ``answer``.  The items
    are dealt by hash into indexes of about ``index_bytes``, and all documents
    run against one index at a time, so the test set may be of any size.
    Null and empty texts hold no items, and an item without words is in none.
    """
    if "question" not in items.columns:
        items = items.select("item_id", F.col("text").alias("question"), F.lit(None).cast("string").alias("answer"))
        split = True
    else:
        items, split = items.select("item_id", "question", "answer"), False
    size = items.agg(F.sum(F.coalesce(F.octet_length("question"), F.lit(0)) + F.coalesce(F.octet_length("answer"), F.lit(0)))).first()[0] or 0
    n_indexes = 1 + int(size) // settings.index_bytes
    found = []
    for k in range(n_indexes):
        part = items.where(F.pmod(F.xxhash64("item_id", "question"), F.lit(n_indexes)) == k).collect()
        texts = [split_item(r.question) if split else (r.question or "", r.answer or "") for r in part]
        kept = [(r.item_id, q, a) for r, (q, a) in zip(part, texts) if re.search(r"[^\W_]", q + a)]
        if kept:
            ids, questions, answers = zip(*kept)
            index = ItemIndex(questions, answers, settings)
            index.weigh(*_occurrences(documents, index.table), settings.passage_words)
            search = _search(list(ids), index, settings)
            found.append(
                documents.select("doc_id", "text").mapInArrow(
                    search, "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"
                )
            )
    if not found:
        return documents.sparkSession.createDataFrame([], "doc_id long, item_id long, score double, question_overlap double, answer_overlap double")
    leaks = found[0]
    for more in found[1:]:
        leaks = leaks.unionByName(more)
    return leaks


def without_leaks(documents: DataFrame, items: DataFrame, settings: LeakSettings = LeakSettings()) -> DataFrame:
    """``documents`` without those that hold a test item; rows without an id stay, as no decision can name them."""
    leaked = find_leaks(documents, items, settings).select("doc_id").distinct()
    return documents.join(leaked, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in documents.columns])


def _occurrences(documents: DataFrame, table: HashTable) -> tuple[np.ndarray, int]:
    """How often each term of an index occurs in all documents, and how many words they have."""
    size = len(table.sorted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size + 1, np.int64)
        for block in text_blocks(batches):
            _, hashes = word_hashes(block.column("text"))
            counts[:size] += np.bincount(table.find(hashes)[1], minlength=size)
            counts[size] += len(hashes)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size + 1)), pa.array(counts)], ["term", "n"])

    rows = documents.select("text").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(size + 1, np.int64)
    for r in rows:
        counts[r.term] = r.n
    return counts[:size], int(counts[size])


def _search(ids: list[int], index: ItemIndex, settings: LeakSettings):
    step = settings.passage_words // 2

    def passages(first: np.ndarray, hashes: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
        """(text, first word, distinct index terms) of each passage whose terms could reach the threshold together."""
        at, term = index.table.find(hashes)
        doc = np.searchsorted(first, at, side="right") - 1
        # a passage is two neighbouring pieces of a text, so each word is in two passages
        start = np.concatenate([[0], np.cumsum(np.diff(first) // step + 2)])
        pieces = index.bounds(start[doc] + (at - first[doc]) // step, term, start[-1])
        for p in np.flatnonzero((pieces[:-1] + pieces[1:]).max(axis=1, initial=0) >= settings.threshold - index.slack):
            d = int(np.searchsorted(start, p, side="right")) - 1
            word = int(first[d] + (p - start[d]) * step)
            a, b = np.searchsorted(at, [word, min(word + 2 * step, first[d + 1])])
            yield d, word, np.unique(term[a:b])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            first, hashes = word_hashes(block.column("text"))
            best: dict[tuple[int, int], tuple[float, float, float]] = {}
            for d, word, terms in passages(first, hashes):
                for part, score in index.search(terms, settings.threshold):
                    item = int(index.item_of[part])
                    reach = int(index.n_words[item])
                    near = hashes[max(first[d], word - reach) : min(first[d + 1], word + settings.passage_words + reach)]
                    question, answer = (share_found(t, near, settings.shingle_words) for t in index.texts[item])
                    if question >= settings.overlap and answer >= settings.overlap:
                        best[d, item] = max(best.get((d, item), (0.0, 0.0, 0.0)), (score, question, answer))
            docs = block.column("doc_id").cast(pa.int64()).take(pa.array([d for d, _ in best], pa.int64()))
            columns = [docs, pa.array([ids[i] for _, i in best], pa.int64())]
            columns += [pa.array([v[k] for v in best.values()], pa.float64()) for k in range(3)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

    return run
