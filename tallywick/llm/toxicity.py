"""Toxicity by multiple-instance learning.

Labels exist for documents, not sentences.  A document is a bag of sentences,
and it is toxic if at least one of them is: the sentence probabilities are
combined by noisy-or and trained on the document labels.  The chance that a
document is toxic without any telling word counts once, however long the
document is; a sentence counts by what its words add to that.  The trained
model then scores every sentence, which locates the offending ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywick.llm.blocks import NOT_LETTERS_OR_DIGITS, HashTable, SubstringHashes, mix, text_blocks, text_bytes, words


@dataclass(frozen=True)
class TrainingSettings:
    """``max_documents`` bounds the labelled sample, and with it the one task that trains.

    Only words with ``min_toxic_documents`` are weighed, and only if toxic documents have them more
    often than chance by ``min_deviation`` standard deviations.
    """

    max_documents: int = 10_000
    min_toxic_documents: int = 5
    min_deviation: float = 5.0
    rounds: int = 500
    step: float = 0.1
    shrinkage: float = 1e-5


@dataclass(frozen=True)
class ToxicityModel:
    bias: float
    words: np.ndarray
    weights: np.ndarray


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of the documents, by a checksum of the id; their labels are never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def sentences(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(start byte of each sentence, text of each sentence, sentence of each word, hash of each word)."""
    offsets, data = text_bytes(column)
    ends = np.zeros(256, bool)
    ends[list(b".!?\n")] = True
    bounds = np.union1d(offsets[:-1], np.flatnonzero(ends[data]) + 1)
    bounds = bounds[bounds < len(data)]
    start, end, _ = words(offsets, data, NOT_LETTERS_OR_DIGITS)
    hashes = mix(SubstringHashes(data, fold=True).of(start, end))
    return bounds, np.searchsorted(offsets, bounds, side="right") - 1, np.searchsorted(bounds, start, side="right") - 1, hashes


def gather_evidence(logit: np.ndarray, bias: float, doc: np.ndarray, n_docs: int) -> tuple[np.ndarray, np.ndarray]:
    """(part with which each sentence counts, evidence of each document beside the background), for training and scoring alike.

    Sentences that are likelier toxic than not count in full.  In a document without any, only the
    strongest counts (equal ones share), or a long text would gather enough of the harmless ones.
    """
    added = np.maximum(np.logaddexp(0, logit) - np.logaddexp(0, bias), 0)
    likely = logit >= 0
    strongest = np.zeros(n_docs)
    np.maximum.at(strongest, doc, added)
    tied = (added == strongest[doc]) & (np.bincount(doc, likely, minlength=n_docs) == 0)[doc]
    part = likely + tied / np.maximum(np.bincount(doc, tied, minlength=n_docs), 1)[doc]
    return part, np.bincount(doc, part * added, minlength=n_docs)


def train_toxicity(documents: DataFrame, labels: DataFrame, settings: TrainingSettings = TrainingSettings()) -> ToxicityModel:
    """Learn from documents whose label ``toxic`` is 0 or 1 and that are not held out.

    If there are more than ``max_documents`` labels, those with the lowest id
    hashes are used.  Without labels, the model finds nothing toxic.
    """
    usable = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out()).groupBy("doc_id").agg(F.max("toxic").cast("long").alias("toxic"))
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(settings.max_documents)
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    row = sample.repartition(1).mapInArrow(_train(settings), "bias double, words binary, weights binary").first()
    if row is None:
        return ToxicityModel(-20.0, np.zeros(0, np.uint64), np.zeros(0))
    return ToxicityModel(row.bias, np.frombuffer(row.words, np.uint64), np.frombuffer(row.weights, np.float64))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score, offending) of every row of ``documents`` (doc_id, text).

    ``score`` is the probability that some sentence is toxic, and does not grow
    with the number of harmless ones; a text without words, or null, scores 0.  ``offending`` lists the sentences that are more
    likely toxic than not as start:end in code points.
    """
    table = HashTable(model.words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            texts = block.column("text")
            start, doc, sentence, hashes = sentences(texts)
            at, word = table.find(hashes)
            logit = model.bias + np.bincount(sentence[at], model.weights[word], minlength=len(start))
            filled = np.bincount(sentence, minlength=len(start)) > 0
            background = np.logaddexp(0, model.bias)
            _, evidence = gather_evidence(logit, model.bias, doc, len(texts))
            score = -np.expm1(-np.where(np.bincount(doc[filled], minlength=len(texts)) > 0, background + evidence, 0))
            offsets, data = text_bytes(texts)
            end = np.append(start[1:], len(data))
            spans: list[list[str]] = [[] for _ in range(len(texts))]
            for s in np.flatnonzero((logit >= 0) & filled):
                before = data[offsets[doc[s]] : end[s]]
                points = (before & 0xC0) != 0x80
                spans[doc[s]].append(f"{int(points[: start[s] - offsets[doc[s]]].sum())}:{int(points.sum())}")
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id").cast(pa.int64()), pa.array(np.clip(score, 0, 1)), pa.array([",".join(x) for x in spans])],
                ["doc_id", "score", "offending"],
            )

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, score double, offending string")


def without_toxic(documents: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``documents`` without those that score ``threshold`` or more; rows without an id stay, as no decision can name them."""
    toxic = score_toxicity(documents, train_toxicity(documents, labels)).where(F.col("score") >= threshold).select("doc_id").distinct()
    return documents.join(toxic, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in documents.columns])


def _train(settings: TrainingSettings):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels, docs, bags, hashes, n_docs, n_bags = [], [], [], [], 0, 0
        for block in text_blocks(batches):
            start, doc, sentence, h = sentences(block.column("text"))
            labels.append(block.column("toxic").to_numpy())
            docs.append(doc + n_docs)
            bags.append(sentence + n_bags)
            hashes.append(h)
            n_docs += block.num_rows
            n_bags += len(start)
        if not n_docs:
            return
        toxic, doc, bag = np.concatenate(labels) > 0, np.concatenate(docs), np.concatenate(bags)
        vocabulary, word = np.unique(np.concatenate(hashes), return_inverse=True)
        owners, docs_of = np.divmod(np.unique(word * n_docs + doc[bag]), n_docs)
        among, in_toxic, share = np.bincount(owners), np.bincount(owners, toxic[docs_of]), toxic.mean()
        telling = (in_toxic >= settings.min_toxic_documents) & (
            in_toxic - among * share >= settings.min_deviation * np.sqrt(among * share * (1 - share))
        )
        used = telling[word]
        bag, word, vocabulary = bag[used], (np.cumsum(telling) - 1)[word[used]], vocabulary[telling]
        # Sentences without a telling word add nothing to the bias of their document.
        kept, bag = np.unique(bag, return_inverse=True)
        doc = doc[kept]
        # The last entry is the bias; steps are scaled by each entry's recent slopes (Adam).
        weights, mean, square = np.append(np.zeros(len(vocabulary)), -5.0), 0.0, 0.0
        for t in range(1, settings.rounds + 1):
            bias = weights[-1]
            logit = bias + np.bincount(bag, weights[word], minlength=len(kept))
            background, chance = np.logaddexp(0, bias), np.exp(-np.logaddexp(0, -bias))
            part, evidence = gather_evidence(logit, bias, doc, n_docs)
            total = background + evidence
            slope = np.where(toxic, -1 / np.expm1(np.clip(total, 1e-6, 500)), 1.0) / n_docs
            adds = slope[doc] * part * (logit >= bias)
            pull = adds * np.exp(-np.logaddexp(0, -logit))
            slopes = np.append(
                np.bincount(word, pull[bag], minlength=len(vocabulary)) + settings.shrinkage * weights[:-1],
                pull.sum() + (slope.sum() - adds.sum()) * chance,
            )
            mean, square = 0.9 * mean + 0.1 * slopes, 0.99 * square + 0.01 * slopes**2
            weights -= settings.step * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-9)
        weights, bias = weights[:-1], weights[-1:]
        yield pa.RecordBatch.from_arrays(
            [pa.array(bias), pa.array([vocabulary.tobytes()], pa.binary()), pa.array([weights.tobytes()], pa.binary())], ["bias", "words", "weights"]
        )

    return run
