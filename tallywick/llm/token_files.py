"""Token ids of a corpus in bit-packed files that allow random access.

A file holds the ids of a range of documents, each in the fewest bits that fit
the vocabulary.  Layout, little-endian:

* blocks of ``BLOCK_IDS`` ids, the last one shorter; within a block, id i
  takes bits i * width to (i + 1) * width of a bit string stored as 64-bit words;
* the byte offset of each block (uint64);
* for each document its id (int64), a flag for a null id (uint8) and the
  number of ids up to its end (uint64);
* trailer: width, blocks, documents (three uint64) and ``MAGIC``.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tallywick.llm.blocks import stored, text_blocks, worker_state
from tallywick.session import new_work_dir

MAGIC = b"TOKBITS1"
BLOCK_IDS = 1 << 16
# A worker forgets the pieces it has encoded once it knows this many.
KNOWN_PIECES = 1_200_000
# So many new pieces are encoded as one text.
JOINED_PIECES = 1000
ENCODED_BYTES = 4 << 20


def pack(ids: np.ndarray, width: int) -> np.ndarray:
    """Ids in ``width`` bits each, as 64-bit words; 64 ids fill ``width`` words."""
    rows = np.zeros((-(-len(ids) // 64), 64), np.uint64)
    rows.reshape(-1)[: len(ids)] = ids
    out = np.zeros((len(rows), width), np.uint64)
    for i in range(64):
        word, shift = divmod(i * width, 64)
        out[:, word] |= rows[:, i] << np.uint64(shift)
        if shift + width > 64:
            out[:, word + 1] |= rows[:, i] >> np.uint64(64 - shift)
    return out.reshape(-1)


def unpack(packed: np.ndarray, width: int) -> np.ndarray:
    """The inverse of :func:`pack`, with zeros up to a multiple of 64 ids."""
    rows = packed.reshape(-1, width)
    out = np.empty((len(rows), 64), np.uint32)
    mask = np.uint64((1 << width) - 1)
    for i in range(64):
        word, shift = divmod(i * width, 64)
        value = rows[:, word] >> np.uint64(shift)
        if shift + width > 64:
            value = value | (rows[:, word + 1] << np.uint64(64 - shift))
        out[:, i] = value & mask
    return out.reshape(-1)


def file_system(path: str) -> tuple[pafs.FileSystem, str]:
    if path.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + path[5:].lstrip("/")
    return pafs.FileSystem.from_uri(path)


class TokenWriter:
    """Writes one file; it appears under its name only once complete."""

    def __init__(self, path: str, width: int):
        self.fs, self.path = file_system(path)
        self.part = f"{self.path}.{uuid.uuid4().hex}"
        self.fs.create_dir(os.path.dirname(self.path), recursive=True)
        self.out = self.fs.open_output_stream(self.part)
        self.width, self.rest = width, np.zeros(0, np.uint32)
        self.blocks, self.docs, self.nulls, self.ends = [], [], [], []

    def add(self, doc_ids: pa.Array, ids: np.ndarray, counts: np.ndarray) -> None:
        """Append documents whose ids stand one after another in ``ids``."""
        self.docs.append(doc_ids.fill_null(0).to_numpy(zero_copy_only=False))
        self.nulls.append(doc_ids.is_null().to_numpy(zero_copy_only=False).astype(np.uint8))
        self.ends.append(counts.astype(np.uint64))
        ids = np.concatenate([self.rest, ids])
        whole = len(ids) // BLOCK_IDS * BLOCK_IDS
        for i in range(0, whole, BLOCK_IDS):
            self._block(ids[i : i + BLOCK_IDS])
        self.rest = ids[whole:]

    def _block(self, ids: np.ndarray) -> None:
        self.blocks.append(self.out.tell())
        self.out.write(pack(ids, self.width).astype("<u8").tobytes())

    def close(self) -> tuple[int, int]:
        """Finish the file; returns how many documents and ids it has."""
        if len(self.rest):
            self._block(self.rest)
        ends = np.cumsum(np.concatenate([np.zeros(0, np.uint64), *self.ends]), dtype=np.uint64)
        self.out.write(np.array(self.blocks, "<u8").tobytes())
        self.out.write(np.concatenate([np.zeros(0, np.int64), *self.docs]).astype("<i8").tobytes())
        self.out.write(np.concatenate([np.zeros(0, np.uint8), *self.nulls]).tobytes())
        self.out.write(ends.astype("<u8").tobytes())
        self.out.write(np.array([self.width, len(self.blocks), len(ends)], "<u8").tobytes() + MAGIC)
        self.out.close()
        self.fs.move(self.part, self.path)
        return len(ends), int(ends[-1]) if len(ends) else 0


class TokenFile:
    """Random access to a file: document ``k`` has ids ``starts[k]`` to ``starts[k + 1]``."""

    def __init__(self, path: str):
        fs, path = file_system(path)
        self.file = fs.open_input_file(path)
        size = self.file.size()
        trailer = self.file.read_at(32, size - 32)
        if trailer[24:] != MAGIC:
            raise ValueError(f"{path} is not a token file")
        self.width, n_blocks, n_docs = (int(x) for x in np.frombuffer(trailer[:24], "<u8"))
        self.end_of_ids = size - 32 - 8 * n_blocks - 17 * n_docs
        index = self.file.read_at(8 * n_blocks + 17 * n_docs, self.end_of_ids)
        self.blocks = np.frombuffer(index, "<u8", n_blocks).astype(np.int64)
        self.doc_ids = np.frombuffer(index, "<i8", n_docs, 8 * n_blocks)
        self.null_ids = np.frombuffer(index, np.uint8, n_docs, 8 * (n_blocks + n_docs)) > 0
        self.starts = np.concatenate([[0], np.frombuffer(index, "<u8", n_docs, 8 * n_blocks + 9 * n_docs).astype(np.int64)])

    def read(self, first: int, last: int) -> np.ndarray:
        """Ids ``first`` to ``last`` (exclusive), unpacked from the blocks that hold them."""
        if last <= first:
            return np.zeros(0, np.uint32)
        a, b = first // BLOCK_IDS, (last - 1) // BLOCK_IDS + 1
        stop = self.blocks[b] if b < len(self.blocks) else self.end_of_ids
        ids = unpack(np.frombuffer(self.file.read_at(int(stop - self.blocks[a]), int(self.blocks[a])), "<u8"), self.width)
        return ids[first - a * BLOCK_IDS : last - a * BLOCK_IDS]


class KnownPieces:
    """The token ids of pieces of text that a worker has met, one after another in one array."""

    def __init__(self, tokenizer_path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.path = tokenizer_path
        self.encode = Tokenizer.from_file(tokenizer_path).encode_batch_fast
        self.line_feed = self.encode(["\n"], add_special_tokens=False)[0].ids[-1]
        self.clear()

    def clear(self) -> None:
        # pieces that follow a space are kept apart from those that begin a text
        self.rows: tuple[dict[str, int], dict[str, int]] = ({}, {})
        self.ids, self.ends, self.used, self.n = np.zeros(1 << 16, np.uint32), np.zeros(1 << 16, np.int64), 0, 0

    def find(self, pieces: pa.Array, after_space: bool) -> np.ndarray:
        """The row of each piece; ids of row r stand from ``ends[r - 1]`` to ``ends[r]``, and row 0 is empty."""
        coded = pieces.dictionary_encode()
        names, rows = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), self.rows[after_space]
        new = [p for p in names if p not in rows]
        if new:
            joined = [p for p in new if p.split() == [p]] if after_space else []
            alone = [p for p in new if p.split() != [p]] if after_space else new
            # A line feed between pieces is a token of its own, so many pieces can be encoded as one text.
            for i in range(0, len(joined), JOINED_PIECES):
                some = joined[i : i + JOINED_PIECES]
                ids = np.array(self.encode([" " + "\n ".join(some)], add_special_tokens=False)[0].ids, np.uint32)
                cuts = np.append(np.flatnonzero(ids == self.line_feed), len(ids))
                if len(cuts) != len(some):
                    alone += some
                    continue
                self._add(rows, some, np.delete(ids, cuts[:-1]), np.diff(cuts, prepend=-1) - 1)
            found = [e.ids for e in self.encode([f" {p}" for p in alone] if after_space else alone, add_special_tokens=False)]
            self._add(rows, alone, np.fromiter(chain.from_iterable(found), np.uint32), np.fromiter(map(len, found), np.int64))
        return np.fromiter(map(rows.__getitem__, names), np.int64, len(names))[coded.indices.to_numpy()]

    def _add(self, rows: dict[str, int], pieces: list[str], ids: np.ndarray, sizes: np.ndarray) -> None:
        self.ids, self.ends = _with_room(self.ids, self.used + len(ids)), _with_room(self.ends, self.n + len(pieces) + 1)
        self.ids[self.used : self.used + len(ids)] = ids
        self.ends[self.n + 1 : self.n + len(pieces) + 1] = self.used + np.cumsum(sizes)
        rows.update(zip(pieces, range(self.n + 1, self.n + len(pieces) + 1)))
        self.used, self.n = self.used + len(ids), self.n + len(pieces)


def _with_room(array: np.ndarray, size: int) -> np.ndarray:
    return array if size <= len(array) else np.concatenate([array, np.zeros(max(size - len(array), len(array)), array.dtype)])


def text_pieces(texts: pa.Array) -> pa.ListArray:
    """Each text cut at every single space that a visible character follows; the space is left out."""
    other = pc.match_substring_regex(texts, r" (?:[\s\x0b\x1c-\x1f\x85\p{Z}]|$)")
    if not pc.any(other).as_py():
        return pc.split_pattern(texts, " ")
    cut = [re.split(r" (?=\S)", t) for t in texts.filter(other).to_pylist()]
    both = pa.concat_arrays([pc.split_pattern(texts.filter(pc.invert(other)), " "), pa.array(cut, pa.list_(texts.type))])
    return both.take(pa.array(np.argsort(np.argsort(other.to_numpy(zero_copy_only=False), kind="stable"))))


def encode_texts(tokenizer_path: str, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(the ids of all texts one after another, how many each text has); null is empty.

    The byte-level pre-tokenizer always cuts before a single space that a
    visible character follows, so the pieces between such cuts can be encoded
    apart, each distinct one once per worker.
    """
    state = worker_state("tokenizer")
    known = state.get("known")
    if known is None or known.path != tokenizer_path:
        known = state["known"] = KnownPieces(tokenizer_path)
    if known.n > KNOWN_PIECES:
        known.clear()
    cut = text_pieces(texts.fill_null(""))
    pieces, first = cut.flatten(), np.concatenate([[0], np.cumsum(cut.value_lengths().to_numpy())]).astype(np.int64)
    later = np.ones(len(pieces), bool)
    later[first[:-1]] = False
    rows = np.empty(len(pieces), np.int64)
    rows[later] = known.find(pieces.filter(pa.array(later)), True)
    rows[~later] = known.find(pieces.filter(pa.array(~later)), False)
    begin = known.ends[rows - 1]
    size = known.ends[rows] - begin
    to = np.concatenate([[0], np.cumsum(size)])
    return known.ids[np.repeat(begin - to[:-1], size) + np.arange(to[-1])], np.diff(to[first])


def write_token_files(documents: DataFrame, path: str, tokenizer_path: str, end_id: int = 2) -> DataFrame:
    """Encode ``documents`` (doc_id, text) into files under ``path``, in ascending id order, each text followed by ``end_id``.

    Returns the list of files (file, part, n_docs, n_tokens, start): file ``part``
    follows file ``part - 1``, and ``start`` ids come before it.  Null ids sort
    first and null texts are empty.  A task that is run again replaces its file.
    """
    from tokenizers import Tokenizer

    width = max(Tokenizer.from_file(tokenizer_path).get_vocab_size() - 1, end_id, 1).bit_length()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, writer = TaskContext.get().partitionId(), None
        name = f"{path}/tokens-{part:06d}.bits"
        for block in text_blocks(batches, limit=ENCODED_BYTES):
            writer = writer or TokenWriter(name, width)
            ids, counts = encode_texts(tokenizer_path, block.column("text"))
            writer.add(block.column("doc_id").cast(pa.int64()), np.insert(ids, np.cumsum(counts), end_id), counts + 1)
        if writer:
            n_docs, n_tokens = writer.close()
            yield pa.RecordBatch.from_pylist([{"file": name, "part": part, "n_docs": n_docs, "n_tokens": n_tokens}])

    ordered = (
        documents.select("doc_id", "text", F.xxhash64("text").alias("h")).repartitionByRange("doc_id", "h").sortWithinPartitions("doc_id", "h").select("doc_id", "text")
    )
    files = stored(ordered.mapInArrow(run, "file string, part long, n_docs long, n_tokens long"), "token-file-list")
    before = W.orderBy("part").rowsBetween(W.unboundedPreceding, -1)  # one row per file
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).cast("long"))


def read_token_files(files: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document, from files as listed by :func:`write_token_files`.

    ``start`` counts the ids of all documents before; the checksum covers the ids as little-endian uint32.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                tokens = TokenFile(row["file"])
                at = 0
                while at < len(tokens.doc_ids):
                    stop = max(at + 1, int(np.searchsorted(tokens.starts, tokens.starts[at] + 16 * BLOCK_IDS, side="right")) - 1)
                    starts = tokens.starts[at : stop + 1]
                    ids = tokens.read(int(starts[0]), int(starts[-1])).astype("<u4")
                    crc = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(starts[:-1] - starts[0], starts[1:] - starts[0])]
                    docs = pa.array(tokens.doc_ids[at:stop], mask=tokens.null_ids[at:stop])
                    yield pa.RecordBatch.from_arrays(
                        [docs, pa.array(starts[:-1] + row["start"]), pa.array(np.diff(starts)), pa.array(crc, pa.int64())],
                        ["doc_id", "start", "n_tokens", "ids_crc32"],
                    )
                    at = stop

    spread = files.repartition(max(1, files.count()))  # one file to a task
    return spread.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_digests(documents: DataFrame, tokenizer_path: str, end_id: int = 2) -> DataFrame:
    """Write ``documents`` as token files in the shared work folder and describe each document from them."""
    return read_token_files(write_token_files(documents, new_work_dir(documents.sparkSession, "token-files"), tokenizer_path, end_id))
