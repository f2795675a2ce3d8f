"""Secrets in texts: known shapes, and strings too random to be words.

Known shapes are assignments to names such as ``token``, access key ids and long
hexadecimal strings.  Any other long string is put through a battery of
randomness tests over the alphabet of its inferred encoding: are its
characters equally frequent (chi-squared), do they rise above and fall below the
median as often as chance has it (runs), and is each independent of the one
before (serial correlation)?  A string that passes all three may be random.
How surprising it would be as ordinary text follows from the characters of the
whole corpus: words in capitals are compared with words, whatever their case,
and the joints of names like ``LOG_FILE`` with spaces.  A Benjamini-Hochberg
threshold for each class of lengths bounds the share of false reports.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywick.llm.blocks import stored, text_blocks, text_bytes

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
# An equals sign is padding only where the string ends; before a value it ends the name, and both are strings of their own.
LONG = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+(?:={1,2}(?![A-Za-z0-9+/_=-]))?")

# Encodings by the characters they use, narrowest first.  Digits alone are numbers, not secrets.
ENCODINGS = {
    "hex": "0123456789abcdef",
    "HEX": "0123456789ABCDEF",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base36": "0123456789abcdefghijklmnopqrstuvwxyz",
    "BASE36": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "base62": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "base64url": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
}
LEAST_P = 0.001
MOST_SURPRISE = 64


def known_secrets(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the strings of known shape, by start, then kind."""
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 12]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def passes_battery(string: str) -> tuple[str, float] | None:
    """(encoding, least p-value) if the string could be uniformly random in its encoding, else None."""
    string = string.rstrip("=")
    if string.isdigit():
        return None
    name, alphabet = next(((n, a) for n, a in ENCODINGS.items() if set(string) <= set(a)), (None, ""))
    if name is None:
        return None
    x = np.array([alphabet.index(c) for c in string])
    n, k = len(x), len(alphabet)
    # chi-squared upper tail by the cube-root normal approximation
    chi = ((np.bincount(x, minlength=k) - n / k) ** 2).sum() * k / n
    z = ((chi / (k - 1)) ** (1 / 3) - (1 - 2 / (9 * (k - 1)))) / math.sqrt(2 / (9 * (k - 1)))
    uniform = math.erfc(z / math.sqrt(2)) / 2
    high = x >= k / 2
    a, b = int(high.sum()), int((~high).sum())
    if not a or not b:
        return None
    runs, mean = 1 + int((high[1:] != high[:-1]).sum()), 1 + 2 * a * b / n
    spread = math.sqrt(max((mean - 1) * (mean - 2) / (n - 1), 1e-9))
    runs_p = math.erfc(abs(runs - mean) / spread / math.sqrt(2))
    centred = x - x.mean()
    serial_p = math.erfc(abs((centred[1:] * centred[:-1]).sum() / (centred**2).sum()) * math.sqrt(n) / math.sqrt(2))
    least = min(uniform, runs_p, serial_p)
    return (name, least) if least >= LEAST_P else None


def text_costs(seen: dict[int, int]) -> tuple[dict[str, float], dict[str, float]]:
    """Bits that a character costs in ordinary text, from the bytes of the corpus: in mixed case, and where all letters have one case.

    ``_`` and ``-`` join words, so they cost what a space does.
    """
    characters = sorted(set("".join(ENCODINGS.values())) - {"_", "-"} | {" "})
    n = {c: seen.get(ord(c), 0) + 1 for c in characters}
    everything = sum(n.values())
    mixed = {c: -math.log2(n[c] / everything) for c in characters}
    one_case = {c: -math.log2((n[c.lower()] + n[c.upper()] if c.isalpha() else n[c]) / everything) for c in characters}
    for cost in (mixed, one_case):
        cost["_"] = cost["-"] = cost[" "]
    return mixed, one_case


def length_class(length: int) -> int:
    return int(math.log2(length) * 2)


def thresholds(counts: dict[tuple[int, int], int], tests: dict[int, int], rate: float) -> dict[int, int]:
    """The least surprise, in bits, to report in each length class, by the Benjamini-Hochberg rule over all tests of the class."""
    out = {}
    for c, total in tests.items():
        reported, best = 0, MOST_SURPRISE + 1
        for bits in range(MOST_SURPRISE, 0, -1):
            reported += counts.get((c, bits), 0)
            if reported and 2.0**-bits <= rate * reported / total:
                best = bits
        out[c] = best
    return out


def find_secrets(documents: DataFrame, false_discovery_rate: float = 0.01) -> DataFrame:
    """(doc_id, n_assign, n_access, n_hex, base_sha256, spans, n_random) of each row of ``documents`` (doc_id, text).

    ``spans`` lists kind:start:end in code points, end exclusive, by start and then in
    the order of :data:`KINDS`; ``base_sha256`` is the digest of that list without
    the random strings.  A random string that overlaps a known shape is not
    reported again.  Null and empty texts have no spans.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(256, np.int64)
        for block in text_blocks(batches):
            total += np.bincount(text_bytes(block.column("text"))[1], minlength=256)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(256)), pa.array(total)], ["byte", "n"])

    texts = documents.select("doc_id", "text")
    seen = {r.byte: r.n for r in texts.select("text").mapInArrow(count, "byte long, n long").groupBy("byte").agg(F.sum("n").alias("n")).collect()}
    mixed, one_case = text_costs(seen)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            known, maybe = [], []
            for text in block.column("text").to_pylist():
                base = known_secrets(text or "")
                others = []
                for m in LONG.finditer(text or ""):
                    if any(m.start() < end and start < m.end() for start, _, end in base):
                        continue
                    test = passes_battery(m[0])
                    # By Markov's inequality, ordinary text favours randomness by b bits with probability 2^-b at most.
                    bits = 0
                    if test:
                        body = m[0].rstrip("=")
                        cost = one_case if body.isupper() or body.islower() else mixed
                        bits = int(min(max(sum(cost[c] for c in body) - len(body) * math.log2(len(ENCODINGS[test[0]])), 0), MOST_SURPRISE))
                    others.append({"start": m.start(), "end": m.end(), "class": length_class(m.end() - m.start()), "bits": bits})
                known.append([{"start": s, "kind": k, "end": e} for s, k, e in base])
                maybe.append(others)
            yield pa.RecordBatch.from_arrays(
                [
                    block.column("doc_id").cast(pa.int64()),
                    pa.array(known, pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int64()), ("end", pa.int64())]))),
                    pa.array(maybe, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("class", pa.int64()), ("bits", pa.int64())]))),
                ],
                ["doc_id", "known", "maybe"],
            )

    spans = "array<struct<start:long,kind:long,end:long>>"
    scanned = stored(texts.mapInArrow(scan, f"doc_id long, known {spans}, maybe array<struct<start:long,end:long,class:long,bits:long>>"), "secret-spans")
    # at most one row for each length class and number of bits
    rows = scanned.select(F.inline("maybe")).groupBy("class", "bits").count().collect()
    tests: dict[int, int] = {}
    for r in rows:
        tests[r["class"]] = tests.get(r["class"], 0) + r["count"]
    least = thresholds({(r["class"], r["bits"]): r["count"] for r in rows}, tests, false_discovery_rate)
    reported = " OR ".join(f"(x.class = {c} AND x.bits >= {b})" for c, b in least.items()) or "false"
    names = "array({})".format(", ".join(f"'{k}'" for k in KINDS))
    listed = "array_join(transform({}, x -> concat({}[int(x.kind)], ':', x.start, ':', x.end)), ',')"
    return (
        scanned.withColumn("random", F.expr(f"transform(filter(maybe, x -> {reported}), x -> struct(x.start AS start, 3L AS kind, x.end AS end))"))
        .selectExpr(
            "doc_id",
            *[f"CAST(size(filter(known, x -> x.kind = {k})) AS LONG) AS n_{KINDS[k]}" for k in range(3)],
            f"sha2({listed.format('known', names)}, 256) AS base_sha256",
            f"{listed.format('array_sort(concat(known, random))', names)} AS spans",
            "CAST(size(random) AS LONG) AS n_random",
        )
    )
