"""Quality rules: a table of thresholds, compiled into one projection over each text."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that for it was on with as be by at from this are or an a "
    "der die und das den von zu mit sich des auf ist im dem nicht ein eine als auch es "
    "le la les et des en du un une est que dans qui par pour sur au pas "
    "el los las y que del se por con una su para no al lo como"
).split()


@dataclass(frozen=True)
class Rule:
    """A text passes if ``measure``, an SQL expression, lies between ``least`` and ``most``."""

    name: str
    measure: str
    least: float | None = None
    most: float | None = None

    def passed(self) -> str:
        sides = [f"{self.measure} >= {self.least}"] * (self.least is not None) + [f"{self.measure} <= {self.most}"] * (self.most is not None)
        return " AND ".join(sides) or "true"


RULES = (
    Rule("mean_word_length", "word_chars / nullif(n_words, 0)", 2, 12),
    Rule("symbols_per_word", "n_symbols / nullif(n_words, 0)", most=0.1),
    Rule("stop_words", "n_stop_words / nullif(n_words, 0)", least=0.02),
    Rule("repeated_lines", "n_dup_lines / nullif(n_lines, 0)", most=0.5),
    Rule("words_per_line", "n_words / nullif(n_lines, 0)", least=2),
)


def measure_quality(documents: DataFrame, rules: tuple[Rule, ...] = RULES, min_words: int = 50, max_repeated_percent: int = 50) -> DataFrame:
    """Counts and verdicts for each row of ``documents`` (doc_id, text), one row each.

    ``base_failed``: fewer than ``min_words`` words, or more than the given
    share of them in three-word windows that occur again.  ``kept``: the base
    and every rule hold.  ``failed_rules`` names the others.  A null text counts
    as empty and fails the base.
    """
    words = documents.select(
        "doc_id",
        F.coalesce("text", F.lit("")).alias("text"),
        F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(f"({WORD})"), F.lit(1)).alias("w"),
        F.filter(F.split(F.coalesce("text", F.lit("")), "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )
    # Windows sorted by hash, then position: a repeated window has an equal neighbour.
    windows = words.select(
        "doc_id",
        F.size("w").cast("long").alias("n_words"),
        F.length(F.array_join("w", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", "[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter("w", lambda x: x.isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
        F.expr(
            "sort_array(transform(slice(arrays_zip(w, slice(w, 2, size(w)), slice(w, 3, size(w))), 1, greatest(size(w) - 2, 0)),"
            " (x, i) -> struct(xxhash64(x.w, x.`1`, x.`2`) AS h, i AS i)))"
        ).alias("s"),
    )
    repeated = windows.select(
        *[c for c in windows.columns if c != "s"],
        F.expr(
            "sort_array(transform(filter(arrays_zip(s, slice(s, 2, size(s)), concat(array(null), s)),"
            " z -> z.s.h = z.`1`.h OR z.s.h = z.`2`.h), z -> z.s.i))"
        ).alias("r"),
    )
    # Each repeated window adds the words that the one before it does not cover.
    counted = repeated.withColumn(
        "n_repeat_words",
        F.expr("aggregate(zip_with(r, concat(array(-3), slice(r, 1, greatest(size(r) - 1, 0))), (x, y) -> IF(x IS NULL, 0, least(3, x - y))), 0L, (a, x) -> a + x)"),
    ).drop("r")
    base_failed = f"n_words < {min_words} OR 100 * n_repeat_words > {max_repeated_percent} * n_words"
    failed = "filter(array({}), x -> x IS NOT NULL)".format(", ".join(f"IF({r.passed()}, NULL, '{r.name}')" for r in rules) or "CAST(NULL AS STRING)")
    return counted.selectExpr(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        f"{base_failed} AS base_failed",
        f"NOT ({base_failed}) AND size({failed}) = 0 AS kept",
        "n_lines", "n_stop_words", f"{failed} AS failed_rules",
    )
