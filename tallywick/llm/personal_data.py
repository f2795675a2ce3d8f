"""Personal data in texts, by fixed patterns and by weak supervision.

Email addresses, IP addresses, card numbers and international phone numbers
have patterns of their own.  Other long numbers may be phone, account or
identity numbers too, however their digits are grouped.  Several labelers vote
on every number: its shape (regex), known issuer and dialling prefixes
(gazetteer) and the words before it (context).  Expectation-maximisation
estimates from all votes together how reliable each labeler is, without any
true labels, and its verdicts train a final classifier over votes and shape.
All work on texts is SQL; only vote counts, bounded by the number of possible
votes and shapes, reach the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywick.llm.blocks import stored

# The patterns match from the start of a run of their first characters or from the end of the match
# before, and never give characters back, so that long runs take linear time.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])[0-9]++(?:[ -][0-9]++)*+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# A text without these cannot hold a span that passes.
NEEDED = {
    "email": r"@[A-Za-z0-9-]++\.",
    "ip": r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]",
    "card": r"(?:[0-9][ -]?){7}",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# Account numbers by their length in each country.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|CR|HR|LI|LV",
    22: "BG|BH|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG", 25: "LY|PT|ST", 26: "IS|TR",
    27: "BI|DJ|FR|GR|IT|MC|MR|SM", 28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV", 29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU",
}
IBAN = "(?<![A-Za-z0-9])(?:{})(?![A-Za-z0-9])".format(
    "|".join(
        f"(?:{countries})[0-9]{{2}}(?:[ -]?[A-Z0-9]{{4}}){{{length // 4 - 1}}}" + (f"[ -]?[A-Z0-9]{{{length % 4}}}" if length % 4 else "")
        for length, countries in IBAN_COUNTRIES.items()
    )
)
# Groups of digits may stand in brackets.  Dots and slashes join short groups only, as after an area code.
NUMBER = rf"{IBAN}|(?<![0-9])\(?[0-9]++(?:(?:\)?[ -]?\(?|(?<![0-9]{{6}})(?:\)?[./]| [/-] |\) ?[/-] ?))[0-9]++)*+"
NUMBER_NEEDED = r"[0-9](?:[ ./()-]{0,4}[0-9]){6}|[A-Z]{2}[0-9]{2}[ -]?[A-Z0-9]{4}"
CONTEXT_WORDS = "phone|tel|telefon|mobile|call|fax|card|visa|iban|account|konto|ssn|passport|id|number|nummer|num"
OTHER_WORDS = "isbn|page|figure|version|total|price|eur|usd"
LABELERS = ("shape", "prefix", "context")
NUMBER_LENGTH = (7, 34)


def matches(text: str, pattern: str, needed: str) -> Column:
    """(start, end, string) of all matches of a pattern, in code points; a text without ``needed`` has none.

    The pieces between matches and the matches themselves have known lengths, which add up to the positions.
    """
    pattern, needed = (p.replace("\\", "\\\\") for p in (pattern, needed))
    spans = (
        f"aggregate(arrays_zip(split({text}, '{pattern}', -1), regexp_extract_all({text}, '({pattern})', 1)),"
        " struct(0 AS at, CAST(array() AS array<struct<start:int,end:int,s:string>>) AS found),"
        " (a, x) -> IF(x.`1` IS NULL, a, struct(a.at + length(x.`0`) + length(x.`1`) AS at,"
        " array_append(a.found, struct(a.at + length(x.`0`) AS start, a.at + length(x.`0`) + length(x.`1`) AS end, x.`1` AS s)) AS found)),"
        " a -> a.found)"
    )
    return F.expr(f"IF({text} RLIKE '{needed}', {spans}, CAST(array() AS array<struct<start:int,end:int,s:string>>))")


def luhn(digits: str) -> str:
    """SQL that tells whether the check digit of a string of digits is right."""
    digit = f"CAST(substring({digits}, length({digits}) - i, 1) AS INT)"
    return f"aggregate(sequence(0, length({digits}) - 1), 0, (a, i) -> a + IF(i % 2 = 0, {digit}, {digit} * 2 - IF({digit} > 4, 9, 0))) % 10 = 0"


def iban_is_right(string: str) -> str:
    """SQL that tells whether the two check digits of an account number, in capitals without separators, are right."""
    moved = f"split(concat(substring({string}, 5), left({string}, 4)), '')"
    value = "IF(c >= 'A', ascii(c) - 55, CAST(c AS INT))"
    return f"aggregate({moved}, 0, (a, c) -> IF(c = '', a, (a * IF(c >= 'A', 100, 10) + {value}) % 97)) = 1"


def find_personal_data(documents: DataFrame, least_probability: float = 0.5) -> DataFrame:
    """(doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans, n_number) of each row of ``documents`` (doc_id, text).

    ``spans`` lists kind:start:end in code points, end exclusive, by start and
    then email, ip, card, phone, number; ``base_sha256`` is the digest of the
    list without numbers.  ``number`` spans are those that the classifier
    finds personal; none overlaps a span of the other kinds, except that a phone
    number of five dotted pairs of digits also holds what looks like an IP address.  Null and empty texts have no spans.
    """
    digits = "translate(x.s, ' -', '')"
    signs = "translate(x.s, ' ./()-', '')"
    found = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", "text", *[matches("text", PATTERNS[k], NEEDED[k]).alias(k) for k in PATTERNS], matches("text", NUMBER, NUMBER_NEEDED).alias("numbers")
    )
    checked = found.select(
        "doc_id",
        "text",
        "email",
        F.expr("filter(ip, x -> forall(split(x.s, '[.]'), p -> length(ltrim('0', p)) <= 3 AND CAST(right(p, 3) AS INT) <= 255))").alias("ip"),
        F.expr(f"filter(card, x -> length({digits}) BETWEEN 14 AND 19 AND {luhn(digits)})").alias("card"),
        F.expr("filter(phone, x -> length(translate(x.s, '+ ().-', '')) BETWEEN 10 AND 15)").alias("phone"),
        F.expr(f"filter(numbers, x -> length({signs}) BETWEEN {NUMBER_LENGTH[0]} AND {NUMBER_LENGTH[1]})").alias("numbers"),
    )
    base = checked.withColumn(
        "base",
        F.expr("array_sort(concat({}))".format(", ".join(f"transform({k}, x -> struct(x.start AS start, {i} AS kind, x.end AS end))" for i, k in enumerate(PATTERNS)))),
    )
    # What stands before a number, and its shape: digits, groups and how the groups are joined.
    voted = base.select(
        "doc_id",
        *[F.size(k).cast("long").alias(f"n_{k}") for k in PATTERNS],
        "base",
        F.expr(
            "transform(filter(numbers, x -> NOT exists(base, b -> b.start < x.end AND x.start < b.end AND NOT (b.kind = 1 AND x.s RLIKE '^0[0-9](?:[.][0-9]{2}){4}$'))), x -> struct(x.start AS start, x.end AS end,"
            f" CASE WHEN x.s RLIKE '^[A-Z]' THEN IF({iban_is_right(signs)}, 1, 0)"
            r" WHEN x.s RLIKE '^(?:[0-9]{3}[ .-][0-9]{3}[ .-][0-9]{4}|[(][0-9]{3}[)] ?[0-9]{3}[ .-][0-9]{4}|0[0-9](?:[ .-][0-9]{2}){4}|[(]?0[0-9]{2,4}[)]? ?[/-] ?[0-9]{3,}(?:[ -][0-9]+)*|[0-9]{3}-[0-9]{2}-[0-9]{4}|[0-9]{4}(?:[ -][0-9]{4}){3})$' THEN 1 WHEN x.s RLIKE '^[0-9]{15,16}$' THEN 1 WHEN x.s RLIKE '^[0-9]+$' THEN 0 ELSE -1 END AS shape,"
            r" CASE WHEN x.s RLIKE '^[0-9]{1,2}([./-])[0-9]{1,2}[./-](?:19|20)[0-9]{2}(?:[^0-9]|$)' THEN -1 WHEN x.s RLIKE '^(?:[A-Z]|[(]?00[1-9]|[(]?0[1-9]|4[0-9]{3}|5[1-5][0-9]{2}|3[47][0-9]{2})' THEN 1 WHEN x.s RLIKE '^(?:19|20)[0-9]{2}(?:[^0-9]|$)' THEN -1 ELSE 0 END AS prefix,"
            f" CASE WHEN substring(text, greatest(x.start - 23, 1), least(x.start, 24)) RLIKE '(?i)\\\\b(?:{CONTEXT_WORDS})\\\\b[^0-9]*$' THEN 1"
            f" WHEN substring(text, greatest(x.start - 23, 1), least(x.start, 24)) RLIKE '(?i)(?:\\\\b(?:{OTHER_WORDS})\\\\b[^0-9]*|[$€£#.])$' THEN -1 ELSE 0 END AS context,"
            f" length({signs}) AS n_digits, size(split(x.s, '[ ./()-]+')) - int(x.s LIKE '(%') AS n_groups))"
        ).alias("numbers"),
    )
    voted = stored(voted, "votes")
    features = [*LABELERS, "n_digits", "n_groups"]
    counts = voted.select(F.inline("numbers")).groupBy(*LABELERS, "n_digits", F.least("n_groups", F.lit(6)).alias("n_groups")).count().collect()
    weights = train_classifier([(tuple(r[f] for f in features), r["count"]) for r in counts])
    score = " + ".join([str(weights.pop("bias")), *(f"IF({'least(x.n_groups, 6)' if f == 'n_groups' else f'x.{f}'} = {v}, {w}, 0D)" for (f, v), w in weights.items())])
    kinds = "array({})".format(", ".join(f"'{k}'" for k in (*PATTERNS, "number")))
    listed = "array_join(transform({}, x -> concat(" + kinds + "[x.kind], ':', x.start, ':', x.end)), ',')"
    personal = f"filter(numbers, x -> {score} >= {math.log(least_probability / (1 - least_probability))}D)"
    return voted.withColumn("number", F.expr(f"transform({personal}, x -> struct(x.start AS start, 4 AS kind, x.end AS end))")).selectExpr(
        "doc_id",
        *[f"n_{k}" for k in PATTERNS],
        f"sha2({listed.format('base')}, 256) AS base_sha256",
        f"{listed.format('array_sort(concat(base, number))')} AS spans",
        "CAST(size(number) AS LONG) AS n_number",
    )


def estimate_reliability(votes: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> tuple[float, list[dict[int, tuple[float, float]]]]:
    """(share of personal numbers, for each labeler the chance of each vote on a personal and on another number).

    Expectation-maximisation over counts of equal votes, from the assumption that labelers are mostly right.
    The assumption weighs as much as the votes, or a labeler that seldom votes could end up as its own opposite.
    """
    share = 0.3
    assumed = {1: (0.6, 0.2), 0: (0.3, 0.3), -1: (0.1, 0.5)}
    chances = [assumed for _ in votes[0][0]]
    for _ in range(rounds):
        sums = [{v: [0.1, 0.1] for v in (1, 0, -1)} for _ in chances]
        total = [0.0, 0.0]
        for vote, n in votes:
            p = posterior(vote, share, chances)
            for s, v in zip(sums, vote):
                s[v][0] += n * p
                s[v][1] += n * (1 - p)
            total = [total[0] + n * p, total[1] + n * (1 - p)]
        share = ((total[0] + 1) / (sum(total) + 2) + 0.3) / 2
        chances = [{v: tuple((s[v][k] / (total[k] + 0.3) + assumed[v][k]) / 2 for k in (0, 1)) for v in s} for s in sums]
    return share, chances


def posterior(vote: tuple[int, ...], share: float, chances: list[dict[int, tuple[float, float]]]) -> float:
    yes, no = share, 1 - share
    for c, v in zip(chances, vote):
        yes, no = yes * c[v][0], no * c[v][1]
    return yes / (yes + no)


def train_classifier(counts: list[tuple[tuple[int, ...], int]], rounds: int = 300, step: float = 0.5) -> dict:
    """Logistic weights by (feature, value) and ``bias``, trained on the estimated labels of all numbers."""
    names = (*LABELERS, "n_digits", "n_groups")
    weights: dict = {"bias": -3.0}
    if not counts:
        return weights
    k = len(LABELERS)
    share, chances = estimate_reliability([(f[:k], n) for f, n in counts])
    rows = [([(name, v) for name, v in zip(names, f)], posterior(f[:k], share, chances), n) for f, n in counts]
    total = sum(n for _, _, n in rows)
    weights |= {f: 0.0 for features, _, _ in rows for f in features}
    # Steps are scaled by how often a feature occurs, so that rare ones are learned too.
    occurs = dict.fromkeys(weights, 0.0)
    for features, _, n in rows:
        for f in ("bias", *features):
            occurs[f] += n / total
    for _ in range(rounds):
        slopes = dict.fromkeys(weights, 0.0)
        for features, label, n in rows:
            z = weights["bias"] + sum(weights[f] for f in features)
            error = n / total * (label - 1 / (1 + math.exp(-max(min(z, 30), -30))))
            for f in ("bias", *features):
                slopes[f] += error
        weights = {f: w + step * (slopes[f] / occurs[f] - 0.001 * w) for f, w in weights.items()}
    return weights
