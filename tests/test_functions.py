from pyspark.sql import functions as F

from tallywick.functions.keys import OUTER_WHITESPACE, normalize_key
from tallywick.functions.patterns import gun_status_matches
from tests.helpers import WHITESPACE, matches, normalize

# gun_stolen values and whether they count as stolen-or-unknown.
PATTERN_CASES = [
    ("0::Stolen", True), ("0::Unknown", True), ("::Stolen", True),
    ("0::Not-stolen||1::Stolen", True), ("0::Unknown||1::Not-stolen", True), ("0::Stolen||1::Stolen", True),
    ("0::Stolen\n", True), ("x\r0::Stolen", True),
    ("0::Not-stolen", False), ("0::stolen", False), ("0:Stolen", False), ("Stolen", False),
    ("0::Stolen|1::Not-stolen", False), ("0::Stolen ", False), ("0::StolenX", False),
    ("x\n0::Stolen", False), ("0::Stolen\nx", False), ("0::Stolen\r", False),
    ("", False), ("NaN", False), (None, False),
]


def test_pattern_cases(spark):
    df = spark.createDataFrame([(v,) for v, _ in PATTERN_CASES], "g string")
    got = [r.m for r in df.select(gun_status_matches("g").alias("m")).collect()]
    assert got == [e for _, e in PATTERN_CASES]
    assert [matches(v) for v, _ in PATTERN_CASES] == [e for _, e in PATTERN_CASES]


def test_whitespace_set_is_pythons():
    assert sorted(OUTER_WHITESPACE) == sorted(WHITESPACE)
    assert len(OUTER_WHITESPACE) == 29


def test_normalize_matches_python_on_odd_keys(spark):
    # Made-up spellings: every whitespace character on both sides, inner ones kept.
    values = [None, "", "Ohio", " OHIO ", "\tohio\n", "\x1fOhio\x1c", "O'Fallon", "Saint-Veçnfield", "İstanbul",
              "ΣΟΦΟΣ", "New  York", "　Tokyo ", "a b"] + [w + "Mixed Case" + w for w in WHITESPACE]
    df = spark.createDataFrame([(v,) for v in values], "k string")
    got = [r.n for r in df.select(normalize_key("k").alias("n")).collect()]
    assert got == [normalize(v) for v in values]
    again = spark.createDataFrame([(v,) for v in got], "k string").select(normalize_key("k").alias("n"))
    assert [r.n for r in again.collect()] == got
