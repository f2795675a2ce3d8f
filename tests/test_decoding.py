import pytest

from tallywick.plans import feed_jobs
from tests.conftest import data_dir
from tests.helpers import feed_rows, norm_value
from tests.plain_decoder import FIELDS, decode, reason

SCALES = ["odd", "sf0.001", "sf0.01"]


@pytest.mark.parametrize("scale", SCALES)
def test_decode_feed_matches_plain_decoder(spark, scale):
    folder = data_dir(scale)
    expected = []
    for off, _, _, _, ts, payload in feed_rows(folder):
        rec = decode(payload)
        if rec is not None:
            expected.append((off, *[norm_value(rec[f]) for f in FIELDS]))
    got = [(r.feed_offset, *[norm_value(r[f]) for f in FIELDS]) for r in feed_jobs.decode_feed(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("scale", SCALES)
def test_quarantine_is_the_complement(spark, scale):
    folder = data_dir(scale)
    bad = feed_jobs.quarantine_bad_messages(spark, folder)
    assert bad.columns == ["feed_offset", "channel", "arrival_ts", "payload"]
    expected = sorted((off, p) for off, _, _, _, _, p in feed_rows(folder) if decode(p) is None)
    assert sorted((r.feed_offset, r.payload) for r in bad.collect()) == expected
    good = feed_jobs.decode_feed(spark, folder).count()
    assert good + len(expected) == len(feed_rows(folder))


# Decoding cases: the payload and the expected record (None = bad), made up for the test.
CASES = [
    ('{"state": NaN}', {"state": None}),
    ('{"state": "NaN"}', {"state": "NaN"}),
    ('{"latitude": NaN}', {"latitude": None}),
    ('{"n_guns_involved": 2.0}', {"n_guns_involved": "2.0"}),
    ('{"notes": false}', {"notes": "false"}),
    ('{"latitude": 3}', {"latitude": 3.0}),
    ('{"state": "Ohio", "extra": 1}', {"state": "Ohio"}),
    ('{"incident_id": NaN}', None),
    ('{"incident_id": 1.0}', None),
    ('{"n_killed": "3"}', None),
    ('{"incident_id": 3000000000}', None),
    ('{"incident_url_fields_missing": "true"}', None),
    ("{bad", None),
    ("", None),
    ("   ", None),
    ("null", None),
    ("[1, 2]", None),
    ('{"state": "Ohio"} trailing', None),
    ('{"state":"Ohio"},"x":{"a":1}', None),
    ('{"state":"Ohio"}],"x":[{"a":1}', None),
    ('{"state":"Ohio"}],[{"a":1}', None),
    ('{"state":"Ohio"}]] [[', None),
    ('{"a":1},{"state":"Ohio"}', None),
    ('1,"record":{"state":"Ohio"}', None),
    ('{"state": {"a": 1}}', None),
    ('{"state": [1]}', None),
    ('{"latitude": "NaN"}', None),
    ('{"latitude": Infinity}', None),
    ('{"other": Infinity}', None),
    ('{"other": [NaN, {"b": -1.5e+3, "c": "x"}, [], {}], "state": "a"}', {"state": "a"}),
    ('{"state": 14.50, "notes": 1e3, "address": -0}', {"state": "14.50", "notes": "1e3", "address": "-0"}),
    (r'{"state": "\"NaN\"", "notes": "a\\\\", "address": "\u0001A\\u0041"}', {"state": '"NaN"', "notes": "a\\\\", "address": "\x01A\\u0041"}),
    ('{"state": "{a}", "notes": "[1]", "address": "12", "date": ""}', {"state": "{a}", "notes": "[1]", "address": "12", "date": ""}),
    ('{"st\\u0061te": "Ohio"}', {"state": "Ohio"}),
    ('{"state": "a", "state": "b"}', {"state": "b"}),
    ('{"latitude": -0.5E-2, "n_killed": -7}', {"latitude": -0.005, "n_killed": -7}),
    ('{"n_killed": 01}', None),
    ('{"n_killed": +1}', None),
    ('{"latitude": .5}', None),
    ('{"state": Ohio}', None),
    ("{'state': 'Ohio'}", None),
    ('{state: "Ohio"}', None),
    ('{1: 2}', None),
    ('{"state": "a" "b"}', None),
    ('{"state": "a",}', None),
    ('{"state": "line\nfeed"}', None),
    ('{"state": "bad \\x escape"}', None),
    ('{"state": "a\x01"}', None),
    ('{"state": "open', None),
    ('"text"', None),
    ("NaN", None),
    ("{}", {"state": None}),
    ('{"notes": "' + "\\n\\u00e9x" * 100_000 + '", "state": true}', {"state": "true", "notes": "\nÉx".lower() * 100_000}),
    ("\u00a0\x1f", None),
    ('\x0b{"state": "a"}', None),
    ('{"state": " \\u00a0Ohio\\t"}', {"state": "  Ohio\t"}),
]


def test_decoding_cases(spark):
    from datetime import datetime

    from tallywick.operators.decode import DECODED_FLAG, flag_messages
    from tallywick.schema import FEED_SCHEMA

    rows = [(i, "kinesis", None, None, datetime(2026, 3, 2), p) for i, (p, _) in enumerate(CASES)]
    out = {r.feed_offset: r for r in flag_messages(spark.createDataFrame(rows, FEED_SCHEMA)).collect()}
    for i, (payload, expected) in enumerate(CASES):
        row = out[i]
        assert row[DECODED_FLAG] == (expected is not None), payload
        assert (decode(payload) is not None) == (expected is not None), payload
        if expected:
            for k, v in expected.items():
                assert row[k] == v, payload


def test_reasons(spark):
    from tallywick.operators.decode import quarantine, reasons

    more = ['{"n_killed": "3", "notes": {}, "x": [], "incident_id": 1.5}', '{"n_killed": "3"} x']
    payloads = [p for p, _ in CASES] + more + [None]
    table = spark.createDataFrame([(i, "kinesis", None, p) for i, p in enumerate(payloads)], "feed_offset long, channel string, arrival_ts timestamp, payload string")
    got = {r.feed_offset: (r.reason, r.wrong_fields) for r in reasons(quarantine(table)).collect()}
    assert got == {i: reason(p) for i, p in enumerate(payloads) if reason(p)}


def test_decoding_checks_every_field_even_when_one_is_used(spark):
    """Reading one field must still reject a message with a bad value elsewhere."""
    from datetime import datetime

    from tallywick.operators.counts import count_by_key
    from tallywick.operators.decode import decode_feed
    from tallywick.schema import FEED_SCHEMA

    rows = [
        (1, "kinesis", None, None, datetime(2026, 3, 2), '{"state": "Ohio", "n_killed": "3"}'),
        (2, "kinesis", None, None, datetime(2026, 3, 2), '{"state": "Ohio", "n_killed": 3}'),
    ]
    decoded = decode_feed(spark.createDataFrame(rows, FEED_SCHEMA))
    assert [tuple(r) for r in count_by_key(decoded, "state").collect()] == [("Ohio", 1)]
