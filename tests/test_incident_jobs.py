"""Jobs over incidents against plain Python versions."""

import re
from collections import Counter, defaultdict
from datetime import date

import pytest

from tallywick.plans import incident_jobs
from tallywick.schema import INCIDENT_COLUMNS
from tests.conftest import data_dir, duck
from tests.helpers import normalize, rows_of


def records(scale):
    found = duck(scale).sql(f"SELECT DISTINCT {', '.join(INCIDENT_COLUMNS)} FROM incident_archive").fetchall()
    return [dict(zip(INCIDENT_COLUMNS, r)) for r in found]


def entries(packed):
    found = {}
    for part in (packed or "").split("||"):
        m = re.match(r"([0-9]{1,9})::(.*)\Z", part, re.S)
        if m:
            found.setdefault(int(m[1]), m[2])
    return found


def month(text):
    try:
        return text[:7] if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text or "") and date.fromisoformat(text) else None
    except ValueError:
        return None


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_casualties(spark, scale):
    sums = defaultdict(lambda: [0, 0, 0])
    for r in records(scale):
        s = sums[normalize(r["state"]), month(r["date"])]
        s[0], s[1], s[2] = s[0] + 1, s[1] + (r["n_killed"] or 0), s[2] + (r["n_injured"] or 0)
    assert rows_of(incident_jobs.casualties_by_state_month(spark, data_dir(scale))) == Counter((*k, *v) for k, v in sums.items())


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_guns(spark, scale):
    guns, incidents = Counter(), Counter()
    for r in records(scale):
        types, states = entries(r["gun_type"]), entries(r["gun_stolen"])
        kinds = [(types.get(n), states.get(n)) for n in types.keys() | states.keys()]
        guns.update(kinds)
        incidents.update(set(kinds))
    assert rows_of(incident_jobs.gun_status_by_type(spark, data_dir(scale))) == Counter((*k, n, incidents[k]) for k, n in guns.items())


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_participants(spark, scale):
    expected = Counter()
    for r in records(scale):
        lists = [entries(r[f"participant_{f}"]) for f in incident_jobs.PARTICIPANT_FIELDS]
        expected.update((r["incident_id"], n, *[x.get(n) for x in lists]) for n in set().union(*lists))
    assert rows_of(incident_jobs.incident_participants(spark, data_dir(scale))) == expected


def test_odd_packed_lists(spark):
    odd = ["1::a||1::b||01::c", "x||::y||2:z||3::", "0:::v|||4::w", "1234567890::n||5::line\nbreak", "", None]
    rows = spark.createDataFrame([(t,) for t in odd], "packed string").select(incident_jobs.unpacked({"v": "packed"}).alias("u")).collect()
    assert [{e.number: e.v for e in r.u} for r in rows] == [entries(t) for t in odd]
