import json
import math
from collections import Counter

import duckdb
import pytest

from tallywick.plans import export_jobs, totals_jobs
from tests.conftest import data_dir
from tests.helpers import batch_text, decoded_feed, norm_value, rows_of
from tests.plain_decoder import FIELDS, decode

TOKENS = {"", "NaN", "nan", "N/A", "NULL", "n/a"}
INTS = {"incident_id", "n_killed", "n_injured"}
DOUBLES = {"congressional_district", "latitude", "longitude", "state_house_district", "state_senate_district"}


def typed_export(folder):
    con = duckdb.connect()
    cols = con.sql(f"SELECT * FROM '{folder}/incident_export.parquet' LIMIT 0").columns
    out = Counter()
    for row in con.sql(f"SELECT * FROM '{folder}/incident_export.parquet'").fetchall():
        cells = dict(zip(cols, row))
        rec = []
        for f in FIELDS:
            v = cells.get(f)
            if v is None or v in TOKENS:
                rec.append(None)
            elif f in INTS:
                rec.append(int(v))
            elif f in DOUBLES:
                rec.append(float(v))
            elif f == "incident_url_fields_missing":
                rec.append({"True": True, "False": False}.get(v))
            else:
                rec.append(v)
        out[tuple(norm_value(x) for x in rec)] += 1
    return out


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_decode_csv_export(spark, scale):
    folder = data_dir(scale)
    assert rows_of(export_jobs.decode_csv_export(spark, folder)) == typed_export(folder)


@pytest.mark.parametrize("scale", ["odd"])
def test_messages_and_json_files_round_trip(spark, scale, tmp_dir):
    folder = data_dir(scale)
    want = typed_export(folder)
    for df in (
        export_jobs.publish_csv_messages(spark, folder).select("value"),
        export_jobs.export_csv_json_files(spark, folder, folder=f"{tmp_dir}/json", max_lines_per_file=100),
    ):
        got = Counter()
        for r in df.collect():
            rec = decode(r.value)
            assert rec is not None
            got[tuple(norm_value(rec[f]) for f in FIELDS)] += 1
        assert got == want
    assert all(r.key == "incidents" for r in export_jobs.publish_csv_messages(spark, folder).collect())
    keys = {json.loads(r.value).keys().__len__() for r in export_jobs.publish_csv_messages(spark, folder).collect()}
    assert keys == {28}


def _batch_counts(folder, batch, field):
    c = Counter()
    for _, ts, rec in decoded_feed(folder):
        if batch_text(ts) == batch:
            c[rec[field]] += 1
    return c


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_merge_and_union_totals(spark, scale):
    folder = data_dir(scale)
    busiest = Counter(batch_text(ts) for _, ts, _ in decoded_feed(folder)).most_common(1)[0][0]
    stored = dict(duckdb.sql(f"SELECT name, quantity FROM '{folder}/state_totals.parquet'").fetchall())
    delta = _batch_counts(folder, busiest, "state")
    merged = Counter(stored)
    merged.update(delta)
    got = rows_of(totals_jobs.merge_state_totals(spark, folder, busiest))
    assert got == Counter({(k, q): 1 for k, q in merged.items()})
    union = rows_of(totals_jobs.totals_union_delta(spark, folder, busiest))
    assert union == Counter(stored.items()) + Counter(delta.items())
