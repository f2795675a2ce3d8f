"""A brute-force decoder in plain Python: the independent check for Spark decoding.

It applies the record rules directly with the ``json`` module, one message at
a time, so it is only used on small test tables.
"""

from __future__ import annotations

import json
import math

INT_FIELDS = {"incident_id", "n_killed", "n_injured"}
DOUBLE_FIELDS = {"congressional_district", "latitude", "longitude", "state_house_district", "state_senate_district"}
BOOL_FIELDS = {"incident_url_fields_missing"}
FIELDS = [
    "incident_id", "date", "state", "city_or_county", "address", "n_killed", "n_injured", "incident_url",
    "incident_url_fields_missing", "congressional_district", "gun_stolen", "gun_type", "incident_characteristics",
    "latitude", "location_description", "longitude", "n_guns_involved", "notes", "participant_age",
    "participant_age_group", "participant_gender", "participant_name", "participant_relationship",
    "participant_status", "participant_type", "sources", "state_house_district", "state_senate_district",
]


class _Num(str):
    """A JSON number kept as its literal text."""


class _Const(str):
    """A bare NaN / Infinity token."""


class Bad(Exception):
    pass


def decode(payload: str | None) -> dict | None:
    """The decoded record, or None when the message does not decode."""
    return None if reason(payload) else {f: _field(f, _parse(payload).get(f)) for f in FIELDS}


def _constant(token):
    if token != "NaN":
        raise ValueError(token)
    return _Const(token)


def _parse(payload):
    return json.loads(payload, parse_float=_Num, parse_int=_Num, parse_constant=_constant)


def reason(payload: str | None) -> tuple[str, str | None] | None:
    """Why a message does not decode, and the fields of a wrong type; None if it decodes."""
    if not (payload or "").strip():
        return "blank", None
    try:
        obj = _parse(payload)
    except ValueError:
        return "not_json", None
    if not isinstance(obj, dict):
        return "not_object", None
    wrong = []
    for f in FIELDS:
        try:
            _field(f, obj.get(f))
        except Bad:
            wrong.append(f)
    return ("wrong_type", ",".join(wrong)) if wrong else None


def _field(name, v):
    if v is None:
        return None
    if name in INT_FIELDS:
        if isinstance(v, _Num) and v.lstrip("-").isdigit():
            i = int(v)
            if -(2**31) <= i < 2**31:
                return i
        raise Bad
    if name in DOUBLE_FIELDS:
        if isinstance(v, _Const):
            return None
        if isinstance(v, _Num):
            return float(v)
        raise Bad
    if name in BOOL_FIELDS:
        if isinstance(v, bool):
            return v
        raise Bad
    # text field
    if isinstance(v, _Const):
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, _Num):
        return str(v)
    if isinstance(v, str):
        return v
    raise Bad


def same_value(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or (math.isnan(a) and math.isnan(b))
    return a == b
