"""Decoding one JSON message into the declared incident record.

A payload decodes if it is one JSON object (RFC 8259, except that a bare
``NaN`` may stand for any value) whose values fit the declared types:

* an integer field needs a JSON integer in INT range, the boolean field
  ``true`` or ``false``, a double field any number or ``NaN``;
* a text field takes any scalar as its literal text, ``14.50`` gives ``14.50``;
* ``null`` gives null everywhere, a bare ``NaN`` in text and double fields.

``from_json`` would respell numbers, drop the difference between a bare and a
quoted value, and ignore what follows the first value.  So every scalar is
first marked: ``"text"`` becomes ``"<mark>text"`` and ``14.50`` becomes
``"14.50<mark>"``, and the payload is parsed as the only item of a list that
another list follows.  All of it runs on the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallywick.schema import INCIDENT_FIELDS

_MARK = "\x01"
_SPACE = r" \t\n\r"
_STRING = r'"((?:[^"\\]++|\\.)*+)"'
_LITERAL = r"true|false|null|NaN|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
# Anything else outside strings stays as it is and makes the parse fail.
_SCALAR = rf"(?s){_STRING}|({_LITERAL})(?=[{_SPACE}]*(?:[,}}\]]|\z))"
_STRICT = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}
# White space of blank payloads, as for keys.
_BLANK = r"(?U)\A[\s\x1c-\x1f]*\z"

_RECORD = T.StructType([T.StructField(_MARK + n, T.StringType()) for n, _ in INCIDENT_FIELDS] + [T.StructField("end", T.StringType())])
_PARSED = T.ArrayType(T.ArrayType(_RECORD))
_ANY = T.ArrayType(T.ArrayType(T.StringType()))


def _as_list_item(payload: Column, last: str) -> Column:
    """The payload with every scalar marked, as the only item of a list before the list of ``last``."""
    return F.concat(F.lit("[["), F.regexp_replace(payload, _SCALAR, r'"$2\\u0001$1"'), F.lit(f"],[{last}]]"))


def raw_record(payload: Column) -> Column:
    """An array with one item: the marked fields of a payload, or null if it is not one JSON object.

    The check of the parse is a lambda over it, so the parse is not evaluated twice.
    """
    parsed = F.array(F.from_json(_as_list_item(payload, '{"end":"1"}'), _PARSED, _STRICT))

    def record(p: Column) -> Column:
        alone = (F.size(p) == 2) & (F.size(F.get(p, F.lit(0))) == 1) & (F.get(F.get(p, F.lit(1)), F.lit(0)).getField("end") == "1")
        return F.when(alone, F.get(F.get(p, F.lit(0)), F.lit(0)))

    return F.transform(parsed, record)


def is_json(payload: Column) -> Column:
    """Whether a payload is exactly one JSON value."""
    items = F.from_json(_as_list_item(payload, '"end"'), _ANY, _STRICT)
    return F.coalesce((F.size(items) == 2) & (F.size(F.get(items, F.lit(0))) == 1) & (F.get(F.get(items, F.lit(1)), F.lit(0)) == "end"), F.lit(False))


def is_blank(payload: Column) -> Column:
    return F.coalesce(payload, F.lit("")).rlike(_BLANK)


def _field(record: Column, name: str, dtype: T.DataType) -> tuple[Column, Column]:
    """(the value, whether it fits the declared type)."""
    raw = record.getField(_MARK + name)
    quoted, bare = raw.startswith(_MARK), raw.endswith(_MARK)
    literal = F.when(~quoted & bare, F.substring(raw, F.lit(1), F.length(raw) - 1))
    missing = raw.isNull() | (raw == "null" + _MARK)
    nan = raw == "NaN" + _MARK
    if isinstance(dtype, T.StringType):
        value = F.when(quoted, F.substring(raw, 2, 1 << 30)).when(~missing & ~nan, literal)
        return value, quoted | missing | bare
    if isinstance(dtype, T.DoubleType):
        value = F.when(~missing & ~nan, literal.try_cast("double"))
        return value, missing | nan | (value.isNotNull() & ~quoted)
    if isinstance(dtype, T.BooleanType):
        return F.when(literal == "true", True).when(literal == "false", False), missing | literal.isin("true", "false")
    value = literal.try_cast("int")
    return value, missing | value.isNotNull()


def parse_record(payload: Column) -> Column:
    """An array with one item: the 28 fields of a payload and ``decodes``, which tells whether they hold.

    All of it stands in a lambda: as generated code, the checks of 28 fields
    would make a method too large for the JVM to compile.
    """

    def checked(record: Column) -> Column:
        fields = [_field(record, name, dtype) for name, dtype in INCIDENT_FIELDS]
        fits = record.isNotNull()
        for _, fit in fields:
            fits = fits & F.coalesce(fit, F.lit(False))
        return F.struct(*[value.alias(name) for (name, _), (value, _) in zip(INCIDENT_FIELDS, fields)], fits.alias("decodes"))

    return F.transform(raw_record(payload), checked)


def wrong_fields(payload: Column) -> Column:
    """The names of the fields whose values don't fit, in declared order, joined by commas."""
    record = F.get(raw_record(payload), F.lit(0))
    return F.concat_ws(",", *[F.when(~F.coalesce(_field(record, name, dtype)[1], F.lit(False)), name) for name, dtype in INCIDENT_FIELDS])
