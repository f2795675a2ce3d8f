"""Jobs over incidents as such: casualties, guns and participants in the archive.

The archive may hold an incident's record many times, after replays and
redeliveries.  These jobs count records that agree in every incident field once,
whatever batch they came in.

Lists of guns and participants are packed into text, ``0::Male||1::Female``.
The number ties an entry to those of the same gun or person in other lists.
Parts that don't start with a number and ``::`` are skipped, and the first of
several entries with one number counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywick.functions.keys import normalize_key
from tallywick.schema import GUN_STOLEN, INCIDENT_COLUMNS, STATE
from tallywick.session import use_utc
from tallywick.sinks.archive import read_archive
from tallywick.sources.tables import table_path

PARTICIPANT_FIELDS = ("age", "age_group", "gender", "name", "relationship", "status", "type")


def incident_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct record of the archive once, without its batch."""
    use_utc(spark)
    return read_archive(spark, table_path(tables_dir, "incident_archive")).select(*INCIDENT_COLUMNS).distinct()


def packed_entries(packed: str) -> Column:
    """The entries of a packed list as an array of (number, value); empty for null."""
    parts = F.filter(F.split(F.coalesce(packed, F.lit("")), r"\|\|", -1), lambda p: p.rlike("^[0-9]{1,9}::"))
    return F.transform(
        parts,
        lambda p: F.struct(
            F.substring_index(p, "::", 1).cast("int").alias("number"),
            F.substring(p, F.instr(p, "::") + 2, F.length(p)).alias("value"),
        ),
    )


def unpacked(fields: dict[str, str]) -> Column:
    """One struct for each number in any of the packed lists: the number and its value in each list, or null.

    ``fields`` maps names in the struct to packed columns.
    """
    lists = {name: packed_entries(packed) for name, packed in fields.items()}
    numbers = F.array_distinct(F.flatten(F.array(*[F.transform(entries, lambda e: e["number"]) for entries in lists.values()])))

    def values(number: Column) -> Column:
        first = [F.get(F.filter(entries, lambda e: e["number"] == number), F.lit(0))["value"].alias(name) for name, entries in lists.items()]
        return F.struct(number.alias("number"), *first)

    return F.transform(numbers, values)


def casualties_by_state_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents, people killed and people injured per normalized state and month of the incident.

    ``month`` is null where the date is missing or no calendar date.
    """
    is_date = F.col("date").rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}") & (F.length("date") == 10) & F.col("date").try_cast("date").isNotNull()
    return (
        incident_records(spark, tables_dir)
        .groupBy(normalize_key(STATE).alias("state"), F.when(is_date, F.substring("date", 1, 7)).alias("month"))
        .agg(
            F.count("*").alias("incidents"),
            F.sum(F.coalesce("n_killed", F.lit(0))).cast("bigint").alias("killed"),
            F.sum(F.coalesce("n_injured", F.lit(0))).cast("bigint").alias("injured"),
        )
    )


def gun_status_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Guns, and incidents with such a gun, per exact gun type and status.

    An incident's guns are counted by kind before they are grouped, so no second shuffle is
    needed to tell incidents apart.
    """
    guns = incident_records(spark, tables_dir).select(unpacked({"gun_type": "gun_type", "status": GUN_STOLEN}).alias("guns"))
    kinds = guns.select(F.transform("guns", lambda g: F.struct(g["gun_type"].alias("gun_type"), g["status"].alias("status"))).alias("kinds"))
    counted = kinds.select("kinds", F.explode(F.array_distinct("kinds")).alias("kind")).select(
        "kind.*", F.size(F.filter("kinds", lambda k: k.eqNullSafe(F.col("kind")))).alias("guns")
    )
    return counted.groupBy("gun_type", "status").agg(F.sum("guns").alias("guns"), F.count("*").alias("incidents"))


def incident_participants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per participant of each incident, with what the record tells about the person."""
    people = unpacked({field: f"participant_{field}" for field in PARTICIPANT_FIELDS})
    return (
        incident_records(spark, tables_dir)
        .select("incident_id", F.explode(people).alias("person"))
        .select(F.col("incident_id").cast("int"), F.col("person.number").alias("participant"), *[f"person.{field}" for field in PARTICIPANT_FIELDS])
    )
