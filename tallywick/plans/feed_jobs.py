"""Jobs over the raw message feed: decoding, batching, per-batch metrics and feed health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallywick.functions.batches import batch_end, batch_text
from tallywick.functions.keys import normalize_key
from tallywick.functions.patterns import gun_status_matches, gun_status_present
from tallywick.operators.batching import assign_batches
from tallywick.operators.counts import count_by_key, key_column, match_counts
from tallywick.operators.decode import DECODED_FLAG, bad_messages, decoded_records, fail_on_bad, flag_messages, reasons
from tallywick.operators.dedupe import dedupe_offsets
from tallywick.operators.ranking import rank_all, top_n_per_group
from tallywick.schema import DEFAULT_BATCH_SECONDS, DEFAULT_TOP_N, INCIDENT_COLUMNS, PLACE, STATE
from tallywick.session import new_work_dir, use_utc
from tallywick.sources.feed import read_feed
from tallywick.sources.tables import read_table


# Reference SQL over the tables registered as views under their names
# (timestamps are UTC).  Batch ends: epoch microseconds rounded down to the
# interval, plus one interval.
ASSIGN_FEED_BATCHES_SQL = """
SELECT feed_offset, arrival_ts,
       make_timestamp((epoch_us(arrival_ts) // 20000000 + 1) * 20000000) AS batch_time,
       strftime(make_timestamp((epoch_us(arrival_ts) // 20000000 + 1) * 20000000), '%Y-%m-%d %H:%M:%S') AS batch_text
FROM incident_feed
"""
DEDUPE_REDELIVERED_MESSAGES_SQL = """
SELECT DISTINCT ON (feed_offset) feed_offset, channel, stream_key, file_name, arrival_ts, payload
FROM incident_feed
"""
PRODUCER_KEY_COUNTS_SQL = """
SELECT channel, stream_key, count(*) AS messages, count(DISTINCT feed_offset) AS offsets
FROM incident_feed GROUP BY channel, stream_key
"""
PREVIEW_BATCH_LINES_SQL = """
SELECT batch_text, CAST(position AS INTEGER) AS position, feed_offset, payload FROM (
  SELECT strftime(make_timestamp((epoch_us(arrival_ts) // 20000000 + 1) * 20000000), '%Y-%m-%d %H:%M:%S') AS batch_text,
         row_number() OVER (PARTITION BY epoch_us(arrival_ts) // 20000000 ORDER BY feed_offset) AS position,
         feed_offset, payload
  FROM incident_feed)
WHERE position <= 10
"""

def _flagged(spark: SparkSession, tables_dir: str, channel: str | None = None) -> DataFrame:
    use_utc(spark)
    return flag_messages(read_feed(spark, tables_dir, channel))


def _decoded_in_batches(
    spark: SparkSession, tables_dir: str, seconds: int = DEFAULT_BATCH_SECONDS, channel: str | None = None
) -> DataFrame:
    flagged = _flagged(spark, tables_dir, channel)
    return decoded_records(flagged, keep=["feed_offset", "arrival_ts"]).withColumn(
        "batch_time", batch_end("arrival_ts", seconds)
    )


def decode_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed message that decodes: offset, arrival time and the 28 fields."""
    return decoded_records(_flagged(spark, tables_dir), keep=["feed_offset", "arrival_ts"])


def quarantine_bad_messages(spark: SparkSession, tables_dir: str, folder: str | None = None, strict: bool = False) -> DataFrame:
    """Write the messages that do not decode, unchanged, to a table of their own and read it back.

    In strict mode the first such message fails the job instead.
    """
    flagged = _flagged(spark, tables_dir)
    bad = bad_messages(fail_on_bad(flagged) if strict else flagged)
    folder = folder or new_work_dir(spark, "set-aside")
    bad.write.parquet(folder)
    return spark.read.schema(bad.schema).parquet(folder)


def quarantine_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The messages that do not decode, each with the reason and the fields that have a wrong type."""
    return reasons(bad_messages(_flagged(spark, tables_dir)))


def late_rows_per_batch(spark: SparkSession, tables_dir: str, seconds: int = DEFAULT_BATCH_SECONDS) -> DataFrame:
    """Per batch, how many messages were delivered, and how many of them in a later micro-batch than the batch's first.

    Copies of a message in the feed do not multiply its deliveries.
    """
    use_utc(spark)
    batches = read_feed(spark, tables_dir).groupBy("feed_offset").agg(F.min("arrival_ts").alias("arrival_ts"))
    read = read_table(spark, tables_dir, "feed_read_log").groupBy("feed_offset", "micro_batch").agg(F.count("*").alias("n"))
    # A batch has few micro-batches, so their counts are all that is compared with its first.
    counts = read.join(batches, "feed_offset").groupBy(batch_end("arrival_ts", seconds).alias("batch_time"), "micro_batch").agg(F.sum("n").alias("n"))
    first = counts.groupBy("batch_time").agg(F.sum("n").alias("deliveries"), F.min_by("n", "micro_batch").alias("in_first"))
    return first.select(batch_text("batch_time").alias("batch_text"), "deliveries", (F.col("deliveries") - F.col("in_first")).alias("late_rows"))


def stream_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per micro-batch of the read log: messages read, the longest wait among them, and messages that had arrived but were read later.

    A message counts where it was read first.  Messages are first counted per
    micro-batch; only these counts, one row per micro-batch, are summed in order.
    """
    use_utc(spark)
    log = read_table(spark, tables_dir, "feed_read_log")
    runs = log.groupBy("micro_batch").agg(F.max("started_ts").alias("started_ts"))
    in_order = Window.orderBy("micro_batch").rowsBetween(Window.unboundedPreceding, 0)
    runs = runs.select("micro_batch", F.max("started_ts").over(in_order).alias("started_ts"))
    arrived = read_feed(spark, tables_dir).groupBy("feed_offset").agg(F.min("arrival_ts").alias("arrival_ts"))
    first = log.groupBy("feed_offset").agg(F.min("micro_batch").alias("micro_batch")).join(arrived, "feed_offset")
    read = first.groupBy("micro_batch").agg(F.count("*").alias("messages_read"), F.min("arrival_ts").alias("oldest"))
    # What is waiting when a micro-batch starts: all that arrived by then, less all that was read by then.  Arrivals are
    # counted per instant and summed hour by hour.  A message stamped later than its own micro-batch's start never waits.
    waits = first.join(runs.withColumnRenamed("micro_batch", "_run"), F.col("_run") == F.col("micro_batch")).drop("_run")
    on_time = waits.where(F.col("arrival_ts") <= F.col("started_ts"))
    events = (
        on_time.groupBy(F.col("arrival_ts").alias("at")).agg(F.count("*").alias("n")).withColumn("micro_batch", F.lit(None).cast("bigint"))
        .unionByName(runs.select(F.col("started_ts").alias("at"), F.lit(0).cast("bigint").alias("n"), "micro_batch"))
        .withColumn("hour", F.date_trunc("hour", "at"))
    )
    within = Window.partitionBy("hour").orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    hours = events.groupBy("hour").agg(F.sum("n").alias("n"))
    before = hours.select("hour", (F.sum("n").over(Window.orderBy("hour")) - F.col("n")).alias("before"))
    so_far = events.withColumn("so_far", F.sum("n").over(within)).where("micro_batch is not null").join(before, "hour")
    arrivals = so_far.select("micro_batch", (F.col("so_far") + F.col("before")).alias("arrived"))
    done = on_time.groupBy("micro_batch").agg(F.count("*").alias("on_time"))
    rows = runs.join(read, "micro_batch", "left").join(arrivals, "micro_batch").join(done, "micro_batch", "left")
    wait = F.floor((F.unix_micros("started_ts") - F.unix_micros("oldest")) / 1000)
    return rows.select(
        "micro_batch",
        "started_ts",
        F.coalesce("messages_read", F.lit(0)).cast("bigint").alias("messages_read"),
        F.when(F.col("oldest").isNotNull(), F.greatest(wait, F.lit(0))).cast("bigint").alias("longest_wait_ms"),
        (F.col("arrived") - F.coalesce(F.sum("on_time").over(in_order), F.lit(0))).cast("bigint").alias("backlog"),
    )


def assign_feed_batches(spark: SparkSession, tables_dir: str, seconds: int = DEFAULT_BATCH_SECONDS) -> DataFrame:
    """Each message's processing batch, labelled by the interval's end."""
    use_utc(spark)
    feed = read_feed(spark, tables_dir).select("feed_offset", "arrival_ts")
    return assign_batches(feed, seconds)


def _counts_per_batch(spark: SparkSession, tables_dir: str, field: str, normalize: bool) -> DataFrame:
    decoded = _decoded_in_batches(spark, tables_dir)
    counts = count_by_key(decoded, key_column(field, normalize), group=["batch_time"])
    return counts.select(batch_text("batch_time").alias("batch_text"), "name", "quantity")


def state_counts_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded records per exact state in each 20-second batch, every key kept."""
    return _counts_per_batch(spark, tables_dir, STATE, normalize=False)


def place_counts_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded records per exact city or county in each 20-second batch, every key kept."""
    return _counts_per_batch(spark, tables_dir, PLACE, normalize=False)


def normalized_state_counts_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded records per normalized state in each 20-second batch."""
    return _counts_per_batch(spark, tables_dir, STATE, normalize=True)


def normalized_place_counts_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded records per normalized city or county in each 20-second batch."""
    return _counts_per_batch(spark, tables_dir, PLACE, normalize=True)


def _matches_per_batch(spark: SparkSession, tables_dir: str, require_id: bool) -> DataFrame:
    # Every batch with a message gets a row, so the flagged feed is counted,
    # not only the decoded records.
    flagged = _flagged(spark, tables_dir).withColumn("batch_time", batch_end("arrival_ts", DEFAULT_BATCH_SECONDS))
    counts = match_counts(flagged, ["batch_time"], require_id, decoded_flag=F.col(DECODED_FLAG))
    return counts.select(batch_text("batch_time").alias("batch_text"), "quantity")


def matching_rows_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch, decoded records with a Stolen or Unknown gun, whatever their id."""
    return _matches_per_batch(spark, tables_dir, require_id=False)


def matching_ids_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch, decoded records with a Stolen or Unknown gun that carry an incident id."""
    return _matches_per_batch(spark, tables_dir, require_id=True)


def _top_per_batch(spark: SparkSession, tables_dir: str, field: str, normalize: bool, n: int) -> DataFrame:
    decoded = _decoded_in_batches(spark, tables_dir)
    counts = count_by_key(decoded, key_column(field, normalize), group=["batch_time"])
    top = top_n_per_group(counts, ["batch_time"], n)
    return top.select(batch_text("batch_time").alias("batch_text"), "position", "name", "quantity")


def top_states_per_batch(spark: SparkSession, tables_dir: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """The n raw state keys with most records in each batch."""
    return _top_per_batch(spark, tables_dir, STATE, False, n)


def top_places_per_batch(spark: SparkSession, tables_dir: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """The n raw city or county keys with most records in each batch."""
    return _top_per_batch(spark, tables_dir, PLACE, False, n)


def top_normalized_states_per_batch(spark: SparkSession, tables_dir: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """The n normalized state keys with most records in each batch."""
    return _top_per_batch(spark, tables_dir, STATE, True, n)


def top_normalized_places_per_batch(spark: SparkSession, tables_dir: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """The n normalized city or county keys with most records in each batch."""
    return _top_per_batch(spark, tables_dir, PLACE, True, n)


def normalize_key_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw state and city spelling, its normalized key and its record count."""
    decoded = decoded_records(_flagged(spark, tables_dir), keep=[])
    pairs = F.array(
        F.struct(F.lit(STATE).alias("field"), F.col(STATE).alias("raw")),
        F.struct(F.lit(PLACE).alias("field"), F.col(PLACE).alias("raw")),
    )
    counts = decoded.select(F.inline(pairs)).groupBy("field", "raw").agg(F.count(F.lit(1)).alias("records"))
    # Normalizing after the aggregation touches each distinct spelling once.
    return counts.select("field", "raw", normalize_key("raw").alias("normalized"), "records")


def present_gun_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded records whose gun_stolen is present (bare NaN tokens are already null)."""
    decoded = decoded_records(_flagged(spark, tables_dir), keep=["feed_offset"])
    return decoded.where(gun_status_present("gun_stolen")).select("feed_offset", "incident_id", "gun_stolen")


def stolen_or_unknown_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded records whose packed gun_stolen list has a Stolen or Unknown entry."""
    decoded = decoded_records(_flagged(spark, tables_dir), keep=["feed_offset"])
    return decoded.where(gun_status_matches("gun_stolen")).select("feed_offset", "incident_id", "gun_stolen")


def preview_batch_lines(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The first n raw lines of each batch by offset, bad ones included."""
    use_utc(spark)
    feed = assign_batches(read_feed(spark, tables_dir).select("feed_offset", "arrival_ts", "payload"))
    w = Window.partitionBy("batch_time").orderBy(F.col("feed_offset").asc_nulls_last())
    first = feed.withColumn("position", F.row_number().over(w)).where(F.col("position") <= n)
    return first.select("batch_text", "position", "feed_offset", "payload")


def batch_record_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: messages received, how many decoded and how many were set aside."""
    flagged = _flagged(spark, tables_dir).withColumn("batch_time", batch_end("arrival_ts", DEFAULT_BATCH_SECONDS))
    counts = flagged.groupBy("batch_time").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col(DECODED_FLAG), F.lit(1))).alias("decoded"),
    )
    return counts.select(
        batch_text("batch_time").alias("batch_text"),
        "messages",
        "decoded",
        (F.col("messages") - F.col("decoded")).alias("bad"),
    )


def dedupe_redelivered_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per feed offset: redelivered copies dropped, resent payloads kept."""
    return dedupe_offsets(read_feed(spark, tables_dir))


def rank_state_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every exact state of the decoded feed, ranked by count then name, with no cut."""
    decoded = decoded_records(_flagged(spark, tables_dir), keep=[])
    ranked = rank_all(count_by_key(decoded, STATE))
    return ranked.select("position", "name", "quantity")


def producer_key_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages and distinct offsets per channel and producer key: shard load."""
    feed = read_feed(spark, tables_dir).select("channel", "stream_key", "feed_offset")
    # Two-step distinct count: the first aggregation collapses redelivered
    # copies per offset (partial aggregation keeps a hot key's shuffle small),
    # the second sums per producer key.
    per_offset = feed.groupBy("channel", "stream_key", "feed_offset").agg(F.count(F.lit(1)).alias("copies"))
    return per_offset.groupBy("channel", "stream_key").agg(
        F.sum("copies").cast("bigint").alias("messages"),
        F.count("feed_offset").alias("offsets"),
    )


def decoded_columns() -> list[str]:
    return ["feed_offset", "arrival_ts", *INCIDENT_COLUMNS]
