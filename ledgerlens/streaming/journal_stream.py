"""Streaming jobs over the line journal, read as files in arrival order.

Exactly-once without a transactional sink: every micro-batch writes its output into a folder
named after its batch id, replacing that folder if the batch is replayed after a failure, and
Structured Streaming's checkpoint records which batches are done. Readers combine all batch
folders with an order-insensitive rule (largest ``change_id`` wins, latest batch wins), so late
entries and replays give the same final table as one pass over the whole journal.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.operators import audit as A
from ledgerlens.operators import journal
from ledgerlens.operators.lookups import checked_broadcast
from ledgerlens.schemas import FINDINGS, LINE_CHANGES, LINE_COLUMNS, SEGMENT_KEY
from ledgerlens.settings import AuditSettings
from ledgerlens.sources.storage import VersionedTable, conform, count_files, is_committed, is_folder, list_children

# A run takes the files that lie ready in at most this many batches.
BATCHES_PER_RUN = 4


def journal_stream(
    spark: SparkSession, source_dir: str, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The journal folder as a stream of entries, files taken in arrival (modification) order.

    A batch is compared with all that earlier batches stored. Unless told otherwise, batches
    therefore take a fixed share of the folder's files: with a fixed number of files, a journal
    twice as long would be read twice as often.
    """
    if not list_children(spark, source_dir):
        raise FileNotFoundError(f"no journal files under {source_dir}")
    if max_files_per_trigger is None:
        max_files_per_trigger = -(-count_files(spark, source_dir) // BATCHES_PER_RUN)
    return (
        spark.readStream.schema(LINE_CHANGES)
        .option("pathGlobFilter", file_glob)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(source_dir)
    )


def stored_journal_stream(spark: SparkSession, path: str) -> DataFrame:
    """The journal table at ``path`` as a stream, be it one file or a folder of part files."""
    if is_folder(spark, path):
        return journal_stream(spark, path)
    folder, _, name = path.rpartition("/")
    return journal_stream(spark, folder, name)


def batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id:012d}"


def read_batches(spark: SparkSession, root: str, schema=None, after: int = -1) -> DataFrame | None:
    """All committed folders of batches later than ``after`` with their ``batch_id``; None when empty."""
    done = [
        n for n in list_children(spark, root)
        if n.startswith("batch_id=") and int(n[9:]) > after and is_committed(spark, f"{root}/{n}")
    ]
    if not done:
        return None
    reader = spark.read.option("basePath", root)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(*[f"{root}/{n}" for n in sorted(done)])


def run_stream(query_builder, trigger_once: bool) -> StreamingQuery:
    q = query_builder.trigger(availableNow=True).start() if trigger_once else query_builder.start()
    if trigger_once:
        q.awaitTermination()
    return q


# ---------------------------------------------------------------- merge the journal into the lines

def start_merge_stream(
    stream: DataFrame, state_dir: str, checkpoint_dir: str, trigger_once: bool = True, fold_every: int = 16,
) -> StreamingQuery:
    """Apply journal batches: per batch, the latest entry of each line key is stored.

    Every ``fold_every`` batches, what they hold is folded into one table of latest entries, so
    readers combine that table with a bounded number of batches. The largest ``change_id`` of a line
    decides, so an entry that is folded twice changes nothing.
    """
    applied = f"{state_dir}/applied"

    def apply(batch: DataFrame, batch_id: int) -> None:
        latest = journal.latest_changes(batch)
        latest.write.mode("overwrite").parquet(batch_path(applied, batch_id))
        if (batch_id + 1) % fold_every == 0:
            known = applied_latest(batch.sparkSession, state_dir, before=batch_id)
            VersionedTable(batch.sparkSession, f"{state_dir}/folded").write(known, batch_id)

    builder = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_dir)
    return run_stream(builder, trigger_once)


def applied_latest(spark: SparkSession, state_dir: str, before: int | None = None) -> DataFrame | None:
    """Per line key, the latest applied entry over all batches; the folded table read is from a batch
    earlier than ``before``."""
    folded = VersionedTable(spark, f"{state_dir}/folded")
    last = folded.latest_version(before)
    batches = read_batches(spark, f"{state_dir}/applied", after=-1 if last is None else last)
    parts = [] if batches is None else [batches.drop("batch_id")]
    if last is not None:
        parts.append(folded.read(last))
    return journal.latest_changes(reduce(DataFrame.unionByName, parts)) if parts else None


def current_lines(spark: SparkSession, lines: DataFrame, state_dir: str) -> DataFrame:
    """The stored lines: snapshot with every applied batch merged in (latest entry wins)."""
    latest = applied_latest(spark, state_dir)
    if latest is None:
        return lines.select(*LINE_COLUMNS).distinct()
    return journal.merge_latest(lines, latest)


# ---------------------------------------------------------------- hourly counts with late data

def start_change_counts_stream(
    stream: DataFrame, state_dir: str, checkpoint_dir: str, trigger_once: bool = True,
) -> StreamingQuery:
    """Distinct entries per hour of entry time and operation, updated as entries arrive.

    Each batch stores its distinct entries by day, then counts the hours it touched again over
    all stored entries of those days. Nothing expires, so an entry counts however late it comes
    and in whatever order files arrive, and a repeated delivery counts once.
    """
    entries, out = f"{state_dir}/entries", f"{state_dir}/counts"

    def store(batch: DataFrame, batch_id: int) -> None:
        hour = F.date_trunc("hour", "entry_ts")
        seen = batch.select("change_id", "op", hour.alias("window_start"), F.to_date(hour).alias("day")).distinct()
        seen.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("day").parquet(
            batch_path(entries, batch_id))
        spark = batch.sparkSession
        new = spark.read.parquet(batch_path(entries, batch_id))
        hours = checked_broadcast(new.select("day", "window_start").distinct())
        known = read_batches(spark, entries)
        if known is None or "day" not in known.columns:  # only empty batches so far
            return
        counts = known.join(hours, ["day", "window_start"], "left_semi").groupBy("window_start", "op").agg(
            F.count_distinct("change_id").alias("changes"))
        counts.write.mode("overwrite").parquet(batch_path(out, batch_id))

    builder = stream.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint_dir)
    return run_stream(builder, trigger_once)


def change_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """Final counts: for each (hour, operation), the value from the latest batch that updated it."""
    batches = read_batches(spark, f"{state_dir}/counts")
    if batches is None:
        return spark.createDataFrame([], "window_start timestamp, op string, changes bigint")
    latest = F.max_by(F.col("changes"), F.col("batch_id"))
    return batches.groupBy("window_start", "op").agg(latest.cast("bigint").alias("changes"))


# ---------------------------------------------------------------- findings kept current

def start_findings_stream(
    stream: DataFrame,
    lines: DataFrame,
    headers: DataFrame,
    units: DataFrame,
    rules: DataFrame,
    settings: AuditSettings,
    state_dir: str,
    checkpoint_dir: str,
    trigger_once: bool = True,
) -> StreamingQuery:
    """Keep the findings current: each batch re-audits only the segments its entries touch.

    The first run stores the audit of the snapshot as the base findings. Every batch stores its
    line entries (as the merge stream does), the segments they touch, and the audit of those
    segments on the lines as they now stand.
    """
    spark, lines = lines.sparkSession, journal.without_text(lines)
    base_path = f"{state_dir}/base_findings"
    if not is_committed(spark, base_path):
        conform(A.audit_accounts(lines, headers, units, rules, settings), FINDINGS) \
            .write.mode("overwrite").parquet(base_path)
    applied, touched, merged, redone = (f"{state_dir}/{n}" for n in ("applied", "segments", "lines", "findings"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        journal.latest_changes(journal.without_text(batch)).write.mode("overwrite").parquet(
            batch_path(applied, batch_id))
        segs = batch.select(*SEGMENT_KEY).distinct()
        segs.write.mode("overwrite").parquet(batch_path(touched, batch_id))
        segs = checked_broadcast(spark.read.parquet(batch_path(touched, batch_id)))
        latest = journal.latest_changes(
            read_batches(spark, applied).drop("batch_id").join(segs, SEGMENT_KEY, "left_semi")
        )
        # The audit reads these lines several times, so they are merged once and stored.
        journal.merge_latest(lines.join(segs, SEGMENT_KEY, "left_semi"), latest).write.mode("overwrite").parquet(
            batch_path(merged, batch_id))
        seg_lines = spark.read.schema(lines.schema).parquet(batch_path(merged, batch_id))
        found = A.audit_accounts(seg_lines, headers, units, rules, settings)
        conform(found, FINDINGS).write.mode("overwrite").parquet(batch_path(redone, batch_id))

    builder = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_dir)
    return run_stream(builder, trigger_once)


def current_findings(spark: SparkSession, state_dir: str) -> DataFrame:
    """Base findings outside touched segments, plus each touched segment's latest re-audit."""
    base = spark.read.schema(FINDINGS).parquet(f"{state_dir}/base_findings")
    touched = read_batches(spark, f"{state_dir}/segments")
    if touched is None:
        return base
    last = touched.groupBy(*SEGMENT_KEY).agg(F.max("batch_id").alias("batch_id"))
    redone = read_batches(spark, f"{state_dir}/findings")
    kept = base.join(last.select(*SEGMENT_KEY), SEGMENT_KEY, "left_anti").select(*FINDINGS.fieldNames())
    fresh = redone.join(last, [*SEGMENT_KEY, "batch_id"], "left_semi").drop("batch_id")
    return kept.unionByName(fresh.select(*FINDINGS.fieldNames()))
