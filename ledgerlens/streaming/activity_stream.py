"""Tables that follow the line journal: branch totals and users' editing sessions.

Each micro-batch works out what its entries change and stores the corrected table as the version
with the batch's number. A batch that is run again after a failure starts from the version before
it and writes the same one, so nothing is lost or counted twice. Late and repeated entries are
handled by what is stored of earlier batches, not by waiting for them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.functions import expressions as X
from ledgerlens.operators import journal
from ledgerlens.schemas import INVOICE_KEY, LINE_KEY
from ledgerlens.sources.storage import VersionedTable
from ledgerlens.streaming.journal_stream import batch_path, read_batches, run_stream

BRANCH_KEY = ["company", "division", "branch"]
TOTALS = ["invoices", "sale_lines", "trade_lines", "uncoded_trades"]
USER_KEY = ["user_id", *BRANCH_KEY]


# ---------------------------------------------------------------- branch totals

def branch_totals(lines: DataFrame) -> DataFrame:
    """Invoices, sales, trade-ins and trade-ins without an account of every branch with a line."""
    kind = F.col("line_type")
    per_invoice = lines.groupBy(*INVOICE_KEY).agg(
        F.count_if(kind == "L").alias("sale_lines"), F.count_if(kind == "T").alias("trade_lines"),
        F.count_if((kind == "T") & X.blank_or_null("allowance_acct")).alias("uncoded_trades"))
    return per_invoice.groupBy(*BRANCH_KEY).agg(
        F.count(F.lit(1)).alias("invoices"), *[F.sum(c).alias(c) for c in TOTALS[1:]])


def _changed_totals(lines: DataFrame, entries: DataFrame, batch_id: int) -> DataFrame:
    """What batch ``batch_id`` adds to each branch's totals; ``entries`` holds its entries and all earlier ones.

    Only the invoices that the batch names can change. Their lines are looked up by hash, as sorting
    all lines for every batch would take longest.
    A line's state is that of its latest entry before or after the batch, else that of the snapshot.
    """
    uncoded = X.blank_or_null("allowance_acct")
    values = [c for c in journal.VALUE_COLUMNS if c != "description"]
    named = entries.where(F.col("batch_id") == batch_id).select(*INVOICE_KEY).distinct().hint("shuffle_hash")
    snapshot = lines.select(
        *LINE_KEY, uncoded.alias("uncoded"), F.xxhash64(*values, *[F.isnull(c) for c in values]).alias("copy"),
    ).join(named, INVOICE_KEY, "left_semi").distinct().select(
        *LINE_KEY, F.lit(False).alias("unkeyed"), F.lit(1).alias("found"), F.col("uncoded").cast("int").alias("found_uncoded"))
    # 0: deleted, 1: a line, 2: a line without an account.
    state = F.when(~F.col("op").isin("PT", "UP"), 0).when(uncoded, 2).otherwise(1)
    # A key with a NULL meets no line of the snapshot.
    unkeyed = F.col("segment").isNull() | F.col("line_type").isNull() | F.col("seq").isNull()
    made = entries.dropna(subset=INVOICE_KEY).select(
        *LINE_KEY, unkeyed.alias("unkeyed"), "change_id", "batch_id", state.alias("state"))
    earlier = F.when(F.col("batch_id") < batch_id, F.col("change_id"))
    per_line = snapshot.unionByName(made, allowMissingColumns=True).groupBy(*LINE_KEY, "unkeyed").agg(
        F.coalesce(F.sum("found"), F.lit(0)).alias("found"), F.coalesce(F.sum("found_uncoded"), F.lit(0)).alias("found_uncoded"),
        F.max_by("state", earlier).alias("before"), F.max_by("state", "change_id").alias("after"))
    kind, written = F.col("line_type"), F.greatest("found", F.lit(1))

    def counted(side: str) -> list[Column]:
        here = F.when(F.col(side).isNull(), F.col("found")).when(F.col(side) > 0, written).otherwise(0)
        blank = F.when(F.col(side).isNull(), F.col("found_uncoded")).when(F.col(side) == 2, written).otherwise(0)
        sums = [here, F.when(kind == "L", here), F.when(kind == "T", here), F.when(kind == "T", blank)]
        return [F.coalesce(F.sum(n), F.lit(0)).alias(f"{side}_{c}") for c, n in zip(TOTALS, sums, strict=True)]

    per_invoice = per_line.groupBy(*INVOICE_KEY).agg(*counted("before"), *counted("after")).withColumns(
        {f"{side}_invoices": (F.col(f"{side}_invoices") > 0).cast("long") for side in ("before", "after")})
    return per_invoice.groupBy(*BRANCH_KEY).agg(*[F.sum(F.col(f"after_{c}") - F.col(f"before_{c}")).alias(c) for c in TOTALS])


def start_totals_stream(
    stream: DataFrame, lines: DataFrame, state_dir: str, checkpoint_dir: str, trigger_once: bool = True,
) -> StreamingQuery:
    """Keep the branch totals current while entries stream in.

    Each batch stores its entries. The totals before and after it are compared per invoice, and the
    difference is added to the stored totals.
    """
    spark, lines = lines.sparkSession, journal.without_text(lines)
    table, applied = VersionedTable(spark, f"{state_dir}/totals"), f"{state_dir}/applied"
    if table.latest_version() is None:
        table.write(branch_totals(journal.distinct_lines(lines)))

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.select(*LINE_KEY, "change_id", "op", "allowance_acct").write.mode("overwrite").parquet(batch_path(applied, batch_id))
        entries = read_batches(spark, applied).where(F.col("batch_id") <= batch_id)
        # Version 0 holds the totals of the snapshot.
        stored = table.read(table.latest_version(before=batch_id + 1))
        totals = stored.unionByName(_changed_totals(lines, entries, batch_id)).groupBy(*BRANCH_KEY).agg(
            *[F.sum(c).alias(c) for c in TOTALS])
        table.write(totals.where("invoices > 0"), batch_id + 1)

    return run_stream(stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_dir), trigger_once)


def current_totals(spark: SparkSession, state_dir: str) -> DataFrame:
    return VersionedTable(spark, f"{state_dir}/totals").read()


# ---------------------------------------------------------------- editing sessions

SESSIONS = ("user_id string, company string, division string, branch string, session_start timestamp, "
            "session_end timestamp, changes long, invoices long")


def editing_sessions(entries: DataFrame, gap_seconds: int) -> DataFrame:
    """Sessions of each user in each branch; entries at most ``gap_seconds`` apart belong together.

    Entries in one time slot as long as the gap always do. Slots are counted up first, so the rows
    put in order per user are bounded by the calendar, however many entries a user makes.
    """
    width = gap_seconds * 1_000_000
    at = F.unix_micros("entry_ts")
    slotted = entries.select("change_id", *USER_KEY, "invoice_no", at.alias("at"), (at - F.pmod(at, F.lit(width))).alias("slot"))
    slots = slotted.groupBy(*USER_KEY, "slot").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    in_order = Window.partitionBy(*USER_KEY).orderBy("slot")
    opens = F.coalesce(F.col("first") - F.lag("last").over(in_order) > width, F.lit(True))
    started = slots.withColumn("opened", F.when(opens, F.col("first"))).select(
        *USER_KEY, "slot", F.last("opened", ignorenulls=True).over(in_order).alias("start"))
    return slotted.join(started, [*USER_KEY, "slot"]).groupBy(*USER_KEY, "start").agg(
        F.max("at").alias("end"), F.count_distinct("change_id").alias("changes"),
        F.count_distinct("invoice_no").alias("invoices"),
    ).select(*USER_KEY, F.timestamp_micros("start").alias("session_start"), F.timestamp_micros("end").alias("session_end"),
             "changes", "invoices")


def start_sessions_stream(
    stream: DataFrame, gap_seconds: int, state_dir: str, checkpoint_dir: str, trigger_once: bool = True,
) -> StreamingQuery:
    """Keep the editing sessions current while entries stream in, however late.

    Sessions of a user that ended well before the batch's earliest entry cannot change. The later
    ones are formed again from the stored entries, so a late entry can extend or join them.
    """
    spark = stream.sparkSession
    table, seen = VersionedTable(spark, f"{state_dir}/sessions"), f"{state_dir}/entries"
    if table.latest_version() is None:
        table.write(spark.createDataFrame([], SESSIONS))

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.select("change_id", "entry_ts", *USER_KEY, "invoice_no").distinct().write.mode("overwrite").parquet(
            batch_path(seen, batch_id))
        earliest = spark.read.parquet(batch_path(seen, batch_id)).groupBy(*USER_KEY).agg(F.min("entry_ts").alias("earliest"))
        stored = table.read(table.latest_version(before=batch_id + 1)).join(earliest, USER_KEY, "left")
        open_ = F.unix_micros("session_end") >= F.unix_micros("earliest") - gap_seconds * 1_000_000
        settled = stored.where(~F.coalesce(open_, F.lit(False))).drop("earliest")
        since = earliest.join(stored.where(open_).groupBy(*USER_KEY).agg(F.min("session_start").alias("start")), USER_KEY, "left")
        since = since.select(*USER_KEY, F.least("earliest", "start").alias("since"))
        entries = read_batches(spark, seen).where(F.col("batch_id") <= batch_id).join(since, USER_KEY).where("entry_ts >= since")
        table.write(settled.unionByName(editing_sessions(entries, gap_seconds)), batch_id + 1)

    return run_stream(stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_dir), trigger_once)


def current_sessions(spark: SparkSession, state_dir: str) -> DataFrame:
    return VersionedTable(spark, f"{state_dir}/sessions").read()
