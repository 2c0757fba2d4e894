"""Structured Streaming over landed daily increment files.

Daily files are read as a file stream in landing order. Each job keeps its
result current in a versioned state table and republishes its dataset after
every micro-batch. Exactly-once per file:

* the stream's checkpoint records which files were handed to a batch, so a
  restart neither skips nor re-reads files;
* a file counts once by name. Running totals can't take a file back, so each
  state version also records the names it has applied, and a batch applies
  only the first delivery of names not seen before. The rolling summary keeps
  the first rows of every file apart, so a later delivery replaces them.
  Either way a micro-batch replayed after a failure adds nothing.

State is small (one row per ticker or industry, or ``k`` rows a file), so no
watermark or state store is needed; the state lives in ordinary tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlens.functions.dates import file_stamp
from barlens.functions.prices import is_present, share_of_total
from barlens.operators.incremental import newest_rows, summary_order
from barlens.schema import SUMMARY_COLUMNS, SUMMARY_SCHEMA
from barlens.sources.daily_files import first_delivery, latest_delivery, with_file_columns
from barlens.sources.serving import ServingTarget, publish_overwrite, read_serving
from barlens.sources.versioned import VersionedTable

FILES_PART = "files"
STATE_PART = "state"
FILES_SCHEMA = T.StructType([T.StructField("file_name", T.StringType(), False)])


def daily_file_stream(spark: SparkSession, pattern: str, max_files: int | None = None,
                      max_file_age: str = "36500d") -> DataFrame:
    """A stream of increment records with ``file_name`` and ``file_time``.

    New files are picked up in modification-time order; ``max_files``
    bounds the files per micro-batch. Files older than ``max_file_age``
    (relative to the newest file seen) would be ignored after the first
    batch; the default of a century leaves none out.
    """
    reader = spark.readStream.option("maxFileAge", max_file_age)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return with_file_columns(reader.text(pattern))


class IncrementalJob:
    """State update and publication for one streaming job.

    ``merge(state, records)`` returns the new state from the old one and
    the batch's newly applied records; ``publish(state)`` derives the
    published dataset.
    """

    def __init__(self, name: str, state_schema: T.StructType,
                 merge: Callable[[DataFrame, DataFrame], DataFrame],
                 publish: Callable[[DataFrame], DataFrame]):
        self.name = name
        self.state_schema = state_schema
        self.merge = merge
        self.publish = publish

    def fresh_records(self, batch: DataFrame, store: VersionedTable, current: tuple[int, str] | None) -> DataFrame:
        """The records of the batch that the state doesn't have yet."""
        return first_delivery(batch).join(store.read(FILES_PART, FILES_SCHEMA, current), "file_name", "left_anti")

    def next_parts(self, fresh: DataFrame, store: VersionedTable, current: tuple[int, str] | None) -> dict[str, DataFrame]:
        """The parts of the next state version."""
        names = store.read(FILES_PART, FILES_SCHEMA, current).unionByName(fresh.select("file_name").distinct())
        return {STATE_PART: self.merge(store.read(STATE_PART, self.state_schema, current), fresh), FILES_PART: names}

    def apply_batch(self, batch: DataFrame, store: VersionedTable, target: ServingTarget) -> None:
        current = store.resolve()
        fresh = self.fresh_records(batch, store, current).persist()
        try:
            if fresh.isEmpty():
                # Nothing new (a redelivery, or a batch replayed after its state
                # was committed): publish the committed state again, in case the
                # earlier run stopped between committing and publishing.
                if current is not None:
                    publish_overwrite(self.publish(store.read(STATE_PART, self.state_schema, current)), target, self.name)
                return
            v = store.write(self.next_parts(fresh, store, current), 0 if current is None else current[0])
        finally:
            fresh.unpersist()
        publish_overwrite(self.publish(store.read(STATE_PART, self.state_schema, v)), target, self.name)


def run_stream(spark: SparkSession, job: IncrementalJob, pattern: str, store: str, checkpoint: str,
               target: ServingTarget, max_files: int | None = None, until_done: bool = True):
    """Start ``job`` over the files matching ``pattern``.

    With ``until_done`` the stream processes every file available now and
    stops (a scheduled run); otherwise it keeps watching for new files and
    the running query is returned.
    """
    table = VersionedTable(spark, store)
    stream = daily_file_stream(spark, pattern, max_files)
    writer = (
        stream.writeStream.foreachBatch(lambda df, _id: job.apply_batch(df, table, target))
        .option("checkpointLocation", checkpoint)
        .queryName(f"barlens_{job.name}_{abs(hash(store)) % 10**8}")
    )
    if until_done:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        return q
    return writer.trigger(processingTime="1 minute").start()


# Industry volume totals -------------------------------------------------------

INDUSTRY_STATE = T.StructType(
    [T.StructField("icb_name2", T.StringType(), True), T.StructField("total_volume", T.LongType(), True)]
)


def _merge_industry(state: DataFrame, records: DataFrame) -> DataFrame:
    part = records.groupBy("icb_name2").agg(F.sum("volume").alias("total_volume"))
    return state.unionByName(part).groupBy("icb_name2").agg(F.sum("total_volume").alias("total_volume"))


def _publish_industry(state: DataFrame) -> DataFrame:
    return state.where(F.col("total_volume") > 0).orderBy(F.col("total_volume").desc())


INDUSTRY_VOLUME = IncrementalJob("stock_industry_volume", INDUSTRY_STATE, _merge_industry, _publish_industry)


# Ticker volume shares ---------------------------------------------------------

TICKER_STATE = T.StructType(
    [T.StructField("ticker", T.StringType(), True), T.StructField("total_volume", T.LongType(), True)]
)


def _merge_tickers(state: DataFrame, records: DataFrame) -> DataFrame:
    part = records.groupBy("ticker").agg(F.sum("volume").alias("total_volume"))
    return state.unionByName(part).groupBy("ticker").agg(F.sum("total_volume").alias("total_volume"))


def _publish_shares(state: DataFrame) -> DataFrame:
    market = state.agg(F.sum("total_volume")).scalar()
    return state.select("ticker", "total_volume", share_of_total("total_volume", market, 1.0, 4).alias("percentage"))


VOLUME_HEATMAP = IncrementalJob("volume_heatmap", TICKER_STATE, _merge_tickers, _publish_shares)


# Top closes -------------------------------------------------------------------

TOP_STATE = T.StructType(
    [
        T.StructField("stock_ticker", T.StringType(), True),
        T.StructField("close_price", T.DoubleType(), True),
        T.StructField("timestamp", T.StringType(), True),
    ]
)


def top_order() -> list:
    """Rank order of top closes: close descending, then ticker and time, nulls last."""
    return [F.col("close_price").desc(), F.col("stock_ticker").asc_nulls_last(), F.col("timestamp").asc_nulls_last()]


def top_close_job(k: int = 10) -> IncrementalJob:
    """Keep the ``k`` highest-close records; the top-k of a union is the top-k of top-ks."""

    def merge(state: DataFrame, records: DataFrame) -> DataFrame:
        batch = records.where(is_present("close")).select(
            F.col("ticker").alias("stock_ticker"), F.col("close").alias("close_price"), F.col("time").alias("timestamp")
        )
        return state.unionByName(batch).orderBy(*top_order()).limit(k)

    return IncrementalJob("top10_close_price", TOP_STATE, merge, lambda s: s.orderBy(*top_order()))


# Rolling summary --------------------------------------------------------------


DELIVERY_COLUMNS = ["file_name", "file_time", "file_path"]
DELIVERED_SCHEMA = T.StructType([
    *SUMMARY_SCHEMA.fields, T.StructField("file_name", T.StringType(), True), T.StructField("file_time", T.TimestampType(), True),
    T.StructField("file_path", T.StringType(), True),
])


class SummaryJob(IncrementalJob):
    """The rolling summary over the latest delivery of every file.

    No file can put more than ``keep`` rows into the summary, so the state has
    the first ``keep`` rows of each with its delivery. A later delivery
    replaces them, and rows of other days that the earlier one had pushed out
    return. With ``unit='days'`` the state has all rows of the newest days. A
    file without a record delivers nothing.
    """

    def __init__(self, keep: int = 5, unit: str = "rows"):
        self.keep, self.unit = keep, unit
        super().__init__("stocks_summary", DELIVERED_SCHEMA, self._replace,
                         lambda state: newest_rows(state, keep, unit).select(*SUMMARY_COLUMNS).orderBy(*summary_order()))

    def fresh_records(self, batch: DataFrame, store: VersionedTable, current: tuple[int, str] | None) -> DataFrame:
        """The latest delivery of each file, where it is later than the one in the state."""
        mark = F.struct("file_time", "file_path")
        known = store.read(STATE_PART, DELIVERED_SCHEMA, current).groupBy("file_name").agg(F.max(mark).alias("known"))
        later = latest_delivery(batch).join(known, "file_name", "left").where(F.col("known").isNull() | (mark > F.col("known")))
        return later.drop("known")

    def next_parts(self, fresh: DataFrame, store: VersionedTable, current: tuple[int, str] | None) -> dict[str, DataFrame]:
        return {STATE_PART: self.merge(store.read(STATE_PART, DELIVERED_SCHEMA, current), fresh)}

    def _replace(self, state: DataFrame, records: DataFrame) -> DataFrame:
        rows = records.withColumn("date", file_stamp("file_name"))
        if self.unit == "rows":
            in_file = Window.partitionBy("file_name").orderBy(*summary_order())
            rows = rows.withColumn("_place", F.row_number().over(in_file)).where(F.col("_place") <= self.keep)
        rest = state.join(records.select("file_name").distinct(), "file_name", "left_anti")
        merged = rest.select(*DELIVERED_SCHEMA.names).unionByName(rows.select(*DELIVERED_SCHEMA.names))
        return merged if self.unit == "rows" else newest_rows(merged, self.keep, self.unit).select(*DELIVERED_SCHEMA.names)


def follow_increments(spark: SparkSession, stream: str, pattern: str, store: str, checkpoint: str, output: str) -> DataFrame:
    """Apply the increment files that have landed since the last run, and return the published dataset.

    ``stream`` is ``industry_volume``, ``volume_heatmap``, ``top_closes`` or
    ``summary``; ``output`` is the folder of the published datasets.
    """
    jobs = {"industry_volume": INDUSTRY_VOLUME, "volume_heatmap": VOLUME_HEATMAP, "top_closes": top_close_job(), "summary": SummaryJob()}
    target = ServingTarget(output)
    run_stream(spark, jobs[stream], pattern, store, checkpoint, target)
    return read_serving(spark, target, jobs[stream].name)
