"""Alerts for months whose listing files are not there by their due day."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylake.functions import month_label, month_ordinal
from staylake.sources.routing import route_files
from staylake.sources.tables import MANIFEST_SCHEMA

ALERTS = "month_year string, due_at timestamp, files_by_due long, expected_files long, alert boolean"
_COUNTS = "month int, files_by_due long, clock long"


def manifest_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Landing events from Parquet files that arrive in ``folder``, oldest first."""
    return spark.readStream.schema(MANIFEST_SCHEMA).option("maxFilesPerTrigger", files_per_batch).option("latestFirst", False).parquet(folder)


def _due_micros(month, due_day: int):
    """The due moment of a month (its calendar position), in microseconds of UTC."""
    day = F.make_date(F.floor(month / 12).cast("int"), (month % 12 + 1).cast("int"), F.lit(due_day))
    return F.unix_date(day).cast("long") * 86_400_000_000


def month_counts(landed: DataFrame, due_day: int) -> DataFrame:
    """Files that landed in time per month of the listing files, each row with the newest landing of all files.

    A row without a month carries the clock of other files. Labels that name no
    calendar month are ignored.
    """
    files = route_files(landed).select("file_id", "month_year").join(landed.select("file_id", F.unix_micros("landed_at").alias("at")), "file_id")
    month = F.when(F.substring("month_year", 1, 2).between("01", "12"), month_ordinal("month_year")).cast("int")
    in_time = F.coalesce(F.col("at") <= _due_micros(F.col("month"), due_day), F.lit(False))
    return files.select(month.alias("month"), "at").groupBy("month").agg(F.count_if(in_time).alias("files_by_due"), F.max("at").alias("clock"))


def due_months(counts: DataFrame, due_day: int = 15) -> DataFrame:
    """Every month that is due by the newest landing, from the first one on, with what was there by its due day.

    A month should bring as many files in time as the one before, and one at least.
    """
    sums = counts.groupBy("month").agg(F.sum("files_by_due").alias("files_by_due"))
    ends = counts.agg(F.min("month").alias("first"), F.max("clock").alias("clock")).where("first is not null")
    last = F.floor(F.months_between(F.timestamp_micros("clock"), F.lit("0000-01-01").cast("date"))).cast("int")
    months = ends.select("clock", F.explode(F.sequence("first", F.greatest("first", last + 1))).alias("month")).where(_due_micros(F.col("month"), due_day) <= F.col("clock"))
    found = months.join(sums, "month", "left").select("month", F.coalesce("files_by_due", F.lit(0)).alias("files_by_due"))
    before = F.lag("files_by_due", 1, 1).over(Window.orderBy("month"))  # a row per month
    found = found.withColumn("expected_files", F.greatest(before, F.lit(1)).cast("long"))
    return found.select(
        month_label("month").alias("month_year"),
        F.timestamp_micros(_due_micros(F.col("month"), due_day)).alias("due_at"),
        "files_by_due",
        "expected_files",
        (F.col("files_by_due") < F.col("expected_files")).alias("alert"),
    )


def run_delivery_alerts(landed: DataFrame, out: str, checkpoint: str, due_day: int = 15) -> DataFrame:
    """Follow the landing events and write a row for each month once its due day has passed, in landing order.

    The only clock is the newest landing, of any file. A batch stores its counts
    per month under its own number and reads no events again; then it writes
    the months that have come due since. A batch repeated after a stop
    overwrites its own two folders, so no alert is lost or raised twice.
    """
    spark = landed.sparkSession

    def read(name: str, schema: str, before: int) -> DataFrame:
        try:
            return spark.read.schema(f"{schema}, batch long").parquet(f"{out}/{name}").where(F.col("batch") < before).drop("batch")
        except AnalysisException:  # the first batch
            return spark.createDataFrame([], schema)

    def follow(batch: DataFrame, number: int) -> None:
        month_counts(batch, due_day).write.mode("overwrite").parquet(f"{out}/counts/batch={number}")
        months = due_months(read("counts", _COUNTS, number + 1), due_day)
        new = months.join(read("alerts", ALERTS, number), "month_year", "left_anti")
        new.write.mode("overwrite").parquet(f"{out}/alerts/batch={number}")

    landed.writeStream.foreachBatch(follow).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
    return read("alerts", ALERTS, 1 << 62)
