"""Rate-limit reports over the request log read as a stream.

Per client and tumbling event-time window, attempts (sign-ups) or failures
(log-ins) are counted and windows above the limit are reported with the
excess. A 3-day watermark on the request time keeps late requests counting
while bounding the state. Redelivered copies are dropped by
``(request_id, ts)`` under the same watermark, so that state is bounded too.

Each window is appended once, when the watermark has passed its end and no
late request can change it. Windows that are still open when the log ends are
counted from the log as the report is read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxflow.functions.columns import folded
from rxflow.operators.accounts import account_keys
from rxflow.sources import requests as rq
from rxflow.sources.tables import SCHEMAS

WATERMARK = "3 days"
REGISTER, LOGIN = "/auth/register", "/auth/login"


def request_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The request log as a stream of Parquet files with the declared schema.

    ``path`` is a folder that receives log files; a single file is read as
    the only file of its folder that carries its name.
    """
    reader = spark.readStream.schema(SCHEMAS["api_requests"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hadoop_path) and not fs.getFileStatus(hadoop_path).isDirectory():
        reader = reader.option("pathGlobFilter", hadoop_path.getName())
        path = hadoop_path.getParent().toString()
    return reader.parquet(path)


def posts_to(requests: DataFrame, path: str) -> DataFrame:
    return requests.filter((F.col("method") == "POST") & (F.col("path") == path))


def _windowed(events: DataFrame, window: str, limit: int, count_name: str) -> DataFrame:
    counted = (
        events.groupBy(F.window("ts", window).alias("w"), "client")
        .agg(F.count(F.lit(1)).alias(count_name))
        .filter(F.col(count_name) > limit)
    )
    return counted.select(
        "client",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        count_name,
        (F.col(count_name) - limit).alias("excess"),
    )


def registration_bursts(requests: DataFrame, window: str = "1 hour", limit: int = 10) -> DataFrame:
    """Clients with more than ``limit`` sign-up attempts in a tumbling window (stream or batch)."""
    attempts = posts_to(requests, REGISTER).withWatermark("ts", WATERMARK).dropDuplicates(["request_id", "ts"])
    return _windowed(attempts, window, limit, "attempts")


def failed_login_bursts(
    requests: DataFrame, users: DataFrame, window: str = "15 minutes", limit: int = 5
) -> DataFrame:
    """Clients with more than ``limit`` failed log-ins in a tumbling window (stream or batch).

    A log-in fails when its body is unreadable or its identifier matches no
    account e-mail or username; ``users`` is a static table joined to the stream.
    """
    logins = (
        posts_to(requests, LOGIN)
        .withWatermark("ts", WATERMARK)
        .dropDuplicates(["request_id", "ts"])
        .withColumn("fields", rq.body_map())
        .withColumn("key", folded(rq.field("email")))
    )
    known = account_keys(users).select("key").distinct().withColumn("known", F.lit(True))
    failures = logins.join(known, "key", "left").filter(F.col("fields").isNull() | F.col("known").isNull())
    return _windowed(failures, window, limit, "failures")


def run_report(report: DataFrame, out_path: str, checkpoint: str) -> None:
    """Run a windowed report stream to the end of its input, appending the windows that closed."""
    query = (
        report.writeStream.outputMode("append")
        .format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def open_windows(requests: DataFrame, path: str, report: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Rows of ``report`` for windows that late requests to ``path`` could still change.

    ``requests`` is the whole log as a batch; only its end is read for the report. Windows are a day long at most.
    """
    latest = posts_to(requests, path).agg(F.unix_micros(F.max("ts"))).first()[0]
    watermark = F.timestamp_micros(F.lit(latest).cast("bigint")) - F.expr(f"INTERVAL {WATERMARK}")
    recent = requests.filter(F.col("ts") >= watermark - F.expr("INTERVAL 1 day"))
    return report(recent).filter(F.col("window_end") > watermark)


def closed_windows(spark: SparkSession, out_path: str, count_name: str) -> DataFrame:
    """The windows that ``run_report`` has appended."""
    schema = f"client string, window_start timestamp, window_end timestamp, {count_name} bigint, excess bigint"
    return spark.read.schema(schema).parquet(out_path)


REGISTRATION_BURSTS_SQL = """
SELECT client, date_trunc('hour', ts) AS window_start, date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end,
       count(DISTINCT request_id) AS attempts, count(DISTINCT request_id) - 10 AS excess
FROM api_requests WHERE method = 'POST' AND path = '/auth/register'
GROUP BY 1, 2, 3 HAVING count(DISTINCT request_id) > 10
"""

FAILED_LOGIN_BURSTS_SQL = """
WITH l AS (
  SELECT DISTINCT request_id, ts, client, try_cast(body AS JSON) AS j
  FROM api_requests WHERE method = 'POST' AND path = '/auth/login'),
k AS (SELECT lower(rtrim(username)) AS key FROM users UNION SELECT lower(rtrim(email)) FROM users),
f AS (
  SELECT * FROM l
  WHERE j IS NULL OR json_type(j) <> 'OBJECT'
     OR NOT EXISTS (SELECT 1 FROM k WHERE k.key = lower(rtrim(j->>'email'))))
SELECT client, time_bucket(INTERVAL 15 MINUTE, ts) AS window_start,
       time_bucket(INTERVAL 15 MINUTE, ts) + INTERVAL 15 MINUTE AS window_end,
       count(*) AS failures, count(*) - 5 AS excess
FROM f GROUP BY 1, 2, 3 HAVING count(*) > 5
"""
