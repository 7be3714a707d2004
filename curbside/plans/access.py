"""Who signs in, what they then run, which tables they use, and how busy computes are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.operators.asof import asof_join
from curbside.sources.tables import TableSet

#: Comments, and strings in single quotes; whichever opens first wins, and an unclosed one runs to the end.
_SILENT = r"(')[^']*(?:'|\z)|--[^\n]*|/\*(?s:.*?)(?:\*/|\z)"
#: A keyword and the name after it. Names are looked at without moving on, since a name may be a keyword too.
_NAMED = (r"(?i)(?<![a-z0-9_$.])(delete\s+from|from|join|using|clone|into|update|table)"
          r"(?=\s+(?:if\s+(?:not\s+)?exists\s+)?([a-z0-9_$.]++))")
_CHANGING = ("into", "update", "table", "delete")
_NO_TABLES = ("set", "select", "table")


def login_sessions(logins: DataFrame, queries: DataFrame) -> DataFrame:
    """One row per successful login with its queries, the failures before it and whether its address is new.

    A query belongs to its user's last successful login; those before any login give one
    row per user without a login. Users are compared in lower case. The search for each
    query's login is split by day, so a user with a large share of all queries is no
    bottleneck.
    """
    rows = logins.where("user_name is not null").dropDuplicates().withColumn("user_name", F.lower("user_name"))
    in_order = Window.partitionBy("user_name").orderBy("event_timestamp", "event_id")
    failed = F.count(F.when(~F.equal_null("is_success", F.lit("YES")), 1)).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    by_address = Window.partitionBy("user_name", "client_ip").orderBy("event_timestamp", "event_id")
    good = (rows.withColumn("failed", failed).where("is_success = 'YES'")
            .withColumn("failed_attempts", F.col("failed") - F.coalesce(F.lag("failed").over(in_order), F.lit(0)))
            .withColumn("new_address", F.when(F.col("client_ip").isNotNull(), F.row_number().over(by_address) == 1)))
    # of logins at one moment, the last by event_id takes the queries
    takers = good.groupBy("user_name", "event_timestamp").agg(F.max("event_id").alias("event_id"))
    ran = queries.where("user_name is not null").select(
        F.lower("user_name").alias("user_name"), "start_time", F.equal_null("execution_status", F.lit("SUCCESS")).alias("fine"))
    counted = (asof_join(ran, takers, ["user_name"], "start_time", "event_timestamp", ["event_id"])
               .groupBy("user_name", "event_id").agg(F.count("*").alias("queries"), F.count_if(~F.col("fine")).alias("failed_queries")))
    none = F.lit(0).cast("bigint")
    return (good.select("event_id", "user_name", "event_timestamp", "client_ip", "reported_client_type", "failed_attempts", "new_address")
            .join(counted, ["user_name", "event_id"], "full")
            .select("event_id", "user_name", "event_timestamp", "client_ip", "reported_client_type", "failed_attempts", "new_address",
                    F.coalesce("queries", none).alias("queries"), F.coalesce("failed_queries", none).alias("failed_queries")))


def login_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful logins and what was run after each."""
    t = TableSet(spark, tables_dir)
    return login_sessions(t["login_history"], t["query_history"])


def tables_named(queries: DataFrame) -> DataFrame:
    """Reads and changes per table and user, from the texts of successful queries.

    A name after FROM, JOIN, USING or CLONE is read; one after INTO, UPDATE, TABLE or
    DELETE FROM is changed. Comments and strings name no tables. A query counts once per table.
    """
    spoken = F.regexp_replace("query_text", _SILENT, " $1 ")
    pairs = F.arrays_zip(F.regexp_extract_all("text", F.lit(_NAMED), F.lit(1)).alias("word"),
                         F.regexp_extract_all("text", F.lit(_NAMED), F.lit(2)).alias("name"))
    named = F.array_distinct(F.transform(pairs, lambda p: F.struct(
        F.lower(p["name"]).alias("table_name"), F.regexp_extract(F.lower(p["word"]), "^[a-z]+", 0).isin(*_CHANGING).alias("changed"))))
    return (queries.where("execution_status = 'SUCCESS' and coalesce(query_type, '') not in ('SHOW', 'DESCRIBE')")
            .select("user_name", "start_time", spoken.alias("text"))
            .select("user_name", "start_time", F.explode(named).alias("use"))
            .select("use.*", "user_name", "start_time").where(~F.col("table_name").isin(*_NO_TABLES))
            .groupBy("table_name", "user_name")
            .agg(F.count_if(~F.col("changed")).alias("reads"), F.count_if("changed").alias("changes"),
                 F.max("start_time").alias("last_access")))


def table_access(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which user reads and changes which table."""
    return tables_named(TableSet(spark, tables_dir).distinct("query_history"))


def _hour(at: Column) -> Column:
    """The start of the clock hour, whatever the session's time zone."""
    return F.make_timestamp_ntz(F.year(at), F.month(at), F.day(at), F.hour(at), F.lit(0), F.lit(0))


def hourly_load(queries: DataFrame, metering: DataFrame) -> DataFrame:
    """Most queries at once, busy time and credits per compute name and hour; metering without repeated rows.

    Every query is cut into its hours, so that the running count of a busy compute is
    taken hour by hour. Starts and ends at one moment are summed first.
    """
    ran = queries.where("warehouse_name is not null and end_time > start_time").select(
        F.col("warehouse_name").alias("name"), "start_time", "end_time",
        F.explode(F.sequence(_hour(F.col("start_time")), _hour(F.col("end_time") - F.expr("interval 1 microsecond")),
                             F.expr("interval 1 hour"))).alias("hour"))
    changes = (ran.select("name", "hour", F.explode(F.array(
                   F.struct(F.greatest("start_time", "hour").alias("at"), F.lit(1).alias("change")),
                   F.struct(F.least("end_time", F.col("hour") + F.expr("interval 1 hour")).alias("at"), F.lit(-1).alias("change")))).alias("x"))
               .groupBy("name", "hour", "x.at").agg(F.sum("x.change").alias("change")))
    in_hour = Window.partitionBy("name", "hour").orderBy("at")
    busy = (changes.withColumn("running", F.sum("change").over(in_hour.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("lasts", F.lead("at").over(in_hour) - F.col("at"))
            .groupBy("name", "hour").agg(F.max("running").alias("peak"), F.sum(F.when(F.col("running") > 0, F.col("lasts"))).alias("busy")))
    credits = (metering.where("name is not null and start_time is not null").groupBy("name", _hour(F.col("start_time")).alias("hour"))
               .agg(F.sum("credits_used").alias("credits")))
    seconds = F.expr("extract(hour from busy) * 3600 + extract(minute from busy) * 60 + extract(second from busy)").cast("double")
    return (busy.join(credits, ["name", "hour"], "full")
            .select("name", "hour", F.coalesce("peak", F.lit(0)).cast("bigint").alias("peak_queries"),
                    F.coalesce(seconds, F.lit(0.0)).alias("busy_seconds"),
                    F.coalesce("credits", F.lit(0)).cast("decimal(38,4)").alias("credits_used")))


def compute_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How busy every compute was in each hour, and what it cost."""
    t = TableSet(spark, tables_dir)
    return hourly_load(t.distinct("query_history"), t.distinct("metering_history"))
