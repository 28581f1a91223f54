"""Call records from spool files: rejects, file status and rollups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.timefn import WALL_CLOCK, local_day_start, parse_wall_clock
from ledgerline.operators.ordered import running_sum
from ledgerline.operators.rollups import daily_from_hourly, fill, hourly_rollup
from ledgerline.sources.spool import KEY_FIELD, blank_null_substrings, is_control_line, parse_call_records

CALL_DIMS = ["call_type", "termination_reason", "rate_plan_name"]
UNKNOWN = "UNKNOWN"


def drop_control_lines(lines: DataFrame) -> DataFrame:
    return lines.where(~is_control_line(F.col("line"))).select("file_name", "line_no", "line")


def blank_null_text(lines: DataFrame) -> DataFrame:
    return lines.select("file_name", "line_no", blank_null_substrings(F.col("line")).alias("line"))


def call_record_rejects(lines: DataFrame) -> DataFrame:
    parsed = parse_call_records(lines.select("file_name", "line_no", "line"))
    return (parsed.where(F.col("reject_reason").isNotNull())
            .select("file_name", "line_no", "line", F.col("reject_reason").alias("reason")))


def spool_file_status(lines: DataFrame) -> DataFrame:
    """Per file: lines, control lines, loaded records, rejects and status."""
    parsed = parse_call_records(lines.select("file_name", "line_no", "line"), keep_control=True)
    rec = ~F.col("is_control")
    status = (parsed.groupBy("file_name").agg(
        F.count("*").alias("lines"),
        F.count_if(F.col("is_control")).alias("control_lines"),
        F.count_if(rec & F.col("reject_reason").isNull()).alias("records"),
        F.count_if(rec & F.col("reject_reason").isNotNull()).alias("rejects")))
    return status.withColumn("status", F.when(F.col("rejects") == 0, "finished").otherwise("error"))


def valid_records(lines: DataFrame) -> DataFrame:
    parsed = parse_call_records(lines.select("file_name", "line_no", "line"))
    return parsed.where(F.col("reject_reason").isNull())


def unique_records(valid: DataFrame, columns: list[str]) -> DataFrame:
    """One record per key: the last line by (file_name, line_no) wins."""
    order = F.struct("file_name", "line_no")
    last = F.max_by(F.struct(*columns), order).alias("_r")
    return valid.groupBy(KEY_FIELD).agg(last).select(KEY_FIELD, "_r.*")


def _rollup_input(lines: DataFrame) -> DataFrame:
    recs = unique_records(valid_records(lines),
                          ["starttime", "calltype", "terminationreason", "rateplanname",
                           "cost", "duration"])
    return recs.withColumn("start", parse_wall_clock(F.col("starttime"), "UTC"))


def call_dims() -> dict[str, Column]:
    """The dimensions of call totals, from the fields of a record."""
    return {"call_type": fill(F.col("calltype").cast("string"), UNKNOWN),
            "termination_reason": fill(F.col("terminationreason").cast("string"), UNKNOWN),
            "rate_plan_name": fill(F.col("rateplanname"), UNKNOWN)}


def call_rollup_hour(lines: DataFrame) -> DataFrame:
    return hourly_rollup(_rollup_input(lines), F.col("start"), call_dims(), "call_count", ["cost"], ["duration"])


def call_rollup_day(hourly: DataFrame, zone: str = "Europe/Oslo") -> DataFrame:
    return daily_from_hourly(hourly, CALL_DIMS, "call_count", ["cost"], ["duration"], zone=zone)


def local_start_epoch(lines: DataFrame) -> DataFrame:
    """``localstarttime`` on the wall clock of ``timezoneid`` as epoch ms.

    Null when either is null; text of another shape fails the job.
    """
    valid = valid_records(lines)
    text, zone = F.col("localstarttime"), F.col("timezoneid")

    def part(start: int, n: int):
        return F.substring(text, start, n).cast("int")

    made = F.make_timestamp(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2),
                            part(18, 2).cast("decimal(8,6)"), zone)
    ms = (F.when(text.isNull() | zone.isNull(), F.lit(None).cast("long"))
          .when(~text.rlike(WALL_CLOCK),
                F.raise_error(F.concat(F.lit("unparsable localstarttime: "), text)).cast("long"))
          .otherwise(F.unix_millis(made)))
    return valid.select("file_name", "line_no", KEY_FIELD, ms.alias("local_start_ms"))


def distinct_callers_hour(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ``ano`` per UTC hour (HyperLogLog++, mergeable)."""
    from ledgerline.functions.timefn import hour_start
    valid = valid_records(lines).select(
        hour_start(parse_wall_clock(F.col("starttime"), "UTC")).alias("period_start"), "ano")
    return (valid.where(F.col("period_start").isNotNull() & F.col("ano").isNotNull())
            .groupBy("period_start")
            .agg(F.approx_count_distinct("ano", rsd).cast("double").alias("callers")))


def duration_quantiles(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of duration per call type (mergeable sketch)."""
    recs = unique_records(valid_records(lines), ["calltype", "duration"])
    q = F.percentile_approx("duration", [0.5, 0.9, 0.99], accuracy)
    return (recs.where(F.col("duration").isNotNull())
            .groupBy(fill(F.col("calltype").cast("string"), UNKNOWN).alias("call_type"))
            .agg(q.alias("_q"))
            .select("call_type", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def peak_concurrent_calls(lines: DataFrame, zone: str) -> DataFrame:
    """Per local day with a started call: the most calls in progress at once, and when that was first reached.

    Starts and ends are summed per instant first. The calls in progress are a
    running total of those sums, carried from day to day, so a task sorts at
    most the seconds of one day.
    """
    recs = unique_records(valid_records(lines), ["starttime", "duration"])
    start = F.unix_seconds(parse_wall_clock(F.col("starttime"), "UTC"))
    calls = recs.select(start.alias("start"), (start + F.col("duration")).alias("end")).where(
        F.col("start").isNotNull() & (F.col("end") > F.col("start")))

    def day(seconds):
        return local_day_start(F.timestamp_seconds(seconds), zone)

    changes = calls.select(F.explode(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("change"), F.lit(1).alias("starts")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("starts")))).alias("c")).select("c.*")
    sums = changes.groupBy("at").agg(F.sum("change").alias("change"), F.sum("starts").alias("starts")) \
        .withColumn("day_start", day(F.col("at")))
    # Each day's midnight counts as an instant, for calls that are in progress then.
    midnights = sums.where("starts > 0").select(F.unix_seconds("day_start").alias("at")).distinct().select(
        "at", F.lit(0).cast("long").alias("change"), F.lit(0).cast("long").alias("starts"), day(F.col("at")).alias("day_start"))
    instants = sums.unionByName(midnights).groupBy("at", "day_start").agg(
        F.sum("change").alias("change"), F.sum("starts").alias("starts"))
    busy = running_sum(instants, [], ["at"], F.col("day_start"), F.col("change"), out="calls")
    return (busy.groupBy("day_start").agg(
        F.max(F.struct("calls", (-F.col("at")).alias("earliest"))).alias("peak"), F.sum("starts").alias("starts"))
        .where("starts > 0").select("day_start", F.col("peak.calls").alias("peak_calls"),
                                    F.timestamp_seconds(-F.col("peak.earliest")).alias("peak_at")))
