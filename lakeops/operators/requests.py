"""Request-log operators: final request states, pricing and the chargeback reports.

The request log holds one row per exported snapshot of a SQL request. A request may be
exported several times (exact repeats) and may first appear as an in-flight ``Running``
snapshot. Most reports count every request once, in its *final* state.

Choosing a state is a keyed ``min`` over an ordering struct, so Spark plans it as a
partial + final aggregation: no window, no sort of a whole group, and a request id that
repeats many times is combined map-side before the shuffle.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeops.functions import pricing, sqltext
from lakeops.functions.timefn import iso_weekday, monday_of_week, ntz_micros
from lakeops.session import materialize

RUNNING = "Running"
KNOWN_STATUSES = ("Completed", "Failed", "Cancelled", "Running")
REQUEST_COLUMNS = (
    "request_id", "status", "login_name", "start_time", "end_time",
    "total_elapsed_time_ms", "data_processed_mb", "command", "query_text",
)


def normalized_login(c: Column | str = "login_name") -> Column:
    """Login compared without case and surrounding blanks."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def _state_preference() -> list[Column]:
    """Sort keys (ascending) of the preferred snapshot of a request.

    Non-Running rows first; among them the latest end_time (nulls last), then the
    smallest status. Among Running rows the largest elapsed time (nulls last).
    """
    running = F.col("status") == F.lit(RUNNING)
    null_key = F.when(running, F.col("total_elapsed_time_ms").isNull()).otherwise(
        F.col("end_time").isNull())
    value_key = F.when(running, -F.col("total_elapsed_time_ms")).otherwise(
        -ntz_micros("end_time"))
    return [running.alias("_k1"), null_key.alias("_k2"), value_key.alias("_k3"),
            F.col("status").alias("_k4")]


def _pick_state(history: DataFrame, with_count: bool,
                keep: list[str] | None = None) -> DataFrame:
    cols = [c for c in (keep if keep is not None else history.columns) if c != "request_id"]
    rec = F.struct(*_state_preference(), *[F.col(c) for c in cols])
    aggs = [F.min(rec).alias("_r")]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("snapshot_count"))
    picked = history.groupBy("request_id").agg(*aggs)
    out = [F.col("request_id")] + [F.col("_r")[c].alias(c) for c in cols]
    if with_count:
        out.append(F.col("snapshot_count"))
    return picked.select(*out)


def latest_state(history: DataFrame) -> DataFrame:
    """One row per request id: its final snapshot, else its furthest Running snapshot.

    Adds ``snapshot_count``, the number of input rows of the request (repeats included).
    """
    return _pick_state(history, with_count=True)


def final_requests(history: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per request that has a non-Running snapshot, in that final state.

    Requests seen only as Running are left out. ``keep`` names the columns a report
    needs, so wide columns such as the SQL text are not carried through the shuffle
    when nothing uses them.
    """
    return _pick_state(history.where(F.col("status") != F.lit(RUNNING)), with_count=False,
                       keep=keep)


def price_requests(history: DataFrame, min_mb: int = pricing.MIN_BILLABLE_MB,
                   usd_per_mb: Decimal = pricing.USD_PER_MB) -> DataFrame:
    """The cost report's 11 columns for every logged row (no de-duplication).

    ``statement`` carries the statement type and ``command`` the SQL text, as the
    original report names them.
    """
    billable = pricing.billable_mb("data_processed_mb", min_mb)
    return history.select(
        "status", "login_name", "start_time", "end_time",
        pricing.elapsed_div_60("total_elapsed_time_ms").alias("elapsed_ms_div_60"),
        F.col("data_processed_mb").cast("bigint").alias("data_processed_MB"),
        billable.alias("data_pricing_MB"),
        pricing.duration_sec("total_elapsed_time_ms").alias("duration_sec"),
        pricing.cost_usd(billable, usd_per_mb).alias("cost_usd"),
        F.col("command").alias("statement"),
        F.col("query_text").alias("command"),
    )


def query_cost_report(history: DataFrame, min_mb: int = pricing.MIN_BILLABLE_MB,
                      usd_per_mb: Decimal = pricing.USD_PER_MB) -> DataFrame:
    """Every logged request priced, newest first."""
    return price_requests(history, min_mb, usd_per_mb).orderBy(F.col("start_time").desc())


def query_cost_report_by_cost(history: DataFrame) -> DataFrame:
    """Every logged request priced, most expensive first (null costs last)."""
    return price_requests(history).orderBy(
        F.col("cost_usd").desc_nulls_last(), F.col("start_time").desc())


def preview_recent_requests(history: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most recent requests with their price; a repeatable top-n."""
    return (history
            .select("request_id", "status", "login_name", "start_time",
                    pricing.request_cost("data_processed_mb").alias("cost_usd"))
            .orderBy(F.col("start_time").desc(), F.col("request_id").asc(),
                     F.col("status").asc())
            .limit(n))


def cost_by_login_day(history: DataFrame) -> DataFrame:
    """Daily chargeback per login over final request states."""
    final = final_requests(history, ["status", "login_name", "start_time", "data_processed_mb"])
    return (final
            .groupBy(normalized_login().alias("login"), F.to_date("start_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count(F.when(F.col("status") == "Failed", 1)).alias("failed"),
                 F.coalesce(F.sum("data_processed_mb"), F.lit(0)).cast("bigint")
                 .alias("processed_mb"),
                 F.coalesce(F.sum(pricing.billable_mb("data_processed_mb")), F.lit(0))
                 .cast("bigint").alias("billable_mb"),
                 pricing.total_cost("data_processed_mb").alias("cost_usd")))


def cost_by_command(history: DataFrame) -> DataFrame:
    """Cost and duration per statement type."""
    final = final_requests(history, ["command", "total_elapsed_time_ms", "data_processed_mb"])
    return (final.groupBy("command")
            .agg(F.count(F.lit(1)).alias("requests"),
                 pricing.total_cost("data_processed_mb").alias("cost_usd"),
                 F.avg(F.col("total_elapsed_time_ms") / F.lit(1000.0)).alias("avg_duration_sec"),
                 F.max("total_elapsed_time_ms").cast("bigint").alias("max_elapsed_ms")))


def failure_rate_by_login_week(history: DataFrame) -> DataFrame:
    """Share of failed final requests per login and ISO week (Monday start)."""
    final = final_requests(history, ["status", "login_name", "start_time"])
    return (final
            .groupBy(normalized_login().alias("login"),
                     monday_of_week("start_time").alias("week"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count(F.when(F.col("status") == "Failed", 1)).alias("failed"))
            .withColumn("failure_rate", F.col("failed") / F.col("requests")))


def hourly_load_profile(history: DataFrame) -> DataFrame:
    """Requests, processed MB and mean elapsed time by ISO weekday and hour of day."""
    final = final_requests(history, ["start_time", "data_processed_mb",
                                     "total_elapsed_time_ms"])
    return (final
            .groupBy(iso_weekday("start_time").alias("weekday"),
                     F.hour("start_time").cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.coalesce(F.sum("data_processed_mb"), F.lit(0)).cast("bigint")
                 .alias("processed_mb"),
                 F.avg("total_elapsed_time_ms").alias("avg_elapsed_ms")))


def query_fingerprint_costs(history: DataFrame) -> DataFrame:
    """Count, elapsed time and cost per literal-free SQL shape."""
    shaped = history.withColumn("fingerprint", sqltext.fingerprint("query_text"))
    final = final_requests(shaped, ["fingerprint", "total_elapsed_time_ms", "data_processed_mb"])
    return (final.groupBy("fingerprint")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.coalesce(F.sum("total_elapsed_time_ms"), F.lit(0)).cast("bigint")
                 .alias("total_elapsed_ms"),
                 pricing.total_cost("data_processed_mb").alias("cost_usd"),
                 F.min("request_id").alias("example_request_id")))


def approx_top_fingerprints(history: DataFrame, share: float = 0.01) -> DataFrame:
    """SQL shapes holding more than ``share`` of the final requests, with their counts.

    Counts are exact (a partial aggregation per shape), which is within any error bound;
    only the total request count is brought to the driver, as a single number.
    """
    final = final_requests(
        history.withColumn("fingerprint", sqltext.fingerprint("query_text")), ["fingerprint"])
    counts = final.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("requests"))
    total = counts.agg(F.sum("requests")).first()[0] or 0
    return counts.where(F.col("requests") > F.lit(share * total))


def cost_by_referenced_table(history: DataFrame) -> DataFrame:
    """Cost attributed to each ``schema.object`` a request names (once per request)."""
    named = history.withColumn("tables", sqltext.table_references("query_text"))
    refs = final_requests(named, ["tables", "data_processed_mb"]).select(
        F.explode("tables").alias("table_ref"), "data_processed_mb")
    return (refs.groupBy("table_ref")
            .agg(F.count(F.lit(1)).alias("requests"),
                 pricing.total_cost("data_processed_mb").alias("cost_usd")))


def _daily_login_cost(history: DataFrame) -> DataFrame:
    final = final_requests(history, ["login_name", "start_time", "data_processed_mb"])
    return (final
            .groupBy(normalized_login().alias("login"), F.to_date("start_time").alias("day"))
            .agg(pricing.total_cost("data_processed_mb").alias("cost_usd")))


def login_month_to_date_cost(history: DataFrame) -> DataFrame:
    """Daily cost per login with the running month-to-date total.

    The window runs over (login, month) groups of daily rows, at most 31 rows each.
    """
    daily = _daily_login_cost(history)
    w = (Window.partitionBy("login", F.trunc("day", "month")).orderBy("day")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.withColumn(
        "mtd_cost_usd", F.sum("cost_usd").over(w).cast(pricing.TOTAL_COST_TYPE))


def login_cost_anomalies(history: DataFrame, lookback_days: int = 28, min_days: int = 7,
                         z_threshold: float = 3.0) -> DataFrame:
    """Days whose cost is more than ``z_threshold`` standard deviations above the
    login's own mean over the ``lookback_days`` calendar days before."""
    daily = _daily_login_cost(history).withColumn("cost", F.col("cost_usd").cast("double"))
    w = (Window.partitionBy("login").orderBy(F.unix_date("day"))
         .rangeBetween(-lookback_days, -1))
    scored = (daily
              .withColumn("n", F.count("cost").over(w))
              .withColumn("baseline_mean", F.avg("cost").over(w))
              .withColumn("baseline_std", F.stddev_pop("cost").over(w))
              .withColumn("z", F.try_divide(F.col("cost") - F.col("baseline_mean"),
                                            F.col("baseline_std"))))
    return (scored
            .where((F.col("n") >= min_days) & (F.col("baseline_std") > 0)
                   & (F.col("z") > z_threshold))
            .select("login", "day", F.col("cost").alias("cost_usd"),
                    "baseline_mean", "baseline_std", "z"))


def top_queries_per_login(history: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most expensive final requests of each login.

    A row-number filter over a per-login window plans as a partial top-k in every task
    before the shuffle (``WindowGroupLimit``), so a login holding a large share of all
    requests sends at most ``k`` rows per task.
    """
    final = final_requests(history, ["login_name", "start_time", "command",
                                     "total_elapsed_time_ms", "data_processed_mb"])
    cand = (final
            .where(F.col("data_processed_mb").isNotNull())
            .select(normalized_login().alias("login"), "request_id", "start_time", "command",
                    "total_elapsed_time_ms",
                    pricing.request_cost("data_processed_mb").alias("cost_usd")))
    order = [F.col("cost_usd").desc(), F.col("total_elapsed_time_ms").desc_nulls_last(),
             F.col("request_id").asc()]
    w = Window.partitionBy("login").orderBy(*order)
    return (cand.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("login", "rank", "request_id", "cost_usd", "start_time", "command"))


def query_duration_percentiles_approx(history: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50 / p90 / p99 of elapsed ms per statement type (rank error 1/accuracy)."""
    final = final_requests(history, ["command", "total_elapsed_time_ms"]).where(
        F.col("total_elapsed_time_ms").isNotNull())
    pct = F.percentile_approx("total_elapsed_time_ms", [0.5, 0.9, 0.99], accuracy)
    return (final.groupBy("command")
            .agg(F.count(F.lit(1)).alias("n"), pct.alias("_p"))
            .select("command", "n",
                    F.col("_p")[0].cast("bigint").alias("p50"),
                    F.col("_p")[1].cast("bigint").alias("p90"),
                    F.col("_p")[2].cast("bigint").alias("p99")))


def distinct_logins_per_day_approx(history: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct logins per day, over every logged row."""
    return (history
            .groupBy(F.to_date("start_time").alias("day"))
            .agg(F.approx_count_distinct(normalized_login(), rsd).cast("bigint").alias("logins")))


def elapsed_vs_data_fit(history: DataFrame, min_rows: int = 30) -> DataFrame:
    """Per statement type, least-squares line of ln(1+elapsed ms) on ln(1+MB).

    Uses the streaming-stable covariance and variance aggregates, so the fit is one
    partial aggregation.
    """
    final = final_requests(history, ["status", "command", "total_elapsed_time_ms",
                                     "data_processed_mb"])
    train = (final
             .where((F.col("status") == "Completed")
                    & F.col("total_elapsed_time_ms").isNotNull()
                    & F.col("data_processed_mb").isNotNull())
             .select("command",
                     F.log1p(F.col("data_processed_mb").cast("double")).alias("x"),
                     F.log1p(F.col("total_elapsed_time_ms").cast("double")).alias("y")))
    stats = train.groupBy("command").agg(
        F.count(F.lit(1)).alias("n"), F.avg("x").alias("mx"), F.avg("y").alias("my"),
        F.var_pop("x").alias("vx"), F.var_pop("y").alias("vy"),
        F.covar_pop("x", "y").alias("cxy"))
    slope = F.col("cxy") / F.col("vx")
    r2 = F.when(F.col("vy") == 0, F.lit(1.0)).otherwise(
        F.col("cxy") * F.col("cxy") / (F.col("vx") * F.col("vy")))
    return (stats.where((F.col("n") >= min_rows) & (F.col("vx") > 0))
            .select("command", "n", slope.alias("slope"),
                    (F.col("my") - slope * F.col("mx")).alias("intercept"),
                    r2.alias("r2")))


def cost_forecast_by_login(history: DataFrame, horizon_weeks: int = 4,
                           min_weeks: int = 3) -> DataFrame:
    """Forecast each login's weekly cost for the ``horizon_weeks`` weeks after the log's end.

    The week of the latest request is incomplete and takes no part. Weekly cost per login
    (final states, weeks starting Monday) from its first week to the log's last complete one,
    zero in quiet weeks, is fitted with a least-squares trend line; the forecast is the
    line's value at each future week, floored at zero. Logins with fewer than ``min_weeks``
    weeks get their mean weekly cost; those first seen in the incomplete week get no row.
    """
    final = final_requests(history, ["login_name", "start_time", "data_processed_mb"])
    weekly = (final
              .groupBy(normalized_login().alias("login"),
                       monday_of_week("start_time").alias("week"))
              .agg(pricing.total_cost("data_processed_mb").cast("double").alias("cost")))
    # one row: the last complete week of the whole log
    last = weekly.agg(F.date_sub(F.max("week"), 7).alias("w1"))
    span = (weekly.groupBy("login").agg(F.min("week").alias("w0"))
            .crossJoin(F.broadcast(last)).where("w0 <= w1"))
    grid = span.select("login", "w0", F.explode(
        F.sequence("w0", "w1", F.expr("INTERVAL 7 DAYS"))).alias("week"))
    series = (grid.join(weekly, ["login", "week"], "left")
              .select("login", "week",
                      (F.datediff("week", "w0") / 7).cast("double").alias("t"),
                      F.coalesce("cost", F.lit(0.0)).alias("cost")))
    fit = series.groupBy("login").agg(
        F.count(F.lit(1)).alias("weeks"), F.avg("t").alias("mt"), F.avg("cost").alias("mc"),
        F.var_pop("t").alias("vt"), F.covar_pop("t", "cost").alias("ctc"),
        F.max("t").alias("tmax"), F.max("week").alias("last_week"))
    slope = F.when((F.col("weeks") >= min_weeks) & (F.col("vt") > 0),
                   F.col("ctc") / F.col("vt")).otherwise(F.lit(0.0))
    fit = fit.withColumn("slope", slope).withColumn(
        "intercept", F.col("mc") - F.col("slope") * F.col("mt"))
    ahead = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon_weeks))).alias("h"))
    value = F.col("intercept") + F.col("slope") * (F.col("tmax") + F.col("h") + 1)
    return ahead.select(
        "login",
        F.date_add("last_week", (F.col("h") + 1) * 7).alias("week"),
        F.col("h").cast("int").alias("weeks_ahead"),
        F.greatest(value, F.lit(0.0)).alias("forecast_cost_usd"),
        F.col("weeks").cast("bigint").alias("history_weeks"),
        F.col("slope").alias("weekly_trend_usd"))


# --------------------------------------------------------------------------------------
# Sessions and concurrency: prefix computations split into time buckets so that no task
# holds a whole login (or the whole log). A bucket summary (one row per login and bucket,
# or per minute) carries the prefix across buckets.
# --------------------------------------------------------------------------------------

def login_sessions(history: DataFrame, gap_minutes: int = 30,
                   bucket: str = "hour") -> DataFrame:
    """Work sessions per login: a new session starts after ``gap_minutes`` of inactivity.

    A row starts a session when its start is more than the gap after the latest end (or
    start, when end is null) of the login's earlier rows. Rows with equal start times
    share a session.
    """
    final = final_requests(history, ["login_name", "start_time", "end_time",
                                     "data_processed_mb"])
    rows = final.select(
        normalized_login().alias("login"), "start_time",
        F.coalesce("end_time", "start_time").alias("v"), "data_processed_mb")
    starts = (rows.groupBy("login", "start_time")
              .agg(F.max("v").alias("vmax"), F.count(F.lit(1)).alias("n"),
                   F.sum(pricing.billable_mb("data_processed_mb")).alias("billable")))
    # read by the local windows and by the bucket summaries: computed once
    starts = materialize(starts.withColumn("b", F.date_trunc(bucket, "start_time")))

    # latest end among earlier start times: inside the bucket, then carried across buckets
    w_local = (Window.partitionBy("login", "b").orderBy("start_time")
               .rowsBetween(Window.unboundedPreceding, -1))
    starts = starts.withColumn("local_prev", F.max("vmax").over(w_local))
    bmax = starts.groupBy("login", "b").agg(F.max("vmax").alias("bmax"))
    w_b = Window.partitionBy("login").orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    bmax = bmax.withColumn("carry_prev", F.max("bmax").over(w_b))
    starts = starts.join(bmax.select("login", "b", "carry_prev"), ["login", "b"])
    prev = F.greatest("local_prev", "carry_prev")
    gap = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(gap_minutes), F.lit(0))
    starts = starts.withColumn(
        "new", F.when(prev.isNull() | (F.col("start_time") > prev + gap), 1).otherwise(0))

    # session number = running count of session starts, with the same two-level carry
    w_local2 = (Window.partitionBy("login", "b").orderBy("start_time")
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    starts = starts.withColumn("local_n", F.sum("new").over(w_local2))
    bnew = starts.groupBy("login", "b").agg(F.sum("new").alias("bnew"))
    bnew = bnew.withColumn("carry_n", F.coalesce(F.sum("bnew").over(w_b), F.lit(0)))
    starts = starts.join(bnew.select("login", "b", "carry_n"), ["login", "b"])
    starts = starts.withColumn("session", F.col("carry_n") + F.col("local_n"))

    return (starts.groupBy("login", "session")
            .agg(F.min("start_time").alias("session_start"),
                 F.max("vmax").alias("session_end"),
                 F.sum("n").cast("bigint").alias("requests"),
                 pricing.cost_usd(F.coalesce(F.sum("billable"), F.lit(0)),
                                  out_type=pricing.TOTAL_COST_TYPE).alias("cost_usd"))
            .select("login", "session_start", "session_end", "requests", "cost_usd"))


def peak_concurrent_queries(history: DataFrame) -> DataFrame:
    """Per calendar day, the most requests running at one instant and its first instant.

    Each final request with start < end is the interval [start, end). The running count is
    a prefix sum of +1/-1 events; it is computed per minute bucket and carried across
    buckets from a per-minute summary, so no task holds the whole log.
    """
    final = final_requests(history, ["start_time", "end_time"]).where(
        F.col("start_time").isNotNull() & F.col("end_time").isNotNull()
        & (F.col("end_time") > F.col("start_time")))
    events = final.select(F.inline(F.array(
        F.struct(F.col("start_time").alias("t"), F.lit(1).alias("d")),
        F.struct(F.col("end_time").alias("t"), F.lit(-1).alias("d")))))
    deltas = events.groupBy("t").agg(F.sum("d").cast("bigint").alias("d"))
    # read by four branches below: computed once from a single scan of the log
    deltas = materialize(deltas.withColumn("m", F.date_trunc("minute", "t")))

    minutes = deltas.groupBy("m").agg(F.sum("d").alias("md"))
    w_m = Window.orderBy("m").rowsBetween(Window.unboundedPreceding, -1)
    minutes = minutes.withColumn("carry", F.coalesce(F.sum("md").over(w_m), F.lit(0)))
    w_t = Window.partitionBy("m").orderBy("t").rowsBetween(Window.unboundedPreceding,
                                                          Window.currentRow)
    counts = (deltas.join(minutes.select("m", "carry"), "m")
              .withColumn("c", F.col("carry") + F.sum("d").over(w_t))
              .withColumn("day", F.to_date("t")))
    at_midnight = F.col("t") == F.to_timestamp_ntz(F.col("day").cast("string"))
    in_day = (counts.groupBy("day")
              .agg(F.min(F.struct((-F.col("c")).alias("nc"), F.col("t").alias("t"))).alias("best"),
                   F.max(at_midnight).alias("has_midnight"))
              .select("day", (-F.col("best.nc")).alias("emax"), F.col("best.t").alias("et"),
                      "has_midnight"))

    # running count at each midnight: sum of all deltas of earlier days
    daily = deltas.groupBy(F.to_date("t").alias("day")).agg(F.sum("d").alias("dd"))
    bounds = daily.agg(F.min("day").alias("d0"), F.max("day").alias("d1"))
    all_days = bounds.select(F.explode(F.sequence("d0", "d1")).alias("day"))
    w_d = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    opening = (all_days.join(daily, "day", "left")
               .withColumn("open", F.coalesce(F.sum("dd").over(w_d), F.lit(0))))
    joined = opening.join(in_day, "day", "left")
    midnight = F.to_timestamp_ntz(F.col("day").cast("string"))
    # the midnight instant itself, unless an event at exactly midnight already counts it
    at_open = (~F.coalesce(F.col("has_midnight"), F.lit(False)) & (F.col("open") > 0)
               & (F.col("emax").isNull() | (F.col("open") >= F.col("emax"))))
    peak = F.when(at_open, F.col("open")).otherwise(F.col("emax"))
    return (joined
            .select("day", peak.cast("bigint").alias("peak"),
                    F.when(at_open, midnight).otherwise(F.col("et")).alias("peak_at"))
            .where(F.col("peak") > 0))


# --------------------------------------------------------------------------------------
# Validation
# --------------------------------------------------------------------------------------

def request_rule_violations(history: DataFrame, tolerance_ms: int = 1000) -> DataFrame:
    """Rows of the log with the consistency rules they break, as an array ``rules``."""
    s, e = F.col("start_time"), F.col("end_time")
    ms, mb = F.col("total_elapsed_time_ms"), F.col("data_processed_mb")
    not_running = F.col("status") != F.lit(RUNNING)
    span_us = ntz_micros(e) - ntz_micros(s)
    rules = F.array_compact(F.array(
        F.when(~F.col("status").isin(*KNOWN_STATUSES) | F.col("status").isNull(),
               F.lit("unknown_status")),
        F.when(e < s, F.lit("end_before_start")),
        F.when(not_running & e.isNull(), F.lit("missing_end")),
        F.when(not_running & ms.isNull(), F.lit("missing_elapsed")),
        F.when(e.isNotNull() & s.isNotNull() & ms.isNotNull()
               & (F.abs(span_us - ms * F.lit(1000)) > F.lit(tolerance_ms * 1000)),
               F.lit("elapsed_mismatch")),
        F.when((ms < 0) | (mb < 0), F.lit("negative_value")),
        F.when(F.coalesce(F.regexp_replace(F.col("query_text"), r"(?U)\s+", ""), F.lit("")) == "",
               F.lit("empty_text")),
    ))
    return history.withColumn("rules", rules)


def validate_request_log(history: DataFrame) -> DataFrame:
    """One row per distinct (request_id, status, rule) broken by some log row."""
    return (request_rule_violations(history)
            .select("request_id", "status", F.explode("rules").alias("rule"))
            .distinct())


def split_valid_requests(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with their ``rules``) of the request log."""
    checked = request_rule_violations(history)
    clean = checked.where(F.size("rules") == 0).drop("rules")
    bad = checked.where(F.size("rules") > 0)
    return clean, bad
