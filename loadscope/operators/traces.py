"""Server trace events: the watched-class filter, finalist matching and call statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadscope.functions.clock import hour_start
from loadscope.functions.names import norm
from loadscope.operators.asof import as_of
from loadscope.operators.names_in_text import names_in_text
from loadscope.operators.running import running_total
from loadscope.session import settle

# Event classes the trace watches: RPC completed and starting (10, 11),
# transaction events (181-188, 191, 192) and assembly load (196).
WATCHED_CLASSES = [10, 11, 181, 182, 183, 184, 185, 186, 187, 188, 191, 192, 196]
RPC_CLASSES = [10, 11]
RPC_COMPLETED = 10
TRACE_COLUMNS = ["event_id", "event_time", "event_class", "server_name", "database_name", "object_name", "text_data"]


def _from_tracer() -> Column:
    """True for the tracer's own calls."""
    return F.coalesce(F.lower("text_data").contains("sp_trace"), F.lit(False))


def watched_events(events: DataFrame, classes=WATCHED_CLASSES, drop_rpc_text: bool = True) -> DataFrame:
    """Watched classes without the tracer's own calls; RPC text blanked after the test."""
    kept = events.filter(F.col("event_class").isin(*classes) & ~_from_tracer())
    text = F.col("text_data")
    if drop_rpc_text:
        text = F.when(F.col("event_class").isin(*RPC_CLASSES), F.lit(None).cast("string")).otherwise(text)
    return kept.select(*TRACE_COLUMNS[:-1], text.alias("text_data"))


def filter_trace_events(events: DataFrame, classes=WATCHED_CLASSES, drop_rpc_text: bool = True) -> DataFrame:
    """Watched events, each once: copies (same ``event_id``) come from overlapping trace files."""
    return watched_events(events, classes, drop_rpc_text).dropDuplicates(["event_id"])


def finalist_events(events: DataFrame, finalists: DataFrame) -> DataFrame:
    """Watched events of the finalists, each once; only matching events are shuffled."""
    return match_finalists(watched_events(events), finalists).dropDuplicates(["event_id"])


def match_finalists(filtered: DataFrame, finalists: DataFrame) -> DataFrame:
    """Events of a finalist's database whose object name contains a finalist name.

    Literal, case-insensitive substring match; a null object name never matches.
    """
    names = finalists.select("database_name", F.lower("procedure_name").alias("procedure_name"))
    lowered = filtered.withColumn("_text", F.lower("object_name"))
    found = names_in_text(lowered, names, "_text", "procedure_name", "_found", "database_name")
    return found.where(F.size("_found") > 0).drop("_text", "_found")


def call_volume(events: DataFrame) -> DataFrame:
    """Completed RPC calls per server, database, procedure (normalized) and hour."""
    calls = (events.filter((F.col("event_class") == RPC_COMPLETED) & F.col("object_name").isNotNull())
             .dropDuplicates(["event_id"]))
    return (calls.groupBy("server_name", "database_name", norm("object_name").alias("object_name"),
                          hour_start("event_time").alias("hour"))
            .agg(F.count(F.lit(1)).alias("calls"),
                 *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ["duration", "cpu", "reads"]]))


def session_calls(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Completed RPC calls, each once, with the login of the session that held their ``spid`` at the time.

    A server hands a ``spid`` to one session after another, so the session is the one
    that logged in last before the call.  Where it had logged out by then, or there was
    none, the login is empty.  Texts are reduced to a digest that ignores their case.
    """
    calls = events.filter((F.col("event_class") == RPC_COMPLETED) & F.col("object_name").isNotNull()
                          & F.col("text_data").isNotNull())
    calls = calls.select("event_id", "event_time", "server_name", "spid", "database_name",
                         norm("object_name").alias("object_name"),
                         F.unhex(F.sha2(F.lower("text_data"), 256)).alias("request")).dropDuplicates(["event_id"])
    held = with_session(calls, sessions)
    return held.withColumn("login_name", F.coalesce(norm("session.login_name"), F.lit(""))).drop("session")


def with_session(calls: DataFrame, sessions: DataFrame) -> DataFrame:
    """Add the ``session`` that held each call's ``spid``; null where there was none or it had logged out."""
    held = as_of(calls, sessions.select("server_name", "spid", "login_time", "session_id", "login_name", "logout_time"),
                 ["server_name", "spid"], "event_time", "login_time", "session_id", "session")
    connected = F.coalesce(F.col("session.logout_time") >= F.col("event_time"), F.lit(True))
    return held.withColumn("session", F.when(connected, F.col("session")))


def replay_schedule(events: DataFrame, sessions: DataFrame, finalists: DataFrame) -> DataFrame:
    """The completed calls of every connection in order, with what is needed to replay them in time.

    A connection is a ``spid`` of a server while one session holds it (or none).  ``seq``
    counts its calls, ``pause_us`` is the time since the one before, ``offset_us`` since the
    first call of the server.  A busy connection's order is split over tasks.
    """
    calls = events.where((F.col("event_class") == RPC_COMPLETED) & F.col("text_data").isNotNull() & ~_from_tracer()).select(
        "event_id", "event_time", "server_name", "spid", "database_name", F.lower("object_name").alias("object_name"),
        "text_data").dropDuplicates(["event_id"])
    named = names_in_text(with_session(calls, sessions), finalists.select(
        "database_name", F.lower("procedure_name").alias("procedure_name")), "object_name", "procedure_name", "found", "database_name")
    rows = named.select("event_id", "event_time", "server_name", "spid", "session.session_id", "session.login_name",
                        "database_name", F.col("text_data").alias("command"), (F.size("found") > 0).alias("is_finalist"), F.lit(1).alias("one"))
    connection = ["server_name", "spid", "session_id"]
    ordered = settle(running_total(rows, ["event_time", "event_id"], "one", "before", connection), "replay-order")
    last = ordered.select(*[F.col(c).alias(f"_{c}") for c in connection], (F.col("before") + 1).alias("_before"),
                          F.col("event_time").alias("_time"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in connection] + [F.col("before") == F.col("_before")]
    first = ordered.groupBy("server_name").agg(F.min("event_time").alias("_first"))
    since = lambda start: F.timestamp_diff("MICROSECOND", F.col(start), F.col("event_time"))
    return ordered.join(last, same, "left").join(first, "server_name").select(
        "event_id", "server_name", "spid", "session_id", "login_name", "database_name", (F.col("before") + 1).alias("seq"),
        since("_first").alias("offset_us"), since("_time").alias("pause_us"), "command", "is_finalist")


def repeated_requests(calls: DataFrame) -> DataFrame:
    """Per login and called procedure: its calls, its distinct requests, and the calls that repeat one.

    Calls are first counted per request, so a busy login or procedure is spread over tasks.
    """
    key = ["login_name", "database_name", "object_name"]
    requests = calls.groupBy(*key, "request").agg(F.count(F.lit(1)).alias("k"))
    counted = requests.groupBy(*key).agg(F.sum("k").alias("calls"), F.count(F.lit(1)).alias("distinct_requests"))
    return counted.withColumn("repeated_calls", F.col("calls") - F.col("distinct_requests"))


def call_durations(events: DataFrame) -> DataFrame:
    """Exact median, 95th percentile and maximum duration of completed RPC calls.

    The quantile is the smallest duration whose cumulative share reaches the
    target.  Durations are counted per distinct value first (map-side
    combine); a running total over (procedure, duration) then gives each value's
    rank.  No task has to hold a whole procedure.
    """
    calls = (events.filter((F.col("event_class") == RPC_COMPLETED) & F.col("object_name").isNotNull()
                           & F.col("duration").isNotNull())
             .dropDuplicates(["event_id"])
             .select("database_name", norm("object_name").alias("object_name"), "duration"))
    key = ["database_name", "object_name"]
    values = calls.groupBy(*key, "duration").agg(F.count(F.lit(1)).alias("k"))
    values = settle(values, "durations")
    sizes = values.groupBy(*[F.col(c).alias(f"_{c}") for c in key]).agg(F.sum("k").alias("n"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key]
    ranked = running_total(values, ["duration"], "k", "before", key).join(sizes, same)
    cum = F.col("before") + F.col("k")
    return (ranked.groupBy(*key).agg(
        F.max("n").cast("long").alias("calls"),
        F.min(F.when(cum * 2 >= F.col("n"), F.col("duration"))).alias("median"),
        F.min(F.when(cum * 100 >= F.col("n") * 95, F.col("duration"))).alias("p95"),
        F.max("duration").alias("max_duration")))
