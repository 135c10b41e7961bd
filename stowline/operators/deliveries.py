"""Send with retries and analyse delivery attempt logs. An attempt succeeds on a 2xx status."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    coalesce,
    col,
    collect_list,
    count_if,
    get,
    isnotnull,
    least,
    lit,
    sort_array,
    struct,
    unix_micros,
    when,
)

from stowline.errors import SettingsError
from stowline.functions.outcomes import first_matching_label, is_http_success
from stowline.operators.skew import top_n_per_key
from stowline.workspace import materialize_with_metrics

RETRY_LIMIT = 2
DELIVERY_KEY = ["file_id", "target"]


def _validate_retry_limit(retry_limit: int) -> None:
    if retry_limit < 0:
        raise SettingsError("the retry limit cannot be negative")


def compute_retry_results(
    attempts: DataFrame, retry_limit: int = RETRY_LIMIT
) -> DataFrame:
    """Compute the outcome of the retry loop for each file and target.

    The outcome is ``success`` at the first 2xx response, ``failure`` once the initial attempt and
    all retries have failed, and ``pending`` otherwise. Later attempts are counted as ``ignored``.
    """
    _validate_retry_limit(retry_limit)
    attempt_log = attempts.select(
        *DELIVERY_KEY, "attempted_at", "attempt_id", "status_code", "error"
    )
    attempt_log = attempt_log.distinct()
    attempt_counts = attempt_log.groupBy(*DELIVERY_KEY).agg(
        F.count("*").alias("attempts")
    )
    response = struct("position", "attempt_id", "status_code", "error")
    first_success = F.min(when(is_http_success(col("status_code")), response))
    attempts_used = col("last.position")
    outcome = first_matching_label(
        {
            "success": is_http_success(col("last.status_code")),
            "failure": attempts_used > retry_limit,
        },
        "pending",
    )
    return (
        top_n_per_key(
            attempt_log, DELIVERY_KEY, ["attempted_at", "attempt_id"], retry_limit + 1
        )
        .groupBy(*DELIVERY_KEY)
        .agg(coalesce(first_success, F.max(response)).alias("last"))
        .join(attempt_counts, DELIVERY_KEY)
        .select(
            *DELIVERY_KEY,
            outcome.alias("outcome"),
            (attempts_used - 1).cast("bigint").alias("retries"),
            col("last.attempt_id").alias("last_attempt_id"),
            "last.status_code",
            "last.error",
            (col("attempts") - attempts_used).alias("ignored"),
        )
    )


def reconcile_deliveries(
    files: DataFrame, attempts: DataFrame, left: str, right: str
) -> DataFrame:
    """Report whether each file reached both targets, one or neither, ignoring the retry limit.

    Columns and states are named after the targets. ``<right>_lag_us`` is the time from the first
    success at ``left`` to the first success at ``right``, in microseconds.
    """
    is_success = is_http_success(col("status_code"))
    aggregations = []
    for side, target in (("left", left), ("right", right)):
        is_target = col("target") == target
        aggregations.append(count_if(is_target).alias(f"{side}_attempts"))
        aggregations.append(
            F.min(when(is_target & is_success, unix_micros("attempted_at"))).alias(side)
        )
    file_stats = (
        attempts.filter(col("target").isin(left, right))
        .select("attempt_id", *DELIVERY_KEY, "attempted_at", "status_code")
        .distinct()
        .groupBy("file_id")
        .agg(*aggregations)
    )
    lag = col("right") - col("left")
    state = first_matching_label(
        {
            "both": lag.isNotNull(),
            f"{left}_only": isnotnull("left"),
            f"{right}_only": isnotnull("right"),
            "failed": isnotnull("left_attempts"),
        },
        "never_sent",
    )
    return (
        files.select("file_id")
        .distinct()
        .join(file_stats, "file_id", "left")
        .select(
            "file_id",
            state.alias("state"),
            coalesce("left_attempts", lit(0)).alias(f"{left}_attempts"),
            coalesce("right_attempts", lit(0)).alias(f"{right}_attempts"),
            lag.alias(f"{right}_lag_us"),
        )
    )


def send_with_retries(
    df: DataFrame,
    send: Callable[[DataFrame], DataFrame],
    retry_limit: int = RETRY_LIMIT,
    is_failed: Column | None = None,
    all_succeeded: Callable[[], bool] | None = None,
) -> DataFrame:
    """Send rows and retry the failed ones, up to the retry limit.

    ``send`` receives the rows with a zero-based ``retry`` column and returns them with their
    responses. ``is_failed`` defaults to a non-2xx ``status_code``. Each pass is materialized before
    the next, so that evaluating the result does not resend. Returns every row with its last
    response and its ``route``.

    A sender that records its own results can report through ``all_succeeded`` that its last pass had
    no failures and that evaluating its result sends nothing. That pass is not materialized.
    """
    _validate_retry_limit(retry_limit)
    is_failed = ~is_http_success(col("status_code")) if is_failed is None else is_failed
    completed, pending = [], df
    for retry in count():
        responses = send(pending.withColumn("retry", lit(retry)))
        if all_succeeded and all_succeeded():
            break
        responses, metrics = materialize_with_metrics(
            responses, "answers", failed=count_if(is_failed)
        )
        if retry >= retry_limit or not metrics["failed"]:
            break
        completed.append(responses.filter(~is_failed))
        pending = responses.filter(is_failed).select(*df.columns)
    route = when(is_failed, "failure").otherwise("success")
    return reduce(DataFrame.union, completed, responses).withColumn("route", route)


def replay_send_attempts(
    deliveries: DataFrame,
    attempts: DataFrame,
    retry_limit: int = RETRY_LIMIT,
    max_prior_attempts: int = 0,
) -> DataFrame:
    """Replay one run from an attempt log, adding whether each target ``accepted`` each file.

    ``deliveries`` has ``file_id``, ``target``, ``tries`` and ``last_error``; the last two are
    updated. A delivery's n-th attempt gets its n-th logged response, and attempts past the end of
    the log succeed. No input row's ``tries`` may exceed ``max_prior_attempts``.
    """
    _validate_retry_limit(retry_limit)
    max_attempts = max_prior_attempts + retry_limit + 1
    attempt_log = attempts.select(
        *DELIVERY_KEY, "attempted_at", "attempt_id", "status_code", "error"
    )
    response = struct(
        "position", is_http_success(col("status_code")).alias("good"), "error"
    )
    histories = (
        top_n_per_key(
            attempt_log.distinct(),
            DELIVERY_KEY,
            ["attempted_at", "attempt_id"],
            max_attempts,
        )
        .groupBy(*DELIVERY_KEY)
        .agg(sort_array(collect_list(response)).alias("answers"))
    )
    run_responses = F.slice("answers", col("tries") + 1, retry_limit + 1)
    first_success = array_position(array_append(run_responses["good"], True), True)
    failure_count = coalesce(first_success - 1, lit(0))
    last_error = when(failure_count > 0, get(run_responses["error"], failure_count - 1))
    result_columns = {
        "accepted": failure_count <= retry_limit,
        "tries": col("tries") + least(failure_count, lit(retry_limit)) + 1,
        "last_error": last_error.otherwise(col("last_error")),
    }
    return (
        deliveries.join(histories, DELIVERY_KEY, "left")
        .withColumns(result_columns)
        .drop("answers")
    )
