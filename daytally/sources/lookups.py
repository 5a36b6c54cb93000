"""Test environments from ``GET /testEnvironments/{userId}``.

The service is called once per distinct user, never once per activity row.
Each attempt is kept as a row (request_id, userId, attempt, status, body,
requested_at), so the decision can be recomputed, audited and rerun without
calling again.  The rules for deciding a user's answer:

* a status of 400 to 499 decides "no test environment" (404 and every other
  4xx alike; they are not retried);
* a status of 200 to 299 decides when the body is the JSON literal ``null``
  ("no test environment") or a JSON object whose members ``environment``,
  ``activeFrom`` and ``activeUntil`` are strings (the environment); key order,
  white space and further members do not matter;
* everything else - a timeout (null status), another status, or a missing,
  empty or unparseable body - is retried.

The first deciding attempt wins.  A user without one within ``MAX_ATTEMPTS``
attempts fails the job, naming the user.  The userId inside a body is never
used as the key; the requested id is.
"""

from __future__ import annotations

import http.client
import random
import time
import urllib.parse
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally import schemas
from daytally.functions.columns import fail_when
from daytally.sinks.swaps import path_exists

MAX_ATTEMPTS = 100

OUTCOME_ROW = "row"
OUTCOME_NONE = "none"
OUTCOME_MALFORMED = "malformed"

_BODY_FIELDS = ("environment", "activeFrom", "activeUntil")


_BODY_SCHEMA = ", ".join(f"{name} variant" for name in (*_BODY_FIELDS, "userId"))


def _is_whole_json(body: Column) -> Column:
    """Whether a text is exactly one JSON value.

    Spark's JSON functions ignore what follows a value.  As an element of an
    array it must be one element alone, and leave two with another one behind it.
    """
    alone = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    followed = F.json_array_length(F.concat(F.lit("["), body, F.lit(",0]"))) == 2
    return F.coalesce(alone & followed, F.lit(False))


def _member_is_string(members: Column, name: str) -> Column:
    return F.coalesce(F.schema_of_variant(members[name]) == F.lit("STRING"), F.lit(False))


def _member_text(members: Column, name: str) -> Column:
    return F.try_variant_get(members[name], "$", "string")


def parse_bodies(lookups: DataFrame) -> DataFrame:
    """Add the parsed body: ``outcome`` and the body's strings.

    ``outcome`` is ``row`` for an object with string members environment,
    activeFrom and activeUntil, ``none`` for the literal ``null`` and
    ``malformed`` otherwise (including a null or empty body).  For ``row`` the
    four strings (``bodyUserId`` null when absent or not a string) are taken as
    they are; otherwise they are null.  Of a repeated member the last one counts.
    Dates are not checked here.
    """
    body = F.trim(F.translate("body", "\t\r\n", "   "))
    whole = _is_whole_json(F.col("body"))
    v = F.when(whole & body.startswith("{"), F.from_json("body", _BODY_SCHEMA, {"allowSingleQuotes": "false"}))
    is_row = v.isNotNull()
    for name in _BODY_FIELDS:
        is_row = is_row & _member_is_string(v, name)
    is_none = whole & (body == F.lit("null"))
    outcome = (
        F.when(is_row, F.lit(OUTCOME_ROW))
        .when(is_none, F.lit(OUTCOME_NONE))
        .otherwise(F.lit(OUTCOME_MALFORMED))
    )
    parsed = lookups.withColumn("_v", v).withColumn("outcome", outcome)
    row = F.col("outcome") == F.lit(OUTCOME_ROW)
    fields = {name: F.when(row, _member_text(F.col("_v"), name)) for name in _BODY_FIELDS}
    fields["bodyUserId"] = F.when(
        row & _member_is_string(F.col("_v"), "userId"), _member_text(F.col("_v"), "userId")
    )
    return parsed.withColumns(fields).drop("_v")


def classify_attempts(lookups: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Parsed attempts with ``deciding`` and ``found`` flags."""
    parsed = parse_bodies(lookups)
    status = F.col("status")
    is_4xx = F.coalesce(status.between(400, 499), F.lit(False))
    is_2xx = F.coalesce(status.between(200, 299), F.lit(False))
    answered = is_2xx & F.col("outcome").isin(OUTCOME_ROW, OUTCOME_NONE)
    deciding = (is_4xx | answered) & (F.col("attempt") <= F.lit(max_attempts))
    return parsed.withColumns(
        {
            "deciding": deciding,
            "found": deciding & is_2xx & (F.col("outcome") == F.lit(OUTCOME_ROW)),
        }
    )


_DECISION_FIELDS = (
    "request_id",
    "attempt",
    "status",
    "body",
    "found",
    "environment",
    "activeFrom",
    "activeUntil",
    "bodyUserId",
)


def decide_lookups(lookups: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """One row per looked-up user: its attempt count and its first deciding attempt.

    Columns: userId, attemptRows, lastStatus, and the deciding attempt's fields
    (null when the user has none).  One grouping by user; ``min_by`` keeps
    the deciding attempt with the lowest number without collecting any list.
    """
    classified = classify_attempts(lookups, max_attempts)
    decided = F.struct(*[F.col(c) for c in _DECISION_FIELDS])
    deciding = F.col("deciding")
    grouped = classified.groupBy("userId").agg(
        F.min_by(F.when(deciding, decided), F.when(deciding, F.col("attempt"))).alias("_d"),
        F.count(F.lit(1)).alias("attemptRows"),
        F.max_by(F.col("status"), F.col("attempt")).alias("lastStatus"),
    )
    return grouped.select(
        "userId", "attemptRows", "lastStatus", *[F.col(f"_d.{c}").alias(c) for c in _DECISION_FIELDS]
    )


def unresolved_message(user: Column) -> Column:
    return F.concat(F.lit("no deciding test-environment lookup answer for user "), user)


def resolve_lookups(lookups: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Each looked-up user's answer: userId, status, body, attempts, found.

    A user without a deciding attempt fails the job with an error naming it.
    """
    decided = decide_lookups(lookups, max_attempts)
    missing = F.col("request_id").isNull()
    msg = unresolved_message(F.col("userId"))
    return decided.select(
        "userId",
        fail_when(missing, msg, F.col("status")).alias("status"),
        F.col("body"),
        F.col("attempt").cast("int").alias("attempts"),
        fail_when(missing, msg, F.col("found")).alias("found"),
    )


# --- calling the service -------------------------------------------------------

Transport = Callable[[str], tuple]
"""``transport(user_id) -> (status, body)``; status None means the call timed out."""


def http_transport(
    base_url: str, connect_timeout: float = 3.0, read_timeout: float = 10.0
) -> Transport:
    """GET ``{base_url}/testEnvironments/{userId}`` with the id URL-escaped."""
    parts = urllib.parse.urlsplit(base_url)
    connection = http.client.HTTPSConnection if parts.scheme == "https" else http.client.HTTPConnection

    def call(user_id: str) -> tuple:
        client = connection(parts.netloc, timeout=connect_timeout)
        try:
            client.connect()
            client.sock.settimeout(read_timeout)
            path = f"{parts.path.rstrip('/')}/testEnvironments/{urllib.parse.quote(user_id, safe='')}"
            client.request("GET", path)
            answer = client.getresponse()
            return answer.status, answer.read().decode("utf-8", errors="replace")
        except (http.client.HTTPException, OSError):
            return None, None
        finally:
            client.close()

    return call


def _reject(constant: str) -> None:
    """Python's reader takes NaN and Infinity, which are not JSON."""
    raise ValueError(constant)


def _decides(status, body) -> bool:
    """The same rule as :func:`classify_attempts`, for the caller's retry loop."""
    import json

    if status is None:
        return False
    if 400 <= status <= 499:
        return True
    if not 200 <= status <= 299 or body is None:
        return False
    try:
        value = json.loads(body, parse_constant=_reject)
    except ValueError:
        return False
    if value is None:
        return True
    return isinstance(value, dict) and all(isinstance(value.get(k), str) for k in _BODY_FIELDS)


def retry_waits(first_s: float, doubled_until_s: float) -> Iterator[float]:
    """Seconds to wait before each repeated call: doubled up to a limit, then longer by the first wait each time."""
    wait = first_s
    while True:
        yield wait
        wait = wait * 2 if wait * 2 <= doubled_until_s else wait + first_s


def fetch_lookups(
    users: DataFrame,
    transport: Transport,
    *,
    max_attempts: int = MAX_ATTEMPTS,
    first_wait_s: float = 5.0,
    doubled_until_s: float = 300.0,
    parallel_calls: int = 16,
    sleep: Callable[[float], None] = time.sleep,
) -> DataFrame:
    """Call the service for each distinct user; one output row per attempt.

    The users are spread over ``parallel_calls`` tasks, which bounds the load
    on the service.  A user is called again after ever longer waits (see
    :func:`retry_waits`) until an attempt decides or ``max_attempts`` is reached.  Persist or write the result before using
    it twice: every Spark action would otherwise call the service again.
    """
    distinct_users = users.select("userId").distinct().repartition(parallel_calls, "userId")

    def call_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rng = random.Random()
        for batch in batches:
            rows = []
            for user_id in batch["userId"]:
                waits = retry_waits(first_wait_s, doubled_until_s)
                for attempt in range(1, max_attempts + 1):
                    requested_at = pd.Timestamp.now(tz="UTC")
                    status, body = transport(user_id)
                    rows.append(
                        (rng.getrandbits(63), user_id, attempt, status, body, requested_at)
                    )
                    if _decides(status, body) or attempt == max_attempts:
                        break
                    sleep(next(waits))
            out = pd.DataFrame(
                rows, columns=["request_id", "userId", "attempt", "status", "body", "requested_at"]
            )
            out["status"] = out["status"].astype("Int32")
            out["attempt"] = out["attempt"].astype("int32")
            yield out

    return distinct_users.mapInPandas(call_all, schema=schemas.ENV_LOOKUP)


def fetch_and_store_lookups(
    spark, users: DataFrame, transport: Transport, path: str, **kwargs
) -> DataFrame:
    """Call the service once per distinct user that ``path`` has no answer for, and add every attempt to it.

    The written table is what later steps use, so no further Spark action, rerun
    or retried task of a later stage calls the service again.  If the write
    itself fails, nothing is committed and the call can simply be repeated.
    """
    if path_exists(spark, path):
        answered = decide_lookups(spark.read.schema(schemas.ENV_LOOKUP).parquet(path)).where("request_id IS NOT NULL")
        users = users.join(answered.select("userId"), "userId", "left_anti")
    fetch_lookups(users, transport, **kwargs).write.mode("append").parquet(path)
    return spark.read.schema(schemas.ENV_LOOKUP).parquet(path)
