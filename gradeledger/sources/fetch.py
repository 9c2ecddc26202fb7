"""The fetch stage: turn a table of requests into a table of landed responses.

Requests are spread over ``partitions`` tasks; each task calls the
caller's transport for its URLs (one client per partition, taking turns
with the others) and emits one response row per request.
Only status 200 succeeds; anything else is tried again up to
``max_attempts`` times with growing pauses.  A failure is a row, never a
task failure, so a lost executor only repeats its own partition.

A transport is a callable ``(url) -> (status, body, error)``; ``status`` is
None when no response came back.  The default transport speaks HTTP with
the standard library; tests pass a scripted one.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEARCH_URL = "https://search.salesfeed.test/search?index=archive"
POPULATION_URL = "https://api.gradecount.test/population/"

Transport = Callable[[str], tuple]
#: Turns requests (with ``url``) into responses: the same rows with status, attempts, body, error and fetched_at.
Fetch = Callable[[DataFrame], DataFrame]

RESPONSE_SCHEMA = "status int, attempts int, body string, error string, fetched_at timestamp"


def http_transport(headers: dict[str, str] | None = None, timeout: float = 30.0) -> Transport:
    """A transport doing one HTTP GET per call with the given headers."""
    hdrs = dict(headers or {})

    def call(url: str):
        req = urllib.request.Request(url, headers=hdrs)
        try:
            with urllib.request.urlopen(req, timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8", "replace"), None
        except urllib.error.HTTPError as exc:
            return exc.code, None, str(exc)
        except (urllib.error.URLError, TimeoutError, OSError) as exc:
            return None, None, str(exc)

    return call


def fetch(requests: DataFrame, transport: Transport, partitions: int | None = None, max_attempts: int = 3,
          backoff: tuple[float, ...] = (2.0, 4.0), min_interval: float = 0.0) -> DataFrame:
    """Fetch the ``url`` of every request row; other request columns are kept.

    Adds status, attempts, body, error and fetched_at.  ``partitions`` caps
    the number of concurrent clients (default: the cluster's parallelism).
    ``min_interval`` is the mean number of seconds between two requests of all
    clients together, however many there are; tries count as requests.
    """
    partitions = partitions or requests.sparkSession.sparkContext.defaultParallelism
    in_cols = requests.columns
    out_schema = ", ".join(
        [f"`{f.name}` {f.dataType.simpleString()}" for f in requests.schema.fields] + [RESPONSE_SCHEMA])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Clients begin one interval after the other, and each then leaves time for all others.
        pause = min_interval * partitions
        last = time.monotonic() - pause + min_interval * TaskContext.get().partitionId()
        for batch in batches:
            rows = []
            for url in batch["url"]:
                status, body, error, attempts = None, None, None, 0
                while attempts < max_attempts:
                    wait = pause - (time.monotonic() - last)
                    if wait > 0:
                        time.sleep(wait)
                    last = time.monotonic()
                    attempts += 1
                    status, body, error = transport(url)
                    if status == 200:
                        break
                    if attempts < max_attempts and backoff:
                        time.sleep(backoff[min(attempts - 1, len(backoff) - 1)])
                rows.append((status, attempts, body if status == 200 else None, error,
                             pd.Timestamp.now(tz="UTC")))
            out = batch[in_cols].copy()
            out["status"] = pd.array([r[0] for r in rows], dtype="Int32")
            out["attempts"] = pd.array([r[1] for r in rows], dtype="Int32")
            out["body"] = [r[2] for r in rows]
            out["error"] = [r[3] for r in rows]
            out["fetched_at"] = [r[4] for r in rows]
            yield out

    return requests.repartition(partitions).mapInPandas(run, out_schema)


def recorded(script: DataFrame, max_attempts: int = 3) -> Fetch:
    """A fetch answered from recorded replies (``script_id, url, replies``) instead of a service.

    Tries go through a URL's replies in order until one has status 200.  A URL
    without a record gets no response; of several records the first counts.
    """
    first = script.groupBy("url").agg(F.min_by("replies", "script_id").alias("_replies"))

    def answer(requests: DataFrame) -> DataFrame:
        tried = F.slice("_replies", 1, max_attempts)
        good = F.array_position(F.transform(tried, lambda r: F.coalesce(r["status"], F.lit(0))), 200)
        last = F.try_element_at(tried, F.when(good > 0, good).otherwise(-1).cast("int"))
        found = requests.join(first, "url", "left").withColumn("_last", last)
        status = F.col("_last.status")
        return found.select(
            *requests.columns, status.alias("status"), F.when(good > 0, good).otherwise(max_attempts).cast("int").alias("attempts"),
            F.when(status == 200, F.col("_last.body")).alias("body"),
            F.when(status.isNull(), "no response").when(status != 200, F.concat(F.lit("HTTP "), status)).alias("error"),
            F.current_timestamp().alias("fetched_at"))

    return answer


def population_requests(targets: DataFrame, base_url: str) -> DataFrame:
    """One population request per card id: ``base_url`` followed by the id."""
    return targets.select("gemrate_id", "search_query", F.concat(F.lit(base_url), F.col("gemrate_id")).alias("url"))
