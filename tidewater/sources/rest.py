"""REST ingest and enrichment on executors.

Requests are rows; ``mapInPandas`` sends them from the executors in parallel,
so nothing is fetched or posted from the Spark driver. The network call is a
pluggable *transport* ``(method, url, body, headers, timeout) -> (status,
text)``, which makes the jobs testable offline. The default transport verifies
TLS and sets a timeout. Spark may retry a task, so posts carry an idempotency
key derived from the payload and the receiving service should treat repeats as
one request (at-least-once delivery).
"""

from __future__ import annotations

import datetime as dt
import hashlib
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

Transport = Callable[[str, str, "str | None", dict, float], "tuple[int, str]"]


def urllib_transport(method: str, url: str, body: str | None, headers: dict, timeout: float) -> tuple[int, str]:
    """Send one HTTP request with the standard library (TLS verified)."""
    data = body.encode("utf-8") if body is not None else None
    req = urllib.request.Request(url, data=data, method=method, headers=headers)
    try:
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            return int(resp.status), resp.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as e:
        return int(e.code), e.read().decode("utf-8", errors="replace")


def send_with_retries(
    send: Transport, method: str, url: str, body: str | None, headers: dict,
    timeout: float, max_attempts: int, wait_seconds: float,
) -> tuple[int | None, str | None, str | None, int]:
    """Send a request and return (status, text, error, attempts). Status 429, 500 to 599 and
    failed connections are tried again, after twice as long a wait each time."""
    for attempt in range(1, max_attempts + 1):
        if attempt > 1:
            time.sleep(wait_seconds * 2 ** (attempt - 2))
        status = text = error = None
        try:
            status, text = send(method, url, body, headers, timeout)
            if status != 429 and not 500 <= status < 600:
                break
        except Exception as e:
            error = f"{type(e).__name__}: {e}"
    return status, text, error, attempt


def fetch_pages(
    requests: DataFrame,
    url_col: str = "url",
    id_col: str = "page_id",
    transport: Transport | None = None,
    timeout: float = 30.0,
    concurrency: int | None = None,
    max_attempts: int = 3,
    wait_seconds: float = 1.0,
) -> DataFrame:
    """GET every URL of ``requests`` on the executors; rows of (page_id,
    fetched_at, status, body, attempts) with body null unless the status is 200 -- the
    shape :mod:`tidewater.plans.devices` ingests. Status 599 means that no answer came.
    ``concurrency`` caps how many tasks (and so connections) call the service at once."""
    send = transport or urllib_transport

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for pid, url in zip(pdf[id_col], pdf[url_col]):
                status, text, _, attempts = send_with_retries(
                    send, "GET", url, None, {"Accept": "application/json"}, timeout, max_attempts, wait_seconds
                )
                out.append(
                    {"page_id": int(pid), "fetched_at": dt.datetime.now(), "status": int(status or 599),
                     "body": text if status == 200 else None, "attempts": attempts}
                )
            yield pd.DataFrame(out, columns=["page_id", "fetched_at", "status", "body", "attempts"])

    src = requests.select(id_col, url_col)
    if concurrency:
        src = src.repartition(concurrency)
    return src.mapInPandas(run, "page_id bigint, fetched_at timestamp_ntz, status int, body string, attempts int")


def crawl_pages(
    spark: SparkSession,
    starts: DataFrame,
    address: Callable[[DataFrame], DataFrame],
    link: Callable[[Column, Column], Column],
    path: str,
    **fetching,
) -> DataFrame:
    """Follow the links from each ``page_id`` of ``starts`` until a page has none or leads to
    one already fetched from the same start. All crawls advance together: each step fetches
    their next pages on the executors and adds the responses to the new table at ``path``.
    ``address`` adds a ``url`` column to rows with a page_id, and ``link`` gives the next
    page_id from a response's status and body."""
    schema = "start_page bigint, page_id bigint, fetched_at timestamp_ntz, status int, body string, attempts int, step int"
    ahead = starts.select(F.col("page_id").alias("start_page"), "page_id")
    step = 0
    while True:
        # crawls that meet at a page share one request for it
        responses = fetch_pages(address(ahead.select("page_id").distinct()), **fetching)
        ahead.join(responses, "page_id").write.parquet(f"{path}/step={step}")
        fetched = spark.read.schema(schema).parquet(path)
        links = fetched.where(F.col("step") == step).select("start_page", link(F.col("status"), F.col("body")).alias("page_id"))
        ahead = links.where("page_id is not null").join(fetched, ["start_page", "page_id"], "left_anti")
        if ahead.isEmpty():
            return fetched
        step += 1


def idempotency_key(*parts: str | None) -> str:
    return hashlib.sha256("\x1f".join("" if p is None else str(p) for p in parts).encode()).hexdigest()


def http_enrich(
    df: DataFrame,
    url: str,
    payload_col: str,
    key_cols: Sequence[str],
    transport: Transport | None = None,
    timeout: float = 30.0,
    max_attempts: int = 3,
    concurrency: int | None = None,
    wait_seconds: float = 1.0,
) -> DataFrame:
    """POST each row's JSON ``payload_col`` to ``url`` and return the key columns
    with ``status``, ``response`` and ``error`` (null on success). Failures are
    reported per row instead of failing the job; 429 and 5xx are retried after growing waits.
    ``concurrency`` caps how many tasks post at once."""
    send = transport or urllib_transport
    keys = list(key_cols)
    in_schema = df.select(*keys).schema
    out_schema = ", ".join(
        [f"`{f.name}` {f.dataType.simpleString()}" for f in in_schema.fields]
        + ["status int", "response string", "error string"]
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            statuses, responses, errors = [], [], []
            key_values = [pdf[f"_k{i}"].tolist() for i in range(len(keys))]
            for n, body in enumerate(pdf["_payload"].tolist()):
                headers = {
                    "Content-Type": "application/json",
                    "Idempotency-Key": idempotency_key(*(kv[n] for kv in key_values), body),
                }
                status, text, err, _ = send_with_retries(
                    send, "POST", url, body, headers, timeout, max_attempts, wait_seconds
                )
                statuses.append(status)
                responses.append(text)
                errors.append(err if err else (None if status is not None and status < 400 else f"HTTP {status}"))
            out = pdf[[f"_k{i}" for i in range(len(keys))]].copy()
            out.columns = keys
            out["status"] = pd.array(statuses, dtype="Int32")
            out["response"] = responses
            out["error"] = errors
            yield out

    src = df.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], F.col(payload_col).alias("_payload"))
    if concurrency:
        src = src.repartition(concurrency)
    return src.mapInPandas(run, out_schema)
