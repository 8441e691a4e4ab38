"""Concurrent service calls from the executors.

``enrich_concurrent`` attaches one service reply to every row.  It runs as a
scalar-iterator pandas UDF: each task opens one client from the backend and
keeps at most ``concurrency`` calls in flight on a thread pool.  Replies are
collected in submission order, so each reply stays on its own row, and the
calls of the next Arrow batch are queued before the current one is
collected, so slow calls at the end of a batch do not leave the pool idle.  The UDF is
marked nondeterministic, which stops the optimizer from duplicating or
re-evaluating the call when later filters refer to its result.

Concurrency is per task: the load on a service is ``concurrency`` times the
number of tasks running the stage.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from concurrent.futures import TimeoutError as FutureTimeout

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.schemas import REPLY

ON_ERROR = ("fail", "keep")


class ServiceCallError(RuntimeError):
    """A call answered with a status other than 200, or did not complete."""


def _is_null(value) -> bool:
    return value is None or (isinstance(value, float) and math.isnan(value))


def per_task_concurrency(spark: SparkSession, budget: int, slots: int | None = None) -> int:
    """Calls in flight per task so that all concurrently running tasks stay within ``budget``.

    ``slots`` is the number of tasks that can run at once; by default the
    context's default parallelism (executor cores).  Never less than one.
    """
    running = slots or spark.sparkContext.defaultParallelism
    return max(1, budget // max(1, running))


def reply_udf(backend, concurrency: int = 10, timeout: float = 600.0, on_error: str = "fail"):
    """The nondeterministic pandas UDF that calls ``backend`` for each non-null request."""
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}")
    if concurrency < 1:
        raise ValueError("concurrency must be at least 1")

    @F.pandas_udf(REPLY)
    def call_service(requests: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        call = backend.connect()
        pool = ThreadPoolExecutor(max_workers=concurrency)

        def submit(batch: pd.Series) -> list:
            return [None if _is_null(r) else pool.submit(call, r) for r in batch]

        def collect(futures: list) -> pd.DataFrame:
            status, body, error = [], [], []
            for fut in futures:
                if fut is None:
                    status.append(None)
                    body.append(None)
                    error.append(None)
                    continue
                try:
                    st, bd = fut.result(timeout=timeout)
                    err = None if st == 200 else f"status {st}"
                except FutureTimeout:
                    fut.cancel()
                    st, bd, err = None, None, f"timeout after {timeout} s"
                except Exception as exc:  # transport error from the client
                    st, bd, err = None, None, f"{type(exc).__name__}: {exc}"
                if on_error == "fail" and st != 200:
                    raise ServiceCallError(f"{backend.stage} call failed: {err}")
                status.append(st)
                body.append(bd)
                error.append(err)
            return pd.DataFrame({
                "status": pd.array(status, dtype="Int32"),
                "body": pd.Series(body, dtype=object),
                "error": pd.Series(error, dtype=object),
            })

        # The next batch's calls are queued before the current batch is collected, so the
        # pool stays busy across batch boundaries instead of idling behind the slowest call.
        try:
            pending = None
            for batch in requests:
                futures = submit(batch)
                if pending is not None:
                    yield collect(pending)
                pending = futures
            if pending is not None:
                yield collect(pending)
        finally:
            pool.shutdown(wait=False, cancel_futures=True)

    return call_service.asNondeterministic()


def enrich_concurrent(df: DataFrame, request: Column | str, backend, *, output: str = "reply",
                      concurrency: int = 10, timeout: float = 600.0,
                      on_error: str = "fail") -> DataFrame:
    """Add ``output`` = struct<status INT, body STRING, error STRING> from one call per row.

    ``request`` is encoded for the wire by ``backend.encode`` (a column
    expression, so JSON and URL encoding run in the JVM).  A null request makes
    no call and gives a null reply.  With ``on_error="fail"`` any status but
    200, a timeout or a transport error fails the task; with ``"keep"`` they
    are returned in the row for the caller to route.
    """
    req = F.col(request) if isinstance(request, str) else request
    fn = reply_udf(backend, concurrency, timeout, on_error)
    return df.withColumn(output, fn(backend.encode(req)))
