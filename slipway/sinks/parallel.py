"""Run independent writes concurrently so that small ones don't leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_in_parallel(spark: SparkSession, *writes: Callable[[], Any]) -> list[Any]:
    """Run the writes concurrently and wait for all of them, then return their results or raise the first failure."""
    with ThreadPoolExecutor(max_workers=len(writes) or 1) as pool:
        inherit_job_group = inheritable_thread_target(spark)
        futures = [
            pool.submit(copy_context().run, inherit_job_group(write))
            for write in writes
        ]
    return [future.result() for future in futures]
