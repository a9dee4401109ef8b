"""Fetching pages of the markets endpoint, side by side on the executors.

Requests are rows, so Spark spreads them over tasks, and every answer becomes a
row of the landing table, failed ones included: one bad page neither fails a
task nor keeps another page from landing.

An endpoint is a function ``(request, attempt) -> answer``.  The answer holds the
landing table's columns ``snapshot_ts``, ``per_page``, ``fetched_at``, ``http_status``,
``source_file`` and ``body``; None means that the endpoint has nothing more to say.
:func:`http_endpoint` asks a web server.
"""

from __future__ import annotations

import datetime as _dt
import http.client
import itertools
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegerType, StructField, StructType

from quoteledger.schemas import FEED_BODIES

#: The landing table: what was asked, for which time, and the answer.
LANDED = StructType(
    [FEED_BODIES["snapshot_id"], FEED_BODIES["page"], StructField("attempt", IntegerType())]
    + [f for f in FEED_BODIES.fields if f.name not in ("snapshot_id", "page")]
)
LONGEST_WAIT = 30.0


class PageRequest(NamedTuple):
    snapshot_id: int
    snapshot_ts: _dt.datetime
    page: int
    per_page: int


Endpoint = Callable[[PageRequest, int], dict | None]


def http_endpoint(url: str, timeout: float = 30.0, landing: str = "landing/markets") -> Endpoint:
    """GET ``url``, a template with ``{page}`` and ``{per_page}``; a broken connection is an answer with status 0."""

    def ask(request: PageRequest, attempt: int) -> dict:
        try:
            try:
                response = urllib.request.urlopen(url.format(page=request.page, per_page=request.per_page), timeout=timeout)
            except urllib.error.HTTPError as refusal:
                response = refusal
            with response:
                status, body = response.status, response.read().decode("utf-8", errors="replace")
        except (OSError, http.client.HTTPException) as error:
            status, body = 0, f"{type(error).__name__}: {error}"
        return {
            "snapshot_ts": request.snapshot_ts,
            "per_page": request.per_page,
            "fetched_at": _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None),
            "http_status": status,
            "source_file": f"{landing}/{request.snapshot_ts:%Y%m%dT%H%M%SZ}/page-{request.page:03d}-{attempt}.json",
            "body": body,
        }

    return ask


def fetch_pages(requests: DataFrame, endpoint: Endpoint, attempts: int | None = 3, wait: float = 1.0, tasks: int | None = None) -> DataFrame:
    """Every answer to ``requests`` (the columns of :class:`PageRequest`), numbered by ``attempt`` from 1.

    A page is asked for until it answers with status 200, ``attempts`` are used up (None: no limit) or the
    endpoint has no more answers.  Each task asks in order of polls.  ``wait`` seconds, doubled each time, lie between attempts.  Write the result
    before using it: a second evaluation asks the endpoint again.
    """
    schema = to_arrow_schema(LANDED)

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in itertools.chain.from_iterable(b.to_pylist() for b in batches):
            request = PageRequest(**row)
            for attempt in itertools.count(1) if attempts is None else range(1, attempts + 1):
                if attempt > 1:
                    time.sleep(min(wait * 2 ** min(attempt - 2, 10), LONGEST_WAIT))
                answer = endpoint(request, attempt)
                if answer is None:
                    break
                asked = {"snapshot_id": request.snapshot_id, "page": request.page, "attempt": attempt}
                yield pa.RecordBatch.from_pylist([asked | answer], schema=schema)
                if answer["http_status"] == 200:
                    break

    tasks = tasks or requests.sparkSession.sparkContext.defaultParallelism
    asked = requests.select(*PageRequest._fields).repartition(tasks, "snapshot_id", "page").sortWithinPartitions("snapshot_id", "page")
    return asked.mapInArrow(fetch, LANDED)


def land_pages(answers: DataFrame, folder: str) -> DataFrame:
    """Write fetched answers to the landing table's new ``folder`` and read them back."""
    answers.write.parquet(folder)
    return answers.sparkSession.read.schema(LANDED).parquet(folder)
