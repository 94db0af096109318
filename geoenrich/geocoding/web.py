"""Geocoding provider that calls a web service from the executors."""

import http.client
import math
import sys
import time
import urllib.request
from collections.abc import Callable, Iterator
from contextlib import closing
from dataclasses import dataclass, field
from urllib.parse import urlencode, urlsplit

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoenrich import schemas
from geoenrich.geocoding.retries import Provider
from geoenrich.sources import storage

# Serialize this module's code with each task, so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_RESPONSE_SCHEMA = "request_text string, http_status int, body string"
_RESPONSE_COLUMNS = schemas.names(_RESPONSE_SCHEMA)

Batches = Iterator[pd.DataFrame]
HttpResult = tuple[int | None, str | None]


def http_connection(url: str, timeout: float) -> http.client.HTTPConnection:
    """Create a lazily opened connection to the URL's host, using the environment's proxy if set."""
    target = urlsplit(url)
    connection_cls = (
        http.client.HTTPSConnection
        if target.scheme == "https"
        else http.client.HTTPConnection
    )
    proxy = urllib.request.getproxies().get(target.scheme)
    if not proxy or urllib.request.proxy_bypass(target.hostname):
        return connection_cls(target.netloc, timeout=timeout)
    connection = connection_cls(urlsplit(proxy).netloc or proxy, timeout=timeout)
    connection.set_tunnel(target.netloc)
    return connection


def http_get(connection: http.client.HTTPConnection, target: str) -> HttpResult:
    """Send a GET request and return (status, body), or (None, None) on a connection error.

    A healthy connection is kept alive. A broken one is closed, then reopened by the next request.
    """
    try:
        connection.request("GET", target)
        response = connection.getresponse()
        return response.status, response.read().decode("utf-8", errors="replace")
    except (OSError, http.client.HTTPException):
        connection.close()
        return None, None


@dataclass(frozen=True)
class WebProvider(Provider):
    """Provider that sends `GET url?q=ADDRESS&key=KEY`, limited to `requests_per_second` in total.

    At most `connections` tasks run concurrently, each with one connection and an equal share of
    the rate limit. Addresses are sent in waves of about `requests_per_task` per task, which bounds
    the number of requests repeated when an executor is lost.
    """

    url: str
    key: str = field(repr=False)
    requests_per_second: float = 1.0
    connections: int = 4
    requests_per_task: int = 1_000
    timeout: float = 10.0
    connect: Callable[[str, float], http.client.HTTPConnection] = http_connection

    def __post_init__(self) -> None:
        if urlsplit(self.url).scheme not in ("http", "https"):
            raise ValueError("the geocoder's URL must start with http:// or https://")
        if min(self.requests_per_second, self.connections, self.requests_per_task) <= 0:
            raise ValueError(
                "the rate, connections and requests per task must be positive"
            )

    def ask(self, requests: DataFrame, attempt: int) -> Iterator[DataFrame]:
        """Yield the responses to all requests. The queue is partitioned by wave and read once."""
        spark = requests.sparkSession
        num_waves = (
            math.ceil(requests.count() / (self.connections * self.requests_per_task))
            or 1
        )
        queue_path = storage.new_scratch_path(spark, "geocoder-queue")
        bucketed_requests = requests.withColumn(
            "wave", F.pmod(F.xxhash64("request_text"), F.lit(num_waves))
        )
        bucketed_requests.repartition("wave").write.partitionBy("wave").parquet(
            queue_path
        )
        for partition_dir in storage.list_child_names(spark, queue_path):
            if partition_dir.startswith("wave="):
                wave_requests = spark.read.schema("request_text string").parquet(
                    f"{queue_path}/{partition_dir}"
                )
                yield wave_requests.repartition(self.connections).mapInPandas(
                    self.task(), _RESPONSE_SCHEMA
                )

    def task(self) -> Callable[[Batches], Batches]:
        """Build the `mapInPandas` function that geocodes a partition over one connection."""
        # Capture only plain values: referencing `self` would make the task depend on the library.
        url = self.url
        key = self.key
        connect = self.connect
        timeout = self.timeout
        _, _, path, query, _ = urlsplit(url)
        prefix = f"{path or '/'}?{query and query + '&'}"
        interval = self.connections / self.requests_per_second

        def geocode_partition(batches: Batches) -> Batches:
            with closing(connect(url, timeout)) as connection:
                for batch in batches:
                    rows = []
                    for address in batch["request_text"]:
                        next_request_at = time.monotonic() + interval
                        target = prefix + urlencode({"q": address, "key": key})
                        rows.append((address, *http_get(connection, target)))
                        time.sleep(max(0.0, next_request_at - time.monotonic()))
                    yield pd.DataFrame(rows, columns=_RESPONSE_COLUMNS, dtype=object)

        return geocode_partition
