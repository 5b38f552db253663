"""Reading a paged REST endpoint as a Spark data source, one page per task.

``spark.read.format("rest_pages")`` fetches pages on the executors in parallel and yields one
row per page: ``page, url, http_status, fetched_at, received_at, body``.  Options:

* ``url``       -- URL template holding ``{page}`` (or ``{start}`` for an offset), required;
* ``pages``     -- number of pages (default 1); ``first_page`` -- first page number (default 1);
* ``page_size`` -- rows per page, used for ``{start}`` (default 1);
* ``timeout``   -- seconds per request (default 30);
* ``header.<Name>`` -- request headers, such as an API key header.

Header values never appear in a row or an error message, and query parameters whose name
looks like a credential are masked in the recorded URL.  ``file://`` and ``data:`` URLs work too and
count as status 200.

``spark.readStream.format("rest_pages")`` follows an endpoint that grows.  Its URL holds ``{start}`` and
``{limit}``, the offset of a page's first record and the number of records; the offset of the stream is
the number of records so far, as the answers' ``total`` names it.  See :func:`follow_endpoint`.

``fetch`` answers a DataFrame of requests instead, and ``fetch_endpoint`` finds the pages of an
endpoint from its own answers.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import urllib.error
import urllib.request

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from parklens.functions.text import bigint_or_null
from parklens.session import checkpoint_root

SOURCE_NAME = "rest_pages"
SCHEMA = ("page INT, url STRING, http_status INT, fetched_at TIMESTAMP, "
          "received_at TIMESTAMP, body STRING")

_SECRET_PARAM = re.compile(r"(?i)([?&](?:api[_-]?key|key|token|access[_-]?token|password|secret)=)[^&#]*")


def mask_url(url: str) -> str:
    """``url`` with credential-like query values replaced by ``***``."""
    return _SECRET_PARAM.sub(r"\1***", url)


def _answer(url: str, headers: dict[str, str], timeout: float) -> tuple[int | None, str]:
    """Status and body; without an answer the status is None and the body names the failure."""
    try:
        with urllib.request.urlopen(urllib.request.Request(url, headers=headers), timeout=timeout) as response:
            return getattr(response, "status", None) or 200, response.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")
    except (OSError, ValueError) as err:
        return None, f"request failed: {type(getattr(err, 'reason', err)).__name__}"


class PagePartition(InputPartition):
    """One page to fetch."""

    def __init__(self, page: int):
        super().__init__(page)
        self.page = page


class RestPagesReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        if "url" not in options:
            raise ValueError("option 'url' is required")
        self.template = options["url"]
        self.pages = int(options.get("pages", "1"))
        self.first_page = int(options.get("first_page", "1"))
        self.page_size = int(options.get("page_size", "1"))
        self.timeout = float(options.get("timeout", "30"))
        self.headers = {k[len("header."):]: v for k, v in options.items() if k.startswith("header.")}
        self.fetched_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)

    def partitions(self):
        return [PagePartition(p) for p in range(self.first_page, self.first_page + self.pages)]

    def read(self, partition: PagePartition):
        page = partition.page
        url = self.template.format(page=page, start=(page - self.first_page) * self.page_size)
        status, body = _answer(url, self.headers, self.timeout)
        received_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        yield page, mask_url(url), status, self.fetched_at, received_at, body


class RecordsPartition(InputPartition):
    """Records to fetch: the first one's offset and their number."""

    def __init__(self, start: int, limit: int):
        super().__init__(start)
        self.start, self.limit = start, limit


class RestPagesStreamReader(DataSourceStreamReader):
    """New records of an endpoint, page by page.

    A page asks for exactly the records of its batch, so a batch that is run again fetches the same
    ones, however many there are by then.  A request that fails fails the batch, which is then repeated.
    """

    def __init__(self, options: dict[str, str]):
        if not all(part in options.get("url", "") for part in ("{start}", "{limit}")):
            raise ValueError("option 'url' must hold {start} and {limit}")
        self.template = options["url"]
        self.page_size = int(options.get("page_size", "50"))
        self.timeout = float(options.get("timeout", "30"))
        self.headers = {k[len("header."):]: v for k, v in options.items() if k.startswith("header.")}

    def _get(self, start: int, limit: int) -> tuple[str, str]:
        url = self.template.replace("{start}", str(start)).replace("{limit}", str(limit))
        status, body = _answer(url, self.headers, self.timeout)
        if status != 200:
            raise RuntimeError(f"{mask_url(url)} failed with status {status}")
        return mask_url(url), body

    def initialOffset(self) -> dict:
        return {"records": 0}

    def latestOffset(self) -> dict:
        return {"records": int(json.loads(self._get(0, 1)[1])["total"])}

    def partitions(self, start: dict, end: dict) -> list[RecordsPartition]:
        return [RecordsPartition(first, min(self.page_size, end["records"] - first))
                for first in range(start["records"], end["records"], self.page_size)]

    def read(self, partition: RecordsPartition):
        asked_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        url, body = self._get(partition.start, partition.limit)
        received_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        yield partition.start // self.page_size + 1, url, 200, asked_at, received_at, body


class RestPagesDataSource(DataSource):
    """Paged REST endpoint, one input partition per page."""

    @classmethod
    def name(cls) -> str:
        return SOURCE_NAME

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> RestPagesReader:
        return RestPagesReader(dict(self.options))

    def streamReader(self, schema) -> RestPagesStreamReader:
        return RestPagesStreamReader(dict(self.options))


def _ship_by_value() -> None:
    # Executors need these classes even where this package is not installed.
    import sys
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_rest_pages(spark: SparkSession, url: str, pages: int = 1, first_page: int = 1,
                    page_size: int = 1, headers: dict[str, str] | None = None,
                    timeout: float = 30.0) -> DataFrame:
    """Fetch ``pages`` pages of ``url`` in parallel, one Spark task per page."""
    _ship_by_value()
    spark.dataSource.register(RestPagesDataSource)
    reader = (spark.read.format(SOURCE_NAME)
                   .option("url", url).option("pages", str(pages))
                   .option("first_page", str(first_page)).option("page_size", str(page_size))
                   .option("timeout", str(timeout)))
    for key, value in (headers or {}).items():
        reader = reader.option(f"header.{key}", value)
    return reader.load()


def follow_endpoint(spark: SparkSession, url: str, page_size: int = 50, headers: dict[str, str] | None = None,
                    timeout: float = 30.0) -> DataFrame:
    """New pages of a growing endpoint as a stream, in the columns of stored feed pages.

    Each record arrives once, also after a restart from the query's checkpoint.
    """
    _ship_by_value()
    spark.dataSource.register(RestPagesDataSource)
    options = {f"header.{name}": value for name, value in (headers or {}).items()}
    pages = spark.readStream.format(SOURCE_NAME).options(url=url, page_size=page_size, timeout=timeout, **options).load()
    return pages.select(F.xxhash64("url").alias("response_id"), "fetched_at", "received_at", "page", "http_status", "body")


def fetch(requests: DataFrame, url: str = "url", headers: dict[str, str] | None = None,
          timeout: float = 30.0) -> DataFrame:
    """``requests`` with the answer to each row's ``url``: ``http_status``, ``received_at`` and ``body``.

    All other columns are carried through.  Each partition sends its requests one after another, so
    the partitioning sets how many run at once.  A NULL or malformed URL gets a NULL status.
    """
    _ship_by_value()
    sent = dict(headers or {})

    # Not an Arrow function, which would hold the answers to thousands of requests at a time.
    @F.udf("http_status int, received_at timestamp, body string", useArrow=False)
    def answered(address: str | None) -> tuple[int | None, dt.datetime, str]:
        status, body = _answer(address or "", sent, timeout)
        return status, dt.datetime.now(dt.timezone.utc), body

    # Non-deterministic for the optimizer, so that no request is sent once for each column.
    return (requests.withColumn("_answer", answered.asNondeterministic()(F.col(url)))
                    .withColumns({c: F.col(f"_answer.{c}") for c in ("http_status", "received_at", "body")})
                    .drop("_answer"))


def fetch_endpoint(spark: SparkSession, url: str, headers: dict[str, str] | None = None,
                   timeout: float = 30.0) -> DataFrame:
    """All pages of a paged endpoint, in the columns of stored feed pages.

    ``url`` holds ``{start}``, the offset of a page's first record.  The first answer names the number
    of records and the page size, from which the other pages follow; they are fetched in parallel.
    Pages are checkpointed, so later steps send no request again.
    """
    checkpoint_root(spark)

    def pages(starts: DataFrame) -> DataFrame:
        address = F.replace(F.lit(url), F.lit("{start}"), F.col("start").cast("string"))
        return fetch(starts.withColumn("url", address), "url", headers, timeout).checkpoint()

    first = pages(spark.range(1).select(F.lit(0).cast("long").alias("start"), F.current_timestamp().alias("fetched_at"),
                                        F.lit(1).alias("page")))
    total, limit = (bigint_or_null(F.get_json_object("body", f"$.{name}")) for name in ("total", "limit"))
    more = (first.where(F.col("http_status") == 200).select("fetched_at", total.alias("total"), limit.alias("limit"))
                 .where((F.col("limit") > 0) & (F.col("total") > F.col("limit")))
                 .select("fetched_at", F.posexplode(F.sequence("limit", F.col("total") - 1, "limit")).alias("place", "start"))
                 .select("start", "fetched_at", (F.col("place") + 2).alias("page")))
    found = first.unionByName(pages(more.repartition(spark.sparkContext.defaultParallelism, "start")))
    return found.select(F.xxhash64("url", "fetched_at").alias("response_id"), "fetched_at", "received_at", "page",
                        "http_status", "body")
