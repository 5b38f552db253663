"""The paged activity feed: page bodies, their declared JSON schema and their rows.

A good body is ``{"total","limit","start","data":[{"id","name","parks":[...]}]}``, envelope
numbers quoted.  Bodies are parsed with a declared schema, never inferred; a body that is not
valid JSON, or has no ``data`` array, parses to a NULL ``data`` and the page is not usable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parklens.functions.text import empty_as_null

PARK_ENTRY = T.StructType([
    T.StructField("states", T.StringType()),
    T.StructField("parkCode", T.StringType()),
    T.StructField("designation", T.StringType()),
    T.StructField("fullName", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("name", T.StringType()),
])

ACTIVITY_ELEMENT = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("parks", T.ArrayType(PARK_ENTRY)),
])

BODY_SCHEMA = T.StructType([
    T.StructField("total", T.StringType()),
    T.StructField("limit", T.StringType()),
    T.StructField("start", T.StringType()),
    T.StructField("data", T.ArrayType(ACTIVITY_ELEMENT)),
])

# Park entry field -> column of the flat activity extract.
ENTRY_COLUMNS = [("states", "park_states"), ("parkCode", "park_parkCode"),
                 ("designation", "park_designation"), ("fullName", "park_fullName"),
                 ("url", "park_url"), ("name", "park_name")]


def with_document(pages: DataFrame) -> DataFrame:
    """Add ``_doc``, the body parsed with :data:`BODY_SCHEMA` (NULL when unusable).

    The parser stops at the end of a document and would accept text behind it.  Parsed as the only
    element of an array, the body must be one whole document.
    """
    documents = F.from_json(F.concat(F.lit("["), "body", F.lit("]")), T.ArrayType(BODY_SCHEMA))
    return pages.withColumn("_doc", F.when(F.size(documents) == 1, F.get(documents, F.lit(0))))


def is_usable() -> Column:
    """A page is usable when it is HTTP 200 and its body has a ``data`` array."""
    return F.coalesce((F.col("http_status") == 200) & F.col("_doc.data").isNotNull(), F.lit(False))


def usable_pages(pages: DataFrame) -> DataFrame:
    """Usable pages with their parsed body; redelivered pages appear again."""
    return with_document(pages.where(F.col("http_status") == 200)).where(is_usable())


def elements(pages: DataFrame) -> DataFrame:
    """One row per ``data`` element of usable pages: page columns, ``_place`` in the page and ``_el``.

    Redelivered pages appear again.  Callers remove repeats by ``response_id`` and place once they
    have picked their columns, so page bodies are never shuffled.
    """
    return usable_pages(pages).select("response_id", "fetched_at", "received_at", "page",
                                      F.posexplode("_doc.data").alias("_place", "_el"))


def entry_rows(pages: DataFrame) -> DataFrame:
    """One row per park entry of usable pages, as flat extract columns plus page columns.

    Missing fields and empty strings become NULL; all other text is kept exactly.  An entry counts
    once however often its page was delivered.
    """
    parks = elements(pages).select("response_id", "fetched_at", "page", "_place",
                                   F.col("_el.id").alias("id"), F.col("_el.name").alias("name"),
                                   F.posexplode("_el.parks").alias("_park_place", "_p"))
    flat = parks.select("response_id", "fetched_at", "page", "_place", "_park_place",
                        *[empty_as_null(F.col(f"_p.{src}")).alias(dst) for src, dst in ENTRY_COLUMNS],
                        empty_as_null("id").alias("id"), empty_as_null("name").alias("name"))
    return flat.dropDuplicates(["response_id", "_place", "_park_place"]).drop("_place", "_park_place")


def read_saved_responses(spark, path: str) -> DataFrame:
    """Saved feed responses (one JSON document per file) read with the declared schema.

    Each file is one body such as a page of the feed written to storage; the result has one
    row per file with the envelope fields and the ``data`` array.
    """
    return spark.read.schema(BODY_SCHEMA).option("multiLine", True).option("mode", "PERMISSIVE").json(path)
