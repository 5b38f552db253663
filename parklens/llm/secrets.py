"""Secret scans over document versions, with a ledger of what has been scanned.

Every version of a document is addressed by the hash of its content.  The ledger, a Parquet
table, holds the findings of each content under each version of the rules.  A scan reads only
contents that the ledger lacks under the present rules, once each however many documents share
them, adds their findings to the ledger, and joins findings back to all documents.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from parklens.session import checkpoint_root

# Kind, pattern, group that must have the least length, and that length.  The first three are
# credentials in assignments, cloud access keys and long hexadecimal strings.
RULES = [
    ("assign", r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 1, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
    ("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]*PRIVATE KEY-----)?", 0, 0),
    ("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 0),
    ("url_login", r"://[^\s/:@]+:[^\s/:@]+@", 0, 0),
]
RULES_VERSION = f"{zlib.crc32(repr(RULES).encode()):08x}"
FINDINGS = "array<struct<kind: string, start: long, end: long>>"
LEDGER = f"blob string, rules string, findings {FINDINGS}"


_HEX = bytes(ord("h") if c in b"0123456789abcdef" else ord(" ") for c in range(256))


def _may_match(text: str) -> set[str]:
    """Kinds worth a search: most texts lack what the patterns need, which is quick to see."""
    raw = text.encode()
    lower = raw.lower()
    needs = {"assign": any(w in lower for w in (b"passw", b"secret", b"token", b"apikey", b"api_key")),
             "access": b"AKIA" in raw, "hex": b"h" * 24 in raw.translate(_HEX),
             "private_key": b"PRIVATE KEY" in raw, "web_token": b"eyJ" in raw, "url_login": b"://" in raw}
    return {kind for kind, needed in needs.items() if needed}


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """Findings ``(kind, start, end)`` of all rules in code points, by start, then in the rules' order."""
    text, found = text or "", []
    kinds = _may_match(text)
    for order, (kind, pattern, group, least) in enumerate(RULES):
        # ASCII: letters of other alphabets that fold to a Latin one don't match.
        for match in re.finditer(pattern, text, re.ASCII) if kind in kinds else ():
            if len(match[group]) >= least:
                found.append((match.start(), order, kind, match.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger at ``path``; empty if nothing has been written there."""
    try:
        return spark.read.schema(LEDGER).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER)


def content_address(text: str) -> Column:
    """The SHA-256 of a text in lower-case hex; NULL texts count as empty."""
    return F.sha2(F.encode(F.coalesce(F.col(text), F.lit("")), "UTF-8"), 256)


def scan(docs: DataFrame, ledger: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Findings ``(key, blob, findings)`` for each row of ``docs``, in the rules' order.

    Contents that are new to the ledger are scanned and added to it; one scan at a time may write
    to a ledger.  A scan that fails adds nothing, and can simply be repeated.  NULL texts count as
    empty and have no findings.  Keys may be NULL or repeated: each row has the findings of its own text.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    versions = docs.select(F.col(key).alias("key"), content_address(text).alias("blob")).checkpoint()
    known = read_ledger(spark, ledger).where(F.col("rules") == RULES_VERSION)
    unseen = versions.groupBy("blob").agg(F.min("key").alias("first")).join(known, "blob", "left_anti")
    contents = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), content_address(text).alias("content"))

    @F.pandas_udf(FINDINGS)
    def scanned(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(lambda t: [dict(zip(("kind", "start", "end"), f, strict=True)) for f in find_secrets(t)])

    (contents.join(unseen, F.col("key").eqNullSafe(F.col("first")) & (F.col("content") == F.col("blob")))
         .select("blob", F.lit(RULES_VERSION).alias("rules"), scanned("text").alias("findings"))
         .write.mode("append").parquet(ledger))
    # Most contents hold nothing: only those with findings are joined back.
    # Rows that repeat a key and its text have put the same findings there more than once.
    found = (read_ledger(spark, ledger).where((F.col("rules") == RULES_VERSION) & (F.size("findings") > 0))
             .select("blob", "findings").dropDuplicates(["blob"]))
    return versions.join(found, "blob", "left").select(
        F.col("key").alias(key), "blob", F.coalesce("findings", F.array().cast(FINDINGS)).alias("findings"))


def redact(docs: DataFrame, findings: str = "findings", text: str = "text", mark: str = "[secret]") -> DataFrame:
    """``docs`` with every finding in ``text`` replaced by ``mark``; overlapping ones by a single mark.

    ``findings`` are ordered by start.  NULL texts stay NULL.
    """
    start = F.struct(F.lit("").alias("done"), F.lit(0).cast("long").alias("at"))

    def cut(state: Column, finding: Column) -> Column:
        gap = F.substring(F.col(text), (state["at"] + 1).cast("int"), (finding["start"] - state["at"]).cast("int"))
        return F.when(finding["start"] >= state["at"], F.struct(
            F.concat(state["done"], gap, F.lit(mark)).alias("done"), finding["end"].alias("at"))).otherwise(
            F.struct(state["done"].alias("done"), F.greatest(state["at"], finding["end"]).alias("at")))

    def rest(state: Column) -> Column:
        return F.concat(state["done"], F.substring(F.col(text), (state["at"] + 1).cast("int"), F.char_length(text)))

    return docs.withColumn(text, F.when(F.size(findings) > 0, F.aggregate(findings, start, cut, rest)).otherwise(F.col(text)))


def new_ledger(spark: SparkSession) -> str:
    """Path of an empty ledger in the session's shared folder, for scans that stand alone."""
    return f"{checkpoint_root(spark)}/secrets-{uuid.uuid4().hex}"


def run_secret_scan(spark: SparkSession, root: str, ledger: str | None = None) -> DataFrame:
    """Findings in all stored documents, as counts, a digest to compare runs by, and spans.

    Spans read ``kind:start:end``.  ``ledger`` continues an earlier scan's ledger.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet")
    base = [kind for kind, *_ in RULES[:3]]

    def spans(findings: Column) -> Column:
        return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return scan(docs, ledger or new_ledger(spark)).select(
        "doc_id", *[count(kind) for kind in base],
        F.sha2(spans(F.filter("findings", lambda f: f["kind"].isin(base))), 256).alias("base_sha256"),
        spans(F.col("findings")).alias("spans"))
