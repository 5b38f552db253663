"""Clean a document collection and turn it into tokens, stage by stage.

Each stage takes ``(spark, docs, root)``, where ``root`` holds the stored tables, and returns a
DataFrame that is written as Parquet and read again as the next stage's ``docs``.  All but the last
return the columns of ``docs``.  Rows with the same ``doc_id`` and text are one document; different
texts are different documents, even if merged sources gave them the same ``doc_id``.

Texts may be very long, so the stages set the session to send fewer rows to Python at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parklens.llm import contamination, language, secrets, simhash, tokens
from parklens.llm.storage import split_by_keys, stored


# Rows that Spark sends to Python at a time; its default of 10,000 suits short rows.
ROWS_AT_ONCE = 1_000


def send_fewer_rows(spark: SparkSession) -> None:
    """Bound the memory that texts take on their way to Python, for all that this session computes from now on."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_AT_ONCE)


def with_key(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as one value ``doc``, and ``key``, a hash of id and text that names the document."""
    return docs.select(F.struct(*docs.columns).alias("doc"), F.xxhash64("doc_id", "text").alias("key"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Set ``lang`` to the language found in each text; documents without a letter go.

    If no text has a language to learn from, ``lang`` stays as it is.
    """
    send_fewer_rows(spark)
    prototypes = language.learn_prototypes(docs)
    if not prototypes:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    named = docs.select(F.struct(*docs.columns).alias("doc"), "text")
    found = language.identify(named, prototypes, lang="lang", score="score").where(F.col("lang") != language.UNKNOWN)
    return found.select(*[F.col("lang") if c == "lang" else F.col(f"doc.`{c}`") for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates, and one row of it."""
    send_fewer_rows(spark)
    named = with_key(docs)
    groups = simhash.near_duplicates(named.select("key", "doc.text"), shingle=3, distance=3, key="key")
    keys = groups.groupBy("key").agg(F.first("component_id").alias("component_id"), F.count(F.lit(1)).alias("rows")).join(
        named.select("key", "doc.doc_id").distinct(), "key")
    # Documents with an id come before those without one.
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")).alias("first")
    kept = keys.groupBy("component_id").agg(first).select("component_id", F.col("first.key").alias("kept_key"))
    # Most documents are alone: only those that go, or are there more than once, are looked up.
    concerned = stored(keys.join(kept, "component_id").select("key", (F.col("key") == F.col("kept_key")).alias("stays"), "rows")
                           .where("NOT stays OR rows > 1"), "concerned")
    others, asked = split_by_keys(named, concerned.select("key"), F.col("key"))
    decided = asked.join(concerned, "key", "left").where("stays IS NULL OR stays")
    once = decided.where("stays").groupBy("key").agg(F.first("doc").alias("doc"))
    return (others.select("doc.*").union(decided.where("stays IS NULL").select("doc.*"))
                  .union(once.select("doc.*")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with at least one word in twenty from benchmark passages go."""
    named = with_key(docs)
    found = contamination.find_benchmark_words(named.select("key", "doc.text"),
                                               spark.read.parquet(f"{root}/benchmark.parquet"), key="key")
    bad = stored(found.where(contamination.is_contaminated()).select("key"), "contaminated")
    others, asked = split_by_keys(named, bad, F.col("key"))
    return others.union(asked.join(bad, "key", "left_anti").select("doc", "key")).select("doc.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    send_fewer_rows(spark)
    found = secrets.scan(docs.select("doc_id", "text"), secrets.new_ledger(spark))
    hits = stored(found.where(F.size("findings") > 0).select("blob", "findings").dropDuplicates(["blob"]), "findings")
    named = docs.select(F.struct(*docs.columns).alias("doc"), "text", secrets.content_address("text").alias("blob"))
    others, asked = split_by_keys(named, hits.select(F.xxhash64("blob")), F.xxhash64("blob"))
    clean = secrets.redact(asked.join(hits, "blob", "left"), "findings")
    changed = {"text": F.col("text"), "n_chars": F.when(F.col("findings").isNull(), F.col("doc.n_chars")).otherwise(
        F.char_length("text")).cast(docs.schema["n_chars"].dataType)}
    return others.select("doc.*").union(clean.select(*[changed.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns]))


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each document, 4 bytes each, and their number."""
    send_fewer_rows(spark)
    coded = tokens.encode(docs.select("doc_id", "lang", "source", "text"), tokens.default_vocabulary())
    return coded.select("doc_id", "lang", "source", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                        "token_ids")


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"corpus-{name}")
    return docs
