"""Data-quality checks run before the reports: unreadable counts, duplicates, gaps in the series,
name spellings that defeat the exact-name joins, and park codes missing from the park list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parklens.functions.text import (INTEGER_TEXT, bigint_or_null, int_or_null, month_number,
                                     name_key)
from parklens.operators.aggregate import tasks_for
from parklens.operators.graph import connected_components
from parklens.plans.common import sql_int, sql_month
from parklens.sources import tables

INT_MAX = 2_147_483_647
CONFLICT_FIELDS = ["park_designation", "park_fullName", "park_name", "park_states", "park_url"]


def count_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row describing the count, year and name columns of a visit table."""
    visits = F.col("RecreationVisits")
    value = bigint_or_null(visits)
    valid = value.isNotNull()
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(visits.isNull()).alias("null_counts"),
        F.count_if(visits.isNotNull() & ~valid).alias("invalid_counts"),
        F.count_if(valid & (value < 0)).alias("negative_counts"),
        F.count_if(valid & (value > INT_MAX)).alias("over_int"),
        F.count_if(F.col("Year").isNull()).alias("null_years"),
        F.count_if(F.col("ParkName").isNull()).alias("null_names"),
    ).select(F.lit(table_name).alias("table_name"), "*")


def validate_visit_counts(yearly: DataFrame, monthly: DataFrame) -> DataFrame:
    """Missing, unreadable, negative and beyond-INT counts of both visit tables."""
    return count_profile(yearly, "visits_yearly").unionByName(count_profile(monthly, "visits_monthly"))


def duplicate_monthly_rows(monthly: DataFrame) -> DataFrame:
    """Distinct monthly rows that occur more than once (all eight columns equal, NULL = NULL)."""
    dealt = monthly.repartition(tasks_for(monthly), *monthly.columns)
    return dealt.groupBy(*monthly.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def missing_months(monthly: DataFrame) -> DataFrame:
    """Unit-years of the monthly report lacking one or more calendar months."""
    rows = (monthly.where(F.col("UnitCode").isNotNull())
                   .select("UnitCode", int_or_null("Year").alias("Year"),
                           month_number("Month").alias("Month"))
                   .where(F.col("Year").isNotNull() & F.col("Month").isNotNull()))
    # Months present as a 12-bit mask: one partial aggregation, however many rows a unit has.
    present = rows.groupBy("UnitCode", "Year").agg(F.expr("bit_or(shiftleft(1, Month))").alias("_mask"))
    absent = F.expr("filter(sequence(1, 12), m -> (_mask & shiftleft(1, m)) = 0)")
    return (present.select("UnitCode", "Year",
                           F.bit_count("_mask").cast("int").alias("months_present"),
                           absent.alias("missing"))
                   .where(F.col("months_present") < 12))


def missing_years(yearly: DataFrame) -> DataFrame:
    """Years absent from each park's series between its first and last reported year."""
    rows = (yearly.where(F.col("ParkName").isNotNull())
                  .select("ParkName", int_or_null("Year").alias("Year"))
                  .where(F.col("Year").isNotNull())
                  .distinct())
    spans = rows.groupBy("ParkName").agg(F.min("Year").alias("first_year"),
                                         F.max("Year").alias("last_year"),
                                         F.collect_set("Year").alias("_years"))
    return (spans.select("ParkName", "first_year", "last_year",
                         F.array_except(F.sequence("first_year", "last_year"), "_years").alias("missing"))
                 .where(F.size("missing") > 0))


def park_names(yearly: DataFrame, monthly: DataFrame, activities: DataFrame,
               units: DataFrame) -> DataFrame:
    """Every park name of the four sources with its number of rows: ``(name, rows)``."""
    names = (yearly.select(F.col("ParkName").alias("name"))
             .unionAll(monthly.select(F.col("ParkName").alias("name")))
             .unionAll(activities.select(F.col("park_fullName").alias("name")))
             .unionAll(units.select(F.col("full_name").alias("name"))))
    return (names.where(F.col("name").isNotNull())
                 .groupBy("name").agg(F.count(F.lit(1)).alias("rows")))


def park_name_variants(yearly: DataFrame, monthly: DataFrame, activities: DataFrame,
                       units: DataFrame) -> DataFrame:
    """Name keys spelled in two or more exact ways across the four sources."""
    named = park_names(yearly, monthly, activities, units).withColumn("name_key", name_key("name"))
    return (named.groupBy("name_key")
                 .agg(F.array_sort(F.collect_list("name")).alias("spellings"),
                      F.sum("rows").alias("rows"))
                 .where(F.size("spellings") >= 2))


def unmatched_park_names(yearly: DataFrame, activities: DataFrame) -> DataFrame:
    """Yearly-report names with no exact activity-row match, and whether a loose match exists."""
    names = (yearly.where(F.col("ParkName").isNotNull())
                   .groupBy("ParkName").agg(F.count(F.lit(1)).alias("yearly_rows")))
    # Activity names grouped by loose key, each key with its exact spellings: one read of the
    # activity rows answers both the exact and the loose match.
    spellings = (activities.where(F.col("park_fullName").isNotNull())
                           .groupBy(name_key("park_fullName").alias("_key"))
                           .agg(F.collect_set("park_fullName").alias("_spellings")))
    matched = names.withColumn("_key", name_key("ParkName")).join(spellings, on="_key", how="left")
    exact = F.coalesce(F.array_contains("_spellings", F.col("ParkName")), F.lit(False))
    return (matched.where(~exact)
                   .select("ParkName", "yearly_rows", F.col("_spellings").isNotNull().alias("loose_match")))


def unit_directory_check(units: DataFrame, monthly: DataFrame) -> DataFrame:
    """Lower-cased park codes found in only one of the park list and the monthly report."""
    listed = (units.select(F.lower("park_code").alias("code")).where(F.col("code").isNotNull())
                   .distinct().withColumn("in_units", F.lit(True)))
    visited = (monthly.select(F.lower("UnitCode").alias("code")).where(F.col("code").isNotNull())
                      .groupBy("code").agg(F.count(F.lit(1)).alias("visit_rows")))
    both = listed.join(visited, on="code", how="full")
    return (both.where(F.col("in_units").isNull() | F.col("visit_rows").isNull())
                .select("code",
                        F.coalesce("in_units", F.lit(False)).alias("in_units"),
                        F.col("visit_rows").isNotNull().alias("in_visits"),
                        F.coalesce("visit_rows", F.lit(0).cast("bigint")).alias("visit_rows")))


def activity_catalog_conflicts(activities: DataFrame) -> DataFrame:
    """Parks (lower-cased code) whose activity rows disagree on a park attribute.

    NULL counts as a value of its own.  Distinct values are collected per park and field; a
    park has one row per activity, so each collected set is bounded by its spellings.
    """
    rows = activities.where(F.col("park_parkCode").isNotNull()).withColumn(
        "park_code", F.lower("park_parkCode"))
    aggs = []
    for f in CONFLICT_FIELDS:
        aggs.append((F.size(F.collect_set(f)) + F.max(F.col(f).isNull().cast("int"))).alias(f"_n_{f}"))
    per_park = rows.groupBy("park_code").agg(
        F.array_sort(F.collect_set("park_fullName")).alias("names"), *aggs)
    flags = F.array(*[F.when(F.col(f"_n_{f}") > 1, F.lit(f)) for f in CONFLICT_FIELDS])
    return (per_park.select("park_code", "names",
                            F.filter(flags, lambda x: x.isNotNull()).alias("fields"))
                    .where(F.size("fields") > 0))


def deletion_variants(keys: DataFrame, max_deletions: int = 2, min_length: int = 0) -> DataFrame:
    """Every distinct string made from ``key`` by deleting up to ``max_deletions`` (1 or 2)
    characters, the key itself included: ``(key, variant)``.

    Two strings are within edit distance ``k`` only if deleting at most ``k`` characters from
    each makes them equal, so grouping keys by shared variants finds every such pair exactly.
    Keys shorter than ``min_length`` give no variants.  The variants of a key are built as one
    array and de-duplicated in place, so no shuffle is needed to make them distinct; the bound
    sits in the generator rather than in a filter, so the optimizer does not push the key
    computation down to every source row.
    """
    if max_deletions not in (1, 2):
        raise ValueError("max_deletions must be 1 or 2")
    # Each key expands into hundreds of variants; spread the keys first so the expansion runs
    # in parallel (a small distinct-key result would otherwise be coalesced into one task).
    keys = keys.repartition(keys.sparkSession.sparkContext.defaultParallelism, "key")
    one = "transform(sequence(1, n), i -> concat(substring(key, 1, i - 1), substring(key, i + 1)))"
    two = ("flatten(transform(sequence(1, n - 1), i -> transform(sequence(i + 1, n), j -> "
           "concat(substring(key, 1, i - 1), substring(key, i + 1, j - i - 1), substring(key, j + 1)))))")
    parts = ["array(key)", one] + ([two] if max_deletions == 2 else [])
    variants = F.expr(f"array_distinct(concat({', '.join(parts)}))")
    long_enough = F.col("n") >= F.greatest(F.lit(min_length), F.lit(max_deletions))
    return (keys.withColumn("n", F.char_length("key"))
                .select("key", F.explode(F.when(long_enough, variants)).alias("variant")))


def near_duplicate_pairs(keys: DataFrame, max_distance: int = 2, min_length: int = 0) -> DataFrame:
    """Pairs ``(src, dst)`` of keys within ``max_distance`` edits that join all such keys to each other.

    Only keys of at least ``min_length`` characters count.  They are grouped by shared deletion
    variant, which puts near-identical strings together.  Within a group every key near the first one
    is linked to that, and only the others are compared with all; keys near the first one are joined
    through it, so no group needs all its pairs.
    """
    buckets = (deletion_variants(keys, max_distance, min_length)
               .groupBy("variant").agg(F.array_sort(F.collect_set("key")).alias("keys"))
               .where(F.size("keys") >= 2)
               .select("keys", F.get("keys", F.lit(0)).alias("first")))

    def near(a: Column, b: Column) -> Column:
        return F.levenshtein(a, b, max_distance) >= 0

    far = buckets.select("keys", "first", F.explode(F.concat(
        F.array("first"), F.filter("keys", lambda key: ~near(F.col("first"), key)))).alias("src"))
    pairs = far.select("src", F.explode("keys").alias("dst")).where(F.col("src") != F.col("dst"))
    return (pairs.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct()
                 .where(near(F.col("src"), F.col("dst"))))


def park_name_clusters(yearly: DataFrame, monthly: DataFrame, activities: DataFrame,
                       units: DataFrame, min_length: int = 8, max_distance: int = 2) -> DataFrame:
    """Clusters of name keys linked by chains of small spelling differences."""
    # The repartition keeps the per-name aggregate: without it the optimizer folds it into the
    # key aggregate and evaluates the key expression on every source row.
    names = park_names(yearly, monthly, activities, units)
    keys = (names.repartition(names.sparkSession.sparkContext.defaultParallelism)
                 .select(name_key("name").alias("key")).distinct())
    edges = near_duplicate_pairs(keys, max_distance, min_length)
    labels = connected_components(edges).checkpoint()
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).cast("int").alias("cluster_size"))
    return labels.join(sizes, on="component").select(
        F.col("id").alias("name_key"), F.col("component").alias("cluster_id"), "cluster_size")


# Jobs over the tables stored under a root folder.

def run_validate_visit_counts(spark: SparkSession, root: str) -> DataFrame:
    return validate_visit_counts(tables.visits_yearly(spark, root), tables.visits_monthly(spark, root))


def run_duplicate_monthly_rows(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_monthly_rows(tables.visits_monthly(spark, root))


def run_missing_months(spark: SparkSession, root: str) -> DataFrame:
    return missing_months(tables.visits_monthly(spark, root))


def run_missing_years(spark: SparkSession, root: str) -> DataFrame:
    return missing_years(tables.visits_yearly(spark, root))


def run_park_name_variants(spark: SparkSession, root: str) -> DataFrame:
    return park_name_variants(tables.visits_yearly(spark, root), tables.visits_monthly(spark, root),
                              tables.park_activities(spark, root), tables.park_units(spark, root))


def run_unmatched_park_names(spark: SparkSession, root: str) -> DataFrame:
    return unmatched_park_names(tables.visits_yearly(spark, root), tables.park_activities(spark, root))


def run_unit_directory_check(spark: SparkSession, root: str) -> DataFrame:
    return unit_directory_check(tables.park_units(spark, root), tables.visits_monthly(spark, root))


def run_activity_catalog_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return activity_catalog_conflicts(tables.park_activities(spark, root))


def run_park_name_clusters(spark: SparkSession, root: str) -> DataFrame:
    return park_name_clusters(tables.visits_yearly(spark, root), tables.visits_monthly(spark, root),
                              tables.park_activities(spark, root), tables.park_units(spark, root))


# Reference SQL (DuckDB).

def _sql_bigint(column: str) -> str:
    return (f"CASE WHEN regexp_matches({column}, '{INTEGER_TEXT}') "
            f"THEN TRY_CAST(trim({column}) AS BIGINT) END")


def _sql_profile(table: str) -> str:
    v = _sql_bigint("RecreationVisits")
    return f"""
SELECT '{table}' AS table_name, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE RecreationVisits IS NULL) AS null_counts,
       COUNT(*) FILTER (WHERE RecreationVisits IS NOT NULL AND ({v}) IS NULL) AS invalid_counts,
       COUNT(*) FILTER (WHERE ({v}) < 0) AS negative_counts,
       COUNT(*) FILTER (WHERE ({v}) > {INT_MAX}) AS over_int,
       COUNT(*) FILTER (WHERE Year IS NULL) AS null_years,
       COUNT(*) FILTER (WHERE ParkName IS NULL) AS null_names
FROM {table}"""


VALIDATE_VISIT_COUNTS_SQL = _sql_profile("visits_yearly") + "\nUNION ALL" + _sql_profile("visits_monthly")

DUPLICATE_MONTHLY_ROWS_SQL = """
SELECT ParkName, UnitCode, ParkType, Region, State, Year, Month, RecreationVisits, COUNT(*) AS copies
FROM visits_monthly GROUP BY ALL HAVING COUNT(*) > 1
"""

MISSING_MONTHS_SQL = f"""
WITH r AS (
  SELECT DISTINCT UnitCode, {sql_int('Year')} AS Year, {sql_month('Month')} AS Month
  FROM visits_monthly
  WHERE UnitCode IS NOT NULL AND {sql_int('Year')} IS NOT NULL AND {sql_month('Month')} IS NOT NULL),
g AS (SELECT UnitCode, Year, list(Month) AS months FROM r GROUP BY UnitCode, Year)
SELECT UnitCode, Year, CAST(len(months) AS INTEGER) AS months_present,
       list_filter(range(1, 13)::INTEGER[], lambda m: NOT list_contains(months, m)) AS missing
FROM g WHERE len(months) < 12
"""

MISSING_YEARS_SQL = f"""
WITH r AS (
  SELECT DISTINCT ParkName, {sql_int('Year')} AS Year FROM visits_yearly
  WHERE ParkName IS NOT NULL AND {sql_int('Year')} IS NOT NULL),
g AS (SELECT ParkName, MIN(Year) AS first_year, MAX(Year) AS last_year, list(Year) AS years
      FROM r GROUP BY ParkName)
SELECT ParkName, first_year, last_year,
       list_filter(range(first_year, last_year + 1)::INTEGER[], lambda y: NOT list_contains(years, y)) AS missing
FROM g WHERE len(years) < last_year - first_year + 1
"""

_SQL_NAMES = """
WITH n AS (
  SELECT ParkName AS name FROM visits_yearly UNION ALL SELECT ParkName FROM visits_monthly
  UNION ALL SELECT park_fullName FROM park_activities UNION ALL SELECT full_name FROM park_units),
c AS (SELECT name, COUNT(*) AS rows FROM n WHERE name IS NOT NULL GROUP BY name),
k AS (SELECT name, rows, lower(trim(regexp_replace(name, '[\\s\\x0B\\x{85}\\p{Z}]+', ' ', 'g'))) AS name_key FROM c)
"""

PARK_NAME_VARIANTS_SQL = _SQL_NAMES + """
SELECT name_key, list_sort(list(name)) AS spellings, CAST(SUM(rows) AS BIGINT) AS rows
FROM k GROUP BY name_key HAVING COUNT(*) >= 2
"""

UNMATCHED_PARK_NAMES_SQL = """
WITH y AS (SELECT ParkName, COUNT(*) AS yearly_rows FROM visits_yearly
           WHERE ParkName IS NOT NULL GROUP BY ParkName),
u AS (SELECT * FROM y WHERE ParkName NOT IN (
        SELECT park_fullName FROM park_activities WHERE park_fullName IS NOT NULL)),
l AS (SELECT DISTINCT lower(trim(regexp_replace(park_fullName, '[\\s\\x0B\\x{85}\\p{Z}]+', ' ', 'g'))) AS k
      FROM park_activities WHERE park_fullName IS NOT NULL)
SELECT ParkName, yearly_rows,
       lower(trim(regexp_replace(ParkName, '[\\s\\x0B\\x{85}\\p{Z}]+', ' ', 'g'))) IN (SELECT k FROM l) AS loose_match
FROM u
"""

UNIT_DIRECTORY_CHECK_SQL = """
WITH u AS (SELECT DISTINCT lower(park_code) AS code FROM park_units WHERE park_code IS NOT NULL),
v AS (SELECT lower(UnitCode) AS code, COUNT(*) AS visit_rows FROM visits_monthly
      WHERE UnitCode IS NOT NULL GROUP BY 1)
SELECT COALESCE(u.code, v.code) AS code, u.code IS NOT NULL AS in_units,
       v.code IS NOT NULL AS in_visits, COALESCE(v.visit_rows, 0) AS visit_rows
FROM u FULL OUTER JOIN v ON u.code = v.code
WHERE u.code IS NULL OR v.code IS NULL
"""

_CONFLICT_COUNTS = ",\n       ".join(
    f"COUNT(DISTINCT {f}) + MAX(CASE WHEN {f} IS NULL THEN 1 ELSE 0 END) AS n_{f}"
    for f in CONFLICT_FIELDS)
_CONFLICT_FLAGS = ", ".join(f"CASE WHEN n_{f} > 1 THEN '{f}' END" for f in CONFLICT_FIELDS)

ACTIVITY_CATALOG_CONFLICTS_SQL = f"""
WITH g AS (
  SELECT lower(park_parkCode) AS park_code,
         list_sort(list(DISTINCT park_fullName) FILTER (WHERE park_fullName IS NOT NULL)) AS names,
         {_CONFLICT_COUNTS}
  FROM park_activities WHERE park_parkCode IS NOT NULL GROUP BY 1),
f AS (SELECT park_code, names, list_filter([{_CONFLICT_FLAGS}], lambda x: x IS NOT NULL) AS fields FROM g)
SELECT park_code, COALESCE(names, []::VARCHAR[]) AS names, fields FROM f WHERE len(fields) > 0
"""

PARK_NAME_CLUSTERS_SQL = _SQL_NAMES + """,
keys AS (SELECT DISTINCT name_key AS k FROM k WHERE length(name_key) >= 8),
e AS (SELECT a.k AS src, b.k AS dst FROM keys a JOIN keys b
      ON a.k <> b.k AND abs(length(a.k) - length(b.k)) <= 2 AND levenshtein(a.k, b.k) <= 2),
lab AS (
  WITH RECURSIVE r(k, c) AS (
    SELECT src, src FROM e UNION SELECT e.dst, r.c FROM r JOIN e ON r.k = e.src)
  SELECT k, MIN(c) AS c FROM r GROUP BY k)
SELECT k AS name_key, c AS cluster_id, CAST(COUNT(*) OVER (PARTITION BY c) AS INTEGER) AS cluster_size
FROM lab
"""
