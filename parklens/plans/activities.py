"""Plans over the landed activity extract and the park list, alone or joined to the visits.

Park codes are compared lower-cased throughout, since the visit report writes them in upper
case and the activity feed and park list in lower case.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parklens.functions.text import int_or_null, month_number, name_key, ratio, split_list, to_count
from parklens.plans.common import sql_int, sql_sum
from parklens.session import checkpoint_root
from parklens.sources import tables
from parklens.sources.tables import ACTIVITY_COLUMNS, VISITS_MONTHLY_COLUMNS, VISITS_YEARLY_COLUMNS

# Parks of a state that a task compares with one another at a time.
PARKS_AT_ONCE = 20_000


def offers(activities: DataFrame) -> DataFrame:
    """Distinct ``(code, id)`` pairs: the lower-cased park code offering each activity id."""
    return (activities.where(F.col("park_parkCode").isNotNull())
                      .select(F.lower("park_parkCode").alias("code"), "id").distinct())


def activity_park_counts(activities: DataFrame) -> DataFrame:
    """Per activity id: smallest name, distinct parks (codes compared without case) and rows."""
    per_park = (activities.groupBy("id", F.lower("park_parkCode").alias("_code"))
                          .agg(F.count(F.lit(1)).alias("_rows"), F.min("name").alias("_name")))
    return per_park.groupBy("id").agg(F.min("_name").alias("name"),
                                      F.count("_code").alias("parks"),
                                      F.sum("_rows").alias("rows"))


def activity_cooccurrence(activities: DataFrame) -> DataFrame:
    """Pairs of activity ids offered at the same parks, with the number of such parks.

    Each park's distinct activity ids are gathered into one sorted set (bounded by the number
    of activities, not by rows), and every park contributes each of its pairs once; the table
    is read once and no join is needed.
    """
    sets = (activities.where(F.col("park_parkCode").isNotNull())
                      .groupBy(F.lower("park_parkCode").alias("code"))
                      .agg(F.array_sort(F.collect_set("id")).alias("_ids")))
    pairs = (sets.select("_ids", F.posexplode("_ids").alias("_p", "activity_a"))
                 .select("activity_a",
                         F.explode(F.slice("_ids", F.col("_p") + 2, F.size("_ids"))).alias("activity_b")))
    return pairs.groupBy("activity_a", "activity_b").agg(F.count(F.lit(1)).alias("parks"))


def activity_visits_by_year(yearly: DataFrame, activities: DataFrame) -> DataFrame:
    """Yearly visits of the parks offering each activity, matched on exact full name."""
    totals = (yearly.where(F.col("ParkName").isNotNull())
                    .groupBy("ParkName", "Year")
                    .agg(F.sum(to_count("RecreationVisits")).alias("_total")))
    offered = (activities.where(F.col("park_fullName").isNotNull())
                         .select("id", F.col("park_fullName").alias("ParkName")).distinct())
    return (totals.join(offered, on="ParkName")
                  .groupBy("id", "Year").agg(F.count(F.lit(1)).alias("parks"),
                                             F.sum("_total").alias("total_visits")))


def parks_per_state(units: DataFrame) -> DataFrame:
    """Listed parks per state, a multi-state park counted in each of its states."""
    listed = units.select("park_id", F.array_distinct(split_list("states")).alias("_states"))
    per_park = (listed.select("park_id", F.explode("_states").alias("state"),
                              (F.size("_states") > 1).alias("_multi"))
                      .groupBy("state", "park_id").agg(F.max("_multi").alias("_multi")))
    return per_park.groupBy("state").agg(F.count(F.lit(1)).alias("parks"),
                                         F.count_if("_multi").alias("multi_state_parks"))


def park_profile(units: DataFrame, monthly: DataFrame, activities: DataFrame) -> DataFrame:
    """One row per park-list row: years reported, total visits, busiest year, activities."""
    per_year = (monthly.where(F.col("UnitCode").isNotNull())
                       .select(F.lower("UnitCode").alias("code"), int_or_null("Year").alias("year"),
                               to_count("RecreationVisits").alias("_visits"))
                       .where(F.col("year").isNotNull())
                       .groupBy("code", "year").agg(F.sum("_visits").alias("_sum")))
    ranked_year = F.when(F.col("_sum").isNotNull(), F.struct(F.col("_sum"), -F.col("year")))
    per_code = per_year.groupBy("code").agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.sum("_sum").alias("total_visits"), F.max_by("year", ranked_year).alias("peak_year"))
    acts = offers(activities).groupBy("code").agg(F.count(F.lit(1)).alias("activities"))
    listed = units.withColumn("code", F.lower("park_code"))
    return (listed.join(per_code, on="code", how="left").join(acts, on="code", how="left")
                  .select("park_id", "park_code", "full_name", "first_year", "last_year",
                          "total_visits", "peak_year",
                          F.coalesce("activities", F.lit(0).cast("bigint")).alias("activities")))


def top_activity_per_region(monthly: DataFrame, activities: DataFrame) -> DataFrame:
    """The activity ids offered by the most units of each region; ties kept."""
    units = (monthly.where(F.col("Region").isNotNull() & F.col("UnitCode").isNotNull())
                    .select("Region", F.lower("UnitCode").alias("code")).distinct())
    counted = (units.join(offers(activities), on="code")
                    .groupBy("Region", "id").agg(F.count(F.lit(1)).alias("units")))
    # One row per activity of the region reaches this window.
    w = Window.partitionBy("Region")
    return (counted.withColumn("_top", F.max("units").over(w))
                   .where(F.col("units") == F.col("_top")).drop("_top"))


def park_visits_enriched(monthly: DataFrame, units: DataFrame) -> DataFrame:
    """Every monthly visit row with the park list's id and full name, matched by code.

    The park list is sent to every task, so that the visit rows stay where they are, however many of
    them one unit has.
    """
    visits = monthly.withColumn("_code", F.lower("UnitCode"))
    listed = units.where(F.col("park_code").isNotNull()).select(
        F.lower("park_code").alias("_code"), "park_id", "full_name")
    joined = visits.join(F.broadcast(listed), on="_code", how="left")
    return joined.select(*VISITS_MONTHLY_COLUMNS, "park_id", "full_name")


def preview_activities(activities: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` activity rows in a fixed order (text by code point, NULLs last)."""
    order = ["id", "park_parkCode", "park_fullName", "name", "park_states", "park_designation",
             "park_url", "park_name"]
    return (activities.orderBy(*[F.col(c).asc_nulls_last() for c in order]).limit(n)
                      .select(*ACTIVITY_COLUMNS))


def activity_visits_by_month(monthly: DataFrame, activities: DataFrame) -> DataFrame:
    """Visits of the parks offering each activity per calendar month, all years together.

    ``visit_share`` is the month's part of the activity's visits, which shows the seasonal peaks.
    """
    totals = (monthly.select(F.lower("UnitCode").alias("code"), month_number("Month").alias("Month"),
                             to_count("RecreationVisits").alias("_visits"))
                     .where(F.col("code").isNotNull() & F.col("Month").isNotNull())
                     .groupBy("code", "Month").agg(F.sum("_visits").alias("_total")))
    names = activities.groupBy("id").agg(F.min("name").alias("name"))
    months = (totals.join(offers(activities), on="code")
                    .groupBy("id", "Month").agg(F.count(F.lit(1)).alias("parks"),
                                                F.sum("_total").alias("total_visits")))
    whole = F.sum("total_visits").over(Window.partitionBy("id"))  # at most 12 rows
    return (months.withColumn("visit_share", ratio("total_visits", whole))
                  .join(names, on="id")
                  .select("id", "Month", "name", "parks", "total_visits", "visit_share"))


def park_visits_enriched_by_name(monthly: DataFrame, units: DataFrame) -> DataFrame:
    """Every monthly visit row with the park ids found by its code and by its exact name.

    ``agreement`` tells whether both ways lead to the same parks: ``same``, ``different``,
    ``code_only``, ``name_only`` or ``none``.  The park list is sent to every task, so that the visit
    rows stay where they are.
    """
    def ids(key, alias: str) -> DataFrame:
        return (units.where(key.isNotNull()).groupBy(key.alias(f"_{alias}"))
                     .agg(F.array_sort(F.collect_set("park_id")).alias(alias)))

    by_code, by_name = ids(F.lower("park_code"), "ids_by_code"), ids(F.col("full_name"), "ids_by_name")
    nothing = F.array().cast("array<string>")
    found = (monthly.join(F.broadcast(by_code), F.lower("UnitCode") == F.col("_ids_by_code"), "left")
                    .join(F.broadcast(by_name), F.col("ParkName") == F.col("_ids_by_name"), "left")
                    .select(*VISITS_MONTHLY_COLUMNS,
                            *[F.coalesce(c, nothing).alias(c) for c in ("ids_by_code", "ids_by_name")]))
    coded, named = F.size("ids_by_code") > 0, F.size("ids_by_name") > 0
    return found.withColumn("agreement", F.when(~coded & ~named, "none")
                                          .when(~named, "code_only")
                                          .when(~coded, "name_only")
                                          .when(F.col("ids_by_code") == F.col("ids_by_name"), "same")
                                          .otherwise("different"))


def agreement_counts(enriched: DataFrame) -> DataFrame:
    """Number of rows for each value of ``agreement``."""
    return enriched.groupBy("agreement").agg(F.count(F.lit(1)).alias("rows"))


def yearly_visits_coded(yearly: DataFrame, monthly: DataFrame, units: DataFrame,
                        activities: DataFrame) -> DataFrame:
    """Every yearly visit row with the park codes that its name stands for in the other sources.

    Names are compared by :func:`name_key`.  ``park_code`` is the only candidate, or NULL when there
    is none or more than one.
    """
    sources = [(monthly, "ParkName", "UnitCode"), (units, "full_name", "park_code"),
               (activities, "park_fullName", "park_parkCode")]
    known = reduce(DataFrame.unionAll, [
        rows.select(F.col(name).alias("_name"), F.lower(code).alias("_code")).distinct()
        for rows, name, code in sources])
    candidates = (known.where(F.col("_name").isNotNull() & F.col("_code").isNotNull())
                       .groupBy(name_key("_name").alias("_key"))
                       .agg(F.array_sort(F.collect_set("_code")).alias("candidates")))
    return (yearly.withColumn("_key", name_key("ParkName")).join(candidates, on="_key", how="left")
                  .select(*VISITS_YEARLY_COLUMNS,
                          F.when(F.size("candidates") == 1, F.get("candidates", F.lit(0))).alias("park_code"),
                          F.coalesce("candidates", F.array().cast("array<string>")).alias("candidates")))


def _less_visited(parks: pd.DataFrame, others: pd.DataFrame, most: int) -> pd.DataFrame:
    """For each of ``parks`` the ``most`` less visited of ``others`` that share most activities with it."""
    others = others.sort_values(["visits", "park_code"])
    codes, visits = others["park_code"].tolist(), others["visits"].to_numpy(np.int64)
    numbers = {name: n for n, name in enumerate(sorted(set().union(*others["ids"])))}
    offered = np.zeros((len(numbers), len(codes)), np.float32)
    for place, ids in enumerate(others["ids"]):
        offered[[numbers[name] for name in ids], place] = 1
    found: list[tuple] = []
    for park, visited, ids in zip(parks["park_code"], parks["visits"], parks["ids"], strict=True):
        # The order of ``others`` settles ties, for the first of equal numbers is taken.
        shared = offered[[numbers[name] for name in ids if name in numbers], :np.searchsorted(visits, visited)].sum(0)
        for _ in range(min(most, len(shared))):
            best = shared.argmax()
            if not shared[best]:
                break
            found.append((park, codes[best], int(shared[best]), int(shared[best]) / len(ids), visited, visits[best]))
            shared[best] = 0
    return pd.DataFrame(found, columns=["park_code", "alternative", "shared", "coverage", "visits", "alternative_visits"])


def quieter_alternatives(units: DataFrame, activities: DataFrame, monthly: DataFrame, year: int = 2023,
                         most: int = 5) -> DataFrame:
    """For each listed park the less visited ones in its states that share most activities with it.

    Codes are compared without case.  At most ``most`` alternatives are kept; ties go to fewer visits
    in ``year``, then to the smaller code.  Parks meet by state, each with its set of activities, which
    is as small as the number of activities; rows of the visit report are summed first.  A state with
    very many parks is dealt into blocks, and only the best alternatives of a block leave its task.
    """
    checkpoint_root(units.sparkSession)
    visited = (monthly.where(int_or_null("Year") == year).groupBy(F.lower("UnitCode").alias("park_code"))
                      .agg(F.sum(to_count("RecreationVisits")).alias("visits")).where("visits IS NOT NULL"))
    offered = (offers(activities).where("id IS NOT NULL").groupBy(F.col("code").alias("park_code"))
                                 .agg(F.collect_set("id").alias("ids")))
    parks = (units.where(F.col("park_code").isNotNull())
                  .select(F.lower("park_code").alias("park_code"), F.explode(split_list("states")).alias("state")).distinct()
                  .join(visited, "park_code").join(offered, "park_code").checkpoint())
    blocks = parks.groupBy("state").agg(F.floor(F.count(F.lit(1)) / PARKS_AT_ONCE).cast("int").alias("last_block"))
    dealt = parks.join(blocks, "state").withColumn("own", F.pmod(F.hash("park_code"), F.col("last_block") + 1))
    every = F.explode(F.sequence(F.lit(0), "last_block"))
    columns = [F.col(name).alias(name) for name in ("park_code", "visits", "ids", "state")]
    asked = dealt.select(*columns, F.col("own").alias("block"), every.alias("other_block"))
    others = dealt.select(*columns, F.col("own").alias("other_block"), every.alias("block"))
    meeting = ["state", "block", "other_block"]
    pairs = (asked.groupBy(*meeting).cogroup(others.groupBy(*meeting))
                  .applyInPandas(lambda parks, others: _less_visited(parks, others, most),
                                 "park_code string, alternative string, shared long, coverage double, visits long, "
                                 "alternative_visits long")
                  .distinct())  # some share several states
    order = Window.partitionBy("park_code").orderBy(F.desc("shared"), "alternative_visits", "alternative")
    return (pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
                 .select("park_code", "alternative", "rank", "shared", "coverage", "visits", "alternative_visits"))


# Jobs over the tables stored under a root folder.

def run_activity_visits_by_month(spark: SparkSession, root: str) -> DataFrame:
    return activity_visits_by_month(tables.visits_monthly(spark, root), tables.park_activities(spark, root))


def run_park_visits_enriched_by_name(spark: SparkSession, root: str) -> DataFrame:
    return park_visits_enriched_by_name(tables.visits_monthly(spark, root), tables.park_units(spark, root))


def run_yearly_visits_coded(spark: SparkSession, root: str) -> DataFrame:
    return yearly_visits_coded(tables.visits_yearly(spark, root), tables.visits_monthly(spark, root),
                               tables.park_units(spark, root), tables.park_activities(spark, root))


def run_activity_park_counts(spark: SparkSession, root: str) -> DataFrame:
    return activity_park_counts(tables.park_activities(spark, root))


def run_activity_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    return activity_cooccurrence(tables.park_activities(spark, root))


def run_activity_visits_by_year(spark: SparkSession, root: str) -> DataFrame:
    return activity_visits_by_year(tables.visits_yearly(spark, root), tables.park_activities(spark, root))


def run_parks_per_state(spark: SparkSession, root: str) -> DataFrame:
    return parks_per_state(tables.park_units(spark, root))


def run_park_profile(spark: SparkSession, root: str) -> DataFrame:
    return park_profile(tables.park_units(spark, root), tables.visits_monthly(spark, root),
                        tables.park_activities(spark, root))


def run_top_activity_per_region(spark: SparkSession, root: str) -> DataFrame:
    return top_activity_per_region(tables.visits_monthly(spark, root), tables.park_activities(spark, root))


def run_park_visits_enriched(spark: SparkSession, root: str) -> DataFrame:
    return park_visits_enriched(tables.visits_monthly(spark, root), tables.park_units(spark, root))


def run_quieter_alternatives(spark: SparkSession, root: str) -> DataFrame:
    return quieter_alternatives(tables.park_units(spark, root), tables.park_activities(spark, root),
                                tables.visits_monthly(spark, root))


def run_preview_activities(spark: SparkSession, root: str) -> DataFrame:
    return preview_activities(tables.park_activities(spark, root))


# Reference SQL (DuckDB).

_SQL_OFFERS = """
o AS (SELECT DISTINCT lower(park_parkCode) AS code, id FROM park_activities
      WHERE park_parkCode IS NOT NULL)
"""

ACTIVITY_PARK_COUNTS_SQL = """
SELECT id, MIN(name) AS name, COUNT(DISTINCT lower(park_parkCode)) AS parks, COUNT(*) AS rows
FROM park_activities GROUP BY id
"""

ACTIVITY_COOCCURRENCE_SQL = "WITH " + _SQL_OFFERS + """
SELECT a.id AS activity_a, b.id AS activity_b, COUNT(*) AS parks
FROM o a JOIN o b ON a.code = b.code AND a.id < b.id GROUP BY 1, 2
"""

ACTIVITY_VISITS_BY_YEAR_SQL = f"""
WITH t AS (SELECT ParkName, Year, {sql_sum('RecreationVisits')} AS total FROM visits_yearly
           WHERE ParkName IS NOT NULL GROUP BY ParkName, Year),
o AS (SELECT DISTINCT id, park_fullName FROM park_activities)
SELECT o.id, t.Year, COUNT(DISTINCT t.ParkName) AS parks, CAST(SUM(t.total) AS BIGINT) AS total_visits
FROM t JOIN o ON t.ParkName = o.park_fullName GROUP BY o.id, t.Year
"""

PARKS_PER_STATE_SQL = """
WITH l AS (SELECT park_id,
                  list_distinct(list_filter(list_transform(string_split(states, ','), lambda x: trim(x)),
                                            lambda x: x <> '')) AS st
           FROM park_units WHERE states IS NOT NULL),
e AS (SELECT unnest(st) AS state, park_id, len(st) > 1 AS multi FROM l),
p AS (SELECT state, park_id, bool_or(multi) AS multi FROM e GROUP BY state, park_id)
SELECT state, COUNT(*) AS parks, COUNT(*) FILTER (WHERE multi) AS multi_state_parks
FROM p GROUP BY state
"""

PARK_PROFILE_SQL = f"""
WITH y AS (
  SELECT lower(UnitCode) AS code, {sql_int('Year')} AS year, {sql_sum('RecreationVisits')} AS s
  FROM visits_monthly WHERE UnitCode IS NOT NULL AND {sql_int('Year')} IS NOT NULL GROUP BY 1, 2),
c AS (
  SELECT code, MIN(year) AS first_year, MAX(year) AS last_year, CAST(SUM(s) AS BIGINT) AS total_visits,
         arg_max(year, [s, -year]) FILTER (WHERE s IS NOT NULL) AS peak_year
  FROM y GROUP BY code),
{_SQL_OFFERS},
a AS (SELECT code, COUNT(*) AS activities FROM o GROUP BY code)
SELECT u.park_id, u.park_code, u.full_name, c.first_year, c.last_year, c.total_visits, c.peak_year,
       COALESCE(a.activities, 0) AS activities
FROM park_units u LEFT JOIN c ON lower(u.park_code) = c.code LEFT JOIN a ON lower(u.park_code) = a.code
"""

TOP_ACTIVITY_PER_REGION_SQL = f"""
WITH u AS (SELECT DISTINCT Region, lower(UnitCode) AS code FROM visits_monthly
           WHERE Region IS NOT NULL AND UnitCode IS NOT NULL),
{_SQL_OFFERS},
c AS (SELECT u.Region, o.id, COUNT(*) AS units FROM u JOIN o ON u.code = o.code GROUP BY 1, 2),
m AS (SELECT *, MAX(units) OVER (PARTITION BY Region) AS top FROM c)
SELECT Region, id, units FROM m WHERE units = top
"""

PARK_VISITS_ENRICHED_SQL = """
SELECT m.ParkName, m.UnitCode, m.ParkType, m.Region, m.State, m.Year, m.Month, m.RecreationVisits,
       u.park_id, u.full_name
FROM visits_monthly m LEFT JOIN park_units u ON lower(m.UnitCode) = lower(u.park_code)
"""

PREVIEW_ACTIVITIES_SQL = """
SELECT park_states, park_parkCode, park_designation, park_fullName, park_url, park_name, id, name
FROM park_activities
ORDER BY id NULLS LAST, park_parkCode NULLS LAST, park_fullName NULLS LAST, name NULLS LAST,
         park_states NULLS LAST, park_designation NULLS LAST, park_url NULLS LAST, park_name NULLS LAST
LIMIT 5
"""

QUIETER_ALTERNATIVES_SQL = f"""
WITH v AS (SELECT lower(UnitCode) AS c, {sql_sum('RecreationVisits')} AS visits FROM visits_monthly
           WHERE {sql_int('Year')} = 2023 AND UnitCode IS NOT NULL GROUP BY 1 HAVING visits IS NOT NULL),
a AS (SELECT DISTINCT lower(park_parkCode) AS c, id FROM park_activities),
n AS (SELECT c, COUNT(*) AS ids FROM a GROUP BY c),
s AS (SELECT DISTINCT lower(park_code) AS c, trim(unnest(string_split(states, ','))) AS s FROM park_units),
near AS (SELECT DISTINCT x.c AS c, y.c AS o FROM s x JOIN s y ON x.s = y.s AND x.c <> y.c WHERE x.s <> ''),
k AS (SELECT near.c, o, COUNT(*) AS shared FROM near JOIN a x ON x.c = near.c JOIN a y ON y.c = o AND y.id = x.id GROUP BY ALL),
r AS (SELECT k.c AS park_code, o AS alternative,
             CAST(row_number() OVER (PARTITION BY k.c ORDER BY shared DESC, w.visits, o) AS INTEGER) AS rank, shared,
             shared / ids AS coverage, v.visits, w.visits AS alternative_visits
      FROM k JOIN v ON v.c = k.c JOIN v w ON w.c = o AND w.visits < v.visits JOIN n ON n.c = k.c)
SELECT * FROM r WHERE rank <= 5
"""
