"""Ranked-list reports: the web-domain popularity list and the game-sales list.

Top-k answers use ``orderBy(...).limit(k)``, which Spark runs as a per-task
top-k followed by a merge of k rows per task, never a full sort.  Ties are
broken by the key ascending so every answer is deterministic.  Sales figures
are summed as decimals, so sums (and the ties between them) do not depend on
row order.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsekit.operators.reshape import rows_at_max
from pulsekit.sources.schemas import SCHEMAS
from pulsekit.sources.tables import read_table

DEFAULT_PATTERN = "airflow.com"
DEFAULT_YEAR = 2008


# --------------------------------------------------------------------------- domains

def domain_zone(domain) -> F.Column:
    """Text after the last '.' as stored (case kept; a trailing dot gives the empty zone)."""
    return F.substring_index(F.col(domain) if isinstance(domain, str) else domain, ".", -1)


def top_domain_zones(domains: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` zones with the most distinct domain names (a repeated name counts once)."""
    counted = (domains.select(domain_zone("domain").alias("zone"), "domain").distinct()
               .groupBy("zone").agg(F.count(F.lit(1)).alias("domains")))
    return counted.orderBy(F.desc("domains"), F.asc("zone")).limit(k)


def longest_domains(domains: DataFrame) -> DataFrame:
    """Every list row whose name has the greatest length (all ties, repeats included)."""
    with_len = domains.select("rank", "domain", F.length("domain").alias("length"))
    return rows_at_max(with_len, "length").select("rank", "domain", "length")


def domain_rank_search(domains: DataFrame, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Rank and name of rows whose name contains a regex match anywhere (case-sensitive)."""
    return domains.where(F.col("domain").rlike(pattern)).select("rank", "domain")


def domain_list_report(domains: DataFrame, k: int = 10, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """The three domain reports stacked as (report, rank, name, value)."""
    zones = top_domain_zones(domains, k).select(
        F.lit("top_zones").alias("report"), F.lit(None).cast("long").alias("rank"),
        F.col("zone").alias("name"), F.col("domains").cast("long").alias("value"))
    longest = longest_domains(domains).select(
        F.lit("longest").alias("report"), "rank", F.col("domain").alias("name"),
        F.col("length").cast("long").alias("value"))
    found = domain_rank_search(domains, pattern).select(
        F.lit("rank_search").alias("report"), "rank", F.col("domain").alias("name"),
        F.lit(None).cast("long").alias("value"))
    return zones.unionByName(longest).unionByName(found)


def read_domain_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a headerless two-column (rank, domain) CSV list with a declared schema."""
    return spark.read.csv(path, schema=SCHEMAS["domains"], header=False)


def write_domain_reports(report: DataFrame, out_dir: str) -> dict[str, str]:
    """Write each report as a headerless CSV folder; a rerun replaces that report's files."""
    paths = {}
    for name, cols in (("top_zones", ["name", "value"]), ("longest", ["rank", "name"]),
                       ("rank_search", ["rank", "name"])):
        path = os.path.join(out_dir, name)
        (report.where(F.col("report") == name).select(*cols).repartition(1)
         .write.mode("overwrite").csv(path, header=False))
        paths[name] = path
    return paths


# --------------------------------------------------------------------------- games

GAME_COLUMNS = [f.name for f in SCHEMAS["game_sales"].fields]


def sales_for_year(games: DataFrame, year: int) -> DataFrame:
    """Complete rows (no NULL in any column) of one release year, columns lower-cased."""
    lowered = games.toDF(*[c.lower() for c in games.columns])
    return lowered.where(F.col("year") == F.lit(year)).na.drop("any").select(*GAME_COLUMNS)


def _money_sum(c: str) -> F.Column:
    return F.sum(F.col(c).cast(T.DecimalType(20, 2))).cast("double")


def top_game(sales: DataFrame) -> DataFrame:
    """The title with the largest global sales summed over its platforms."""
    return (sales.groupBy("name").agg(_money_sum("global_sales").alias("global_sales"))
            .orderBy(F.desc("global_sales"), F.asc("name")).limit(1))


def top_genres_eu(sales: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` genres with the largest summed EU sales, with their position."""
    summed = sales.groupBy("genre").agg(_money_sum("eu_sales").alias("eu_sales"))
    top = summed.orderBy(F.desc("eu_sales"), F.asc("genre")).limit(k)
    # At most k rows remain, so a single-partition window is bounded.
    w = Window.orderBy(F.desc("eu_sales"), F.asc("genre"))
    return top.select(F.row_number().over(w).alias("position"), "genre", "eu_sales")


def top_platform_na(sales: DataFrame, threshold: float = 1.0) -> DataFrame:
    """Platform with the most distinct titles among rows whose NA sales exceed ``threshold``."""
    return (sales.where(F.col("na_sales") > F.lit(threshold))
            .groupBy("platform").agg(F.count_distinct("name").alias("titles"))
            .orderBy(F.desc("titles"), F.asc("platform")).limit(1))


def top_publisher_jp(sales: DataFrame) -> DataFrame:
    """Publisher with the highest mean JP sales per row."""
    mean = (F.sum(F.col("jp_sales").cast(T.DecimalType(20, 2))) / F.count(F.lit(1))).cast("double")
    return (sales.groupBy("publisher").agg(mean.alias("mean_jp_sales"))
            .orderBy(F.desc("mean_jp_sales"), F.asc("publisher")).limit(1))


def eu_beats_jp(sales: DataFrame) -> DataFrame:
    """Distinct titles with at least one row selling more in the EU than in Japan."""
    return sales.where(F.col("eu_sales") > F.col("jp_sales")).agg(F.count_distinct("name").alias("titles"))


_RECORD_SCHEMA = T.StructType([f for f in SCHEMAS["game_sales"].fields])


def as_records(df: DataFrame) -> DataFrame:
    """Rows as JSON object text, one per row: the form a year's rows travel in between steps."""
    return df.select(F.to_json(F.struct(*df.columns)).alias("record"))


def from_records(records: DataFrame) -> DataFrame:
    return records.select(F.from_json("record", _RECORD_SCHEMA).alias("r")).select("r.*")


def game_sales_report(games: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """All five yearly answers in one row; NULL fields when the year has no complete rows."""
    sales = from_records(as_records(sales_for_year(games, year)))
    tg = top_game(sales).select(F.col("name").alias("top_game"))
    genres = top_genres_eu(sales).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("position", "genre"))), lambda s: s["genre"])
        .alias("top_genres_eu"))
    genres = genres.select(F.when(F.size("top_genres_eu") > 0, F.col("top_genres_eu")).alias("top_genres_eu"))
    plat = top_platform_na(sales).select(F.col("platform").alias("top_platform_na"))
    pub = top_publisher_jp(sales).select(F.col("publisher").alias("top_publisher_jp"))
    beats = eu_beats_jp(sales).select(F.col("titles").alias("eu_beats_jp"))
    has_rows = sales.agg(F.count(F.lit(1)).alias("_n"))
    base = has_rows.select(F.lit(year).cast("int").alias("year"), "_n")
    # Each answer has at most one row; a global aggregate turns it into exactly
    # one row (NULL when empty), so these joins each move a single row.
    out = base
    for part in (tg, genres, plat, pub, beats):
        out = out.crossJoin(F.broadcast(part.agg(*[F.max(c).alias(c) for c in part.columns])))
    return out.select(
        "year", "top_game", "top_genres_eu", "top_platform_na", "top_publisher_jp",
        F.when(F.col("_n") > 0, F.col("eu_beats_jp")).alias("eu_beats_jp"))


# --------------------------------------------------------------------------- jobs

def top_domain_zones_job(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return top_domain_zones(read_table(spark, tables_dir, "domains"), k)


def longest_domains_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return longest_domains(read_table(spark, tables_dir, "domains"))


def domain_rank_search_job(spark: SparkSession, tables_dir: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    return domain_rank_search(read_table(spark, tables_dir, "domains"), pattern)


def domain_list_report_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None, list_file: str | None = None) -> DataFrame:
    """Daily domain job: the three reports, each also written as a headerless CSV.

    The list is the ``domains`` table or, if given, a headerless CSV file of (rank, domain).
    """
    from pulsekit.session import output_dir
    report = domain_list_report(read_domain_list(spark, list_file) if list_file else read_table(spark, tables_dir, "domains"))
    write_domain_reports(report, out_dir or output_dir(spark, tables_dir, "reports/domains"))
    return report


def _games(spark, tables_dir):
    return read_table(spark, tables_dir, "game_sales")


def sales_for_year_job(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return sales_for_year(_games(spark, tables_dir), year)


def top_game_job(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return top_game(sales_for_year(_games(spark, tables_dir), year))


def top_genres_eu_job(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR, k: int = 3) -> DataFrame:
    return top_genres_eu(sales_for_year(_games(spark, tables_dir), year), k)


def top_platform_na_job(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR,
                        threshold: float = 1.0) -> DataFrame:
    return top_platform_na(sales_for_year(_games(spark, tables_dir), year), threshold)


def top_publisher_jp_job(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return top_publisher_jp(sales_for_year(_games(spark, tables_dir), year))


def eu_beats_jp_job(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return eu_beats_jp(sales_for_year(_games(spark, tables_dir), year))


def game_sales_report_job(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return game_sales_report(_games(spark, tables_dir), year)


# --------------------------------------------------------------------------- reference SQL

TOP_DOMAIN_ZONES_SQL = """
SELECT zone, count(DISTINCT domain) AS domains
FROM (SELECT domain, split_part(domain, '.', -1) AS zone FROM domains)
GROUP BY zone ORDER BY domains DESC, zone LIMIT 10
"""

LONGEST_DOMAINS_SQL = """
SELECT rank, domain, CAST(length(domain) AS INTEGER) AS length FROM domains
WHERE length(domain) = (SELECT max(length(domain)) FROM domains)
"""

DOMAIN_RANK_SEARCH_SQL = """
SELECT rank, domain FROM domains WHERE regexp_matches(domain, 'airflow.com')
"""

DOMAIN_LIST_REPORT_SQL = f"""
SELECT 'top_zones' AS report, CAST(NULL AS BIGINT) AS rank, zone AS name, domains AS value
FROM ({TOP_DOMAIN_ZONES_SQL})
UNION ALL SELECT 'longest', rank, domain, length FROM ({LONGEST_DOMAINS_SQL})
UNION ALL SELECT 'rank_search', rank, domain, NULL FROM ({DOMAIN_RANK_SEARCH_SQL})
"""

SALES_FOR_YEAR_SQL = """
SELECT * FROM game_sales WHERE year = 2008 AND rank IS NOT NULL AND name IS NOT NULL AND platform IS NOT NULL
  AND genre IS NOT NULL AND publisher IS NOT NULL AND na_sales IS NOT NULL AND eu_sales IS NOT NULL
  AND jp_sales IS NOT NULL AND other_sales IS NOT NULL AND global_sales IS NOT NULL
"""

TOP_GAME_SQL = f"""
SELECT name, CAST(sum(CAST(global_sales AS DECIMAL(20, 2))) AS DOUBLE) AS global_sales
FROM ({SALES_FOR_YEAR_SQL}) GROUP BY name ORDER BY global_sales DESC, name LIMIT 1
"""

TOP_GENRES_EU_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY eu_sales DESC, genre) AS INTEGER) AS position, genre, eu_sales
FROM (SELECT genre, CAST(sum(CAST(eu_sales AS DECIMAL(20, 2))) AS DOUBLE) AS eu_sales
      FROM ({SALES_FOR_YEAR_SQL}) GROUP BY genre)
ORDER BY eu_sales DESC, genre LIMIT 3
"""

TOP_PLATFORM_NA_SQL = f"""
SELECT platform, count(DISTINCT name) AS titles FROM ({SALES_FOR_YEAR_SQL}) WHERE na_sales > 1.0
GROUP BY platform ORDER BY titles DESC, platform LIMIT 1
"""

TOP_PUBLISHER_JP_SQL = f"""
SELECT publisher, CAST(sum(CAST(jp_sales AS DECIMAL(20, 2))) / count(*) AS DOUBLE) AS mean_jp_sales
FROM ({SALES_FOR_YEAR_SQL}) GROUP BY publisher ORDER BY mean_jp_sales DESC, publisher LIMIT 1
"""

EU_BEATS_JP_SQL = f"""
SELECT count(DISTINCT name) AS titles FROM ({SALES_FOR_YEAR_SQL}) WHERE eu_sales > jp_sales
"""

GAME_SALES_REPORT_SQL = f"""
SELECT 2008 AS year, (SELECT name FROM ({TOP_GAME_SQL})) AS top_game,
       (SELECT CASE WHEN count(*) > 0 THEN list(genre ORDER BY position) END FROM ({TOP_GENRES_EU_SQL}))
         AS top_genres_eu,
       (SELECT platform FROM ({TOP_PLATFORM_NA_SQL})) AS top_platform_na,
       (SELECT publisher FROM ({TOP_PUBLISHER_JP_SQL})) AS top_publisher_jp,
       CASE WHEN (SELECT count(*) FROM ({SALES_FOR_YEAR_SQL})) > 0 THEN (SELECT titles FROM ({EU_BEATS_JP_SQL})) END
         AS eu_beats_jp
"""
