"""Checks on landed tallies: what each turnout/vote pair holds and which polling tables break a rule.

Both reports aggregate turnout and votes separately to one row per polling
table and then join the two on ``(round, dept, contest, table_id)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.text import party_key
from tallyspark.operators.clean import COUNTS, K, TURNOUT_KEY, VOTES_KEY, dealt_out
from tallyspark.operators.downloads import REFRESH_TALLY_SNAPSHOTS_SQL
from tallyspark.sources.sheets import INGEST_TALLY_SHEETS_SQL


def read_tallies(turnout: DataFrame, votes: DataFrame) -> DataFrame:
    """Per complete ``(round, dept, contest)`` pair: polling tables, voted tables, gaps, parties, empty cells.

    Inputs are the registered contests' rows, once each.
    """
    t_tables = turnout.select(*K, "table_id").distinct()
    v_tables = votes.select(*K, "table_id").distinct()
    t_count = t_tables.groupBy(*K).agg(F.count(F.lit(1)).alias("polling_tables"))
    v_stats = votes.groupBy(*K).agg(
        F.countDistinct("table_id").alias("voted_tables"),
        F.countDistinct("party").alias("parties"),
        F.sum(F.when(F.col("votes").isNull(), 1).otherwise(0)).cast("long").alias("empty_cells"),
    )
    missing = (
        v_tables.join(t_tables, [*K, "table_id"], "left_anti")
        .groupBy(*K)
        .agg(F.count(F.lit(1)).alias("missing_turnout"))
    )
    return (
        t_count.join(v_stats, K, "inner")
        .join(missing, K, "left")
        .select(
            *K,
            "polling_tables",
            "voted_tables",
            F.coalesce("missing_turnout", F.lit(0)).cast("long").alias("missing_turnout"),
            "parties",
            "empty_cells",
        )
    )


def tally_integrity_report(turnout: DataFrame, votes: DataFrame) -> DataFrame:
    """One row per polling table and broken rule, with a detail count, over every contest."""
    turnout = dealt_out(turnout.select(*TURNOUT_KEY, *COUNTS), *TURNOUT_KEY)
    votes = dealt_out(votes.select(*VOTES_KEY, "votes"), *TURNOUT_KEY)
    t = turnout.groupBy(*TURNOUT_KEY).agg(
        F.count(F.lit(1)).alias("_copies"),
        *[F.first(c, ignorenulls=False).alias(c) for c in COUNTS],
    )
    negatives = sum(F.when(F.col(c) < 0, 1).otherwise(0) for c in COUNTS)
    nulls = sum(F.when(F.col(c).isNull(), 1).otherwise(0) for c in COUNTS)
    v = votes.dropDuplicates(VOTES_KEY).groupBy(*TURNOUT_KEY).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum(F.when(F.col("votes") >= 0, F.col("votes"))).alias("_party_sum"),
        F.sum(F.when(F.col("votes") < 0, 1).otherwise(0)).alias("_negative_votes"),
    )
    df = t.withColumn("_has_turnout", F.lit(True)).join(v, TURNOUT_KEY, "full")
    has_t = F.coalesce("_has_turnout", F.lit(False))
    one = F.lit(1)
    rules = F.array(
        F.struct(F.lit("repeated_row").alias("rule"), F.when(has_t, F.col("_copies") - 1).alias("detail")),
        F.struct(F.lit("negative_count").alias("rule"), F.when(has_t, negatives).alias("detail")),
        F.struct(F.lit("null_count").alias("rule"), F.when(has_t, nulls).alias("detail")),
        F.struct(
            F.lit("cast_over_registered").alias("rule"),
            F.when(has_t & (F.col("cast_votes") > F.col("registered")), one).alias("detail"),
        ),
        F.struct(
            F.lit("cast_mismatch").alias("rule"),
            F.when(
                has_t & (F.col("valid_reported") + F.col("blank_votes") + F.col("null_votes") != F.col("cast_votes")),
                one,
            ).alias("detail"),
        ),
        F.struct(
            F.lit("party_mismatch").alias("rule"),
            F.when(has_t & (F.col("_party_sum") != F.col("valid_reported")), one).alias("detail"),
        ),
        F.struct(
            F.lit("missing_turnout").alias("rule"), F.when(~has_t, F.col("_rows")).alias("detail")
        ),
        F.struct(F.lit("negative_votes").alias("rule"), F.col("_negative_votes").alias("detail")),
    )
    out = df.select(*TURNOUT_KEY, F.explode(rules).alias("_r")).select(*TURNOUT_KEY, "_r.rule", "_r.detail")
    return out.filter(F.col("detail") > 0).withColumn("detail", F.col("detail").cast("long"))


def published_tally_check(published: DataFrame, workbook: DataFrame) -> DataFrame:
    """Whether the published votes of each polling table agree with those of its workbook.

    Both are vote rows without NULL or negative votes. ``difference`` adds up how far the
    two sides are apart for each party, so votes moved between parties show as well.
    """
    sides = [rows.select(*TURNOUT_KEY, party_key("party").alias("party"), F.lit(side).alias("side"), "votes") for side, rows in (("published", published), ("workbook", workbook))]
    votes_of = lambda side: F.sum(F.when(F.col("side") == side, F.col("votes")))
    parties = sides[0].unionByName(sides[1]).where("party != ''").groupBy(*TURNOUT_KEY, "party").agg(votes_of("published").alias("p"), votes_of("workbook").alias("w"))
    count = lambda c: F.coalesce(c, F.lit(0))
    tables = parties.groupBy(*TURNOUT_KEY).agg(
        F.sum("p").alias("p"), F.sum("w").alias("w"), F.sum(F.abs(count(F.col("p")) - count(F.col("w")))).alias("difference")
    )
    status = F.when(F.col("w").isNull(), "only_published").when(F.col("p").isNull(), "only_workbook").when(F.col("difference") == 0, "same").otherwise("different")
    return tables.select(*TURNOUT_KEY, status.alias("status"), count(F.col("p")).alias("published_votes"), count(F.col("w")).alias("workbook_votes"), "difference")


# Reference SQL (DuckDB) of the tally checks.
READ_TALLIES_SQL = """
WITH reg AS (SELECT slug FROM contest_registry),
t AS (SELECT DISTINCT * FROM mesa_turnout WHERE contest IN (SELECT slug FROM reg)),
v AS (SELECT DISTINCT * FROM mesa_votes WHERE contest IN (SELECT slug FROM reg)),
tt AS (SELECT round, dept, contest, count(DISTINCT table_id) AS polling_tables FROM t GROUP BY ALL),
vs AS (SELECT round, dept, contest, count(DISTINCT table_id) AS voted_tables, count(DISTINCT party) AS parties,
              count(*) FILTER (WHERE votes IS NULL) AS empty_cells FROM v GROUP BY ALL),
mt AS (SELECT round, dept, contest, count(DISTINCT table_id) AS missing_turnout FROM v
       WHERE (round, dept, contest, table_id) NOT IN (SELECT (round, dept, contest, table_id) FROM t) GROUP BY ALL)
SELECT tt.round, tt.dept, tt.contest, CAST(polling_tables AS BIGINT) AS polling_tables,
       CAST(voted_tables AS BIGINT) AS voted_tables, CAST(coalesce(missing_turnout, 0) AS BIGINT) AS missing_turnout,
       CAST(parties AS BIGINT) AS parties, CAST(empty_cells AS BIGINT) AS empty_cells
FROM tt JOIN vs USING (round, dept, contest) LEFT JOIN mt USING (round, dept, contest)
"""

TALLY_INTEGRITY_REPORT_SQL = """
WITH tcount AS (SELECT round, dept, contest, table_id, count(*) AS copies FROM mesa_turnout GROUP BY ALL),
t AS (SELECT DISTINCT * FROM mesa_turnout),
v AS (SELECT DISTINCT * FROM mesa_votes),
vt AS (SELECT round, dept, contest, table_id, count(*) AS nrows, sum(CASE WHEN votes >= 0 THEN votes END) AS psum,
              count(*) FILTER (WHERE votes < 0) AS neg FROM v GROUP BY ALL),
checks AS (
  SELECT t.round, t.dept, t.contest, t.table_id, 'repeated_row' AS rule, tcount.copies - 1 AS detail
  FROM t JOIN tcount USING (round, dept, contest, table_id)
  UNION ALL SELECT round, dept, contest, table_id, 'negative_count',
    coalesce((registered < 0)::INT, 0) + coalesce((valid_reported < 0)::INT, 0) + coalesce((blank_votes < 0)::INT, 0)
    + coalesce((null_votes < 0)::INT, 0) + coalesce((cast_votes < 0)::INT, 0) + coalesce((valid_real < 0)::INT, 0)
    + coalesce((cast_real < 0)::INT, 0) FROM t
  UNION ALL SELECT round, dept, contest, table_id, 'null_count',
    (registered IS NULL)::INT + (valid_reported IS NULL)::INT + (blank_votes IS NULL)::INT + (null_votes IS NULL)::INT
    + (cast_votes IS NULL)::INT + (valid_real IS NULL)::INT + (cast_real IS NULL)::INT FROM t
  UNION ALL SELECT round, dept, contest, table_id, 'cast_over_registered', 1 FROM t WHERE cast_votes > registered
  UNION ALL SELECT round, dept, contest, table_id, 'cast_mismatch', 1 FROM t
    WHERE valid_reported + blank_votes + null_votes <> cast_votes
  UNION ALL SELECT t.round, t.dept, t.contest, t.table_id, 'party_mismatch', 1
    FROM t JOIN vt USING (round, dept, contest, table_id) WHERE vt.psum <> t.valid_reported
  UNION ALL SELECT round, dept, contest, table_id, 'missing_turnout', nrows FROM vt
    WHERE (round, dept, contest, table_id) NOT IN (SELECT (round, dept, contest, table_id) FROM t)
  UNION ALL SELECT round, dept, contest, table_id, 'negative_votes', neg FROM vt)
SELECT round, dept, contest, table_id, rule, CAST(detail AS BIGINT) AS detail FROM checks WHERE detail > 0
"""

PUBLISHED_TALLY_CHECK_SQL = f"""
WITH v AS (
  SELECT round, dept, contest, table_id, party, votes, 1 AS side FROM (SELECT DISTINCT * FROM mesa_votes)
  UNION ALL
  SELECT i.round, i.dept, i.contest, i.table_id, i.party, i.votes, 2 FROM ({INGEST_TALLY_SHEETS_SQL}) i
  SEMI JOIN ({REFRESH_TALLY_SNAPSHOTS_SQL}) c ON i.download_id = c.download_id),
k AS (SELECT round, dept, contest, table_id, upper(trim(regexp_replace(strip_accents(party), '\\s+', ' ', 'g'))) AS party,
             sum(votes) FILTER (side = 1) AS p, sum(votes) FILTER (side = 2) AS w FROM v WHERE votes >= 0 GROUP BY ALL)
SELECT round, dept, contest, table_id,
       CASE WHEN count(w) = 0 THEN 'only_published' WHEN count(p) = 0 THEN 'only_workbook'
            WHEN bool_and(coalesce(p, 0) = coalesce(w, 0)) THEN 'same' ELSE 'different' END AS status,
       CAST(coalesce(sum(p), 0) AS BIGINT) AS published_votes, CAST(coalesce(sum(w), 0) AS BIGINT) AS workbook_votes,
       CAST(sum(abs(coalesce(p, 0) - coalesce(w, 0))) AS BIGINT) AS difference
FROM k WHERE party <> '' GROUP BY round, dept, contest, table_id
"""
