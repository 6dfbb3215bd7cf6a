"""RFM segmentation: recency, frequency and monetary value per customer, quintile
scores (5 is best), six named segments and their summaries.

The three quintile rankings are global orderings of all customers; each runs through
the distributed ranking helper rather than a single-partition window."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tumbler.functions.dates import DateLike, as_date, day_start
from tumbler.functions.ranking import quintile, rank_rows
from tumbler.operators.common import customer_names

#: Segments in rule and display order, with their fixed descriptions.
SEGMENTS = (
    ("Campeões", "Elite (R≥4, F≥5, M≥4)."),
    ("Em Risco", "Eram muito frequentes, agora inativos (F≥4, R≤2)."),
    ("Clientes Leais", "Alta frequência (F≥4)."),
    ("Novos", "Muito recentes, baixa frequência (R≥4, F≤2)."),
    ("Potenciais", "Ativos e com boa frequência (R≥3, F≥3)."),
    ("Perdidos", "Clientes com baixa atividade geral."),
)


#: Columns of the published scores (the customer's name stays with the segments).
SCORE_COLUMNS = ("customer_id", "recency", "frequency", "monetary", "r_score", "f_score",
                 "m_score", "rfm_score")


def rfm_metrics(orders: DataFrame, customers: DataFrame, as_of: DateLike | Column,
                start: DateLike = None) -> DataFrame:
    """Per registered customer with an order dated up to ``as_of`` (and from ``start``):
    recency in whole days from the latest order date to ``as_of``, distinct orders, and
    the sum of amounts (NULL when all are NULL).  ``as_of`` may be a date or a date
    Column (for example a scalar subquery)."""
    if isinstance(as_of, Column):
        as_of_date = as_of
        sel = orders.where(F.to_date("created_at") <= as_of_date)
    else:
        day = as_date(as_of)
        as_of_date = F.lit(day.isoformat()).cast("date")
        sel = orders.where(F.col("created_at") < day_start(day + dt.timedelta(days=1)))
    sel = sel.select("order_id", "customer_id", "total_amount", "created_at").where(
        F.col("customer_id").isNotNull() & F.col("created_at").isNotNull())
    if start is not None:
        sel = sel.where(F.col("created_at") >= day_start(as_date(start)))
    per = sel.groupBy("customer_id").agg(
        F.max("created_at").alias("last_at"), F.count(F.lit(1)).alias("frequency"),
        F.sum("total_amount").alias("monetary"))
    return (per.join(customer_names(customers), "customer_id", "inner")
            .select("customer_id", "customer_name",
                    F.datediff(as_of_date, F.to_date("last_at")).cast("int").alias("recency"),
                    "frequency", "monetary"))


def rfm_scores(metrics: DataFrame) -> DataFrame:
    """Quintile scores: recency descending, frequency ascending, monetary ascending with
    NULL lowest, each tie broken by ``customer_id``; ``rfm_score`` is the three digits.

    The three orderings run as one distributed ranking over stacked rows
    ``(metric, present, key, customer_id)`` -- recency negated so every ordering is
    ascending, NULL monetary first -- and one aggregation folds the three positions back
    onto each customer."""
    n = metrics.agg(F.count(F.lit(1))).scalar()
    stacked = metrics.select("customer_id", F.inline(F.array(
        F.struct(F.lit("r").alias("metric"), F.lit(1).alias("present"),
                 (-F.col("recency").cast("long")).alias("key")),
        F.struct(F.lit("f").alias("metric"), F.lit(1).alias("present"),
                 F.col("frequency").cast("long").alias("key")),
        F.struct(F.lit("m").alias("metric"),
                 F.when(F.col("monetary").isNull(), 0).otherwise(1).alias("present"),
                 F.coalesce(F.col("monetary"), F.lit(0)).cast("long").alias("key")))))
    ranked = rank_rows(stacked, [F.col("present").asc(), F.col("key").asc(),
                                 F.col("customer_id").asc()],
                       partition_by=["metric"], position="__pos")
    score = lambda m: F.max(F.when(F.col("metric") == m, quintile(F.col("__pos"), n)))
    scores = ranked.groupBy("customer_id").agg(score("r").alias("r_score"),
                                               score("f").alias("f_score"),
                                               score("m").alias("m_score"))
    return (metrics.join(scores, "customer_id")
            .withColumn("rfm_score", F.concat(*[F.col(c).cast("string") for c in
                                                ("r_score", "f_score", "m_score")])))


def segment_of(r: Column, f: Column, m: Column) -> tuple[Column, Column]:
    """(segment, segment_order) of the first rule that holds."""
    rules = [
        (r >= 4) & (f == 5) & (m >= 4),
        (r <= 2) & (f >= 4),
        f >= 4,
        (r >= 4) & (f <= 2),
        (r >= 3) & (f >= 3),
    ]
    name = F.lit(SEGMENTS[-1][0])
    order = F.lit(len(SEGMENTS))
    for i in reversed(range(len(rules))):
        name = F.when(rules[i], F.lit(SEGMENTS[i][0])).otherwise(name)
        order = F.when(rules[i], F.lit(i + 1)).otherwise(order)
    return name, order.cast("int")


def rfm_segments(scores: DataFrame) -> DataFrame:
    """Each scored customer's segment, numbered by segment order, then score
    descending (as text), then id."""
    name, order = segment_of(F.col("r_score"), F.col("f_score"), F.col("m_score"))
    seg = scores.withColumn("segment", name).withColumn("segment_order", order)
    ranked = rank_rows(seg, [F.col("segment_order").asc(), F.col("rfm_score").desc(),
                             F.col("customer_id").asc()])
    return ranked.select("customer_id", "customer_name", "recency", "frequency", "monetary",
                         "r_score", "f_score", "m_score", "rfm_score", "segment",
                         "segment_order", "position")


def rfm_score_boundaries(scores: DataFrame) -> DataFrame:
    """Least and greatest metric value and customer count per (metric, score)."""
    triples = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(s).alias("score"),
                                 F.col(m).cast("long").alias("value"))
                        for m, s in (("recency", "r_score"), ("frequency", "f_score"),
                                     ("monetary", "m_score"))])
    return (scores.select(F.inline(triples))
            .groupBy("metric", "score")
            .agg(F.min("value").alias("min_value"), F.max("value").alias("max_value"),
                 F.count(F.lit(1)).alias("customer_count"))
            .select("metric", F.col("score").cast("int").alias("score"), "min_value",
                    "max_value", "customer_count"))


def rfm_segment_summary(segments: DataFrame) -> DataFrame:
    """All six segments, empty ones included: order, description, customer count and
    the distinct scores found (at most 125), ascending."""
    spark = segments.sparkSession
    catalog = spark.createDataFrame(
        [(name, i + 1, text) for i, (name, text) in enumerate(SEGMENTS)],
        "segment string, segment_order int, description string")
    found = segments.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.sort_array(F.collect_set("rfm_score")).alias("scores"))
    return (catalog.join(found, "segment", "left")
            .select("segment", "segment_order", "description",
                    F.coalesce("customer_count", F.lit(0)).alias("customer_count"),
                    F.coalesce("scores", F.array().cast("array<string>")).alias("scores")))


# ----------------------------------------------------------------------------------
# Reference SQL (DuckDB) for RFM as of the date of the latest order, without a start.
# NTILE(5) gives the same quintile groups as the distributed ranking.

RFM_METRICS_SQL = """
WITH as_of AS (SELECT CAST(MAX(created_at) AS DATE) AS d FROM pos_orders)
SELECT o.customer_id, c.name AS customer_name,
       CAST(date_diff('day', CAST(MAX(o.created_at) AS DATE), (SELECT d FROM as_of)) AS INTEGER)
         AS recency,
       CAST(COUNT(*) AS BIGINT) AS frequency, CAST(SUM(o.total_amount) AS BIGINT) AS monetary
FROM pos_orders o JOIN customers c ON c.customer_id = o.customer_id
WHERE o.created_at IS NOT NULL AND CAST(o.created_at AS DATE) <= (SELECT d FROM as_of)
GROUP BY o.customer_id, c.name
"""

_RFM_NAMED_SCORES_SQL = f"""
WITH m AS ({RFM_METRICS_SQL}),
s AS (
  SELECT *,
         CAST(NTILE(5) OVER (ORDER BY recency DESC, customer_id) AS INTEGER) AS r_score,
         CAST(NTILE(5) OVER (ORDER BY frequency ASC, customer_id) AS INTEGER) AS f_score,
         CAST(NTILE(5) OVER (ORDER BY monetary ASC NULLS FIRST, customer_id) AS INTEGER) AS m_score
  FROM m)
SELECT customer_id, customer_name, recency, frequency, monetary, r_score, f_score, m_score,
       CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR)
         AS rfm_score
FROM s
"""

RFM_SCORES_SQL = f"""
SELECT customer_id, recency, frequency, monetary, r_score, f_score, m_score, rfm_score
FROM ({_RFM_NAMED_SCORES_SQL})
"""

RFM_SEGMENTS_SQL = f"""
WITH s AS ({_RFM_NAMED_SCORES_SQL}),
g AS (
  SELECT *,
         CASE WHEN r_score >= 4 AND f_score = 5 AND m_score >= 4 THEN 1
              WHEN r_score <= 2 AND f_score >= 4 THEN 2
              WHEN f_score >= 4 THEN 3
              WHEN r_score >= 4 AND f_score <= 2 THEN 4
              WHEN r_score >= 3 AND f_score >= 3 THEN 5
              ELSE 6 END AS segment_order
  FROM s)
SELECT customer_id, customer_name, recency, frequency, monetary, r_score, f_score, m_score,
       rfm_score,
       CASE segment_order WHEN 1 THEN 'Campeões' WHEN 2 THEN 'Em Risco'
            WHEN 3 THEN 'Clientes Leais' WHEN 4 THEN 'Novos' WHEN 5 THEN 'Potenciais'
            ELSE 'Perdidos' END AS segment,
       CAST(segment_order AS INTEGER) AS segment_order,
       ROW_NUMBER() OVER (ORDER BY segment_order, rfm_score DESC, customer_id) AS position
FROM g
"""

RFM_SCORE_BOUNDARIES_SQL = f"""
WITH s AS ({RFM_SCORES_SQL})
SELECT 'recency' AS metric, r_score AS score, CAST(MIN(recency) AS BIGINT) AS min_value,
       CAST(MAX(recency) AS BIGINT) AS max_value, CAST(COUNT(*) AS BIGINT) AS customer_count
FROM s GROUP BY r_score
UNION ALL
SELECT 'frequency', f_score, MIN(frequency), MAX(frequency), COUNT(*) FROM s GROUP BY f_score
UNION ALL
SELECT 'monetary', m_score, MIN(monetary), MAX(monetary), COUNT(*) FROM s GROUP BY m_score
"""

RFM_SEGMENT_SUMMARY_SQL = f"""
WITH s AS ({RFM_SEGMENTS_SQL}),
catalog(segment, segment_order, description) AS (VALUES
  ('Campeões', 1, 'Elite (R≥4, F≥5, M≥4).'),
  ('Em Risco', 2, 'Eram muito frequentes, agora inativos (F≥4, R≤2).'),
  ('Clientes Leais', 3, 'Alta frequência (F≥4).'),
  ('Novos', 4, 'Muito recentes, baixa frequência (R≥4, F≤2).'),
  ('Potenciais', 5, 'Ativos e com boa frequência (R≥3, F≥3).'),
  ('Perdidos', 6, 'Clientes com baixa atividade geral.')),
f AS (SELECT segment, COUNT(*) AS n, list_sort(list(DISTINCT rfm_score)) AS scores
      FROM s GROUP BY segment)
SELECT c.segment, CAST(c.segment_order AS INTEGER) AS segment_order, c.description,
       CAST(COALESCE(f.n, 0) AS BIGINT) AS customer_count,
       COALESCE(f.scores, CAST([] AS VARCHAR[])) AS scores
FROM catalog c LEFT JOIN f ON f.segment = c.segment
"""
