"""Library movement log: stock per book and rent and late fines per borrower.

The log records additions, checkouts and returns. Stock is a conditional sum
per book. Fines need returns matched to checkouts oldest first; instead of
pairing every return with every checkout, both are laid out as cumulative
copy intervals per (user, book) and one ordered sweep over the interval ends
finds, for each stretch of copies, the checkout it came from and the return
that brought it back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import clean_text, trim_ws
from strata.operators.windows import prev_and_next, running_max, running_sum
from strata.sources.tables import read_table

LOAN_DAYS = 14
FINE_PER_DAY = 2.0


def clean_log(raw: DataFrame) -> DataFrame:
    """Exact repeats dropped, type trimmed and lower-cased, user trimmed, a
    null copies counted as 0."""
    df = raw.dropDuplicates()
    return df.withColumns({"type": clean_text("type"), "user": trim_ws("user"),
                           "copies": F.coalesce(F.col("copies"), F.lit(0))})


def stock_report(log: DataFrame, low: int = 2, popular: int = 3) -> DataFrame:
    """Per book: copies added, checked out and returned, current stock and
    the low-stock and popular flags."""
    def total(kind):
        return F.coalesce(F.sum(F.when(F.col("type") == kind, F.col("copies"))), F.lit(0)).cast("long")

    g = log.groupBy("book_id").agg(total("add").alias("added"), total("checkout").alias("checked_out"),
                                   total("returned").alias("returned"))
    g = g.withColumn("stock", F.col("added") - F.col("checked_out") + F.col("returned"))
    return g.select("book_id", "added", "checked_out", "returned", "stock",
                    (F.col("stock") <= low).alias("low_stock"), (F.col("checked_out") >= popular).alias("popular"))


def library_stock_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current stock and checkout totals per book, flagging low and popular."""
    return stock_report(clean_log(read_table(spark, data_dir, "stock_movements")))


def rental_charges(log: DataFrame, loan_days: int = LOAN_DAYS, fine_per_day: float = FINE_PER_DAY,
                   ranges: int | None = None) -> DataFrame:
    """Per (user, book) with a checkout: total rent, total late fine and the
    copies still out.

    Checkouts due ``loan_days`` after their date; each returned copy is
    matched to the oldest checkout copy still out, and fined
    ``fine_per_day`` per day late (calendar days). What a return brings beyond
    the copies out at its time is ignored, also when later checkouts follow; at
    equal times checkouts come first. The movements are worked on in ``ranges`` ranges
    (``strata.operators.windows``), so one busy borrower does not fill a task.
    """
    group = ["user", "book_id"]
    order = [F.col("date"), F.col("type"), F.col("copies"), F.col("rent").asc_nulls_first(), F.col("notes")]
    is_checkout = F.col("type") == "checkout"
    checkouts = log.where(is_checkout)
    moves = log.where(is_checkout | (F.col("type") == "returned")).withColumns({
        "_out": F.when(is_checkout, F.col("copies")).otherwise(0),
        "_in": F.when(is_checkout, 0).otherwise(F.col("copies"))})
    moves = running_sum(moves, group, order, "_out", "taken", ranges)
    moves = running_sum(moves, group, order, "_in", "brought", ranges)
    moves = running_max(moves.withColumn("_over", F.col("brought") - F.col("taken")), group, order, "_over", "_most", ranges)
    # Returned copies that had no checkout so far: the largest excess until now.
    matched_so_far = F.col("brought") - F.greatest("_most", F.lit(0))
    # Each end closes the stretch of copies (previous end, this end]. Movements
    # that add no copy end where an earlier one did, which the minimum keeps.
    ends = moves.withColumn("pos", F.when(is_checkout, F.col("taken")).otherwise(matched_so_far)).groupBy(*group, "pos").agg(
        F.min(F.when(is_checkout, F.date_add(F.to_date("date"), loan_days))).alias("due"),
        F.min(F.when(~is_checkout, F.to_date("date"))).alias("back")).where("pos > 0")
    # The checkout and the return covering a stretch are the next ones at or
    # after its end.
    swept = prev_and_next(ends, group, [F.col("pos")], F.col("pos"), "pos", ["due", "back"], ranges)
    sweep = swept.select(*group, "pos", (F.col("pos") - F.coalesce("_prev", F.lit(0))).alias("span"),
                         F.col("_next_due").alias("due_cover"), F.col("_next_back").alias("back_cover"))
    matched = sweep.where(F.col("due_cover").isNotNull() & F.col("back_cover").isNotNull())
    fines = matched.groupBy(*group).agg(
        F.sum("span").alias("returned_copies"),
        F.sum(F.col("span") * F.greatest(F.datediff("back_cover", "due_cover"), F.lit(0)) * F.lit(fine_per_day))
        .alias("total_fine"))
    out_totals = checkouts.groupBy(*group).agg(F.sum(F.col("rent") * F.col("copies")).alias("total_rent"),
                                               F.sum("copies").alias("checked_out"))
    out = out_totals.join(fines, group, "left")
    return out.select(*group, "total_rent", F.coalesce("total_fine", F.lit(0.0)).cast("double").alias("total_fine"),
                      (F.col("checked_out") - F.coalesce("returned_copies", F.lit(0))).cast("long").alias("copies_out"))


def library_rental_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rent and late fines per borrower and book, with a fourteen-day loan."""
    return rental_charges(clean_log(read_table(spark, data_dir, "stock_movements")))


_WS = r"[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]"

_CLEAN_LOG_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM stock_movements),
log AS (SELECT lower(regexp_replace(type, '^{_WS}+|{_WS}+$', '', 'g')) AS type,
               regexp_replace("user", '^{_WS}+|{_WS}+$', '', 'g') AS "user", book_id, date,
               coalesce(copies, 0) AS copies, notes, rent FROM d)
"""

LIBRARY_STOCK_REPORT_SQL = _CLEAN_LOG_SQL + """
SELECT book_id, added, checked_out, returned, added - checked_out + returned AS stock,
       added - checked_out + returned <= 2 AS low_stock, checked_out >= 3 AS popular
FROM (SELECT book_id, CAST(coalesce(SUM(copies) FILTER (WHERE type = 'add'), 0) AS BIGINT) AS added,
             CAST(coalesce(SUM(copies) FILTER (WHERE type = 'checkout'), 0) AS BIGINT) AS checked_out,
             CAST(coalesce(SUM(copies) FILTER (WHERE type = 'returned'), 0) AS BIGINT) AS returned
      FROM log GROUP BY book_id)
"""

# Matching by overlap of cumulative copy intervals (a pairwise join per
# borrower and book, fine for the small test tables).
LIBRARY_RENTAL_CHARGES_SQL = _CLEAN_LOG_SQL + """
, e AS (SELECT *, SUM(CASE WHEN type = 'checkout' THEN copies ELSE 0 END) OVER w AS taken,
               SUM(CASE WHEN type = 'returned' THEN copies ELSE 0 END) OVER w AS brought
        FROM log WHERE type IN ('checkout', 'returned')
        WINDOW w AS (PARTITION BY "user", book_id ORDER BY date, type, copies, rent NULLS FIRST, notes
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
c AS (SELECT "user", book_id, CAST(date AS DATE) + INTERVAL 14 DAY AS due, rent, copies, taken AS hi
      FROM e WHERE type = 'checkout'),
x AS (SELECT *, brought - greatest(0, MAX(brought - taken) OVER (
                 PARTITION BY "user", book_id ORDER BY date, type, copies, rent NULLS FIRST, notes
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS hi FROM e),
r AS (SELECT "user", book_id, CAST(date AS DATE) AS back, hi,
             hi - coalesce(LAG(hi) OVER (PARTITION BY "user", book_id ORDER BY date, copies, rent NULLS FIRST, notes), 0) AS copies
      FROM x WHERE type = 'returned'),
m AS (SELECT c."user", c.book_id, greatest(0, least(c.hi, r.hi) - greatest(c.hi - c.copies, r.hi - r.copies)) AS n,
             greatest(0, date_diff('day', CAST(c.due AS DATE), r.back)) AS late
      FROM c JOIN r ON c."user" = r."user" AND c.book_id = r.book_id),
f AS (SELECT "user", book_id, SUM(n) AS matched, SUM(n * late * 2.0) AS fine FROM m GROUP BY 1, 2),
t AS (SELECT "user", book_id, SUM(rent * copies) AS total_rent, SUM(copies) AS out FROM c GROUP BY 1, 2)
SELECT t."user" AS "user", t.book_id, t.total_rent, CAST(coalesce(f.fine, 0.0) AS DOUBLE) AS total_fine,
       CAST(t.out - coalesce(f.matched, 0) AS BIGINT) AS copies_out
FROM t LEFT JOIN f ON t."user" = f."user" AND t.book_id = f.book_id
"""
