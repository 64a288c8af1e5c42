"""Retail sales: cleaned star schema and the sales reports built on it.

Raw order lines are cleaned (dates parsed, exact repeats dropped, text trimmed
and lower-cased) and modelled as a star with customer, product, payment,
location and date dimensions around a line-grain fact. The reports either
read the star (joins to the dimensions) or the cleaned flat lines, as a
dashboard would.

Every public job takes ``(spark, data_dir)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.dates import parse_date
from strata.functions.text import split_first_space, trim_ws
from strata.operators.cleaning import standardize_text
from strata.operators.joins import attach_scalars
from strata.operators.keys import rank_by
from strata.operators.modeling import attach_keys, build_dimension
from strata.operators.reports import percentile_cutoff, top_groups, top_k, with_max_ties
from strata.session import stage, work_path
from strata.sources.sinks import load_star, read_written
from strata.sources.tables import read_table

MONEY = "decimal(20,2)"


def clean_lines(raw: DataFrame, dedup_first: bool = True) -> DataFrame:
    """Cleaned order lines: order_id renamed orderline_id, exact repeats
    dropped, order_date parsed, text trimmed and lower-cased (ids kept).
    ``dedup_first=False`` drops repeats after parsing instead, so that lines
    that differ only in how they write a date are one."""
    df = raw.withColumnRenamed("order_id", "orderline_id")
    df = df.dropDuplicates() if dedup_first else df
    df = df.withColumn("order_date", parse_date("order_date"))
    df = df if dedup_first else df.dropDuplicates()
    return standardize_text(df, exclude=("orderline_id",))


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_lines(read_table(spark, data_dir, "retail_lines"))


CUSTOMER = ["customer_name", "city", "state"]
PRODUCT = ["category", "sub_category"]
PAYMENT = ["payment_mode"]
LOCATION = ["city", "state"]

# dimension name -> (attributes, key column)
DIMENSIONS = {
    "customer": (CUSTOMER, "customer_sk"),
    "product": (PRODUCT, "product_sk"),
    "payment": (PAYMENT, "payment_sk"),
    "location": (LOCATION, "location_sk"),
    "date": (["order_date"], "date_id"),
}


class RetailStar:
    """Star schema over cleaned lines; every dimension is keyed densely from 1.

    Dimensions are built on first use, and ``fact(*dims)`` attaches only the
    keys a report needs, so a report on two dimensions never builds the other
    three. ``lines`` should be staged (``strata.session.stage``) when several
    dimensions are built from it.
    """

    def __init__(self, lines: DataFrame, dims: dict[str, DataFrame] | None = None,
                 fact_table: DataFrame | None = None):
        self.lines = lines
        self._dims = dict(dims or {})
        self._fact = fact_table

    def dim(self, name: str) -> DataFrame:
        if name not in self._dims:
            attrs, key = DIMENSIONS[name]
            src = self.lines.where(F.col("order_date").isNotNull()) if name == "date" else self.lines
            self._dims[name] = build_dimension(src, attrs, key)
        return self._dims[name]

    def fact(self, *dims: str) -> DataFrame:
        """Fact rows with the keys of ``dims`` (all five when none is named)."""
        if self._fact is not None:
            return self._fact
        dims = dims or tuple(DIMENSIONS)
        keyed = self.lines
        for name in dims:
            attrs, key = DIMENSIONS[name]
            if name == "date":
                keyed = keyed.join(self.dim("date"), "order_date", "left")
            else:
                keyed = attach_keys(keyed, [(self.dim(name), attrs, key)])
        keys = [DIMENSIONS[n][1] for n in dims]
        return keyed.select(
            "orderline_id", *keys, "quantity", "amount", "profit",
            (F.col("amount") - F.col("profit")).alias("cost_of_sale"),
        )

    def tables(self) -> dict[str, DataFrame]:
        """Dimensions first, then the fact."""
        out = {f"dim_{n}": self.dim(n) for n in DIMENSIONS}
        out["fact_sales"] = self.fact()
        return out


def build_star(lines: DataFrame) -> RetailStar:
    return RetailStar(lines)


def star_lines(star: RetailStar) -> DataFrame:
    """The fact joined back to its dimensions (one row per fact row)."""
    out = (star.fact()
           .join(star.dim("customer").select("customer_sk", "customer_name", "city", "state"), "customer_sk", "left")
           .join(star.dim("product"), "product_sk", "left")
           .join(star.dim("payment"), "payment_sk", "left")
           .join(star.dim("date"), "date_id", "left"))
    return out.select(
        "orderline_id", "order_date", "customer_name", "city", "state", "category", "sub_category",
        "payment_mode", "quantity", "amount", "profit", "customer_sk", "product_sk", "payment_sk",
        "location_sk", "date_id",
    )


def retail_star_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the raw lines, build the star, write the five dimensions and the
    fact (dimensions first) and return the written fact joined back to its
    dimensions."""
    lines = stage(clean_lines(read_table(spark, data_dir, "retail_lines"), dedup_first=False))
    star = build_star(lines)
    root = out_dir or work_path(spark, "retail_star")
    dims = {f"dim_{n}": star.dim(n) for n in DIMENSIONS}

    def facts(stored):
        keyed = RetailStar(lines, {n: stored[f"dim_{n}"] for n in DIMENSIONS})
        return {"fact_sales": keyed.fact()}

    paths = load_star(spark, root, dims, facts)
    back = {name: read_written(spark, p) for name, p in paths.items()}
    written = RetailStar(None, {n: back[f"dim_{n}"] for n in DIMENSIONS}, back["fact_sales"])
    return star_lines(written)


def _lines(spark: SparkSession, data_dir: str, lines: DataFrame | None) -> DataFrame:
    """The given cleaned lines, or the cleaned lines of ``data_dir``."""
    return lines if lines is not None else cleaned(spark, data_dir)


def _money_sum(c: str) -> F.Column:
    return F.sum(c).cast(MONEY)


# Reports on the lines ------------------------------------------------------

def profit_by_category_city(spark: SparkSession, data_dir: str, lines: DataFrame | None = None) -> DataFrame:
    """Sales and profit per product category and city, largest profit first.

    Grouping the cleaned lines equals grouping the star's fact by its product
    and location dimensions."""
    out = _lines(spark, data_dir, lines).groupBy("category", "city").agg(
        _money_sum("amount").alias("total_sales"), _money_sum("profit").alias("total_profit"))
    return out.orderBy(F.col("total_profit").desc_nulls_first(), "category", "city")


def monthly_sales(spark: SparkSession, data_dir: str, lines: DataFrame | None = None) -> DataFrame:
    """Revenue per calendar year and month of the order date, in time order.

    Grouping the cleaned lines equals grouping the star's fact by its date
    dimension (lines without a date have no date key and drop out)."""
    joined = _lines(spark, data_dir, lines).where(F.col("order_date").isNotNull())
    out = joined.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month")).agg(
        _money_sum("amount").alias("total_sales"))
    return out.orderBy("year", "month")


def avg_sale_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean line amount per (category, sub_category) over the lines with a date."""
    lines = cleaned(spark, data_dir).where(F.col("order_date").isNotNull())
    return lines.groupBy("category", "sub_category").agg(
        F.round(F.avg("amount"), 2).cast("decimal(16,2)").alias("avg_line_amount"))


def _customer_counts(lines: DataFrame) -> DataFrame:
    """Lines per customer name (one name in several cities is one customer)."""
    return lines.groupBy("customer_name").agg(F.count(F.lit(1)).alias("order_count"))


def repeat_customer_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer name ranked by its number of lines; ties share a rank."""
    counts = stage(_customer_counts(cleaned(spark, data_dir)))
    ranked = rank_by(counts, "order_count", out="order_rank", descending=True)
    return ranked.select("customer_name", "order_count", "order_rank")


def top_repeat_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """All customers tied for the most lines."""
    return with_max_ties(_customer_counts(cleaned(spark, data_dir)), "order_count")


def top_subcategories_by_profit(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k sub-categories with the highest rounded mean profit per line."""
    g = cleaned(spark, data_dir).groupBy("sub_category").agg(F.round(F.avg("profit"), 2).cast("decimal(14,2)").alias("avg_profit"))
    ranked = top_k(g, [F.col("avg_profit").desc_nulls_last(), F.col("sub_category").asc_nulls_last()], k)
    return ranked.select("rank", "sub_category", "avg_profit")


def _city_revenue(lines: DataFrame, by: tuple[str, ...] = ("city",)) -> DataFrame:
    """Revenue per city (or per ``by`` columns, such as city and state)."""
    return lines.groupBy(*by).agg(_money_sum("amount").alias("revenue"))


def cities_above_percentile(spark: SparkSession, data_dir: str, p: float = 0.95) -> DataFrame:
    """Cities with revenue strictly above the interpolated p-th percentile of
    all city revenues."""
    rev = _city_revenue(cleaned(spark, data_dir))
    cut = percentile_cutoff(rev, "revenue", p)
    return attach_scalars(rev, cut).where(F.col("revenue").cast("double") > F.col("_cutoff")).select("city", "revenue")


def top_city_revenue_share(spark: SparkSession, data_dir: str, p: float = 0.95) -> DataFrame:
    """Cities above the p-th revenue percentile with their share of the total."""
    rev = _city_revenue(cleaned(spark, data_dir))
    stats = rev.agg(F.percentile(F.col("revenue").cast("double"), F.lit(p)).alias("_cutoff"),
                    F.sum("revenue").alias("_total"))
    out = attach_scalars(rev, stats).where(F.col("revenue").cast("double") > F.col("_cutoff"))
    pct = F.round(F.col("revenue") * F.lit(100) / F.col("_total"), 2).cast("double")
    return out.select("city", "revenue", pct.alias("revenue_pct"))


def city_revenue_pareto(spark: SparkSession, data_dir: str, cutoff: float = 0.80) -> DataFrame:
    """Cities that together make up to ``cutoff`` of revenue, with each
    city's share and the cumulative share (tied cities accumulate together)."""
    return revenue_pareto(_city_revenue(cleaned(spark, data_dir)), ["city"], cutoff)


def revenue_pareto(rev: DataFrame, keys: list[str], cutoff: float | None) -> DataFrame:
    """Share and cumulative share of revenue per group, largest first; tied
    groups accumulate together (a RANGE frame). With ``cutoff`` only groups
    whose cumulative share stays within it are kept."""
    total = rev.agg(F.sum("revenue").alias("_total"))
    # One row per location: a bounded table, so one ordered window is fine here.
    w = Window.orderBy(F.col("revenue").desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    t = attach_scalars(rev, total).withColumn("_cum", F.sum("revenue").over(w))
    if cutoff is not None:
        t = t.where(F.col("_cum") / F.col("_total") <= F.lit(cutoff))
    return t.select(
        *keys, "revenue",
        F.round(F.col("revenue") * F.lit(100) / F.col("_total"), 2).cast("double").alias("revenue_pct"),
        F.round(F.col("_cum") * F.lit(100) / F.col("_total"), 2).cast("double").alias("cumulative_pct"),
    )


def location_cumulative_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (city, state) location with its revenue share and cumulative
    share, without a cutoff, in cumulative order."""
    rev = _city_revenue(cleaned(spark, data_dir), ("city", "state"))
    return revenue_pareto(rev, ["city", "state"], None).orderBy("cumulative_pct", "city", "state")


def location_revenue_above_percentile(spark: SparkSession, data_dir: str, p: float = 0.95) -> DataFrame:
    """(city, state) locations whose revenue lies strictly above the
    interpolated p-th percentile of all location revenues."""
    rev = _city_revenue(cleaned(spark, data_dir), ("city", "state"))
    cut = percentile_cutoff(rev, "revenue", p)
    out = attach_scalars(rev, cut).where(F.col("revenue").cast("double") > F.col("_cutoff"))
    return out.select("city", "state", "revenue").orderBy(F.col("revenue").desc())


def repeat_customer_leaders(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k leading customers by repeat frequency: every customer is ranked
    by line count (ties share a rank), then the first k by rank, spend and
    profit (name as the last tie-break) are kept with their spend and profit."""
    g = cleaned(spark, data_dir).groupBy("customer_name").agg(
        F.count(F.lit(1)).alias("order_count"), _money_sum("amount").alias("total_spent"),
        _money_sum("profit").alias("total_profit"))
    ranked = rank_by(stage(g), "order_count", out="order_rank", descending=True)
    order = [F.col("order_rank").asc(), F.col("total_spent").desc_nulls_last(),
             F.col("total_profit").desc_nulls_last(), F.col("customer_name").asc_nulls_last()]
    return top_k(ranked, order, k, None).select("customer_name", "order_count", "total_spent", "total_profit",
                                                "order_rank")


def top_customers_by_spend(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k customers who spent the most, with their line counts."""
    g = cleaned(spark, data_dir).groupBy("customer_name").agg(
        _money_sum("amount").alias("total_spent"), F.count(F.lit(1)).alias("order_count"))
    ranked = top_k(g, [F.col("total_spent").desc_nulls_last(), F.col("customer_name").asc_nulls_last()], k)
    return ranked.select("rank", "customer_name", "total_spent", "order_count")


# Dashboard reports on the cleaned flat lines --------------------------------

def revenue_by_subcategory(spark: SparkSession, data_dir: str, lines: DataFrame | None = None) -> DataFrame:
    """Total revenue per sub-category, largest first."""
    out = _lines(spark, data_dir, lines).groupBy("sub_category").agg(_money_sum("amount").alias("total_revenue"))
    return out.orderBy(F.col("total_revenue").desc_nulls_last(), "sub_category")


def sales_by_state(spark: SparkSession, data_dir: str, lines: DataFrame | None = None) -> DataFrame:
    """Revenue and line count per state, largest revenue first."""
    out = _lines(spark, data_dir, lines).groupBy("state").agg(
        _money_sum("amount").alias("total_sales"), F.count(F.lit(1)).alias("total_orders"))
    return out.orderBy(F.col("total_sales").desc_nulls_last(), "state")


def seasonal_sales(spark: SparkSession, data_dir: str, lines: DataFrame | None = None) -> DataFrame:
    """Revenue per month of the year over all years."""
    lines = _lines(spark, data_dir, lines).where(F.col("order_date").isNotNull())
    out = lines.groupBy(F.month("order_date").alias("month_number")).agg(_money_sum("amount").alias("total_sales"))
    name = F.date_format(F.make_date(F.lit(2000), F.col("month_number"), F.lit(1)), "MMMM")
    return out.select(name.alias("month_name"), "month_number", "total_sales").orderBy("month_number")


def daily_sales(spark: SparkSession, data_dir: str, by_subcategory: bool = False, lines: DataFrame | None = None) -> DataFrame:
    """Revenue per order date (optionally per sub-category) with month labels."""
    lines = _lines(spark, data_dir, lines).where(F.col("order_date").isNotNull())
    sub = F.col("sub_category") if by_subcategory else F.lit(None).cast("string")
    g = lines.groupBy("order_date", sub.alias("sub_category")).agg(_money_sum("amount").alias("total_sales"))
    return g.select(
        "order_date", "sub_category",
        F.trunc("order_date", "month").alias("month_start"),
        F.date_format("order_date", "yyyy-MM").alias("year_month"),
        F.date_format("order_date", "MMMM").alias("month_name"),
        "total_sales",
    )


def top_subcategories_by_quantity(spark: SparkSession, data_dir: str, k: int = 5, lines: DataFrame | None = None) -> DataFrame:
    """The k sub-categories selling the most units."""
    return top_groups(_lines(spark, data_dir, lines), "sub_category", F.sum("quantity").cast("bigint"), "units", k)


def top_customers_by_revenue(spark: SparkSession, data_dir: str, k: int = 10, lines: DataFrame | None = None) -> DataFrame:
    """The k customer names with the most revenue, with their line counts."""
    g = _lines(spark, data_dir, lines).groupBy("customer_name").agg(
        _money_sum("amount").alias("total_revenue"), F.count(F.lit(1)).alias("order_count"))
    ranked = top_k(g, [F.col("total_revenue").desc_nulls_last(), F.col("customer_name").asc_nulls_last()], k)
    return ranked.select("rank", "customer_name", "total_revenue", "order_count")


def best_month(spark: SparkSession, data_dir: str, lines: DataFrame | None = None) -> DataFrame:
    """The calendar month with the highest revenue (earliest wins a tie)."""
    lines = _lines(spark, data_dir, lines).where(F.col("order_date").isNotNull())
    g = lines.groupBy(F.trunc("order_date", "month").alias("sales_month")).agg(_money_sum("amount").alias("total_sales"))
    return top_k(g, [F.col("total_sales").desc_nulls_last(), F.col("sales_month").asc()], 1, None)


def top_recurring_customers(spark: SparkSession, data_dir: str, k: int = 5, lines: DataFrame | None = None) -> DataFrame:
    """The k customer names with the most lines."""
    return top_groups(_lines(spark, data_dir, lines), "customer_name", F.count(F.lit(1)), "order_count", k)


def top_categories_by_revenue(spark: SparkSession, data_dir: str, k: int = 5, lines: DataFrame | None = None) -> DataFrame:
    """The k categories with the most revenue."""
    return top_groups(_lines(spark, data_dir, lines), "category", _money_sum("amount"), "total_revenue", k)


def top_subcategories_by_revenue(spark: SparkSession, data_dir: str, k: int = 5, lines: DataFrame | None = None) -> DataFrame:
    """The k sub-categories with the most revenue."""
    return top_groups(_lines(spark, data_dir, lines), "sub_category", _money_sum("amount"), "total_revenue", k)


def top_payment_mode(spark: SparkSession, data_dir: str, lines: DataFrame | None = None) -> DataFrame:
    """The most used payment mode and its line count."""
    g = _lines(spark, data_dir, lines).groupBy("payment_mode").agg(F.count(F.lit(1)).alias("usage_count"))
    return top_k(g, [F.col("usage_count").desc(), F.col("payment_mode").asc_nulls_last()], 1, None)


def top_city(spark: SparkSession, data_dir: str, lines: DataFrame | None = None) -> DataFrame:
    """The city with the highest revenue."""
    g = _lines(spark, data_dir, lines).groupBy("city").agg(_money_sum("amount").alias("total_sales"))
    return top_k(g, [F.col("total_sales").desc_nulls_last(), F.col("city").asc_nulls_last()], 1, None)


DASHBOARD_REPORTS = {
    "revenue_by_subcategory": revenue_by_subcategory,
    "sales_by_state": sales_by_state,
    "monthly_sales": monthly_sales,
    "seasonal_sales": seasonal_sales,
    "daily_sales": daily_sales,
    "top_subcategories_by_quantity": top_subcategories_by_quantity,
    "top_customers_by_revenue": top_customers_by_revenue,
    "best_month": best_month,
    "top_recurring_customers": top_recurring_customers,
    "top_categories_by_revenue": top_categories_by_revenue,
    "top_subcategories_by_revenue": top_subcategories_by_revenue,
    "top_payment_mode": top_payment_mode,
    "top_city": top_city,
}


def retail_dashboard_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Recompute every dashboard report, publish each as a table (and a
    temporary view of the same name, read back from storage) and return a
    manifest ``(report_name, path, row_count)``."""
    root = (out_dir or work_path(spark, "retail_dashboard")).rstrip("/")
    lines = stage(cleaned(spark, data_dir))
    manifests = []
    for name, job in DASHBOARD_REPORTS.items():
        path = f"{root}/{name}"
        job(spark, data_dir, lines=lines).write.mode("overwrite").parquet(path)
        back = spark.read.parquet(path)
        back.createOrReplaceTempView(name)
        manifests.append(back.agg(F.count(F.lit(1)).alias("row_count"))
                         .select(F.lit(name).alias("report_name"), F.lit(path).alias("path"), "row_count"))
    out = manifests[0]
    for m in manifests[1:]:
        out = out.unionByName(m)
    return out


# Raw-line utilities ----------------------------------------------------------

def customer_name_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trimmed customer names split at the first space (case kept)."""
    names = read_table(spark, data_dir, "retail_lines", ["customer_name"])
    names = names.select(trim_ws("customer_name").alias("customer_name")).where(
        F.col("customer_name").isNotNull()).distinct()
    first, last = split_first_space("customer_name")
    return names.select("customer_name", first.alias("first_name"), last.alias("last_name"))


# Reference SQL (DuckDB dialect) for the reports, over a view ``retail_lines``
# of the raw table. Used by the tests as an independent statement of each
# result.

# Whitespace trimmed by the cleaning: ASCII controls, separators, NEL and
# Unicode category Z.
_WS = r"[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]"

CLEANED_RETAIL_LINES_SQL = f"""
WITH parsed AS (
  SELECT order_id AS orderline_id, amount, profit, quantity, category, sub_category, payment_mode,
         CAST(COALESCE(try_strptime(order_date, '%Y-%m-%d'), try_strptime(order_date, '%Y-%m-%d %H:%M:%S'),
                       try_strptime(order_date, '%Y-%m-%d %H:%M'), try_strptime(order_date, '%Y-%m-%dT%H:%M:%S'),
                       try_strptime(order_date, '%m/%d/%Y'), try_strptime(order_date, '%d-%m-%Y'),
                       try_strptime(order_date, '%B %d, %Y')) AS DATE) AS order_date,
         customer_name, state, city, year_month
  FROM (SELECT DISTINCT * FROM retail_lines)),
lines AS (
  SELECT orderline_id, amount, profit, quantity,
         lower(regexp_replace(category, '^{_WS}+|{_WS}+$', '', 'g')) AS category,
         lower(regexp_replace(sub_category, '^{_WS}+|{_WS}+$', '', 'g')) AS sub_category,
         lower(regexp_replace(payment_mode, '^{_WS}+|{_WS}+$', '', 'g')) AS payment_mode,
         order_date,
         lower(regexp_replace(customer_name, '^{_WS}+|{_WS}+$', '', 'g')) AS customer_name,
         lower(regexp_replace(state, '^{_WS}+|{_WS}+$', '', 'g')) AS state,
         lower(regexp_replace(city, '^{_WS}+|{_WS}+$', '', 'g')) AS city
  FROM parsed)
"""

PROFIT_BY_CATEGORY_CITY_SQL = CLEANED_RETAIL_LINES_SQL + """
SELECT category, city, CAST(SUM(amount) AS DECIMAL(20,2)) AS total_sales,
       CAST(SUM(profit) AS DECIMAL(20,2)) AS total_profit
FROM lines GROUP BY category, city ORDER BY total_profit DESC NULLS FIRST
"""

REVENUE_BY_SUBCATEGORY_SQL = CLEANED_RETAIL_LINES_SQL + """
SELECT sub_category, CAST(SUM(amount) AS DECIMAL(20,2)) AS total_revenue FROM lines GROUP BY 1 ORDER BY 2 DESC
"""

SALES_BY_STATE_SQL = CLEANED_RETAIL_LINES_SQL + """
SELECT state, CAST(SUM(amount) AS DECIMAL(20,2)) AS total_sales, COUNT(*) AS total_orders FROM lines GROUP BY 1
"""

MONTHLY_SALES_SQL = CLEANED_RETAIL_LINES_SQL + """
SELECT CAST(year(order_date) AS INT) AS year, CAST(month(order_date) AS INT) AS month,
       CAST(SUM(amount) AS DECIMAL(20,2)) AS total_sales
FROM lines WHERE order_date IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
"""

SEASONAL_SALES_SQL = CLEANED_RETAIL_LINES_SQL + """
SELECT monthname(make_date(2000, month(order_date), 1)) AS month_name, CAST(month(order_date) AS INT) AS month_number,
       CAST(SUM(amount) AS DECIMAL(20,2)) AS total_sales
FROM lines WHERE order_date IS NOT NULL GROUP BY 1, 2 ORDER BY 2
"""

DAILY_SALES_SQL = CLEANED_RETAIL_LINES_SQL + """
SELECT order_date, CAST(NULL AS VARCHAR) AS sub_category, CAST(date_trunc('month', order_date) AS DATE) AS month_start,
       strftime(order_date, '%Y-%m') AS year_month, monthname(order_date) AS month_name,
       CAST(SUM(amount) AS DECIMAL(20,2)) AS total_sales
FROM lines WHERE order_date IS NOT NULL GROUP BY order_date
"""

AVG_SALE_PER_PRODUCT_SQL = CLEANED_RETAIL_LINES_SQL + """
SELECT category, sub_category, CAST(ROUND(AVG(amount), 2) AS DECIMAL(16,2)) AS avg_line_amount
FROM lines WHERE order_date IS NOT NULL GROUP BY 1, 2
"""

TOP_SUBCATEGORIES_BY_QUANTITY_SQL = CLEANED_RETAIL_LINES_SQL + """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY units DESC NULLS LAST, sub_category ASC NULLS LAST) AS INT) AS rank, sub_category, units
FROM (SELECT sub_category, CAST(SUM(quantity) AS BIGINT) AS units FROM lines GROUP BY 1)
ORDER BY rank LIMIT 5
"""

TOP_CUSTOMERS_BY_REVENUE_SQL = CLEANED_RETAIL_LINES_SQL + """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_revenue DESC NULLS LAST, customer_name ASC NULLS LAST) AS INT) AS rank,
       customer_name, total_revenue, order_count
FROM (SELECT customer_name, CAST(SUM(amount) AS DECIMAL(20,2)) AS total_revenue, COUNT(*) AS order_count
      FROM lines GROUP BY 1)
ORDER BY rank LIMIT 10
"""

BEST_MONTH_SQL = CLEANED_RETAIL_LINES_SQL + """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS sales_month, CAST(SUM(amount) AS DECIMAL(20,2)) AS total_sales
FROM lines WHERE order_date IS NOT NULL GROUP BY 1 ORDER BY 2 DESC NULLS LAST, 1 LIMIT 1
"""

TOP_RECURRING_CUSTOMERS_SQL = CLEANED_RETAIL_LINES_SQL + """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY order_count DESC, customer_name ASC NULLS LAST) AS INT) AS rank, customer_name, order_count
FROM (SELECT customer_name, COUNT(*) AS order_count FROM lines GROUP BY 1) ORDER BY rank LIMIT 5
"""

TOP_CATEGORIES_BY_REVENUE_SQL = CLEANED_RETAIL_LINES_SQL + """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_revenue DESC NULLS LAST, category ASC NULLS LAST) AS INT) AS rank, category, total_revenue
FROM (SELECT category, CAST(SUM(amount) AS DECIMAL(20,2)) AS total_revenue FROM lines GROUP BY 1) ORDER BY rank LIMIT 5
"""

TOP_SUBCATEGORIES_BY_REVENUE_SQL = CLEANED_RETAIL_LINES_SQL + """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_revenue DESC NULLS LAST, sub_category ASC NULLS LAST) AS INT) AS rank, sub_category, total_revenue
FROM (SELECT sub_category, CAST(SUM(amount) AS DECIMAL(20,2)) AS total_revenue FROM lines GROUP BY 1) ORDER BY rank LIMIT 5
"""

TOP_PAYMENT_MODE_SQL = CLEANED_RETAIL_LINES_SQL + """
SELECT payment_mode, COUNT(*) AS usage_count FROM lines GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS LAST LIMIT 1
"""

TOP_CITY_SQL = CLEANED_RETAIL_LINES_SQL + """
SELECT city, CAST(SUM(amount) AS DECIMAL(20,2)) AS total_sales FROM lines GROUP BY 1 ORDER BY 2 DESC NULLS LAST, 1 ASC NULLS LAST LIMIT 1
"""

TOP_SUBCATEGORIES_BY_PROFIT_SQL = CLEANED_RETAIL_LINES_SQL + """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY avg_profit DESC NULLS LAST, sub_category ASC NULLS LAST) AS INT) AS rank, sub_category, avg_profit
FROM (SELECT sub_category, CAST(ROUND(AVG(profit), 2) AS DECIMAL(14,2)) AS avg_profit FROM lines GROUP BY 1) ORDER BY rank LIMIT 10
"""

REPEAT_CUSTOMER_RANKING_SQL = CLEANED_RETAIL_LINES_SQL + """
SELECT customer_name, order_count, CAST(RANK() OVER (ORDER BY order_count DESC) AS INT) AS order_rank
FROM (SELECT customer_name, COUNT(*) AS order_count FROM lines GROUP BY 1)
"""

TOP_REPEAT_CUSTOMERS_SQL = CLEANED_RETAIL_LINES_SQL + """
SELECT customer_name, order_count FROM (SELECT customer_name, COUNT(*) AS order_count FROM lines GROUP BY 1)
WHERE order_count = (SELECT MAX(order_count) FROM (SELECT COUNT(*) AS order_count FROM lines GROUP BY customer_name))
"""

CITY_REVENUE_PARETO_SQL = CLEANED_RETAIL_LINES_SQL + """
, rev AS (SELECT city, CAST(SUM(amount) AS DECIMAL(20,2)) AS revenue FROM lines GROUP BY 1),
cum AS (SELECT city, revenue, SUM(revenue) OVER (ORDER BY revenue DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c,
               SUM(revenue) OVER () AS t FROM rev)
SELECT city, revenue, CAST(ROUND(revenue * 100 / t, 2) AS DOUBLE) AS revenue_pct,
       CAST(ROUND(c * 100 / t, 2) AS DOUBLE) AS cumulative_pct
FROM cum WHERE c / t <= 0.80
"""

CITIES_ABOVE_PERCENTILE_SQL = CLEANED_RETAIL_LINES_SQL + """
, rev AS (SELECT city, CAST(SUM(amount) AS DECIMAL(20,2)) AS revenue FROM lines GROUP BY 1)
SELECT city, revenue FROM rev
WHERE CAST(revenue AS DOUBLE) > (SELECT quantile_cont(CAST(revenue AS DOUBLE), 0.95) FROM rev)
"""

TOP_CITY_REVENUE_SHARE_SQL = CLEANED_RETAIL_LINES_SQL + """
, rev AS (SELECT city, CAST(SUM(amount) AS DECIMAL(20,2)) AS revenue FROM lines GROUP BY 1)
SELECT city, revenue, CAST(ROUND(revenue * 100 / (SELECT SUM(revenue) FROM rev), 2) AS DOUBLE) AS revenue_pct FROM rev
WHERE CAST(revenue AS DOUBLE) > (SELECT quantile_cont(CAST(revenue AS DOUBLE), 0.95) FROM rev)
"""

CUSTOMER_NAME_SPLIT_SQL = f"""
WITH n AS (SELECT DISTINCT regexp_replace(customer_name, '^{_WS}+|{_WS}+$', '', 'g') AS customer_name
           FROM retail_lines WHERE customer_name IS NOT NULL)
SELECT customer_name, split_part(customer_name, ' ', 1) AS first_name,
       CASE WHEN strpos(customer_name, ' ') > 0 THEN substr(customer_name, strpos(customer_name, ' ') + 1) END AS last_name
FROM n
"""

LOCATION_CUMULATIVE_REVENUE_SQL = CLEANED_RETAIL_LINES_SQL + """
, rev AS (SELECT city, state, CAST(SUM(amount) AS DECIMAL(20,2)) AS revenue FROM lines GROUP BY 1, 2),
cum AS (SELECT city, state, revenue, SUM(revenue) OVER (ORDER BY revenue DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c,
               SUM(revenue) OVER () AS t FROM rev)
SELECT city, state, revenue, CAST(ROUND(revenue * 100 / t, 2) AS DOUBLE) AS revenue_pct,
       CAST(ROUND(c * 100 / t, 2) AS DOUBLE) AS cumulative_pct
FROM cum
"""

LOCATION_REVENUE_ABOVE_PERCENTILE_SQL = CLEANED_RETAIL_LINES_SQL + """
, rev AS (SELECT city, state, CAST(SUM(amount) AS DECIMAL(20,2)) AS revenue FROM lines GROUP BY 1, 2)
SELECT city, state, revenue FROM rev
WHERE CAST(revenue AS DOUBLE) > (SELECT quantile_cont(CAST(revenue AS DOUBLE), 0.95) FROM rev)
"""

REPEAT_CUSTOMER_LEADERS_SQL = CLEANED_RETAIL_LINES_SQL + """
, c AS (SELECT customer_name, COUNT(*) AS order_count, CAST(SUM(amount) AS DECIMAL(20,2)) AS total_spent,
               CAST(SUM(profit) AS DECIMAL(20,2)) AS total_profit FROM lines GROUP BY 1)
SELECT customer_name, order_count, total_spent, total_profit, CAST(RANK() OVER (ORDER BY order_count DESC) AS INT) AS order_rank
FROM c ORDER BY order_rank, total_spent DESC NULLS LAST, total_profit DESC NULLS LAST, customer_name ASC NULLS LAST LIMIT 10
"""

TOP_CUSTOMERS_BY_SPEND_SQL = CLEANED_RETAIL_LINES_SQL + """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_spent DESC NULLS LAST, customer_name ASC NULLS LAST) AS INT) AS rank,
       customer_name, total_spent, order_count
FROM (SELECT customer_name, CAST(SUM(amount) AS DECIMAL(20,2)) AS total_spent, COUNT(*) AS order_count FROM lines GROUP BY 1)
ORDER BY rank LIMIT 5
"""
