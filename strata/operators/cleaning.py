"""Cleaning operators: names, duplicates, fills, imputation, outliers, types.

Every operator is ``DataFrame -> DataFrame`` (or returns a small report next to
it). Statistics that drive a rewrite (means, medians, quartiles, parse counts)
are computed in one aggregate and joined back as a one-row broadcast, so the
data never passes through the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.dates import parse_date, parse_timestamp
from strata.functions.text import clean_text, snake_case, trim_ws
from strata.operators.joins import attach_scalars

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def normalize_names(df: DataFrame) -> DataFrame:
    """Rename every column to snake_case; fail if two names collide."""
    names = [snake_case(c) for c in df.columns]
    dupes = {n for n in names if names.count(n) > 1}
    if dupes:
        raise ValueError(f"column names collide after normalisation: {sorted(dupes)}")
    return df.toDF(*names)


def project_columns(df: DataFrame, keep: Sequence[str] | None = None,
                    rename: Mapping[str, str] | None = None, drop: Iterable[str] = ()) -> DataFrame:
    """Select (in the given order), rename and drop columns."""
    out = df.select(*keep) if keep else df
    if rename:
        out = out.withColumnsRenamed(dict(rename))
    drop = [c for c in drop if c in out.columns]
    return out.drop(*drop) if drop else out


def drop_missing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any listed column that exists."""
    present = [c for c in cols if c in df.columns]
    return df.na.drop(how="any", subset=present) if present else df


def dedup_rows(df: DataFrame) -> DataFrame:
    """Drop exact duplicate rows (nulls compare equal); map-side combined."""
    return df.dropDuplicates()


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[tuple[str | Column, bool]],
                  nulls_last: bool = True) -> DataFrame:
    """Keep one whole row per key: the first by ``order``.

    ``order`` is a list of ``(expression, descending)``. Nulls sort last unless
    ``nulls_last`` is false. Implemented as a ``max_by`` aggregate over a
    struct, so hot keys are combined map-side before the shuffle instead of
    landing in one window partition. Rows tying on every order column must be
    interchangeable (the order should end in a unique column).
    """
    rest = [c for c in df.columns if c not in keys]
    names = [expr for expr, desc in order if desc and isinstance(expr, str)]
    ranked = [c for c in dict.fromkeys(names) if c in rest]
    if rest and nulls_last and len(names) == len(order) and len(ranked) == len(rest):
        # The order covers every column, so its highest value is the whole row
        # and need not be shuffled beside it. Within a struct null sorts lowest.
        out = df.groupBy(*keys).agg(F.max(F.struct(*ranked)).alias("_row"))
        return out.select(*[c if c in keys else F.col("_row").getField(c).alias(c) for c in df.columns])
    parts = []
    for i, (expr, desc) in enumerate(order):
        e = F.col(expr) if isinstance(expr, str) else expr
        present = e.isNotNull() if nulls_last else e.isNull()
        if desc:
            parts += [present.alias(f"p{i}"), e.alias(f"v{i}")]
        else:
            dtype = df.select(e).schema.fields[0].dataType
            if not isinstance(dtype, NUMERIC_TYPES + (T.DateType, T.TimestampType, T.TimestampNTZType, T.BooleanType)):
                raise ValueError("ascending order columns must be numeric, boolean or temporal")
            if isinstance(dtype, (T.DateType,)):
                neg = -F.unix_date(e)
            elif isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
                neg = -F.unix_micros(e.cast("timestamp"))
            elif isinstance(dtype, T.BooleanType):
                neg = ~e
            else:
                neg = -e
            parts += [present.alias(f"p{i}"), neg.alias(f"v{i}")]
    ordering = F.struct(*parts)
    picked = F.max_by(F.struct(*[F.col(c) for c in rest]), ordering).alias("_row")
    out = df.groupBy(*keys).agg(picked)
    return out.select(*keys, *[F.col("_row").getField(c).alias(c) for c in rest]).select(*df.columns)


def fill_constants(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Per-column defaults for nulls (strings, numbers, dates, timestamps)."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    exprs = {
        c: F.coalesce(F.col(c), F.lit(v).cast(fields[c]))
        for c, v in values.items()
        if c in fields
    }
    return df.withColumns(exprs)


def fill_by_rule(df: DataFrame, by_type: Mapping[str, object] | None = None,
                 by_name: Mapping[str, object] | None = None) -> DataFrame:
    """Defaults chosen by a name fragment first, then by type.

    ``by_type`` keys are 'string', 'double', 'long', ... (Spark simple type
    names); ``by_name`` keys are lower-case fragments of column names.
    """
    by_type = dict(by_type or {})
    by_name = dict(by_name or {})
    exprs = {}
    for f in df.schema.fields:
        value = None
        for frag, v in by_name.items():
            if frag in f.name.lower():
                value = v
                break
        if value is None:
            value = by_type.get(f.dataType.simpleString())
        if value is not None:
            exprs[f.name] = F.coalesce(F.col(f.name), F.lit(value).cast(f.dataType))
    return df.withColumns(exprs) if exprs else df


def impute_mean(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Fill numeric nulls with the column mean (one aggregate, broadcast back)."""
    cols = list(cols) if cols is not None else numeric_columns(df)
    if not cols:
        return df
    stats = df.agg(*[F.avg(c).alias(f"_mean_{i}") for i, c in enumerate(cols)])
    joined = attach_scalars(df, stats)
    fields = {f.name: f.dataType for f in df.schema.fields}
    out = joined.withColumns({
        c: F.coalesce(F.col(c).cast("double"), F.col(f"_mean_{i}")).cast(
            "double" if not isinstance(fields[c], (T.FloatType, T.DoubleType)) else fields[c])
        for i, c in enumerate(cols)
    })
    return out.drop(*[f"_mean_{i}" for i in range(len(cols))])


def standardize_text(df: DataFrame, cols: Sequence[str] | None = None, exclude: Iterable[str] = ()) -> DataFrame:
    """Trim all whitespace and lower-case text columns, except ``exclude``."""
    exclude = set(exclude)
    cols = [c for c in (cols if cols is not None else string_columns(df)) if c not in exclude]
    return df.withColumns({c: clean_text(c) for c in cols}) if cols else df


def trim_text(df: DataFrame, cols: Sequence[str] | None = None, exclude: Iterable[str] = ()) -> DataFrame:
    """Trim all whitespace of text columns, case kept."""
    exclude = set(exclude)
    cols = [c for c in (cols if cols is not None else string_columns(df)) if c not in exclude]
    return df.withColumns({c: trim_ws(c) for c in cols}) if cols else df


def parse_date_columns(df: DataFrame, cols: Sequence[str], formats: Sequence[str] | None = None) -> DataFrame:
    """Parse mixed-format date text columns to dates (bad values null)."""
    kw = {} if formats is None else {"formats": formats}
    present = [c for c in cols if c in df.columns]
    return df.withColumns({c: parse_date(c, **kw) for c in present}) if present else df


def int_key(c: str | Column) -> Column:
    """Numeric id text to a long: '123' and '123.0' give 123, other text null."""
    e = F.col(c) if isinstance(c, str) else c
    t = trim_ws(e.cast("string"))
    return F.when(t.rlike(r"^[+-]?[0-9]+(\.0+)?$"), F.regexp_replace(t, r"\.0+$", "").try_cast("long"))


def coerce_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Numeric key columns become nullable longs; fractional keys become null."""
    return df.withColumns({k: int_key(k) for k in keys if k in df.columns})


def cap_outliers(df: DataFrame, cols: Sequence[str], k: float = 1.5) -> tuple[DataFrame, DataFrame]:
    """Clip numeric columns to [Q1 - k*IQR, Q3 + k*IQR]; remove no rows.

    Quartiles are exact and linearly interpolated over non-null values,
    computed by ``strata.operators.stats.exact_percentiles`` (which never
    gathers a column's values in one task); the two numbers per column are
    the only data read back, and the clipping uses them as literals. Returns
    the clipped rows and a report ``(column_name, q1, q3, lower, upper,
    clipped_count)``. Nulls stay null.
    """
    from strata.operators.stats import exact_percentiles

    spark = df.sparkSession
    schema = "column_name string, q1 double, q3 double, lower double, upper double"
    if not cols:
        return df, spark.createDataFrame([], schema + ", clipped_count bigint")
    found = {(r["column_name"], r["p"]): r["value"] for r in exact_percentiles(df, cols, [0.25, 0.75]).collect()}
    rows = []
    for c in cols:
        q1, q3 = found.get((c, 0.25)), found.get((c, 0.75))
        lo = q1 - k * (q3 - q1) if q1 is not None else None
        hi = q3 + k * (q3 - q1) if q1 is not None else None
        rows.append((c, q1, q3, lo, hi))
    clipped = df
    flags = []
    for c, _, _, lo, hi in rows:
        v = F.col(f"`{c}`").cast("double")
        if lo is None:
            clipped = clipped.withColumn(c, v)
            flags.append(F.lit(0).cast("long").alias(c))
            continue
        clipped = clipped.withColumn(c, F.when(v < lo, F.lit(lo)).when(v > hi, F.lit(hi)).otherwise(v))
        flags.append(F.count_if((v < lo) | (v > hi)).alias(c))
    counts = df.agg(*flags)
    bounds = spark.createDataFrame(rows, schema)
    counted = counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("clipped_count")) for c in cols
    ])).alias("r")).select("r.*")
    return clipped, bounds.join(counted, "column_name")


# Date formats a text column must fully parse by to be inferred as a timestamp.
INFER_FORMATS = ("yyyy-MM-dd", "M/d/yyyy", "dd-MM-yyyy")


def infer_types(df: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """A text column becomes a timestamp if every non-null value parses by
    the date formats, else a double if every non-null value parses once '$'
    and ',' are removed, else stays text. One aggregate of failure counts (one
    number per column) decides; then the columns are cast."""
    text = string_columns(df)
    if not text:
        return df, {}
    checks = []
    for i, c in enumerate(text):
        v = F.col(f"`{c}`")
        ts_bad = F.count_if(v.isNotNull() & parse_timestamp(v, INFER_FORMATS).isNull())
        num_bad = F.count_if(v.isNotNull() & F.regexp_replace(v, r"[$,]", "").try_cast("double").isNull())
        checks += [ts_bad.alias(f"t{i}"), num_bad.alias(f"n{i}")]
    row = df.agg(*checks).collect()[0]
    kinds = {}
    exprs = {}
    for i, c in enumerate(text):
        if row[f"t{i}"] == 0:
            kinds[c] = "timestamp"
            exprs[c] = parse_timestamp(F.col(f"`{c}`"), INFER_FORMATS)
        elif row[f"n{i}"] == 0:
            kinds[c] = "double"
            exprs[c] = F.regexp_replace(F.col(f"`{c}`"), r"[$,]", "").try_cast("double")
    return (df.withColumns(exprs) if exprs else df), kinds


def impute_median_mode(df: DataFrame) -> DataFrame:
    """Numeric nulls take the exact median, text nulls the most frequent value
    (the lowest value wins a tie). Both come from distributed aggregates
    (``strata.operators.stats``); one value per column is read back and used
    as a literal fill."""
    from strata.operators.stats import exact_percentiles, modes

    nums = numeric_columns(df)
    texts = string_columns(df)
    medians = {r["column_name"]: r["value"] for r in exact_percentiles(df, nums, [0.5]).collect()} if nums else {}
    common = {r["column_name"]: r["value"] for r in modes(df, texts).collect()} if texts else {}
    exprs = {c: F.coalesce(F.col(f"`{c}`").cast("double"), F.lit(medians.get(c)).cast("double")) for c in nums}
    exprs.update({c: F.coalesce(F.col(f"`{c}`"), F.lit(common.get(c)).cast("string")) for c in texts})
    return df.withColumns(exprs) if exprs else df


# Readings of an ambiguous date column: day-first and month-first forms,
# plus the unambiguous ISO and long English forms.
DAY_FIRST = ("d/M/yyyy", "d-M-yyyy", "yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd HH:mm",
             "yyyy-MM-dd'T'HH:mm:ss", "MMMM d, yyyy")
MONTH_FIRST = ("M/d/yyyy", "M-d-yyyy", "yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd HH:mm",
               "yyyy-MM-dd'T'HH:mm:ss", "MMMM d, yyyy")


def choose_date_order(df: DataFrame, col: str) -> DataFrame:
    """Read ``col`` day-first or month-first, whichever parses more non-null
    values (repeats included; day-first wins a tie), and parse it that way.

    The two parse counts come from one aggregate joined back as a one-row
    broadcast; the data never reaches the driver.
    """
    v = trim_ws(col)
    day = F.to_date(parse_timestamp(v, DAY_FIRST))
    month = F.to_date(parse_timestamp(v, MONTH_FIRST))
    counts = df.agg(F.count(day).alias("_day"), F.count(month).alias("_month"))
    reading = F.when(F.col("_day") >= F.col("_month"), "day_first").otherwise("month_first")
    texts = df.select(v.alias("_text")).where(F.col("_text").isNotNull()).distinct()
    out = attach_scalars(texts, counts).withColumn("reading", reading)
    parsed = F.when(F.col("reading") == "day_first", F.to_date(parse_timestamp("_text", DAY_FIRST))).otherwise(
        F.to_date(parse_timestamp("_text", MONTH_FIRST)))
    return out.select(F.col("_text").alias(f"{col}_text"), "reading", parsed.alias(col))
