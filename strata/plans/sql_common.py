"""Shared fragments of the reference SQL (DuckDB dialect) used by the tests.

The fragments restate the cleaning rules of the jobs: Unicode whitespace
trimming and mixed-format date parsing.
"""

# Whitespace trimmed by the cleaning: ASCII controls, separators, NEL and
# Unicode category Z.
WS = r"[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]"

# Date formats tried in order: ISO with an optional time, month-first with
# slashes, day-first with dashes, long English month name.
DATE_FORMATS = ("%Y-%m-%d", "%Y-%m-%d %H:%M:%S", "%Y-%m-%d %H:%M", "%Y-%m-%dT%H:%M:%S",
                "%m/%d/%Y", "%d-%m-%Y", "%B %d, %Y")


def trim_sql(col: str) -> str:
    return f"regexp_replace({col}, '^{WS}+|{WS}+$', '', 'g')"


def date_sql(col: str, formats=DATE_FORMATS) -> str:
    tries = ", ".join(f"try_strptime(trim({col}), '{f}')" for f in formats)
    return f"CAST(COALESCE({tries}) AS DATE)"


def calendar_sql(d: str) -> str:
    """Calendar attributes of date expression ``d``."""
    return (f"CAST(day({d}) AS INT) AS day, CAST(month({d}) AS INT) AS month, CAST(year({d}) AS INT) AS year, "
            f"CAST(quarter({d}) AS INT) AS quarter, CAST(weekofyear({d}) AS INT) AS iso_week, "
            f"dayname({d}) AS day_name, monthname({d}) AS month_name, "
            f"dayofweek({d}) IN (0, 6) AS is_weekend, last_day({d}) = {d} AS is_month_end")
