"""Bank accounts and loans: from one wide extract to a keyed warehouse.

The wide extract (one row per transaction, joined to its customer, account and
loan) is cleaned, split into customer, account, loan and transaction entities,
keyed, loaded parents first and checked. Reports read the entities.

Entity rule: where one id carries differing attributes, the row with the
latest transaction date wins, then the highest transaction id (nulls last).
It is a ``max_by`` aggregate, so busy accounts are combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.dates import date_id
from strata.functions.text import clean_email, clean_phone, clean_text, split_compound, split_first_space, trim_ws
from strata.operators.cleaning import first_per_key, normalize_names, parse_date_columns, trim_text
from strata.operators.joins import attach_scalars
from strata.operators.merge import delete_cascade, load_with_rejects, merge_changes, merge_keyed, upsert
from strata.operators.modeling import build_bridge, dense_calendar, observed_calendar
from strata.operators.quality import check_report, enforce_gate, reconcile_counts
from strata.operators.warehouse import load_warehouse
from strata.session import stage, work_path
from strata.sources.sinks import observed, read_written, write_counted, write_partitioned, write_table, write_tables
from strata.sources.tables import read_table
from strata.sources.versions import TableSet
from strata.plans.sql_common import WS, calendar_sql, date_sql, trim_sql

DATE_COLUMNS = ["transaction_date", "opening_date", "start_date", "end_date"]
LATEST = [("transaction_date", True), ("transaction_id", True)]

ENTITY_COLUMNS = {
    "customer": ["customer_id", "full_name", "email", "phone", "country"],
    "account": ["account_id", "customer_id", "account_type", "balance", "opening_date"],
    "loan": ["loan_id", "customer_id", "loan_amount", "loan_type", "start_date", "end_date", "interest_rate"],
    "transaction": ["transaction_id", "transaction_type", "amount", "transaction_date", "account_id", "customer_id"],
}
ENTITY_KEYS = {"customer": "customer_id", "account": "account_id", "loan": "loan_id", "transaction": "transaction_id"}


def clean_extract(raw: DataFrame, dedup_first: bool = True) -> DataFrame:
    """snake_case names, exact repeats dropped, dates parsed to days, text
    trimmed of all whitespace (case kept). ``dedup_first=False`` drops repeats
    after parsing and trimming instead."""
    df = normalize_names(raw)
    if dedup_first:
        df = df.dropDuplicates()
    df = trim_text(parse_date_columns(df, DATE_COLUMNS))
    return df if dedup_first else df.dropDuplicates()


def cleaned(spark: SparkSession, data_dir: str, dedup_first: bool = True) -> DataFrame:
    return clean_extract(read_table(spark, data_dir, "bank_records"), dedup_first)


def entity(clean: DataFrame, name: str) -> DataFrame:
    """One row per id of entity ``name`` (non-null ids), latest row winning."""
    key = ENTITY_KEYS[name]
    cols = ENTITY_COLUMNS[name]
    src = clean.where(F.col(key).isNotNull()).select(*cols, *[c for c in ("transaction_id", "transaction_date") if c not in cols])
    picked = first_per_key(src, [key], LATEST)
    return picked.select(*cols)


def entities(clean: DataFrame) -> dict[str, DataFrame]:
    """Parents first: customer, account, loan, transaction."""
    return {name: entity(clean, name) for name in ("customer", "account", "loan", "transaction")}


def _transactions_with_accounts(clean: DataFrame) -> DataFrame:
    """Transactions with their account's type and their customer's country."""
    tx = entity(clean, "transaction")
    acc = entity(clean, "account").select("account_id", "account_type")
    cust = entity(clean, "customer").select("customer_id", "country")
    return tx.join(acc, "account_id", "left").join(cust, "customer_id", "left")


# Warehouse load -----------------------------------------------------------

def warehouse_specification(calendar: str = "dim_date") -> dict:
    """The bank warehouse as data (see ``operators.warehouse``): entities, a
    dimension for each, a calendar, transaction and loan facts, and a summary."""
    rules = [{"table": name, "kind": "primary_key", "column": key} for name, key in ENTITY_KEYS.items()]
    rules += [{"table": f"dim_{name}", "kind": "primary_key", "column": f"{name}_sk"} for name in ENTITY_KEYS]
    rules += [{"table": name, "kind": "foreign_key", "column": "customer_id", "parent": "customer"} for name in ("account", "loan", "transaction")]
    rules += [{"table": "transaction", "kind": "foreign_key", "column": "account_id", "parent": "account"}, {"table": calendar, "kind": "primary_key", "column": "date_id"}]
    dates = {"fact_transaction": {"transactiondate_id": "transaction_date", "openingdate_id": "opening_date"},
             "fact_loan": {"startdate_id": "start_date", "enddate_id": "end_date"}}
    rules += [{"table": fact, "kind": "foreign_key", "column": column, "parent": calendar} for fact, columns in dates.items() for column in columns]
    return {
        "table": "bank_records",
        "clean": {"dates": DATE_COLUMNS},
        "entities": {name: {"columns": ENTITY_COLUMNS[name], "key": key, "latest": ["transaction_date", "transaction_id"]} for name, key in ENTITY_KEYS.items()},
        "calendar": {calendar: DATE_COLUMNS},
        "dimensions": {f"dim_{name}": {"entity": name, "key": f"{name}_sk"} for name in ENTITY_KEYS},
        "facts": {
            "fact_transaction": {"entity": "transaction", "borrow": {"opening_date": "account"}, "dimensions": ["dim_transaction", "dim_account", "dim_customer"],
                                 "dates": dates["fact_transaction"], "columns": ["transaction_id", "amount"]},
            "fact_loan": {"entity": "loan", "dimensions": ["dim_loan", "dim_customer"], "dates": dates["fact_loan"], "columns": ["loan_id", "loan_amount"],
                          "compute": {"interest": "cast(round(loan_amount * interest_rate / 100, 2) as decimal(20,2))"}},
        },
        "constraints": rules,
        "summaries": {"transaction_type_totals": {"of": "transaction", "by": ["transaction_type"], "measures": {"transactions": "count(*)", "total_amount": "sum(amount)"}}},
    }


def stored_warehouse(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> dict[str, DataFrame]:
    """Load the extract into the warehouse at ``out_dir`` and read its tables."""
    root = out_dir or work_path(spark, "bank_warehouse")
    version = load_warehouse(read_table(spark, data_dir, "bank_records"), warehouse_specification(), root)
    return TableSet(spark, root).read(version)


def bank_warehouse_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the bank warehouse, parents first; return the transaction fact
    joined back to its natural keys, account type, country and date key.

    Another load into the same ``out_dir`` keeps all surrogate keys. Each load
    publishes all tables at once, the status of its stages among them.
    """
    t = stored_warehouse(spark, data_dir, out_dir)
    fact = t["fact_transaction"].select("transaction_id", "customer_sk", "account_sk", F.col("transactiondate_id").alias("date_id"))
    acc = t["account"].select("account_id", "account_type")
    cust = t["customer"].select("customer_id", "country")
    out = t["transaction"].join(fact, "transaction_id", "left").join(acc, "account_id", "left").join(cust, "customer_id", "left")
    return out.select("transaction_id", "transaction_type", "amount", "transaction_date", "customer_id", "account_id",
                      "account_type", "country", "customer_sk", "account_sk", "date_id")


def account_customer_bridge(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Distinct (customer_id, account_id, loan_id) with their surrogate keys
    from the dimensions stored at ``warehouse_dir``, which are made first if
    nothing is published there; loan_sk is null without a loan."""
    wh = TableSet(spark, warehouse_dir).read() if warehouse_dir else {}
    if not wh:
        # The dimensions alone get the same keys as in a whole load.
        spec, root = warehouse_specification(), work_path(spark, "bank_dimensions")
        spec = {part: spec[part] for part in ("table", "clean", "entities", "dimensions")}
        wh = TableSet(spark, root).read(load_warehouse(read_table(spark, data_dir, "bank_records"), spec, root))
    ids = read_table(spark, data_dir, "bank_records").select(*[F.col(c).alias(n) for c, n in (("CustomerID", "customer_id"), ("AccountID", "account_id"), ("LoanID", "loan_id"))])
    return build_bridge(ids, [(wh[f"dim_{name}"], f"{name}_id", f"{name}_sk") for name in ("customer", "account", "loan")])


# Incremental load -----------------------------------------------------------

def load_delivery(store: TableSet, delivery: DataFrame, name: int) -> None:
    """Merge one delivery of cleaned rows into the stored entities and publish
    them, the transaction fact and the counts of changes together. A delivery
    that is already published is skipped."""
    history = store.versions()
    if any(v.notes["delivery"] == name for v in history):
        return
    before = store.latest()
    stored = store.read(before)
    counts = {kind: F.count_if(F.col("_change") == kind) for kind in ("inserted", "updated", "unchanged")}
    merged = {table: observed(merge_keyed(stored.get(table), entity(delivery, table), key, f"{table}_sk"), **counts, last_key=F.max(f"{table}_sk")) for table, key in ENTITY_KEYS.items()}
    # What changed is noted, not stored.
    paths = store.write({table: df.drop("_change") for table, (df, _) in merged.items()})
    tables = {table: read_written(delivery.sparkSession, path) for table, path in paths.items()}
    fact = tables["transaction"].select("transaction_sk", "account_id", "customer_id", date_id("transaction_date").alias("date_id"), "amount")
    for parent in ("account", "customer"):
        fact = fact.join(tables[parent].select(f"{parent}_id", f"{parent}_sk"), f"{parent}_id", "left")
    paths |= store.write({"fact_transaction": fact.drop("account_id", "customer_id")})
    changes = {table: {kind: seen.get.get(kind) or 0 for kind in (*counts, "last_key")} for table, (_, seen) in merged.items()}
    store.publish(paths, {"delivery": name, "changes": changes}, before)


def bank_incremental_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the extract year by year, rows without a date first, and report
    what each delivery changed in every table. A load that was stopped resumes
    with the first delivery not yet published at ``out_dir``."""
    year = F.coalesce(F.year("transaction_date"), F.lit(0)).alias("load_year")
    parts = write_partitioned(cleaned(spark, data_dir).select("*", year), work_path(spark, "bank_deliveries"), "load_year")
    rows = read_written(spark, parts)
    store = TableSet(spark, out_dir or work_path(spark, "bank_history"))
    for name in sorted(r.load_year for r in rows.select("load_year").distinct().collect()):
        load_delivery(store, rows.where(F.col("load_year") == name).drop("load_year"), name)
    lines = [(v.notes["delivery"], table, *[c[k] for k in ("inserted", "updated", "unchanged", "last_key")]) for v in store.versions() for table, c in v.notes["changes"].items()]
    return spark.createDataFrame(lines, "load_year int, table_name string, inserted long, updated long, unchanged long, last_key long")


# Checks ---------------------------------------------------------------------

def constraint_violations(clean: DataFrame) -> DataFrame:
    """Violations of the keys and required values a database would enforce."""
    tx_counts = clean.groupBy("transaction_id").count()
    acc_owners = clean.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(
        F.count_distinct("customer_id").alias("n"))
    loan_owners = clean.where(F.col("loan_id").isNotNull()).groupBy("loan_id").agg(
        F.count_distinct("customer_id").alias("n"))
    nulls = clean.agg(*[F.count_if(F.col(c).isNull()).alias(c)
                        for c in ("transaction_id", "customer_id", "account_id", "amount", "transaction_date")])
    parts = [
        tx_counts.where(F.col("transaction_id").isNotNull() & (F.col("count") > 1)).agg(F.count(F.lit(1)).alias("v"))
        .select(F.lit("unique").alias("constraint_name"), F.lit("transaction_id").alias("column_name"), "v"),
        acc_owners.agg(F.count_if(F.col("n") > 1).alias("v"))
        .select(F.lit("one_customer").alias("constraint_name"), F.lit("account_id").alias("column_name"), "v"),
        loan_owners.agg(F.count_if(F.col("n") > 1).alias("v"))
        .select(F.lit("one_customer").alias("constraint_name"), F.lit("loan_id").alias("column_name"), "v"),
        nulls.select(F.explode(F.array(*[
            F.struct(F.lit("not_null").alias("constraint_name"), F.lit(c).alias("column_name"), F.col(c).alias("v"))
            for c in ("transaction_id", "customer_id", "account_id", "amount", "transaction_date")
        ])).alias("r")).select("r.*"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("constraint_name", "column_name", F.col("v").cast("long").alias("violations"),
                      (F.col("v") == 0).alias("passed"))


def bank_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (constraint, column) with its violation count."""
    return constraint_violations(cleaned(spark, data_dir))


def bank_row_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the source beside each built table."""
    raw = read_table(spark, data_dir, "bank_records")
    clean = cleaned(spark, data_dir)
    return reconcile_counts([
        ("source", raw),
        ("source_distinct", clean),
        ("customer", clean.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()),
        ("account", clean.select("account_id").where(F.col("account_id").isNotNull()).distinct()),
        ("loan", clean.select("loan_id").where(F.col("loan_id").isNotNull()).distinct()),
        ("fact_transaction", clean.select("transaction_id").distinct()),
        ("fact_loan", clean.select("loan_id").where(F.col("loan_id").isNotNull()).distinct()),
    ])


def bank_quality_gate(spark: SparkSession, data_dir: str, staging_dir: str | None = None) -> DataFrame:
    """Load the warehouse into a staging folder and check it before
    publishing: tables present, required keys not null, no orphan keys, and
    source-to-fact row counts. Raises if a check fails."""
    wh = stored_warehouse(spark, data_dir, staging_dir)
    clean = stage(cleaned(spark, data_dir).select("transaction_id", "loan_id"))
    expected = ["dim_customer", "dim_account", "dim_loan", "dim_date", "fact_transaction", "fact_loan"]
    facts = {
        "fact_transaction": {"required": ["transaction_id", "account_sk", "customer_sk"],
                             "keys": [("account_sk", "dim_account"), ("customer_sk", "dim_customer")]},
        "fact_loan": {"required": ["loan_sk", "customer_sk"],
                      "keys": [("loan_sk", "dim_loan"), ("customer_sk", "dim_customer")]},
    }
    counts = [
        ("fact_transaction", clean.select("transaction_id").distinct(), wh["fact_transaction"]),
        ("fact_loan", clean.select("loan_id").where(F.col("loan_id").isNotNull()).distinct(), wh["fact_loan"]),
    ]
    return enforce_gate(check_report(wh, expected, facts, counts))


# Keyed loads and row changes ------------------------------------------------

SNAPSHOT_COLUMNS = ["customer_id", "full_name", "email", "phone", "country"]


def customer_snapshot(clean: DataFrame) -> DataFrame:
    """Per customer_id, the latest row's name, email, phone and country."""
    return entity(clean, "customer").select(*SNAPSHOT_COLUMNS)


def _snapshots(spark: SparkSession, data_dir: str, cut: str = "2023-01-01") -> tuple[DataFrame, DataFrame]:
    clean = cleaned(spark, data_dir)
    target = customer_snapshot(clean.where(F.col("transaction_date") < F.to_date(F.lit(cut))))
    source = customer_snapshot(clean)
    return target, source


def customer_merge_changes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the full snapshot into the one before 2023: each source customer
    with action insert, update or unchanged. The changes and the count of each
    action are stored."""
    target, source = _snapshots(spark, data_dir)
    actions = {a: F.count_if(F.col("action") == a) for a in ("insert", "update", "unchanged")}
    return write_counted(merge_changes(target, source, ["customer_id"]), out_dir or work_path(spark, "customer_merge"), "changes", **actions)


def customer_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Next version of the stored customer table after an upsert by key,
    written to a new location and read back."""
    target, source = _snapshots(spark, data_dir)
    path = write_table(upsert(target, source, ["customer_id"]), out_dir or work_path(spark, "customer_v2"))
    return read_written(spark, path)


LOAN_CANDIDATE_COLUMNS = ["loan_id", "customer_id", "loan_amount", "loan_type", "start_date", "end_date", "interest_rate"]


def loan_load_with_rejects(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load loans by key, skipping rows that break a constraint; returns every
    candidate with 'loaded' or its first failing reason. Loaded rows are
    written as ``loan``, the others as ``rejects``, with the counts of every
    status in ``checked_counts``."""
    clean = cleaned(spark, data_dir)
    candidates = clean.where(F.col("loan_id").isNotNull()).select(*LOAN_CANDIDATE_COLUMNS).distinct()
    parents = clean.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    checked = load_with_rejects(candidates, key=["loan_id"], required=["loan_amount", "start_date"],
                                parents=[("customer_id", parents, "customer_id")])
    root = out_dir or work_path(spark, "loan_load")
    statuses = {s: F.count_if(F.col("status") == s) for s in ("loaded", "not_null", "foreign_key", "primary_key")}
    checked = write_counted(checked, root, "checked", **statuses)
    loaded = F.col("status") == "loaded"
    write_tables({"loan": checked.where(loaded).drop("status"), "rejects": checked.where(~loaded)}, root)
    return checked.select("loan_id", "customer_id", "loan_amount", "start_date", "status")


def delete_customer_cascade(spark: SparkSession, data_dir: str, country: str | None = None,
                            out_dir: str | None = None) -> DataFrame:
    """Delete one country's customers with their accounts, loans and
    transactions; write the new table versions and count the changes."""
    clean = stage(cleaned(spark, data_dir))
    ents = {name: stage(df) for name, df in entities(clean).items()}
    if country is None:
        chosen = ents["customer"].agg(F.min("country").alias("country"))
    else:
        chosen = spark.createDataFrame([(country,)], "country string")
    doomed = ents["customer"].join(chosen, "country", "left_semi").select("customer_id")
    fks = {"account": [("customer_id", "customer", "customer_id")],
           "loan": [("customer_id", "customer", "customer_id")],
           "transaction": [("account_id", "account", "account_id"), ("customer_id", "customer", "customer_id")]}
    after, report = delete_cascade(ents, fks, "customer", doomed, ENTITY_KEYS)
    write_tables(after, out_dir or work_path(spark, "bank_after_delete"))
    return report


# Reports --------------------------------------------------------------------

def monthly_summary(clean: DataFrame) -> DataFrame:
    tx = _transactions_with_accounts(clean).where(F.col("transaction_date").isNotNull())
    return tx.groupBy(F.year("transaction_date").alias("year"), F.month("transaction_date").alias("month"),
                      "account_type").agg(
        F.count(F.lit(1)).alias("transaction_count"), F.sum("amount").cast("decimal(25,2)").alias("total_amount"))


def monthly_account_summary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Transaction count and amount per year, month and account type, stored
    as a fully refreshed summary table and read back."""
    path = write_table(monthly_summary(cleaned(spark, data_dir)), out_dir or work_path(spark, "monthly_account_summary"))
    return read_written(spark, path)


def account_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction count and amount per account."""
    tx = _transactions_with_accounts(cleaned(spark, data_dir))
    return tx.groupBy("account_id", "account_type").agg(
        F.count(F.lit(1)).alias("transaction_count"), F.sum("amount").cast("decimal(25,2)").alias("total_amount"))


def account_type_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction count and amount per account type, busiest first."""
    tx = _transactions_with_accounts(cleaned(spark, data_dir))
    out = tx.groupBy("account_type").agg(
        F.count(F.lit(1)).alias("transaction_count"), F.sum("amount").cast("decimal(25,2)").alias("total_amount"))
    return out.orderBy(F.col("transaction_count").desc(), F.col("account_type").asc_nulls_last())


def loans_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct loans per country of the borrowing customer."""
    clean = cleaned(spark, data_dir)
    loans = entity(clean, "loan").select("loan_id", "customer_id")
    cust = entity(clean, "customer").select("customer_id", "country")
    return loans.join(cust, "customer_id", "left").groupBy("country").agg(
        F.count_distinct("loan_id").alias("loan_count"))


def loan_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simple interest per loan: principal times rate over one hundred."""
    loans = entity(cleaned(spark, data_dir), "loan")
    interest = F.round(F.col("loan_amount") * F.col("interest_rate") / F.lit(100), 2).cast("decimal(20,2)")
    return loans.select("loan_id", "customer_id", "loan_amount", "interest_rate", interest.alias("interest"))


def transaction_calendar_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every day between the first and last transaction date, keyed 1..n."""
    return dense_calendar(cleaned(spark, data_dir), "transaction_date")


def transaction_calendar_observed(spark: SparkSession, data_dir: str, holidays: DataFrame | None = None) -> DataFrame:
    """Calendar of the dates seen in any date column, keyed yyyyMMdd."""
    return observed_calendar(cleaned(spark, data_dir), DATE_COLUMNS, holidays)


# Column-level cleaning ------------------------------------------------------

def compound_name_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trimmed full names split on whitespace into two parts, extra
    tokens joining the first."""
    names = read_table(spark, data_dir, "bank_records", ["FullName"]).select(
        trim_ws("FullName").alias("full_name")).where(F.col("full_name").isNotNull()).distinct()
    p1, p2 = split_compound("full_name", 2)
    return names.select("full_name", p1.alias("part_1"), p2.alias("part_2"))


def contact_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row's email trimmed and lower-cased and phone reduced to digits and '+'."""
    raw = read_table(spark, data_dir, "bank_records", ["TransactionID", "CustomerID", "Email", "Phone"])
    return raw.select(F.col("TransactionID").alias("transaction_id"), F.col("CustomerID").alias("customer_id"),
                      clean_email("Email").alias("email"), clean_phone("Phone").alias("phone"))


def bank_source_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The configured cleaning chain over the wide extract, in order: dates,
    required ids, name split, contacts, text, column names. No deduplication."""
    df = read_table(spark, data_dir, "bank_records")
    df = parse_date_columns(df, ["TransactionDate", "OpeningDate", "StartDate", "EndDate"])
    df = df.na.drop(how="any", subset=["TransactionID", "CustomerID", "AccountID"])
    first, last = split_first_space("FullName")
    df = df.withColumns({"first_name": first, "last_name": last})
    df = df.withColumns({"Email": clean_email("Email"), "Phone": clean_phone("Phone")})
    text = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    df = df.withColumns({c: clean_text(c) for c in text})
    df = normalize_names(df)
    return df.select("transaction_id", "transaction_date", "customer_id", "first_name", "last_name", "email",
                     "phone", "account_id", "account_type", "opening_date", "loan_id")


# History and published summaries ------------------------------------------------

CONTACT = ["email", "phone", "country"]


def contact_versions(clean: DataFrame) -> DataFrame:
    """Every version of a customer's contact details with its validity period.

    Rows first shrink to one per customer and day (combined map-side), so a
    customer's window holds at most the days of the calendar, however busy
    the customer is.
    """
    dated = clean.where(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())
    days = dated.groupBy("customer_id", F.col("transaction_date").alias("valid_from")).agg(*[
        F.max_by(c, F.when(F.col(c).isNotNull(), F.struct("transaction_id", c))).alias(c) for c in CONTACT])
    by_day = Window.partitionBy("customer_id").orderBy("valid_from")
    known = days.select("customer_id", "valid_from", *[F.last(c, ignorenulls=True).over(by_day).alias(c) for c in CONTACT])
    state = F.struct(*CONTACT)
    starts = known.withColumn("_before", F.lag(state).over(by_day)).where(~state.eqNullSafe(F.col("_before")))
    valid_to = F.lead("valid_from").over(by_day)
    return starts.select("customer_id", F.row_number().over(by_day).cast("int").alias("version"), *CONTACT,
                         "valid_from", valid_to.alias("valid_to"), valid_to.isNull().alias("is_current"))


def bank_customer_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the history of all customers' contact details and return it."""
    clean = cleaned(spark, data_dir).withColumns({"email": clean_email("email"), "phone": clean_phone("phone")})
    path = write_table(contact_versions(clean), out_dir or work_path(spark, "customer_history"))
    return read_written(spark, path)


def month_end_balances(rows: DataFrame) -> DataFrame:
    """Each account's balance at every month end, from its first month to the
    latest of all: ``account_id``, ``month_end``, ``balance`` and the date it is
    from. A month without transactions repeats the balance before it.

    Rows first shrink to one per account and month (combined map-side), so an
    account's window holds at most the months of the calendar.
    """
    rows = rows.where(F.col("transaction_date").isNotNull() & F.col("balance").isNotNull())
    last = F.max_by(F.struct("balance", F.col("transaction_date").alias("balance_date")), F.struct("transaction_date", "transaction_id"))
    months = stage(rows.groupBy("account_id", F.last_day("transaction_date").alias("month_end")).agg(last.alias("_last")))
    spans = attach_scalars(months.groupBy("account_id").agg(F.min("month_end").alias("_first")), months.agg(F.max("month_end").alias("_end")))
    calendar = F.explode(F.sequence(F.trunc("_first", "month"), "_end", F.expr("interval 1 month")))
    every = spans.select("account_id", calendar.alias("_month")).select("account_id", F.last_day("_month").alias("month_end"))
    so_far = Window.partitionBy("account_id").orderBy("month_end")
    filled = every.join(months, ["account_id", "month_end"], "left").withColumn("_last", F.last("_last", ignorenulls=True).over(so_far))
    return filled.select("account_id", "month_end", "_last.balance", "_last.balance_date")


def bank_month_end_balances(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the month-end balances of all accounts and return them."""
    raw = read_table(spark, data_dir, "bank_records", ["AccountID", "TransactionID", "TransactionDate", "Balance"])
    rows = parse_date_columns(normalize_names(raw), ["transaction_date"])
    return read_written(spark, write_table(month_end_balances(rows), out_dir or work_path(spark, "month_end_balances")))


def bank_transaction_summary_view(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                  daily: str = "daily_transactions", monthly: str = "monthly_transactions") -> DataFrame:
    """Transaction count and amount per day or month and account type.

    Both summaries are stored and published in the catalog as views named
    ``daily`` and ``monthly``; the rows of both are returned. Months add up
    their days.
    """
    clean = stage(cleaned(spark, data_dir).select("transaction_id", "transaction_date", *ENTITY_COLUMNS["account"],
                                                  "transaction_type", "amount"))
    types = entity(clean, "account").select("account_id", "account_type")
    tx = entity(clean, "transaction").where(F.col("transaction_date").isNotNull()).join(types, "account_id", "left")
    root = (out_dir or work_path(spark, "transaction_summary")).rstrip("/")

    def publish(view: str, rows: DataFrame) -> DataFrame:
        path = write_table(rows, f"{root}/{view}")
        spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM parquet.`{path}`")
        return spark.table(view)

    money = "decimal(25,2)"
    days = publish(daily, tx.groupBy(F.col("transaction_date").alias("period_start"), "account_type").agg(
        F.count(F.lit(1)).alias("transaction_count"), F.sum("amount").cast(money).alias("total_amount")))
    months = publish(monthly, days.groupBy(F.trunc("period_start", "month").alias("period_start"), "account_type").agg(
        F.sum("transaction_count").alias("transaction_count"), F.sum("total_amount").cast(money).alias("total_amount")))
    return days.select(F.lit("daily").alias("grain"), "*").unionByName(months.select(F.lit("monthly").alias("grain"), "*"))


# Reference SQL (DuckDB dialect) over a view ``bank_records`` of the raw table.

def _bank_clean_sql() -> str:
    t, d = trim_sql, date_sql
    return f"""
WITH src AS (SELECT DISTINCT * FROM bank_records),
clean AS (
  SELECT TransactionID AS transaction_id, {t('TransactionType')} AS transaction_type, Amount AS amount,
         {d('TransactionDate')} AS transaction_date, CustomerID AS customer_id, {t('FullName')} AS full_name,
         {t('Email')} AS email, {t('Phone')} AS phone, {t('Country')} AS country, AccountID AS account_id,
         {t('AccountType')} AS account_type, Balance AS balance, {d('OpeningDate')} AS opening_date,
         LoanID AS loan_id, LoanAmount AS loan_amount, {t('LoanType')} AS loan_type,
         {d('StartDate')} AS start_date, {d('EndDate')} AS end_date, InterestRate AS interest_rate
  FROM src),
latest AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY transaction_date DESC NULLS LAST, transaction_id DESC NULLS LAST) AS c_rn,
                     row_number() OVER (PARTITION BY account_id ORDER BY transaction_date DESC NULLS LAST, transaction_id DESC NULLS LAST) AS a_rn,
                     row_number() OVER (PARTITION BY loan_id ORDER BY transaction_date DESC NULLS LAST, transaction_id DESC NULLS LAST) AS l_rn,
                     row_number() OVER (PARTITION BY transaction_id ORDER BY transaction_date DESC NULLS LAST) AS t_rn
           FROM clean),
customers AS (SELECT customer_id, full_name, email, phone, country FROM latest WHERE c_rn = 1 AND customer_id IS NOT NULL),
accounts AS (SELECT account_id, customer_id, account_type FROM latest WHERE a_rn = 1 AND account_id IS NOT NULL),
loans AS (SELECT loan_id, customer_id, loan_amount, interest_rate FROM latest WHERE l_rn = 1 AND loan_id IS NOT NULL),
txs AS (SELECT l.transaction_id, l.amount, l.transaction_date, l.account_id, a.account_type
        FROM latest l LEFT JOIN accounts a USING (account_id) WHERE t_rn = 1)
"""


MONTHLY_ACCOUNT_SUMMARY_SQL = _bank_clean_sql() + """
SELECT CAST(year(transaction_date) AS INT) AS year, CAST(month(transaction_date) AS INT) AS month, account_type,
       COUNT(*) AS transaction_count, CAST(SUM(amount) AS DECIMAL(25,2)) AS total_amount
FROM txs WHERE transaction_date IS NOT NULL GROUP BY 1, 2, 3
"""

ACCOUNT_TOTALS_SQL = _bank_clean_sql() + """
SELECT account_id, account_type, COUNT(*) AS transaction_count, CAST(SUM(amount) AS DECIMAL(25,2)) AS total_amount
FROM txs GROUP BY 1, 2
"""

ACCOUNT_TYPE_TOTALS_SQL = _bank_clean_sql() + """
SELECT account_type, COUNT(*) AS transaction_count, CAST(SUM(amount) AS DECIMAL(25,2)) AS total_amount
FROM txs GROUP BY 1 ORDER BY 2 DESC
"""

LOANS_BY_COUNTRY_SQL = _bank_clean_sql() + """
SELECT c.country, COUNT(DISTINCT l.loan_id) AS loan_count FROM loans l LEFT JOIN customers c USING (customer_id) GROUP BY 1
"""

LOAN_INTEREST_SQL = _bank_clean_sql() + """
SELECT loan_id, customer_id, loan_amount, interest_rate,
       CAST(ROUND(loan_amount * interest_rate / 100, 2) AS DECIMAL(20,2)) AS interest FROM loans
"""

BANK_ROW_RECONCILE_SQL = _bank_clean_sql() + """
SELECT 'source' AS table_name, (SELECT COUNT(*) FROM bank_records) AS row_count
UNION ALL SELECT 'source_distinct', COUNT(*) FROM clean
UNION ALL SELECT 'customer', COUNT(DISTINCT customer_id) FROM clean
UNION ALL SELECT 'account', COUNT(DISTINCT account_id) FROM clean
UNION ALL SELECT 'loan', COUNT(DISTINCT loan_id) FROM clean
UNION ALL SELECT 'fact_transaction', COUNT(*) FROM (SELECT DISTINCT transaction_id FROM clean)
UNION ALL SELECT 'fact_loan', COUNT(DISTINCT loan_id) FROM clean
"""

BANK_CONSTRAINT_CHECK_SQL = _bank_clean_sql() + """
, v AS (
  SELECT 'unique' AS constraint_name, 'transaction_id' AS column_name,
         (SELECT COUNT(*) FROM (SELECT transaction_id FROM clean WHERE transaction_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)) AS violations
  UNION ALL SELECT 'one_customer', 'account_id',
         (SELECT COUNT(*) FROM (SELECT account_id FROM clean WHERE account_id IS NOT NULL GROUP BY 1 HAVING COUNT(DISTINCT customer_id) > 1))
  UNION ALL SELECT 'one_customer', 'loan_id',
         (SELECT COUNT(*) FROM (SELECT loan_id FROM clean WHERE loan_id IS NOT NULL GROUP BY 1 HAVING COUNT(DISTINCT customer_id) > 1))
  UNION ALL SELECT 'not_null', 'transaction_id', (SELECT COUNT(*) FROM clean WHERE transaction_id IS NULL)
  UNION ALL SELECT 'not_null', 'customer_id', (SELECT COUNT(*) FROM clean WHERE customer_id IS NULL)
  UNION ALL SELECT 'not_null', 'account_id', (SELECT COUNT(*) FROM clean WHERE account_id IS NULL)
  UNION ALL SELECT 'not_null', 'amount', (SELECT COUNT(*) FROM clean WHERE amount IS NULL)
  UNION ALL SELECT 'not_null', 'transaction_date', (SELECT COUNT(*) FROM clean WHERE transaction_date IS NULL))
SELECT constraint_name, column_name, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM v
"""

_SNAPSHOTS_SQL = """
, tgt AS (SELECT customer_id, full_name, email, phone, country FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY transaction_date DESC NULLS LAST, transaction_id DESC NULLS LAST) AS rn
    FROM clean WHERE transaction_date < DATE '2023-01-01' AND customer_id IS NOT NULL) WHERE rn = 1),
srcs AS (SELECT * FROM customers)
"""

CUSTOMER_MERGE_CHANGES_SQL = _bank_clean_sql() + _SNAPSHOTS_SQL + """
SELECT s.customer_id, s.full_name, s.email, s.phone, s.country,
       CASE WHEN t.customer_id IS NULL THEN 'insert'
            WHEN s.full_name IS DISTINCT FROM t.full_name OR s.email IS DISTINCT FROM t.email
              OR s.phone IS DISTINCT FROM t.phone OR s.country IS DISTINCT FROM t.country THEN 'update'
            ELSE 'unchanged' END AS action
FROM srcs s LEFT JOIN tgt t USING (customer_id)
"""

CUSTOMER_UPSERT_SQL = _bank_clean_sql() + _SNAPSHOTS_SQL + """
SELECT * FROM srcs UNION ALL SELECT * FROM tgt WHERE customer_id NOT IN (SELECT customer_id FROM srcs)
"""

LOAN_LOAD_WITH_REJECTS_SQL = _bank_clean_sql() + """
, cand AS (SELECT DISTINCT loan_id, customer_id, loan_amount, loan_type, start_date, end_date, interest_rate
           FROM clean WHERE loan_id IS NOT NULL),
parents AS (SELECT DISTINCT customer_id FROM clean WHERE customer_id IS NOT NULL),
dups AS (SELECT loan_id, COUNT(*) AS n FROM cand GROUP BY 1)
SELECT c.loan_id, c.customer_id, c.loan_amount, c.start_date,
       CASE WHEN c.loan_amount IS NULL OR c.start_date IS NULL THEN 'not_null'
            WHEN c.customer_id IS NOT NULL AND c.customer_id NOT IN (SELECT customer_id FROM parents) THEN 'foreign_key'
            WHEN d.n > 1 THEN 'primary_key' ELSE 'loaded' END AS status
FROM cand c JOIN dups d USING (loan_id)
"""

DELETE_CUSTOMER_CASCADE_SQL = _bank_clean_sql() + """
, doomed AS (SELECT customer_id FROM customers WHERE country = (SELECT MIN(country) FROM customers)),
acc_all AS (SELECT account_id, customer_id FROM accounts),
acc_gone AS (SELECT account_id FROM acc_all WHERE customer_id IN (SELECT customer_id FROM doomed)),
loan_gone AS (SELECT loan_id FROM loans WHERE customer_id IN (SELECT customer_id FROM doomed)),
tx_all AS (SELECT transaction_id, account_id, customer_id FROM latest WHERE t_rn = 1),
tx_gone AS (SELECT transaction_id FROM tx_all WHERE account_id IN (SELECT account_id FROM acc_gone) OR customer_id IN (SELECT customer_id FROM doomed)),
r AS (
  SELECT 'customer' AS table_name, (SELECT COUNT(*) FROM customers) AS b, (SELECT COUNT(*) FROM doomed) AS d
  UNION ALL SELECT 'account', (SELECT COUNT(*) FROM acc_all), (SELECT COUNT(*) FROM acc_gone)
  UNION ALL SELECT 'loan', (SELECT COUNT(*) FROM loans), (SELECT COUNT(*) FROM loan_gone)
  UNION ALL SELECT 'transaction', (SELECT COUNT(*) FROM tx_all), (SELECT COUNT(*) FROM tx_gone))
SELECT table_name, CAST(b AS BIGINT) AS rows_before, CAST(d AS BIGINT) AS rows_deleted, CAST(b - d AS BIGINT) AS rows_after FROM r
"""

BANK_MONTH_END_BALANCES_SQL = f"""
WITH r AS (SELECT DISTINCT AccountID AS account_id, TransactionID AS id, {date_sql('TransactionDate')} AS d, Balance AS balance FROM bank_records WHERE Balance IS NOT NULL),
m AS (SELECT * FROM r WHERE d IS NOT NULL),
grid AS (SELECT account_id, last_day(CAST(unnest(generate_series(date_trunc('month', MIN(d)), (SELECT MAX(d) FROM m)::TIMESTAMP, INTERVAL 1 MONTH)) AS DATE)) AS month_end FROM m GROUP BY account_id)
SELECT g.account_id, g.month_end, arg_max(m.balance, (m.d, m.id)) AS balance, MAX(m.d) AS balance_date
FROM grid g JOIN m ON m.account_id = g.account_id AND m.d <= g.month_end GROUP BY ALL
"""

TRANSACTION_CALENDAR_DENSE_SQL = _bank_clean_sql() + f"""
, days AS (SELECT CAST(unnest(generate_series((SELECT MIN(transaction_date) FROM clean), (SELECT MAX(transaction_date) FROM clean), INTERVAL 1 DAY)) AS DATE) AS date)
SELECT CAST(row_number() OVER (ORDER BY date) AS BIGINT) AS date_key, date, {calendar_sql('date')} FROM days
"""

TRANSACTION_CALENDAR_OBSERVED_SQL = _bank_clean_sql() + f"""
, days AS (SELECT DISTINCT d AS date FROM (
    SELECT transaction_date AS d FROM clean UNION ALL SELECT opening_date FROM clean
    UNION ALL SELECT start_date FROM clean UNION ALL SELECT end_date FROM clean) WHERE d IS NOT NULL)
SELECT CAST(strftime(date, '%Y%m%d') AS INT) AS date_id, date, {calendar_sql('date')}, false AS is_holiday FROM days
"""

COMPOUND_NAME_SPLIT_SQL = f"""
WITH n AS (SELECT DISTINCT {trim_sql('FullName')} AS full_name FROM bank_records WHERE FullName IS NOT NULL),
t AS (SELECT full_name, list_filter(regexp_split_to_array(full_name, '{WS}+'), lambda x: x <> '') AS tok FROM n)
SELECT full_name,
       CASE WHEN len(tok) > 2 THEN array_to_string(tok[1:len(tok) - 1], ' ') ELSE coalesce(tok[1], '') END AS part_1,
       CASE WHEN len(tok) > 2 THEN tok[len(tok)] ELSE coalesce(tok[2], '') END AS part_2
FROM t
"""

CONTACT_CLEANING_SQL = f"""
SELECT TransactionID AS transaction_id, CustomerID AS customer_id, lower({trim_sql('Email')}) AS email,
       regexp_replace(Phone, '[^0-9+]', '', 'g') AS phone
FROM bank_records
"""

BANK_SOURCE_CLEAN_SQL = f"""
SELECT TransactionID AS transaction_id, {date_sql('TransactionDate')} AS transaction_date, CustomerID AS customer_id,
       lower({trim_sql("split_part(FullName, ' ', 1)")}) AS first_name,
       lower({trim_sql("CASE WHEN strpos(FullName, ' ') > 0 THEN substr(FullName, strpos(FullName, ' ') + 1) END")}) AS last_name,
       lower({trim_sql('Email')}) AS email, lower({trim_sql("regexp_replace(Phone, '[^0-9+]', '', 'g')")}) AS phone,
       AccountID AS account_id, lower({trim_sql('AccountType')}) AS account_type,
       {date_sql('OpeningDate')} AS opening_date, LoanID AS loan_id
FROM bank_records WHERE TransactionID IS NOT NULL AND CustomerID IS NOT NULL AND AccountID IS NOT NULL
"""

BANK_CUSTOMER_HISTORY_SQL = _bank_clean_sql() + """
, t AS (SELECT customer_id, transaction_date AS day, transaction_id, lower(email) AS email,
               regexp_replace(phone, '[^0-9+]', '', 'g') AS phone, country
        FROM clean WHERE transaction_date IS NOT NULL AND customer_id IS NOT NULL),
k AS (SELECT customer_id, day, last_value(email IGNORE NULLS) OVER w AS email, last_value(phone IGNORE NULLS) OVER w AS phone,
             last_value(country IGNORE NULLS) OVER w AS country,
             row_number() OVER (PARTITION BY customer_id, day ORDER BY transaction_id DESC, email DESC, phone DESC, country DESC) AS from_end
      FROM t WINDOW w AS (PARTITION BY customer_id ORDER BY day, transaction_id, email, phone, country ROWS UNBOUNDED PRECEDING)),
d AS (SELECT *, row(email, phone, country) AS state, lag(row(email, phone, country)) OVER (PARTITION BY customer_id ORDER BY day) AS prev
      FROM k WHERE from_end = 1),
v AS (SELECT * FROM d WHERE prev IS NULL OR state IS DISTINCT FROM prev)
SELECT customer_id, CAST(row_number() OVER w AS INT) AS version, email, phone, country, day AS valid_from,
       lead(day) OVER w AS valid_to, lead(day) OVER w IS NULL AS is_current
FROM v WINDOW w AS (PARTITION BY customer_id ORDER BY day)
"""

BANK_TRANSACTION_SUMMARY_VIEW_SQL = _bank_clean_sql() + """
, p AS (SELECT 'daily' AS grain, transaction_date AS period_start, account_type, amount FROM txs WHERE transaction_date IS NOT NULL
        UNION ALL
        SELECT 'monthly', CAST(date_trunc('month', transaction_date) AS DATE), account_type, amount FROM txs WHERE transaction_date IS NOT NULL)
SELECT grain, period_start, account_type, COUNT(*) AS transaction_count, CAST(SUM(amount) AS DECIMAL(25,2)) AS total_amount
FROM p GROUP BY 1, 2, 3
"""
