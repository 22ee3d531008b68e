"""Jobs that mend the dimensions together with the rentals that refer to them."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlens.functions.measures import date_lit, tidy_key
from starlens.model import CUSTOMERS_SCHEMA, FOREIGN_KEYS, RENTAL_COLUMNS, REQUIRED_COLUMNS, SCHEMAS
from starlens.plans.store import TableStore, run_folder
from starlens.plans.warehouse import DEFAULT_AS_OF, ensure_tables
from starlens.sources.lines import date_parts

log = logging.getLogger("starlens.jobs")


def missing_days(rentals: DataFrame, dates: DataFrame) -> DataFrame:
    """Calendar rows for rental days that ``dates`` lacks, earliest first, with keys counting on from its greatest."""
    days = rentals.select(F.to_date("rental_date").alias("full_date")).filter("full_date IS NOT NULL").distinct()
    lacking = days.join(dates.select("full_date"), "full_date", "left_anti")
    # One row per missing day: ordering them in one task is cheap.
    place = F.row_number().over(Window.orderBy("full_date"))
    last = F.coalesce(dates.agg(F.max("date_id")).scalar(), F.lit(0))
    return lacking.select((place + last).cast("long").alias("date_id"), "full_date", *date_parts(F.col("full_date")))


def repair_rental_date_keys(spark: SparkSession, root: str, *, store: TableStore | None = None) -> DataFrame:
    """Give every rental the smallest calendar key of its rental day, adding days that the calendar lacks.

    Rentals without a rental time keep their key.  Calendar and rentals are
    replaced together, and a rerun changes nothing.
    """
    store = store or TableStore(spark, run_folder(spark, "date-keys"))
    ensure_tables(spark, root, store, "rentals", "dates")
    rentals = store.read("rentals")
    added = store.stage("dates", missing_days(rentals, store.read("dates")), "append")
    dates = spark.read.schema(SCHEMAS["dates"]).parquet(*added.segments)
    keys = dates.filter("full_date IS NOT NULL").groupBy("full_date").agg(F.min("date_id").alias("day_key"))
    keyed = rentals.withColumn("full_date", F.to_date("rental_date")).join(F.broadcast(keys), "full_date", "left")
    changed = keyed.agg(F.count_if(F.col("day_key").isNotNull() & ~F.col("day_key").eqNullSafe(F.col("date_id")))).first()[0]
    repaired = keyed.withColumn("date_id", F.coalesce("day_key", "date_id")).select(*RENTAL_COLUMNS)
    store.commit(store.stage("rentals", repaired, "rewrite"), added if added.new_rows else None)
    log.info("date keys: %d rentals changed, %d days added", changed, added.new_rows)
    return store.read("rentals")


#: Dimensions that get placeholders, by the fact's key.
DESCRIBED = {fk: FOREIGN_KEYS[fk] for fk in ("movie_id", "customer_id", "store_id")}


def undescribed_keys(rentals: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """(table_name, missing_key, rental_count, first_rental) for keys of rentals that their dimension lacks."""
    key = lambda fk, table: F.struct(F.lit(table).alias("table_name"), F.col(fk).alias("missing_key"))
    tagged = rentals.select("rental_date", F.explode(F.array(*[key(fk, table) for fk, (table, _) in DESCRIBED.items()])).alias("k"))
    used = tagged.filter("k.missing_key IS NOT NULL").groupBy("k.table_name", "k.missing_key").agg(
        F.count(F.lit(1)).alias("rental_count"), F.min("rental_date").alias("first_rental")
    )
    known = None
    for table, dim_key in DESCRIBED.values():
        part = dimensions[table].select(F.lit(table).alias("table_name"), F.col(dim_key).alias("missing_key"))
        known = part if known is None else known.union(part)
    return used.join(known, ["table_name", "missing_key"], "left_anti")


def add_missing_dimension_rows(spark: SparkSession, root: str, *, store: TableStore | None = None) -> DataFrame:
    """Add a placeholder for every movie, customer and store that rentals name but no dimension row describes.

    A placeholder has its key, ``Unknown`` in required columns and NULL
    elsewhere.  Existing rows stay as they are.  Returns what was added, so a
    rerun returns nothing.
    """
    store = store or TableStore(spark, run_folder(spark, "placeholders"))
    tables = [table for table, _ in DESCRIBED.values()]
    ensure_tables(spark, root, store, "rentals", *tables)
    store.write("placeholders", undescribed_keys(store.read("rentals"), {t: store.read(t) for t in tables}))
    added = store.read("placeholders")
    staged = []
    for table, dim_key in DESCRIBED.values():
        value = {dim_key: F.col("missing_key")} | {c: F.lit("Unknown") for c in REQUIRED_COLUMNS[table]}
        rows = added.filter(F.col("table_name") == table).select(
            *[value.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in SCHEMAS[table]]
        )
        staged.append(store.stage(table, rows, "append"))
        log.info("placeholders: %d added to %s", staged[-1].new_rows, table)
    store.commit(*[p for p in staged if p.new_rows])
    return added


def customer_accounts(customers: DataFrame) -> DataFrame:
    """One row per account: customers whose emails are equal but for case, surrounding space and Unicode form.

    Each attribute is the first known one by ``customer_id``; ``merged_ids``
    lists the customer ids that the account takes over.
    """
    records = customers.distinct().withColumn("account", F.coalesce(F.concat(F.lit("@"), tidy_key("email")), F.col("customer_id").cast("string")))
    first_known = [
        F.expr(f"min_by({c}, customer_id) FILTER (WHERE {c} IS NOT NULL) AS {c}") for c in CUSTOMERS_SCHEMA.fieldNames() if c not in ("customer_id", "join_date")
    ]
    accounts = records.groupBy("account").agg(
        F.min("customer_id").alias("customer_id"), *first_known, F.min("join_date").alias("join_date"), F.sort_array(F.collect_set("customer_id")).alias("ids")
    )
    return accounts.select(*CUSTOMERS_SCHEMA.fieldNames(), F.expr("slice(ids, 2, greatest(size(ids) - 1, 0))").alias("merged_ids"))


def merge_duplicate_customers(spark: SparkSession, root: str, *, store: TableStore | None = None) -> DataFrame:
    """Merge customers who share an email into one account each, and move their rentals to it.

    Customers and rentals are replaced together; rentals of unknown customers
    stay as they are.  Returns the accounts with the ids that they took over and
    the number of rentals moved.
    """
    store = store or TableStore(spark, run_folder(spark, "accounts"))
    ensure_tables(spark, root, store, "customers", "rentals")
    rentals = store.read("rentals")
    store.write("merged_accounts", customer_accounts(store.read("customers")))
    accounts = store.read("merged_accounts")
    moved = accounts.select(F.explode("merged_ids").alias("old_id"), F.col("customer_id").alias("account_id"))
    # Rentals are counted per customer before they meet the accounts.
    counts = rentals.groupBy(F.col("customer_id").alias("old_id")).agg(F.count(F.lit(1)).alias("n")).join(moved, "old_id")
    counts = counts.groupBy(F.col("account_id").alias("customer_id")).agg(F.sum("n").alias("rentals_moved"))
    report = accounts.join(counts, "customer_id", "left").withColumn("rentals_moved", F.coalesce("rentals_moved", F.lit(0)))
    rekeyed = rentals.join(moved, F.col("customer_id") == F.col("old_id"), "left").withColumn("customer_id", F.coalesce("account_id", "customer_id"))
    store.commit(
        store.stage("merged_accounts", report),
        store.stage("customers", accounts.drop("merged_ids"), "rewrite"),
        store.stage("rentals", rekeyed.select(*RENTAL_COLUMNS), "rewrite"),
    )
    return store.read("merged_accounts")


#: What erasure leaves of a customer's personal data, here and in tables that copy it.
ERASED = {"first_name": "Erased", "last_name": None, "email": None, "city": None, "customer_name": None}


def inactive_customers(customers: DataFrame, rentals: DataFrame, as_of, years: int) -> DataFrame:
    """Ids of customers whose last rental and join date are both more than ``years`` before ``as_of``; at least one must be known."""
    last_rental = rentals.groupBy("customer_id").agg(F.to_date(F.max("rental_date")).alias("last"))
    joined = customers.groupBy("customer_id").agg(F.max("join_date").alias("last"))
    last = joined.union(last_rental).groupBy("customer_id").agg(F.max("last").alias("last"))
    return last.filter(F.col("last") < F.add_months(date_lit(as_of), -12 * years)).select("customer_id")


def erase(df: DataFrame, gone: DataFrame) -> DataFrame:
    """``df`` with the personal data of the customers in ``gone`` erased, and whether a row's was (``erased``)."""
    marked = df.join(gone.withColumn("erased", F.lit(True)), "customer_id", "left").withColumn("erased", F.coalesce("erased", F.lit(False)))
    blank = {c: F.when(F.col("erased"), F.lit(left)).otherwise(F.col(c)) for c, left in ERASED.items() if c in df.columns}
    return marked.withColumns(blank).select(*df.columns, "erased")


def erase_inactive_customers(spark: SparkSession, root: str, *, as_of=DEFAULT_AS_OF, years: int = 2, store: TableStore | None = None) -> DataFrame:
    """Erase names, emails and towns of customers inactive for ``years``, in the customers table and all stored tables that copy them.

    Rentals stay as they are.  All tables change together, and a rerun changes
    nothing.  Files of earlier table versions still hold the old data: the job
    logs their folders (see ``TableStore.superseded``) for whoever may delete
    them, as it deletes no files itself.
    """
    store = store or TableStore(spark, run_folder(spark, "erasure"))
    ensure_tables(spark, root, store, "customers", "rentals")
    store.write("inactive_customers", inactive_customers(store.read("customers"), store.read("rentals"), as_of, years))
    gone = store.read("inactive_customers")
    erased = erase(store.read("customers"), gone)
    staged = [store.stage("customer_erasures", erased), store.stage("customers", erased.drop("erased"), "rewrite")]
    for table, columns in store.tables().items():
        if table not in ("customers", "customer_erasures") and "customer_id" in columns and not set(ERASED).isdisjoint(columns):
            staged.append(store.stage(table, erase(store.read(table), gone).drop("erased"), "rewrite"))
    store.commit(*staged)
    for p in staged:
        log.info("erasure: %s rewritten; older data is left in %s", p.table, store.superseded(p.table))
    return store.read("customer_erasures")
