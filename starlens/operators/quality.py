"""Data-quality checks over the star.

Every check returns exactly one row ``(check_name, issue_count, description)``,
also on empty tables, because the count comes from a global aggregate.  The
description starts with the check's severity: ``Critical: ``, ``Warning: `` or
``Info: ``.  ``quality_summary`` unions a list of checks into one report with a
pass/fail status, in a single job.

Row-level rules are evaluated in one scan; key checks reduce the fact to its
distinct keys (a partial aggregate) before the anti-join with a dimension.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.functions.measures import midnight
from starlens.model import FOREIGN_KEYS, PRIMARY_KEYS, REQUIRED_COLUMNS, STAR_TABLES, Star, as_star
from starlens.operators.fact import customer_totals, movie_totals
from starlens.operators.intervals import overlapped_by_later

CRITICAL, WARNING, INFO = "Critical", "Warning", "Info"
PASS, FAIL = "✅ PASS", "❌ FAIL"


@dataclass(frozen=True)
class Check:
    name: str
    severity: str
    text: str
    count: Callable[[Star], DataFrame]

    def run(self, star: Star) -> DataFrame:
        """One row: the check's name, its issue count and its description."""
        return self.report(self.count(star))

    def report(self, counted: DataFrame) -> DataFrame:
        """The check's row from a one-row ``issue_count`` aggregate."""
        counted = counted.select(F.col("issue_count").cast("long").alias("issue_count"))
        return counted.select(
            F.lit(self.name).alias("check_name"),
            F.coalesce("issue_count", F.lit(0)).alias("issue_count"),
            F.lit(f"{self.severity}: {self.text}").alias("description"),
        )


def _count_rows(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("issue_count"))


def _count_if(df: DataFrame, predicate: Column) -> DataFrame:
    return df.agg(F.count_if(predicate).alias("issue_count"))


# Row-level rules, each a predicate on one rentals row (NULL means "no issue").
def null_date() -> Column:
    return F.col("date_id").isNull() | F.col("rental_date").isNull()


def invalid_fee() -> Column:
    return (F.col("rental_fee") <= 0) | (F.col("late_fee") < 0)


def return_before_rental() -> Column:
    return F.col("return_date") < F.col("rental_date")


def orphan_keys(fact: DataFrame, fact_key: str, dim: DataFrame, dim_key: str) -> DataFrame:
    """Distinct non-null fact key values that no dimension row carries."""
    keys = fact.select(F.col(fact_key).alias("k")).filter(F.col("k").isNotNull()).distinct()
    return keys.join(dim.select(F.col(dim_key).alias("k")), "k", "left_anti")


def _null_dates(star: Star) -> DataFrame:
    return row_issues(star).select(F.col("rentals_with_null_dates").alias("issue_count"))


def _invalid_fees(star: Star) -> DataFrame:
    return row_issues(star).select(F.col("invalid_fees").alias("issue_count"))


def _invalid_returns(star: Star) -> DataFrame:
    return row_issues(star).select(F.col("invalid_return_dates").alias("issue_count"))


def _orphan_movies(star: Star) -> DataFrame:
    return _count_rows(orphan_keys(movie_totals(star), "movie_id", star.movies, "movie_id"))


def _orphan_customers(star: Star) -> DataFrame:
    return _count_rows(orphan_keys(customer_totals(star), "customer_id", star.customers, "customer_id"))


def _duplicate_emails(star: Star) -> DataFrame:
    emails = star.unique_customers().filter(F.col("email").isNotNull() & (F.col("email") != ""))
    shared = emails.groupBy("email").agg(F.count(F.lit(1)).alias("holders")).filter(F.col("holders") > 1)
    return _count_rows(shared)


def _never_rented(star: Star) -> DataFrame:
    rented = movie_totals(star).select("movie_id").filter(F.col("movie_id").isNotNull()).distinct()
    return _count_rows(star.movies.join(rented, "movie_id", "left_anti"))


def _missing_dates(star: Star) -> DataFrame:
    days = star.rentals.select(F.to_date("rental_date").alias("d")).filter(F.col("d").isNotNull()).distinct()
    calendar = F.broadcast(star.dates.select(F.col("full_date").alias("d")).filter(F.col("d").isNotNull()))
    return _count_rows(days.join(calendar, "d", "left_anti"))


def _overlapping(star: Star) -> DataFrame:
    return _count_rows(overlapped_by_later(star.rentals))


def _before_join(star: Star) -> DataFrame:
    first = customer_totals(star).select("customer_id", "first_rental_date")
    joined = (
        star.unique_customers()
        .filter(F.col("join_date").isNotNull())
        .select("customer_id", "join_date")
        .join(first, "customer_id")
    )
    return _count_if(joined, F.col("first_rental_date") < midnight("join_date"))


def _primary_keys(star: Star) -> DataFrame:
    parts = []
    for table in STAR_TABLES:
        key = PRIMARY_KEYS[table]
        counts = getattr(star, table).groupBy(F.col(key).alias("k")).agg(F.count(F.lit(1)).alias("rows"))
        parts.append(
            counts.agg(
                (
                    F.count_if(F.col("k").isNotNull() & (F.col("rows") > 1))
                    + F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col("rows"))), F.lit(0))
                ).alias("issue_count")
            )
        )
    return _sum_parts(parts)


def _not_null(star: Star) -> DataFrame:
    parts = []
    for table, columns in REQUIRED_COLUMNS.items():
        nulls = sum((F.count_if(F.col(c).isNull()) for c in columns), F.lit(0))
        parts.append(getattr(star, table).agg(nulls.alias("issue_count")))
    return _sum_parts(parts)


def orphan_counts(star: Star, relations: dict[str, tuple[str, str]] = FOREIGN_KEYS) -> DataFrame:
    """Distinct orphan keys per fact column, from one scan of the fact.

    The fact's key columns are tagged by relation and de-duplicated together
    (one shuffle), then anti-joined with the tagged dimension keys.  Returns
    ``(relation, orphans)`` for relations with at least one orphan.  A star that
    keeps results counts all relations once, whichever are asked for.
    """
    if star.keeps and relations != FOREIGN_KEYS:
        return orphan_counts(star).filter(F.col("relation").isin(*relations))
    tagged = F.explode(
        F.array(*[F.struct(F.lit(fk).alias("relation"), F.col(fk).alias("k")) for fk in relations])
    )
    keys = star.rentals.select(tagged.alias("x")).select("x.*").filter(F.col("k").isNotNull()).distinct()
    dims = None
    for fk, (table, dim_key) in relations.items():
        part = getattr(star, table).select(F.lit(fk).alias("relation"), F.col(dim_key).alias("k"))
        dims = part if dims is None else dims.unionByName(part)
    orphans = keys.join(dims.filter(F.col("k").isNotNull()).distinct(), ["relation", "k"], "left_anti")
    return star.shared("orphan_counts", lambda: orphans.groupBy("relation").agg(F.count(F.lit(1)).alias("orphans")))


def _foreign_keys(star: Star) -> DataFrame:
    return orphan_counts(star).agg(F.sum("orphans").alias("issue_count"))


def _sum_parts(parts: list[DataFrame]) -> DataFrame:
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return union.agg(F.sum("issue_count").alias("issue_count"))


CHECKS: dict[str, Check] = {
    c.name: c
    for c in (
        Check("rentals_with_null_dates", CRITICAL, "rentals missing a calendar key or a rental timestamp", _null_dates),
        Check("invalid_fees", CRITICAL, "rentals with a non-positive rental fee or a negative late fee", _invalid_fees),
        Check("invalid_return_dates", CRITICAL, "rentals returned before they were rented", _invalid_returns),
        Check("orphaned_movie_ids_in_rentals", CRITICAL, "movie keys in rentals with no catalogue row", _orphan_movies),
        Check(
            "orphaned_customer_ids_in_rentals", CRITICAL, "customer keys in rentals with no customer row", _orphan_customers
        ),
        Check("duplicate_customer_emails", WARNING, "email addresses shared by several customers", _duplicate_emails),
        Check("movies_never_rented", INFO, "catalogue rows that no rental refers to", _never_rented),
        Check("missing_dates_in_dimension", CRITICAL, "rental days absent from the calendar", _missing_dates),
        Check("overlapping_rentals", WARNING, "rentals overlapping another rental of the same customer and movie", _overlapping),
        Check("rentals_before_join_date", CRITICAL, "customers whose first rental precedes their join date", _before_join),
        Check("primary_key_violations", CRITICAL, "repeated or missing primary key values in the star tables", _primary_keys),
        Check("not_null_violations", CRITICAL, "NULL values in required columns", _not_null),
        Check("foreign_key_violations", CRITICAL, "fact keys with no matching dimension row", _foreign_keys),
    )
}

DEFAULT_SUMMARY = (
    "rentals_with_null_dates",
    "invalid_fees",
    "invalid_return_dates",
    "orphaned_movie_ids_in_rentals",
    "orphaned_customer_ids_in_rentals",
    "movies_never_rented",
    "rentals_before_join_date",
)


ROW_RULES: dict[str, Callable[[], Column]] = {
    "rentals_with_null_dates": null_date,
    "invalid_fees": invalid_fee,
    "invalid_return_dates": return_before_rental,
}


ORPHAN_RULES: dict[str, str] = {
    "orphaned_movie_ids_in_rentals": "movie_id",
    "orphaned_customer_ids_in_rentals": "customer_id",
}


def row_issues(star: Star) -> DataFrame:
    """One row: how many rentals break each row-level rule."""
    return star.shared("row_issues", lambda: star.rentals.agg(*[F.count_if(rule()).alias(n) for n, rule in ROW_RULES.items()]))


def row_checks(star: Star, names: list[str]) -> DataFrame:
    """Several row-level checks from one scan of the fact: one aggregate, then one row per check."""
    counts = row_issues(star)
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(n).alias("check_name"),
                    F.col(n).cast("long").alias("issue_count"),
                    F.lit(f"{CHECKS[n].severity}: {CHECKS[n].text}").alias("description"),
                )
                for n in names
            ]
        )
    )
    return counts.select(stacked.alias("c")).select("c.*")


def run_check(name: str, src: "Star | SparkSession", root: str | None = None) -> DataFrame:
    return CHECKS[name].run(as_star(src, root))


def rentals_with_null_dates(src, root=None) -> DataFrame:
    """Rentals missing their calendar key or their rental timestamp."""
    return run_check("rentals_with_null_dates", src, root)


def invalid_fees(src, root=None) -> DataFrame:
    """Rentals with ``rental_fee <= 0`` or ``late_fee < 0``; a NULL fee alone is no issue."""
    return run_check("invalid_fees", src, root)


def invalid_return_dates(src, root=None) -> DataFrame:
    """Rentals returned strictly before they were rented."""
    return run_check("invalid_return_dates", src, root)


def orphaned_movie_ids_in_rentals(src, root=None) -> DataFrame:
    """Distinct non-null movie keys in rentals with no catalogue row."""
    return run_check("orphaned_movie_ids_in_rentals", src, root)


def orphaned_customer_ids_in_rentals(src, root=None) -> DataFrame:
    """Distinct non-null customer keys in rentals with no customer row."""
    return run_check("orphaned_customer_ids_in_rentals", src, root)


def duplicate_customer_emails(src, root=None) -> DataFrame:
    """Email values (exact, non-empty) held by two or more customers."""
    return run_check("duplicate_customer_emails", src, root)


def movies_never_rented(src, root=None) -> DataFrame:
    """Catalogue rows no rental refers to; keyless rows always count."""
    return run_check("movies_never_rented", src, root)


def missing_dates_in_dimension(src, root=None) -> DataFrame:
    """Distinct rental days that no calendar row carries, matched on the day itself."""
    return run_check("missing_dates_in_dimension", src, root)


def overlapping_rentals(src, root=None) -> DataFrame:
    """Distinct lower rental ids among overlapping pairs of one customer and movie."""
    return run_check("overlapping_rentals", src, root)


def rentals_before_join_date(src, root=None) -> DataFrame:
    """Customers whose first rental precedes midnight of their join date."""
    return run_check("rentals_before_join_date", src, root)


def primary_key_violations(src, root=None) -> DataFrame:
    """Repeated non-null key values plus NULL-key rows over the five star tables."""
    return run_check("primary_key_violations", src, root)


def not_null_violations(src, root=None) -> DataFrame:
    """NULL cells in the required columns."""
    return run_check("not_null_violations", src, root)


def foreign_key_violations(src, root=None) -> DataFrame:
    """Distinct orphan keys summed over the four fact-to-dimension relationships."""
    return run_check("foreign_key_violations", src, root)


def quality_summary(
    src: "Star | SparkSession", root: str | None = None, *, checks: tuple[str, ...] = DEFAULT_SUMMARY
) -> DataFrame:
    """One row per check with PASS/FAIL status, Critical first, then Warning, then the rest.

    Within a severity, larger issue counts come first.  All rows come from one
    job, also when the tables are empty.
    """
    star = as_star(src, root)
    fused = [name for name in checks if name in ROW_RULES]
    linked = {name: ORPHAN_RULES[name] for name in checks if name in ORPHAN_RULES}
    rows = [CHECKS[name].run(star) for name in checks if name not in ROW_RULES and name not in ORPHAN_RULES]
    if fused:
        rows.append(row_checks(star, fused))
    if linked:
        # One scan of the fact for all orphan checks; the per-check sums reuse its exchange.
        counts = orphan_counts(star, {fk: FOREIGN_KEYS[fk] for fk in linked.values()})
        for name, fk in linked.items():
            orphans = counts.filter(F.col("relation") == fk).agg(F.sum("orphans").alias("issue_count"))
            rows.append(CHECKS[name].report(orphans))
    union = rows[0]
    for row in rows[1:]:
        union = union.unionByName(row)
    severity_order = (
        F.when(F.col("description").ilike("critical%"), 1).when(F.col("description").ilike("warning%"), 2).otherwise(3)
    )
    return union.select(
        "check_name",
        "issue_count",
        F.when(F.col("issue_count") == 0, F.lit(PASS)).otherwise(F.lit(FAIL)).alias("status"),
        "description",
    ).orderBy(severity_order, F.desc("issue_count"), "check_name")
