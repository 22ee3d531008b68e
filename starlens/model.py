"""Canonical star schema and the ``Star`` bundle of its five tables.

The fact table ``rentals`` holds one row per rental transaction with two
additive money measures.  The four dimensions are flat: a calendar (``dates``),
the title catalogue (``movies``), ``customers`` and ``stores``.  Tables are read
with a declared schema, never inferred, so a file that drifts from the schema
fails at the scan instead of producing silently retyped columns.
"""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(5, 2)

DATES_SCHEMA = T.StructType(
    [
        T.StructField("date_id", T.LongType()),
        T.StructField("full_date", T.DateType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("quarter", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
    ]
)

MOVIES_SCHEMA = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genre", T.StringType()),
        T.StructField("release_year", T.IntegerType()),
        T.StructField("rating", T.StringType()),
        T.StructField("total_copies", T.IntegerType()),
        T.StructField("daily_rental_rate", MONEY),
    ]
)

CUSTOMERS_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("join_date", T.DateType()),
        T.StructField("loyalty_tier", T.StringType()),
    ]
)

STORES_SCHEMA = T.StructType(
    [
        T.StructField("store_id", T.LongType()),
        T.StructField("store_name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("opened_date", T.DateType()),
    ]
)

RENTALS_SCHEMA = T.StructType(
    [
        T.StructField("rental_id", T.LongType()),
        T.StructField("date_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("store_id", T.LongType()),
        T.StructField("rental_date", T.TimestampNTZType()),
        T.StructField("return_date", T.TimestampNTZType()),
        T.StructField("rental_fee", MONEY),
        T.StructField("late_fee", MONEY),
        T.StructField("payment_method", T.StringType()),
    ]
)

# Raw line tables: one row per line of an exported CSV file.
LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

# Days agreed for each rental; an extension adds a row with more days.
RENTAL_TERMS_SCHEMA = T.StructType([T.StructField("rental_id", T.LongType()), T.StructField("rental_days", T.IntegerType())])

SCHEMAS: dict[str, T.StructType] = {
    "dates": DATES_SCHEMA,
    "movies": MOVIES_SCHEMA,
    "customers": CUSTOMERS_SCHEMA,
    "stores": STORES_SCHEMA,
    "rentals": RENTALS_SCHEMA,
    "rental_terms": RENTAL_TERMS_SCHEMA,
    "rental_feed": LINES_SCHEMA,
    "sheet_exports": LINES_SCHEMA,
}

# Primary key of each star table.
PRIMARY_KEYS: dict[str, str] = {
    "dates": "date_id",
    "movies": "movie_id",
    "customers": "customer_id",
    "stores": "store_id",
    "rentals": "rental_id",
}

# Columns the schema declares NOT NULL besides the keys.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "dates": ("full_date",),
    "movies": ("title",),
    "customers": ("first_name", "last_name"),
    "stores": ("store_name",),
}

# Fact column -> (dimension table, dimension key).
FOREIGN_KEYS: dict[str, tuple[str, str]] = {
    "date_id": ("dates", "date_id"),
    "movie_id": ("movies", "movie_id"),
    "customer_id": ("customers", "customer_id"),
    "store_id": ("stores", "store_id"),
}

STAR_TABLES = ("dates", "movies", "customers", "stores", "rentals")
RENTAL_COLUMNS = tuple(RENTALS_SCHEMA.fieldNames())


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


def _table(name: str) -> property:
    def get(self: "Star") -> DataFrame:
        df = self._tables.get(name)
        if df is None:
            df = read_table(self._spark, self._root, name)
            self._tables[name] = df
        return df

    return property(get, doc=f"The {name} table.")


class Star:
    """The five star tables as DataFrames.

    Tables given as DataFrames are used as they are; the others are read from
    ``root`` on first use, so a query only lists and scans the tables it
    touches.  ``customers`` is the table as stored; :meth:`unique_customers`
    gives one row per ``customer_id`` for the queries that count a repeated
    export once.

    Queries run together on one star can share interim results: with ``keep``,
    a function that stores a DataFrame and gives it back, :meth:`shared` works
    out each of them once.
    """

    rentals = _table("rentals")
    dates = _table("dates")
    movies = _table("movies")
    customers = _table("customers")
    stores = _table("stores")

    def __init__(
        self,
        rentals: DataFrame | None = None,
        dates: DataFrame | None = None,
        movies: DataFrame | None = None,
        customers: DataFrame | None = None,
        stores: DataFrame | None = None,
        *,
        spark: SparkSession | None = None,
        root: str | None = None,
        keep: Callable[[DataFrame], DataFrame] | None = None,
    ):
        given = {"rentals": rentals, "dates": dates, "movies": movies, "customers": customers, "stores": stores}
        self._tables = {k: v for k, v in given.items() if v is not None}
        self._spark = spark or next((df.sparkSession for df in self._tables.values()), None)
        self._root = root
        self._keep = keep
        self._kept: dict[str, DataFrame] = {}
        self._locks: dict[str, threading.Lock] = {}
        missing = [k for k in STAR_TABLES if k not in self._tables]
        if missing and (self._spark is None or root is None):
            raise ValueError(f"tables {missing} need a session and a folder to read from")

    @property
    def spark(self) -> SparkSession:
        return self._spark

    @property
    def keeps(self) -> bool:
        """Whether interim results are stored for other queries."""
        return self._keep is not None

    def shared(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """The interim result ``name``, made by ``build``: stored when first asked for if this star keeps results, else left lazy."""
        if self._keep is None:
            return build()
        with self._locks.setdefault(name, threading.Lock()):
            if name not in self._kept:
                self._kept[name] = self._keep(build())
            return self._kept[name]

    def unique_customers(self) -> DataFrame:
        """Customers with rows exported twice collapsed to one.

        Rows sharing a ``customer_id`` are copies of one record, so this gives
        one row per key; a plain hash aggregate over all columns does it.
        """
        return self.customers.distinct()

    def with_tables(self, **tables: DataFrame) -> "Star":
        """A star with some tables replaced; the others come from this one, interim results don't."""
        merged = {**self._tables, **tables}
        return Star(**merged, spark=self._spark, root=self._root)


def load_star(spark: SparkSession, root: str, *, keep: Callable[[DataFrame], DataFrame] | None = None) -> Star:
    """The star over a folder of Parquet files; each table is read when first used."""
    return Star(spark=spark, root=root, keep=keep)


def as_star(src: "Star | SparkSession", root: str | None = None) -> Star:
    """Accept either a loaded ``Star`` or a session plus the folder of tables."""
    if isinstance(src, Star):
        return src
    if root is None:
        raise ValueError("a folder of tables is required when passing a SparkSession")
    return load_star(src, root)
