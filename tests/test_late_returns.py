"""Missed late fees, from a few rentals written out by hand."""

import datetime as dt
from decimal import Decimal

from starlens.model import RENTAL_TERMS_SCHEMA, RENTALS_SCHEMA, Star
from starlens.operators.analytics import late_return_without_fee


def test_only_late_uncharged_rentals_are_listed(spark, sf0001):
    out = dt.datetime(2025, 3, 1, 12)

    def rental(key, days_kept, late_fee):
        back = None if days_kept is None else out + dt.timedelta(days=days_kept)
        return (key, 1, 1, 1, 1, out, back, Decimal("4.00"), None if late_fee is None else Decimal(late_fee), "cash")

    rows = [
        rental(1, 4.5, "0.00"),  # late; exported twice
        rental(1, 4.5, "0.00"),
        rental(2, 3, None),  # back on the minute
        rental(3, 5, None),  # an extension covers it
        rental(4, 9, None),  # another version was charged
        rental(4, 9, "2.00"),
        rental(5, 9, None),  # no agreed days
        rental(6, None, None),  # still out
        rental(7, 4, None),
    ]
    terms = [(1, 3), (1, None), (2, 3), (3, 3), (3, 6), (4, 3), (5, None), (6, 3), (7, 3), (7, 2)]
    star = Star(rentals=spark.createDataFrame(rows, RENTALS_SCHEMA), spark=spark, root=sf0001)
    found = late_return_without_fee(star, terms=spark.createDataFrame(terms, RENTAL_TERMS_SCHEMA)).collect()
    assert sorted((r.rental_id, r.rental_days, r.overdue_days) for r in found) == [(1, 3, 1.5), (7, 3, 1.0)]
