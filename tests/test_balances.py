"""Month-end balances of made-up accounts."""

import datetime
from decimal import Decimal

from strata.plans.bank import month_end_balances


def test_quiet_months_repeat_the_balance(spark):
    d = datetime.date
    rows = [(1, 11, d(2024, 1, 5), 10), (1, 13, d(2024, 1, 31), 30), (1, 12, d(2024, 1, 31), 20), (1, 14, d(2024, 3, 1), None),
            (1, 15, None, 50), (2, 16, d(2024, 3, 2), 7), (2, 16, d(2024, 3, 2), 7)]
    df = spark.createDataFrame([(a, t, day, None if b is None else Decimal(b)) for a, t, day, b in rows],
                               "account_id long, transaction_id long, transaction_date date, balance decimal(15,2)")
    got = sorted(tuple(r) for r in month_end_balances(df).collect())
    assert got == [*[(1, end, 30, d(2024, 1, 31)) for end in (d(2024, 1, 31), d(2024, 2, 29), d(2024, 3, 31))], (2, d(2024, 3, 31), 7, d(2024, 3, 2))]
