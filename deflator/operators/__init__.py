"""DataFrame operators grouped by the table they work on.

* :mod:`~deflator.operators.sheet` – workbook rows: months, prices, quality.
* :mod:`~deflator.operators.rates` – rate-service responses and current rates.
* :mod:`~deflator.operators.inflation` – compounded indices from monthly rates.
* :mod:`~deflator.operators.restate` – restating prices and comparing with history.
* :mod:`~deflator.operators.publications` – current publication and consensus prices.
* :mod:`~deflator.operators.analytics` – series statistics over consensus prices.
* :mod:`~deflator.operators.history` – stored history quality and upserts.
"""
