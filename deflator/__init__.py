"""Spark-native cleaning and inflation restatement of monthly commodity price series.

The package turns raw price workbooks, logged inflation-rate service responses and stored
price history into restated (real) prices, quality reports and published tables, for many
series at once. Everything is a DataFrame transformation; jobs in :mod:`deflator.plans`
wire them to inputs and outputs.

Modules:

* :mod:`deflator.catalog` – declared schemas and table loading.
* :mod:`deflator.functions` – ``Column -> Column`` helpers (parsing, money arithmetic).
* :mod:`deflator.operators` – ``DataFrame -> DataFrame`` operators.
* :mod:`deflator.sources` / :mod:`deflator.sinks` – file and service connectors.
* :mod:`deflator.plans` – whole jobs, each callable as ``job(spark, tables_dir)``.
* :mod:`deflator.streaming` – incremental versions of the rate and price jobs.
"""

__version__ = "0.1.0"
