"""fiscalspark: a PySpark engine for public-sector budget ledgers.

It turns fund reservations, receipts, allocation transfers and returns into
general-ledger journal lines on a 13-segment chart of accounts, keeps fund-lot
balances with set-based drawdowns and table synchronisation, rolls budget
requests up by category and validates whole tables before they are posted.

Every job is a function from DataFrames to DataFrames; ``fiscalspark.jobs``
holds the entry points that read a folder of Parquet tables.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value inside Python tasks, so executors
    run Pandas UDFs of the package without having it installed."""
    import sys

    try:
        from pyspark import cloudpickle

        cloudpickle.register_pickle_by_value(sys.modules[__name__])
    except Exception:
        pass


_ship_by_value()
