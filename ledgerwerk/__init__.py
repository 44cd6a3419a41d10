"""ledgerwerk: a bank ledger warehouse built on Spark DataFrames.

It loads and validates CSV extracts of postings, balances, accounts and
exchange rates, derives daily account turnovers and balances with currency
conversion, rolls them up into the monthly turnover sheet (Form 101), and
moves tables out to CSV and back, with idempotent slice replacement and an
audit log.  Every job is a Spark plan over whole tables.
"""

__version__ = "0.1.0"
