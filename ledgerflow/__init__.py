"""Ledger analytics on Spark.

Imports bank, card and wallet transactions, fills missing categories from
ordered keyword rules, and computes cash flow, spending patterns, category
trends, budget status, behaviour profiles, advice and monthly stories for
every user and every month in one distributed job.

Every analysis is a DataFrame-to-DataFrame function.  ``keys`` selects the
entity the analysis is computed for: ``("user_id",)`` by default, or ``()``
to pool all users' rows into one ledger.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
