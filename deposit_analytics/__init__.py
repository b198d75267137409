"""Savings and investment analytics on Spark.

Reports over three operational tables (customers, plans and a deposit
ledger): cross-sell candidates, transaction frequency tiers, dormant plans,
customer lifetime value and the data-quality, loading and streaming jobs
around them. Every report is a function from DataFrames to a lazy DataFrame
built from Spark's built-in operators.
"""

__version__ = "0.1.0"
