"""Report plans: each function composes operators into one declarative query.

Reports take source DataFrames and return a lazy DataFrame; nothing runs
until the caller writes or collects it. Each module also keeps a reference
SQL statement for the reports it defines, used by the test suite.
"""
