"""Analytics over quarterly company financial-statement releases, built on Spark.

The package loads and validates the quarterly release tables (filings,
numeric facts, taxonomy elements, statement lines), consolidates tagged
facts into a panel of 18 KPIs per company and report period, and computes
coverage, company diagnostics, market rankings and a distress classifier
over every company at once.
"""
