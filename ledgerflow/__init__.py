"""Spark jobs for quarterly accounting filings of health-plan operators.

The package ingests ledger archives and staged ledger lines, normalises
headers and amounts, validates company tax ids, reconciles rows with the
operator registry and turns year-to-date balances into growth rankings,
regional breakdowns, data-quality reports and searchable summaries.

Every operator is a function from DataFrames to a DataFrame; ``plans``
wires them over a folder of Parquet tables.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "sinks"]
