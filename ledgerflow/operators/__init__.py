"""DataFrame -> DataFrame operators over ledger lines, expenses, registry and summaries."""
