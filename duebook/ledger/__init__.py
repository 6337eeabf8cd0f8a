"""The receivables ledger: views, aging, settlement, statements, customer groups and quality checks."""
