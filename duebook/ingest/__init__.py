"""Load landed JSON into typed staging tables: validation, quarantine, completeness checks and merges."""
