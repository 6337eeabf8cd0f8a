"""Column expressions for dates, money and receivables rules. All of them run inside the JVM."""
