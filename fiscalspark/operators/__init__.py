"""Relational building blocks: joins, numbering, running sums, drawdown, sync."""
