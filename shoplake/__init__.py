"""shoplake: an e-commerce warehouse built as Spark DataFrame jobs.

Raw replicated tables (users, addresses, products, promotions, orders, order
lines and web events) become cleaned staging tables, a star schema, and marts
for product conversion and carrier performance, with incremental loads,
type-2 histories, streaming ingestion and data-quality checks.
"""

__version__ = "0.1.0"
