"""bazaar: retail shop data work as Spark DataFrame operators.

The package turns the day-to-day data work of an online and point-of-sale
shop into plain functions over DataFrames: catalog search, facets and
best-seller rankings; bulk product, customer and employee maintenance;
cart validation and order pricing; and point-of-sale admission against a
running stock balance, in batch or as a stream.

Sub-packages:

* ``sources``   typed readers and writers for the shop tables and raw inputs
* ``functions`` column-expression helpers (text, JSON bodies, query strings, codes)
* ``operators`` the operators themselves, one module per business area
* ``plans``     ready-made queries and jobs that read tables from a folder
* ``streaming`` Structured Streaming versions of the sequential jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
