"""starloom: retail order lines into a star schema, on Spark.

Reads raw order-line files and prepared staging files, profiles, cleans and
deduplicates them, loads a five-table star (date, product, customer and
country dimensions around a sales fact table) incrementally and restartably,
checks its integrity, and answers sales questions over it.
"""

__version__ = "0.1.0"
