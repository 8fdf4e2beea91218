"""lakemark: batch ELT and star-schema analytics on Spark.

Two source families are supported:

* retail: pages of a paginated shop REST API (products, users, carts), checked
  per paging pass, validated, flattened and landed as dated lake snapshots,
  then loaded into a star schema with a revenue mart and data assertions;
* sales: a relational sales schema (channels, products, customers, times and a
  sales fact), extracted whole or by high-water mark, landed as lake batches,
  loaded into a core star and reported on.

Everything is expressed with the DataFrame API so that Catalyst and AQE plan
the shuffles; see README.md for the layout.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
