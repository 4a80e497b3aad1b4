"""ordermart: a Spark-native warehouse for food-service order data.

The package turns landed CSV exports (customers, restaurants, menu items and
order lines) into typed raw tables, keeps type-2 history for customers and
menu items, builds a star schema whose order lines point at the dimension
versions in force on their order date, and serves revenue views, data-quality
checks and a filtered sales dashboard. Every step is a DataFrame
transformation, so Catalyst plans it and the cluster runs it.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
