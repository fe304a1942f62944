"""Marketplace analytics on Spark.

Loads, checks and reports on the nine tables of an online marketplace
(customers, sellers, geolocation, products, the category lookup, orders,
items, payments and reviews).  Every job is a DataFrame plan that Spark
distributes; nothing is collected to the driver except bounded results.
"""

__all__ = ["model"]
