"""shelfwatch: demand-weighted availability scoring of self-service fridges on Spark.

For every location and week it measures how well the products on the menu were
in stock at the moments customers wanted to buy, from sparse weekly curves of
stock and demand stored as array columns.
"""

__version__ = "0.1.0"
