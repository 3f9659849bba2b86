"""Shipment profitability on Apache Spark.

Booked profit excludes the cost of delivering an order to its destination. This package adds
distance, weather and tariff penalties to order lines, trains a classifier on the outcome and
uses it to assess planned deliveries.
"""

__version__ = "0.1.0"
