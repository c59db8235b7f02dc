"""Retail inventory analytics on Spark.

Loads stores, items, change types, stock counts and movement lines from files
or a message log, refines them through bronze and silver tables and answers
the inventory questions: which count is each store and item's baseline, how
much each store holds now, what each store's latest movement was, and how
stock moved over time.
"""

__version__ = "0.1.0"
