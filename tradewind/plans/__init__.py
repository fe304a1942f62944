"""Report plans over the marketplace tables.

Each function takes the table mapping returned by
``tradewind.sources.catalog.open_dataset`` and returns a lazy DataFrame.
Facts (items, payments, reviews) are aggregated to their join key before
they meet a dimension, so a hot seller or product never reaches a join as
one huge partition, and the partial aggregation runs map-side.
"""
