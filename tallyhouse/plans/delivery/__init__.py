"""Order and delivery analytics: volumes, runners, recipes and revenue.

A *line* is one ordered item and a *run* is one attempt to deliver an order. A run is *delivered*
if it has no cancellation. A *delivered item* pairs a line with a delivered run of its order, so an
order delivered twice counts twice. To avoid a many-to-many join, each side is aggregated per order
and the counts are multiplied, which keeps the cost linear however many rows share an order id.
"""
