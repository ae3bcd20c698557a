"""Revenue, product, customer and payment analytics on staged tables and marts.

In this package, `sales` refers to staged orders whose status counts as revenue.
"""
