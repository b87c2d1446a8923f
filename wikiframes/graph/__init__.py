"""Graph algorithms over pages, redirects and categories, implemented as joins and aggregations.

All languages are processed together. Iterative algorithms batch a few iterations into one query and then write
a table to the shared checkpoint directory, so losing an executor only requires recomputing that batch.
"""
