"""tillroll: retail analytics jobs written as plain Spark DataFrame plans.

The package ingests raw shop, store-sales, customer-master and catalog tables,
profiles, cleans and validates them, applies incremental upserts and answers
sales and customer questions.  Every job is a function from DataFrames (or a
data folder) to a DataFrame, so Catalyst plans it and the same code runs on a
laptop or a cluster.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
