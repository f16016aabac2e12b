"""streakwise: customer sales analytics on Spark.

Reads sales from till files, database extracts or served tables, finds each
customer's favourite products and longest run of consecutive purchase days,
and writes the customer summary to a database table or a folder of files.

Every operator is a function from DataFrames to a DataFrame built from
Spark's built-in expressions, so Catalyst plans, prunes and pushes filters
through them.
"""

__version__ = "0.1.0"
