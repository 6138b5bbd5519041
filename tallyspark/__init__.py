"""tallyspark: election-results analytics on Spark.

Polling-table tallies are loaded into long tables, rolled up from polling
table to venue, municipality, province and department, and turned into
turnout, vote shares, winners, top-N breakdowns, runoff reallocations and
map-ready geographic summaries. Every operator is a DataFrame function.
"""

__version__ = "0.1.0"
