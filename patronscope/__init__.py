"""patronscope: customer and account analytics on Spark.

Profiles arbitrary customer/account tables, maps columns to business roles,
cleans and scores records, and derives personas, segment rankings, RFM,
lifecycle, funnel, ROI, exploratory statistics, clusters and a response model.
Every job is expressed with the DataFrame API so it runs distributed.
"""

__version__ = "0.1.0"
