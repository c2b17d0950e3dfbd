"""handloom: marketplace analytics and bulk changes as Spark DataFrame jobs.

The package answers the questions a multi-seller handmade-goods marketplace
asks of its data (catalog search, ratings, seller revenue and payouts, buyer
and platform KPIs, cart and checkout pricing) for every seller, buyer and
product in one job, and applies logs of change commands (cart edits, reviews,
moderation, checkout) to table snapshots.

Layout:
  sources/    typed readers, the command-log parser and snapshot publishing
  functions/  Column expressions shared by the operators
  operators/  DataFrame -> DataFrame operators, grouped by audience
  plans/      skew-safe ranking helpers and the (spark, path) jobs
  streaming/  Structured Streaming jobs over the command log
"""

__version__ = "0.1.0"
