"""starmart: a Spark library that turns flat order records into a checked star schema.

The library loads and types delivered order files, profiles and removes duplicate
rows, builds date, location, restaurant, category and dish dimensions with dense,
repeatable surrogate keys, builds the fact table, audits the keys, and answers the
business reports (KPIs, period growth, rankings, shares and distributions).

Everything is a DataFrame transformation, so Catalyst plans it and it runs on any
cluster size. Subpackages:

- ``functions``: column expressions (text keys, exact rounding, dates, buckets, CSV fields)
- ``sources``: tables, CSV files and the line-level feed
- ``operators``: data quality, surrogate keys, dimensions, facts, audits, reports
- ``plans``: multi-step jobs (clean, build and publish the star, refresh, merge)
- ``streaming``: Structured Streaming versions of the feed load and its consumers
- ``jobs``: one callable per named query, taking ``(spark, data_dir)``
"""

__version__ = "0.1.0"
