"""demostar: a Spark-native star-schema warehouse for official-statistics feeds.

Long-format feeds (one line per year x area x sex, optionally x category, with
one count) are cleaned, pivoted by sex, keyed on calendar and area dimensions
and appended insert-only to Parquet fact tables. Report and audit jobs answer
yearly series, change on the previous year, latest totals, shares and data
quality questions over the same tables.

Layout:
    functions/  column expressions (dates, counts, labels)
    sources/    readers and writers (feeds, Parquet tables, CSV, JDBC)
    operators/  DataFrame -> DataFrame building blocks
    plans/      jobs: loads, warehouse set-up, reports and audits
    streaming/  extract-by-extract loading with Structured Streaming
"""

__version__ = "0.1.0"
