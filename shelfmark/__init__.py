"""shelfmark: a Spark engine that turns crawled book-shop pages and raw feed files into a clean,
keyed book catalogue, with a dead-letter table, an audit log, reports and incremental loads.

Modules:
    functions  column expressions for cleaning text, prices and ratings, and an HTML reader
    operators  DataFrame operators: cleaning, validation, ordering, the keyed upsert, dead
               letters, audit rows and reports
    sources    table readers, page extraction and table/CSV/JDBC sinks
    plans      the end-to-end jobs, each a function of (spark, data_dir)
    streaming  Structured Streaming loads of arriving feed files and crawls
"""

__version__ = "0.1.0"
