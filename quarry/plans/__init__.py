"""The jobs, one module per data set.

Each module holds pure transforms (DataFrame to DataFrame), queries over the
landed tables taking ``(spark, tables_dir)``, and ``run_*_job`` functions that
bind the real sources and sinks: sales exports, creature roster, housing
documents, conflict reports, energy series, catalog posts, exchange and country
API payloads, book and shop listing pages, general web pages, page landing, and
gaps in what landed.
"""
