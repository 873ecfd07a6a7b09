"""tripyard: a PySpark trip lake, warehouse and reporting library.

Packages:
    functions  column expressions (validity rules, exact money, wall-clock time, text, joins)
    sources    input tables, the lake zones, the lookup CSV, the Parquet warehouse
    operators  cleaning, dimensions, key/domain/reference checks, conforming, serial ids, enrichment
    plans      runnable reports and jobs taking (spark, tables_root)
    streaming  Structured Streaming jobs over the raw zone

Run ``python -m tripyard --help`` for the command line.
"""
