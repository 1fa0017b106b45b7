"""starloom: a Spark-native retail order warehouse.

The package turns four raw extracts (catalogue, customers, order headers and
order lines) into a validated, quarantined and cleaned star schema, checks
data-quality rules before publishing, and answers roll-up, drill-down, slice,
dice and KPI queries over the result.  Every operator is a plain
``DataFrame -> DataFrame`` function built from Spark SQL expressions, so the
optimizer can prune columns, push filters into the Parquet scans and choose
join strategies at runtime.

Layout:

* ``sources``    readers and writers: stored extracts, raw tab-separated
                 lines, staging zones, published snapshots, run records.
* ``functions``  column expressions: white-space trimming, title case,
                 number and timestamp parsing.
* ``operators``  validation, cleaning, data-quality rules, star schema,
                 aggregates, OLAP, profiling, change capture and edits.
* ``plans``      named queries over a folder of extracts and the refresh jobs.
* ``streaming``  the continuously maintained incremental sales view.
"""

__version__ = "0.1.0"
