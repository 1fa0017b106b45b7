"""DataFrame -> DataFrame operators: validation, cleaning, quality rules, star
schema, aggregates, OLAP, profiling, change capture and edits."""
