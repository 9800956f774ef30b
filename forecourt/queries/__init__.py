"""All jobs and reports, exposed as functions that take a Spark session and a snapshot directory.

Reports and audits read the snapshot directly. Jobs that write are sandboxed: they run in a temporary
warehouse initialized from the snapshot and return the data they wrote. The snapshot itself is never
modified.

Each module has a companion ``<module>_sql`` that defines the expected results in DuckDB SQL for the tests.
"""
