"""End-to-end jobs (``jobs``), the queries over a folder of tables (``tables``)
and DuckDB statements of what those queries return (``reference_sql``)."""
