"""Read-only audits of delivered files, loads, the source table and the star schema."""
