"""Brute-force reference SQL for the expected results of :mod:`forecourt.queries.matching`."""

from forecourt.queries.common_sql import ascii_lower

_NORMALIZED_NAME = f"nullif(trim(regexp_replace({ascii_lower('branch_name')}, ' +', ' ', 'g'), ' '), '')"

# DuckDB's built-in edit distance counts bytes, so match names on single-character deletions instead.
BRANCH_NAME_NEAR_DUPLICATES = f"""
    WITH names AS (SELECT {_NORMALIZED_NAME} AS name, count(*) AS n FROM car_source WHERE name IS NOT NULL GROUP BY ALL),
    shortened AS (
        SELECT name, place, left(name, place - 1) || substr(name, place + 1) AS rest
        FROM (SELECT name, unnest(generate_series(1, length(name))) AS place FROM names)),
    pairs AS (
        SELECT a.name AS name_a, b.name AS name_b
        FROM shortened a JOIN shortened b ON a.place = b.place AND a.rest = b.rest AND a.name < b.name
        UNION SELECT least(name, rest), greatest(name, rest) FROM shortened WHERE rest IN (SELECT name FROM names))
    SELECT name_a, name_b, a.n AS rows_a, b.n AS rows_b
    FROM pairs JOIN names a ON a.name = name_a JOIN names b ON b.name = name_b"""

BRANCH_IDENTITY_CLUSTERS = f"""
    WITH RECURSIVE names AS (SELECT DISTINCT branch_id, {_NORMALIZED_NAME} AS name FROM car_source WHERE branch_id <> ''),
    links AS (SELECT DISTINCT a.branch_id AS here, b.branch_id AS there FROM names a JOIN names b USING (name)),
    reached AS (
        SELECT branch_id, branch_id AS other FROM names
        UNION SELECT branch_id, there FROM reached JOIN links ON here = other)
    SELECT branch_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY branch_id"""
