"""Reference SQL for the expected results of :mod:`forecourt.queries.fact`."""

from forecourt.queries.common_sql import (
    DIMENSION_NAMES,
    FACT_KEYS,
    UNIT_PRICE_EXPR,
    MEASURE_SUMS,
    union_for_each,
)


def _render_per_dimension(template: str, separator: str) -> str:
    return separator.join(template.replace("#", name) for name in DIMENSION_NAMES)


_KEY_LOOKUPS = _render_per_dimension(
    "(SELECT min(dim_#_key) FROM prior_dim_# d WHERE d.#_id = b.#_id) AS dim_#_key",
    ", ",
)
_KEYED_SALES = f"(SELECT revenue, units_sold, {_KEY_LOOKUPS} FROM bronze_rows b)"
_FANOUT_FACTOR = _render_per_dimension(
    "greatest(1, (SELECT count(*) FROM prior_dim_# d WHERE d.#_id = b.#_id))", " * "
)
FACT_KEYS_MATCH = _render_per_dimension(
    "i.dim_#_key IS NOT DISTINCT FROM f.dim_#_key", " AND "
)

FACT_OVERWRITE = f"SELECT revenue, units_sold, {UNIT_PRICE_EXPR} AS revenue_per_unit, {FACT_KEYS} FROM {_KEYED_SALES}"

FACT_MERGE = f"""
    WITH incoming AS (SELECT {MEASURE_SUMS}, {FACT_KEYS} FROM {_KEYED_SALES} GROUP BY {FACT_KEYS})
    SELECT revenue, units_sold, {UNIT_PRICE_EXPR} AS revenue_per_unit, {FACT_KEYS}
    FROM (SELECT * FROM incoming UNION ALL BY NAME SELECT * FROM prior_fact f ANTI JOIN incoming i ON {FACT_KEYS_MATCH})"""

FACT_MERGE_CONFLICTS = f"""
    SELECT *, (SELECT count(*) FROM prior_fact f WHERE {FACT_KEYS_MATCH}) AS stored_rows
    FROM (SELECT {FACT_KEYS}, count(*) AS incoming_rows, count(DISTINCT [revenue, units_sold]) AS distinct_measures
          FROM {_KEYED_SALES} GROUP BY {FACT_KEYS} HAVING count(*) > 1) i"""

FACT_CHANGE_FEED = f"""
    SELECT i.* EXCLUDE (revenue, units_sold), if(n IS NULL, 'insert', 'update') AS change_type,
           coalesce(n, 0) AS old_rows, f.revenue AS old_revenue, f.units_sold AS old_units,
           i.revenue AS new_revenue, i.units_sold AS new_units
    FROM (SELECT {FACT_KEYS}, {MEASURE_SUMS} FROM {_KEYED_SALES} GROUP BY {FACT_KEYS}) i
    LEFT JOIN (SELECT {FACT_KEYS}, count(*) AS n, {MEASURE_SUMS} FROM prior_fact GROUP BY {FACT_KEYS}) f ON {FACT_KEYS_MATCH}
    WHERE n IS DISTINCT FROM 1 OR i.revenue IS DISTINCT FROM f.revenue OR i.units_sold IS DISTINCT FROM f.units_sold"""

FACT_ORPHAN_KEYS = union_for_each("""
    SELECT '#' AS dimension, dim_#_key AS orphan_key, count(*) AS row_count, sum(revenue)::BIGINT AS revenue
    FROM prior_fact ANTI JOIN prior_dim_# USING (dim_#_key) GROUP BY dim_#_key""")

FACT_LOOKUP_FANOUT = f"""
    SELECT dealer_id, count(*) AS affected_rows, max(copies) AS max_copies, sum(copies - 1)::BIGINT AS extra_rows,
           sum(coalesce(revenue, 0) * (copies - 1))::BIGINT AS extra_revenue
    FROM (SELECT dealer_id, revenue, {_FANOUT_FACTOR} AS copies FROM bronze_rows b)
    WHERE copies > 1 GROUP BY dealer_id"""
