"""Reference SQL for the expected results of :mod:`forecourt.queries.runs`."""

from forecourt.queries.common_sql import (
    CATEGORY_EXPR,
    DIMENSION_NAMES,
    IS_PENDING,
    LOADED_SALES,
    UNIT_PRICE_EXPR,
    MEASURE_SUMS,
    TOTALS,
    union_for_each,
    latest_names_sql,
)
from forecourt.queries.fact_sql import FACT_KEYS_MATCH
from forecourt.queries.landing_sql import ACCEPTED_LINES


def _flattened_star_sql(sales_sql: str) -> str:
    return f"""
        WITH silver AS {sales_sql}
        SELECT branch_id, b.branch_name, dealer_id, d.dealer_name, model_id, {CATEGORY_EXPR} AS model_category, date_id,
               revenue, units_sold, {UNIT_PRICE_EXPR} AS revenue_per_unit
        FROM silver
        LEFT JOIN {latest_names_sql("branch", "silver")} b USING (branch_id)
        LEFT JOIN {latest_names_sql("dealer", "silver")} d USING (dealer_id)"""


WAREHOUSE_SETUP = f"""
    WITH star AS (
        {union_for_each("SELECT 'dim_#' AS table_name, count(*) AS row_count FROM prior_dim_#")}
        UNION ALL SELECT 'fact_sales', count(*) FROM prior_fact)
    SELECT 'gold' AS layer, table_name, true AS table_exists, row_count FROM star
    UNION ALL SELECT 'silver', table_name, false, 0 FROM star"""

STAR_FIRST_RUN = _flattened_star_sql(
    "(SELECT * FROM car_source WHERE date_id IS NOT NULL)"
)

STAR_INCREMENTAL_RUN = _flattened_star_sql(LOADED_SALES)

STAR_APPEND_RUN = STAR_INCREMENTAL_RUN

_STORED_KEY_LOOKUPS = ", ".join(
    f"(SELECT min(dim_{name}_key) FROM prior_dim_{name} d WHERE d.{name}_id = s.{name}_id) AS dim_{name}_key"
    for name in DIMENSION_NAMES
)
_HAS_NO_NEW_MEMBER = " AND ".join(
    f"({name}_id IS NULL OR dim_{name}_key IS NOT NULL)" for name in DIMENSION_NAMES
)

STAR_RUN_RESTART = f"""
    WITH summed AS (SELECT branch_id, dealer_id, model_id, date_id, {MEASURE_SUMS} FROM {LOADED_SALES} GROUP BY ALL),
    replacing AS (SELECT * FROM (SELECT *, {_STORED_KEY_LOOKUPS} FROM summed s) WHERE {_HAS_NO_NEW_MEMBER}),
    kept AS (SELECT * FROM prior_fact f ANTI JOIN replacing i ON {FACT_KEYS_MATCH})
    SELECT date_id, {TOTALS}
    FROM (SELECT date_id, revenue, units_sold FROM summed
          UNION ALL SELECT date_id, revenue, units_sold FROM kept LEFT JOIN prior_dim_date USING (dim_date_key))
    GROUP BY date_id"""

STAR_CONTROL_TABLE_REPLAY = f"""
    WITH loaded AS (
        SELECT 1 AS run_no, *, max(date_id) OVER () AS last_load FROM car_source WHERE {IS_PENDING}
        UNION ALL SELECT 2, *, greatest(max(date_id) OVER (), 'DT30395')
        FROM car_source WHERE {IS_PENDING} OR date_id > 'DT30395')
    SELECT run_no, date_id, count(*) AS row_count, count(DISTINCT dealer_id) AS dealer_count, {MEASURE_SUMS}, last_load
    FROM loaded GROUP BY run_no, date_id, last_load"""

CSV_TO_STAR_RUN = f"""
    SELECT dealer_id, count(*) AS row_count, count(DISTINCT branch_id) AS branch_count,
           count(DISTINCT model_id) AS model_count, {MEASURE_SUMS}
    FROM {ACCEPTED_LINES} WHERE date_id IS NOT NULL GROUP BY dealer_id"""
