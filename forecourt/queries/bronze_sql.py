"""Expected results of :mod:`forecourt.queries.bronze`."""

from forecourt.queries.common_sql import (
    DENORMALIZED_FACT,
    IS_PENDING,
    LOADED_SALES,
    SALES_COLUMNS,
    TOTALS,
    WATERMARK,
)

BRONZE_INCREMENTAL_LOAD = f"""
    SELECT {SALES_COLUMNS}, (SELECT max(date_id) FROM car_source) AS last_load FROM car_source WHERE {IS_PENDING}"""

BRONZE_LOAD_RESTART = f"SELECT date_id, {TOTALS} FROM {LOADED_SALES} GROUP BY date_id"

BRONZE_BACKFILL_WINDOWS = f"""
    WITH ids AS (
        SELECT date_id, ceil(4 * row_number() OVER (ORDER BY date_id) / count(*) OVER ())::INT AS window_no
        FROM (SELECT DISTINCT date_id FROM car_source WHERE date_id IS NOT NULL))
    SELECT window_no, lag(max(date_id)) OVER (ORDER BY window_no) AS watermark_before,
           max(date_id) AS watermark_after, {TOTALS}
    FROM car_source JOIN ids USING (date_id) GROUP BY window_no"""

BRONZE_LOOKBACK_RELOAD = f"""
    WITH recent AS (
        SELECT DISTINCT date_id FROM car_source WHERE date_id IS NOT NULL AND NOT {IS_PENDING}
        ORDER BY date_id DESC LIMIT 30),
    both_layers AS (
        SELECT *, coalesce(date_id >= (SELECT min(date_id) FROM recent), {IS_PENDING}) <> was_there AS stays
        FROM (SELECT date_id, revenue, true AS was_there FROM bronze_rows
              UNION ALL SELECT date_id, revenue, false FROM car_source))
    SELECT date_id, count(*) FILTER (was_there) AS rows_before, count(*) FILTER (stays) AS rows_after,
           coalesce(sum(revenue) FILTER (was_there), 0)::BIGINT AS revenue_before,
           coalesce(sum(revenue) FILTER (stays), 0)::BIGINT AS revenue_after
    FROM both_layers WHERE was_there OR stays GROUP BY date_id"""

BRONZE_REPLAY_COMPACTION = """
    SELECT * FROM bronze_rows QUALIFY batch_name = max(batch_name) OVER (PARTITION BY date_id) OR date_id IS NULL"""

SOURCE_DATABASE_EXTRACT = f"SELECT {SALES_COLUMNS} FROM car_source WHERE {IS_PENDING}"

WATERMARK_BOUNDS = f"""
    SELECT {WATERMARK} AS last_load, max(date_id) AS max_date, count(*) FILTER (is_pending) AS pending_rows,
           count(DISTINCT date_id) FILTER (is_pending) AS pending_date_ids, count(*) - count(date_id) AS null_date_rows
    FROM (SELECT date_id, {IS_PENDING} AS is_pending FROM car_source)"""


def _extract_number_sql(expr: str) -> str:
    digits = f"regexp_replace({expr}, '[^0-9]', '', 'g')"
    return f"CASE WHEN length({digits}) BETWEEN 1 AND 18 THEN try_cast({digits} AS BIGINT) END"


WATERMARK_ORDER_AUDIT = f"""
    WITH ids AS (
        SELECT date_id, {_extract_number_sql("date_id")} AS id_number, {_extract_number_sql(WATERMARK)} AS loaded_number,
               {IS_PENDING} AS is_pending
        FROM car_source WHERE date_id IS NOT NULL)
    SELECT date_id,
           CASE WHEN id_number IS NULL THEN 'no_number'
                WHEN id_number > loaded_number AND NOT is_pending THEN 'skipped'
                WHEN id_number <= loaded_number AND is_pending THEN 'reloaded' END AS problem,
           id_number, count(*) AS row_count
    FROM ids WHERE problem IS NOT NULL GROUP BY ALL"""

LATE_ROWS_MISSED = f"""
    SELECT *, count(*) AS missing_count
    FROM (SELECT {SALES_COLUMNS} FROM car_source WHERE NOT {IS_PENDING}
          EXCEPT ALL SELECT {SALES_COLUMNS} FROM bronze_rows)
    GROUP BY ALL"""

BRONZE_DRIFT_AUDIT = f"""
    WITH copies AS (
        SELECT {SALES_COLUMNS}, count(*) FILTER (is_source) AS in_source, count(*) FILTER (NOT is_source) AS in_bronze
        FROM (SELECT {SALES_COLUMNS}, true AS is_source FROM car_source
              UNION ALL SELECT {SALES_COLUMNS}, false FROM bronze_rows)
        WHERE date_id <= {WATERMARK} GROUP BY ALL)
    SELECT date_id,
           CASE WHEN sum(in_bronze) = 0 THEN 'not_in_bronze' WHEN sum(in_source) = 0 THEN 'not_in_source'
                WHEN sum(in_source) <> sum(in_bronze) THEN 'row_count' ELSE 'content' END AS drift,
           sum(in_source)::BIGINT AS source_rows, sum(in_bronze)::BIGINT AS bronze_rows
    FROM copies GROUP BY date_id HAVING bool_or(in_source <> in_bronze)"""

LAYER_RECONCILIATION = f"""
    SELECT date_id, count(*) FILTER (layer = 1) AS source_count, count(*) FILTER (layer = 2) AS bronze_count,
           count(*) FILTER (layer = 3) AS fact_count,
           coalesce(sum(revenue) FILTER (layer = 1), 0)::BIGINT AS source_revenue,
           coalesce(sum(revenue) FILTER (layer = 2), 0)::BIGINT AS bronze_revenue,
           coalesce(sum(revenue) FILTER (layer = 3), 0)::BIGINT AS fact_revenue,
           source_count = bronze_count AND bronze_count = fact_count
               AND source_revenue = bronze_revenue AND bronze_revenue = fact_revenue AS agrees
    FROM (SELECT 1 AS layer, date_id, revenue FROM car_source
          UNION ALL SELECT 2, date_id, revenue FROM bronze_rows
          UNION ALL SELECT 3, date_id, revenue FROM {DENORMALIZED_FACT})
    GROUP BY date_id"""
