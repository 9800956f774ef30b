"""Reference SQL for the expected results of :mod:`forecourt.queries.silver`."""

from forecourt.queries.common_sql import (
    DIMENSION_NAMES,
    ENRICHMENT_EXPRS,
    LOADED_SALES,
    UNIT_PRICE_EXPR,
    SALE_DATE_EXPR,
    SALES_COLUMNS,
    TOTALS,
    ascii_lower,
    union_for_each,
    latest_names_sql,
)

SILVER_REBUILD = f"SELECT {SALES_COLUMNS}, {ENRICHMENT_EXPRS} FROM bronze_rows"

SILVER_UNITS_AS_TEXT = (
    f"SELECT * REPLACE (units_sold::VARCHAR AS units_sold) FROM ({SILVER_REBUILD})"
)

SILVER_PARTITION_REFRESH = f"""
    SELECT sale_year, sale_month, count(*) FILTER (NOT is_new) AS rows_before, count(*) AS rows_after,
           bool_or(is_new) AS touched, sum(revenue)::BIGINT AS revenue
    FROM {LOADED_SALES} GROUP BY sale_year, sale_month"""

MONTHLY_SUMMARY_MERGE = f"""
    SELECT * EXCLUDE (last_date_id), {UNIT_PRICE_EXPR} AS revenue_per_unit, last_date_id
    FROM (SELECT dealer_id, sale_year, sale_month, {TOTALS}, max(date_id) AS last_date_id
          FROM {LOADED_SALES} GROUP BY dealer_id, sale_year, sale_month)"""

_RULE_NAMES = (
    "missing_id",
    "padded_id",
    "missing_name",
    "missing_measure",
    "zero_units",
    "bad_date",
    "any",
)
_RULE_COUNTS_TEMPLATE = """
    SELECT '#' AS rule_name, count(*) FILTER ("#") AS failed_rows, count(*) FILTER ("#" IS NOT TRUE) AS passed_rows
    FROM judged"""

SOURCE_QUALITY_GATE = f"""
    WITH judged AS (
        SELECT [branch_id, dealer_id, model_id, date_id] AS ids,
               len(list_filter(ids, lambda i: i <> '')) < 4 AS missing_id,
               len(list_filter(ids, lambda i: i LIKE ' %' OR i LIKE '% ')) > 0 AS padded_id,
               coalesce(branch_name, '') = '' OR coalesce(dealer_name, '') = '' AS missing_name,
               revenue IS NULL OR units_sold IS NULL AS missing_measure,
               units_sold = 0 AS zero_units,
               ({SALE_DATE_EXPR}) IS NULL AS bad_date,
               missing_id OR padded_id OR missing_name OR missing_measure OR zero_units OR bad_date AS "any"
        FROM car_source)
    {union_for_each(_RULE_COUNTS_TEMPLATE, _RULE_NAMES)}"""

_NORMALIZED_ID = ascii_lower("trim(#_id, ' ')")
_CANONICAL_ID_JOIN = f"""
    LEFT JOIN (
        SELECT {_NORMALIZED_ID} AS plain_#, first(#_id ORDER BY uses DESC NULLS FIRST, #_id) AS right_#
        FROM (SELECT #_id, count(*) AS uses FROM car_source GROUP BY #_id UNION ALL SELECT #_id, NULL FROM prior_dim_#)
        WHERE trim(#_id, ' ') <> '' GROUP BY plain_#) ON plain_# = {_NORMALIZED_ID}"""

SALES_CLEANSE = f"""
    WITH mended AS (
        SELECT {", ".join(f"right_{name} AS {name}_id" for name in DIMENSION_NAMES)}, s AS given,
               if(trim(branch_name, ' ') = '', NULL, branch_name) AS branch_name,
               if(trim(dealer_name, ' ') = '', NULL, dealer_name) AS dealer_name,
               revenue, units_sold, sale_day, sale_month, sale_year
        FROM car_source s {"".join(_CANONICAL_ID_JOIN.replace("#", name) for name in DIMENSION_NAMES)}),
    filled AS (
        SELECT m.* REPLACE (
            coalesce(m.branch_name, b.branch_name) AS branch_name,
            coalesce(m.dealer_name, d.dealer_name) AS dealer_name)
        FROM mended m
        LEFT JOIN {latest_names_sql("branch", "(FROM mended WHERE branch_name IS NOT NULL)")} b USING (branch_id)
        LEFT JOIN {latest_names_sql("dealer", "(FROM mended WHERE dealer_name IS NOT NULL)")} d USING (dealer_id))
    SELECT {SALES_COLUMNS}, struct_pack({SALES_COLUMNS}) IS DISTINCT FROM given AS repaired FROM filled"""

SOURCE_COLUMN_PROFILE = union_for_each(
    """
    WITH top AS (
        SELECT # AS value, count(*) AS n FROM car_source WHERE # IS NOT NULL GROUP BY # ORDER BY n DESC, # LIMIT 1)
    SELECT '#' AS column_name, count(*) - count(#) AS null_count, count(DISTINCT #) AS distinct_count,
           min(#)::VARCHAR AS min_value, max(#)::VARCHAR AS max_value, max(length(#::VARCHAR))::INT AS max_length,
           (SELECT value::VARCHAR FROM top) AS top_value, coalesce((SELECT n FROM top), 0) AS top_count
    FROM car_source""",
    tuple(SALES_COLUMNS.split(", ")),
)
