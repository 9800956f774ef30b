"""Reference SQL for the expected results of :mod:`forecourt.queries.streams`, computed in one batch over all rows."""

from forecourt.queries.common_sql import (
    CATEGORY_EXPR,
    ENRICHMENT_EXPRS,
    UNIT_PRICE_EXPR,
    SALE_DATE_EXPR,
    SALES_COLUMNS,
    MEASURE_SUMS,
    TOTALS,
)
from forecourt.queries.dimensions_sql import DIM_DEALER_UPSERT
from forecourt.queries.landing_sql import ACCEPTED_LINES

_DATED_SALES = (
    f"(SELECT *, {SALE_DATE_EXPR} AS day FROM car_source WHERE day IS NOT NULL)"
)

STREAM_LAND_CSV_FILES = f"SELECT * FROM {ACCEPTED_LINES}"

STREAM_BRONZE_TO_SILVER = f"SELECT *, {ENRICHMENT_EXPRS} FROM bronze_rows"

STREAM_DISTINCT_SALES = f"SELECT DISTINCT {SALES_COLUMNS} FROM bronze_rows"

# Surrogate keys are excluded because those of new members depend on arrival order.
STREAMED_DEALERS_WITHOUT_KEYS = (
    f"SELECT dealer_id, dealer_name, prior_key FROM ({DIM_DEALER_UPSERT})"
)

STREAM_STAR_MERGE = f"""
    SELECT *, {UNIT_PRICE_EXPR} AS revenue_per_unit
    FROM (SELECT branch_id, dealer_id, model_id, date_id, {MEASURE_SUMS} FROM car_source GROUP BY ALL)"""

STREAM_WEEKLY_CATEGORY_SALES = f"""
    SELECT day - (isodow(day) - 1)::INT AS week_start, {CATEGORY_EXPR} AS model_category, {TOTALS}
    FROM {_DATED_SALES} GROUP BY ALL"""

STREAM_BRANCH_SELLING_SPELLS = f"""
    WITH sales AS (SELECT * FROM {_DATED_SALES} WHERE branch_id IS NOT NULL),
    starts AS (
        SELECT branch_id, day AS first_date FROM (SELECT DISTINCT branch_id, day FROM sales)
        QUALIFY coalesce(day - lag(day) OVER (PARTITION BY branch_id ORDER BY day) > 30, true))
    SELECT s.branch_id, first_date, max(day) AS last_date, count(*) AS row_count, sum(revenue)::BIGINT AS revenue
    FROM sales s ASOF JOIN starts ON s.branch_id = starts.branch_id AND day >= first_date
    GROUP BY s.branch_id, first_date"""
