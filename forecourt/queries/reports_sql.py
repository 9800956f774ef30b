"""Reference SQL for the expected results of :mod:`forecourt.queries.reports`."""

from forecourt.queries.common_sql import (
    CATEGORY_EXPR,
    DENORMALIZED_FACT,
    UNIT_PRICE_EXPR,
    SALE_DATE_EXPR,
    MEASURE_SUMS,
    TOTALS,
)

_HAS_VALID_MONTH = "sale_year IS NOT NULL AND sale_month BETWEEN 1 AND 12"
_PRICED_SALES = """(
    SELECT *, revenue / units_sold AS price FROM car_source
    WHERE model_id IS NOT NULL AND revenue > 0 AND units_sold > 0)"""

UNITS_BY_YEAR_BRANCH = """
    SELECT sale_year, branch_name, sum(units_sold)::BIGINT AS total_units FROM bronze_rows GROUP BY ALL
    ORDER BY sale_year NULLS FIRST, total_units DESC NULLS LAST, branch_name NULLS FIRST"""

CALENDAR_ROLLUP = f"""
    SELECT *, {UNIT_PRICE_EXPR} AS revenue_per_unit
    FROM (SELECT CASE WHEN sale_year IS NULL THEN 'total' WHEN sale_quarter IS NULL THEN 'year'
                      WHEN sale_month IS NULL THEN 'quarter' ELSE 'month' END AS grain,
                 sale_year, sale_quarter, sale_month, {TOTALS}
          FROM (SELECT *, (sale_month + 2) // 3 AS sale_quarter FROM car_source WHERE {_HAS_VALID_MONTH})
          GROUP BY ROLLUP (sale_year, sale_quarter, sale_month) HAVING count(*) > 0)"""

_MONTH_PIVOT_COLUMNS = ", ".join(
    f"coalesce(sum(units_sold) FILTER (sale_month = {month}), 0)::BIGINT AS m{month:02d}"
    for month in range(1, 13)
)

CATEGORY_MONTH_PIVOT = f"""
    SELECT {CATEGORY_EXPR} AS model_category, sale_year, {_MONTH_PIVOT_COLUMNS},
           coalesce(sum(units_sold) FILTER ((sale_month BETWEEN 1 AND 12) IS NOT TRUE), 0)::BIGINT AS other_units,
           coalesce(sum(units_sold), 0)::BIGINT AS total_units
    FROM car_source GROUP BY ALL"""

CATEGORY_MONTHLY_SHARE = f"""
    SELECT *, units_sold / sum(units_sold) OVER (PARTITION BY sale_year, sale_month) AS unit_share,
           (rank() OVER (PARTITION BY sale_year, sale_month ORDER BY units_sold DESC))::INT AS rank_no
    FROM (SELECT sale_year, sale_month, {CATEGORY_EXPR} AS model_category, sum(units_sold)::BIGINT AS units_sold
          FROM car_source WHERE model_id IS NOT NULL AND {_HAS_VALID_MONTH} AND units_sold > 0 GROUP BY ALL)"""

DEALER_YEAR_OVER_YEAR = f"""
    WITH months AS (
        SELECT dealer_id, sale_year, sale_month, sum(revenue)::BIGINT AS revenue FROM car_source
        WHERE dealer_id IS NOT NULL AND revenue IS NOT NULL AND {_HAS_VALID_MONTH} GROUP BY ALL)
    SELECT m.*, p.revenue AS prior_revenue,
           CASE WHEN p.revenue > 0 THEN (m.revenue - p.revenue) / p.revenue END AS growth
    FROM months m LEFT JOIN months p
      ON p.dealer_id = m.dealer_id AND p.sale_month = m.sale_month AND p.sale_year = m.sale_year::BIGINT - 1"""

DEALER_RUNNING_REVENUE = f"""
    WITH days AS (
        SELECT dealer_id, {SALE_DATE_EXPR} AS sale_date, coalesce(sum(revenue), 0)::BIGINT AS revenue
        FROM car_source WHERE dealer_id IS NOT NULL AND sale_date IS NOT NULL GROUP BY ALL)
    SELECT *, (sum(revenue) OVER (PARTITION BY dealer_id, year(sale_date) ORDER BY sale_date))::BIGINT AS revenue_ytd,
           (sum(revenue) OVER (
               PARTITION BY dealer_id ORDER BY sale_date RANGE INTERVAL 27 DAYS PRECEDING))::BIGINT AS revenue_28d
    FROM days"""

SALES_BY_DEALER_NAME_AS_OF = f"""
    WITH sales AS (SELECT * FROM car_source WHERE dealer_id IS NOT NULL AND date_id IS NOT NULL),
    names AS (
        SELECT dealer_id, date_id, max(dealer_name) AS name_as_of FROM sales WHERE dealer_name IS NOT NULL GROUP BY ALL)
    SELECT s.dealer_id, name_as_of, min(s.date_id) AS first_date_id, max(s.date_id) AS last_date_id, {TOTALS}
    FROM sales s ASOF LEFT JOIN names n ON s.dealer_id = n.dealer_id AND s.date_id >= n.date_id
    GROUP BY s.dealer_id, name_as_of"""

BRANCH_COHORT_RETENTION = """
    WITH active AS (
        SELECT DISTINCT branch_id, make_date(sale_year, sale_month, 1) AS month FROM car_source
        WHERE branch_id IS NOT NULL AND sale_year BETWEEN 1 AND 9999 AND sale_month BETWEEN 1 AND 12
          AND units_sold > 0),
    cohorts AS (
        SELECT branch_id, min(month) AS cohort, count(*) OVER (PARTITION BY min(month)) AS cohort_size
        FROM active GROUP BY branch_id)
    SELECT year(cohort)::INT AS cohort_year, month(cohort)::INT AS cohort_month,
           date_diff('month', cohort, month)::INT AS months_since, count(*) AS active_branches, cohort_size,
           count(*) / cohort_size AS retention
    FROM active JOIN cohorts USING (branch_id) GROUP BY cohort, month, cohort_size"""

APPROX_FREQUENT_DEALER_MODELS = """
    SELECT dealer_id, model_id, count(*) AS row_estimate FROM car_source
    WHERE dealer_id IS NOT NULL AND model_id IS NOT NULL GROUP BY dealer_id, model_id
    QUALIFY count(*) * 2000 >= sum(count(*)) OVER ()"""

MODEL_PRICE_QUARTILES = f"""
    SELECT model_id, sale_year, count(*) AS row_count, min(price) AS min_price, quantile_cont(price, 0.25) AS q1_price,
           median(price) AS median_price, quantile_cont(price, 0.75) AS q3_price, max(price) AS max_price
    FROM {_PRICED_SALES} GROUP BY ALL"""

UNIT_PRICE_OUTLIERS = f"""
    SELECT branch_id, dealer_id, model_id, date_id, revenue, units_sold, price AS revenue_per_unit, median_price,
           if(price > median_price, 'high', 'low') AS direction
    FROM {_PRICED_SALES}
    JOIN (SELECT model_id, list(price ORDER BY price)[(count(*) + 1) // 2] AS median_price
          FROM {_PRICED_SALES} GROUP BY model_id) USING (model_id)
    WHERE price > 4 * median_price OR price < median_price / 4"""

CATEGORY_PRICE_VOLUME_INDEX = f"""
    WITH years AS (
        SELECT model_id, {CATEGORY_EXPR} AS model_category, sale_year, sum(units_sold) AS q,
               sum(revenue) / sum(units_sold) AS p
        FROM {_PRICED_SALES} GROUP BY ALL)
    SELECT y.model_category, y.sale_year, count(*) AS model_count, sum(y.p * b.q) / sum(b.p * b.q) AS price_index,
           sum(y.p * y.q) / sum(y.p * b.q) AS volume_index
    FROM years y JOIN years b ON b.model_id = y.model_id AND b.sale_year = y.sale_year::BIGINT - 1 GROUP BY ALL"""

STAR_REVENUE_BY_YEAR_DEALER = f"""
    WITH years AS (
        SELECT date_id, sale_year FROM car_source WHERE sale_year IS NOT NULL GROUP BY date_id, sale_year
        QUALIFY row_number() OVER (PARTITION BY date_id ORDER BY count(*) DESC, sale_year DESC) = 1),
    names AS (
        SELECT dealer_id, first(dealer_name ORDER BY dim_dealer_key) AS dealer_name FROM prior_dim_dealer GROUP BY ALL)
    SELECT sale_year, dealer_id, names.dealer_name, {TOTALS}
    FROM {DENORMALIZED_FACT} LEFT JOIN years USING (date_id) LEFT JOIN names USING (dealer_id) GROUP BY ALL"""

STAR_WIDE_EXPORT = f"""
    SELECT branch_id, branch_name, dealer_id, dealer_name, model_id, {CATEGORY_EXPR} AS model_category, date_id,
           revenue, units_sold, {UNIT_PRICE_EXPR} AS revenue_per_unit
    FROM {DENORMALIZED_FACT}"""

STAR_DEALER_CATEGORY_CUBE = f"""
    SELECT ['both', 'dealer', 'category', 'total'][grouping(dealer_id, model_category) + 1] AS grain,
           dealer_id, model_category, count(*) AS row_count, count(DISTINCT branch_id) AS branch_count, {MEASURE_SUMS}
    FROM ({STAR_WIDE_EXPORT}) GROUP BY CUBE (dealer_id, model_category) HAVING count(*) > 0"""

STAR_TOP_MODELS_PER_DEALER = f"""
    SELECT dealer_id, (row_number() OVER (PARTITION BY dealer_id ORDER BY revenue DESC, model_id))::INT AS rank_no,
           model_id, revenue, units_sold
    FROM (SELECT dealer_id, model_id, coalesce(sum(revenue), 0)::BIGINT AS revenue,
                 coalesce(sum(units_sold), 0)::BIGINT AS units_sold
          FROM {DENORMALIZED_FACT} WHERE dealer_id IS NOT NULL AND model_id IS NOT NULL GROUP BY ALL)
    QUALIFY rank_no <= 3"""

STAR_BRANCH_REVENUE_ABC = f"""
    WITH ranked AS (
        SELECT *, row_number() OVER w AS rank_no, sum(revenue) OVER w AS so_far, sum(revenue) OVER () AS total
        FROM (SELECT branch_id, sum(revenue)::BIGINT AS revenue FROM {DENORMALIZED_FACT}
              WHERE branch_id IS NOT NULL GROUP BY branch_id HAVING sum(revenue) > 0)
        WINDOW w AS (ORDER BY revenue DESC, branch_id))
    SELECT branch_id, revenue, rank_no, so_far / total AS cumulative_share,
           CASE WHEN (so_far - revenue) * 100 < total * 80 THEN 'A'
                WHEN (so_far - revenue) * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
    FROM ranked"""

STAR_MODEL_PAIR_AFFINITY = f"""
    WITH sells AS (
        SELECT *, count(*) OVER (PARTITION BY model_id) AS n
        FROM (SELECT DISTINCT branch_id, model_id FROM {DENORMALIZED_FACT}
              WHERE branch_id IS NOT NULL AND model_id IS NOT NULL AND units_sold > 0))
    SELECT a.model_id AS model_a, b.model_id AS model_b, count(*) AS branches_both, a.n AS branches_a,
           b.n AS branches_b, count(*) * (SELECT count(DISTINCT branch_id) FROM sells) / (a.n * b.n) AS lift
    FROM sells a JOIN sells b ON a.branch_id = b.branch_id AND a.model_id < b.model_id
    GROUP BY a.model_id, b.model_id, a.n, b.n HAVING count(*) >= 3"""
