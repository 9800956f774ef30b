"""Reference SQL for :mod:`forecourt.queries.models`. Only the price effects have an exact expected result."""

_ITERATION_CTES = ", ".join(
    f"""
    models_{iteration} AS MATERIALIZED (
        SELECT model_id, avg(y - effect) AS effect FROM prices JOIN dealers_{iteration - 1} USING (dealer_id) GROUP BY 1),
    dealers_{iteration} AS MATERIALIZED (
        SELECT dealer_id, avg(y - effect) AS effect, count(*) AS row_count
        FROM prices JOIN models_{iteration} USING (model_id) GROUP BY 1)"""
    for iteration in range(1, 11)
)

DEALER_PRICE_EFFECTS = f"""
    WITH prices AS (
        SELECT dealer_id, model_id, ln(revenue / units_sold) AS y FROM car_source
        WHERE dealer_id IS NOT NULL AND model_id IS NOT NULL AND revenue > 0 AND units_sold > 0),
    dealers_0 AS (SELECT DISTINCT dealer_id, 0 AS effect FROM prices), {_ITERATION_CTES}
    SELECT dealer_id, row_count, exp(effect) AS price_factor FROM dealers_10"""
