"""DuckDB SQL fragments shared by the expected-result queries. Table names match those in the snapshot."""

SALES_COLUMNS = (
    "branch_id, dealer_id, model_id, revenue, units_sold, date_id, sale_day, sale_month, sale_year, "
    "branch_name, dealer_name"
)
FACT_KEYS = "dim_branch_key, dim_dealer_key, dim_model_key, dim_date_key"
DIMENSION_NAMES = ("branch", "dealer", "model", "date")

CATEGORY_EXPR = "string_split(model_id, '-')[1]"
UNIT_PRICE_EXPR = "revenue / nullif(units_sold, 0)"
ENRICHMENT_EXPRS = (
    f"{CATEGORY_EXPR} AS model_category, {UNIT_PRICE_EXPR} AS revenue_per_unit"
)
MEASURE_SUMS = "sum(revenue)::BIGINT AS revenue, sum(units_sold)::BIGINT AS units_sold"
TOTALS = f"count(*) AS row_count, {MEASURE_SUMS}"
SALE_DATE_EXPR = "CASE WHEN sale_year BETWEEN 1 AND 9999 THEN try(make_date(sale_year, sale_month, sale_day)) END"

WATERMARK = "(SELECT max(last_load) FROM load_watermark)"
IS_PENDING = f"(date_id IS NOT NULL AND coalesce(date_id > {WATERMARK}, true))"

# Expected contents of bronze after the next load.
LOADED_SALES = f"""(
    SELECT {SALES_COLUMNS}, false AS is_new FROM bronze_rows WHERE NOT {IS_PENDING}
    UNION ALL SELECT {SALES_COLUMNS}, true FROM car_source WHERE {IS_PENDING})"""

# The stored fact table left-joined to its dimensions on the surrogate keys.
DENORMALIZED_FACT = """(
    SELECT * FROM prior_fact
    LEFT JOIN prior_dim_branch USING (dim_branch_key) LEFT JOIN prior_dim_dealer USING (dim_dealer_key)
    LEFT JOIN prior_dim_model USING (dim_model_key) LEFT JOIN prior_dim_date USING (dim_date_key))"""


def ascii_lower(expr: str) -> str:
    return (
        f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def latest_names_sql(dimension: str, sales: str = "car_source") -> str:
    """Build a subquery that returns the latest name for each non-null id."""
    return f"""(
        SELECT {dimension}_id, {dimension}_name FROM {sales} WHERE {dimension}_id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY {dimension}_id ORDER BY date_id DESC NULLS LAST, {dimension}_name DESC NULLS LAST) = 1)"""


def union_for_each(template: str, names: tuple[str, ...] = DIMENSION_NAMES) -> str:
    """Substitute each name for ``#`` in ``template`` and combine the queries with UNION ALL."""
    return " UNION ALL ".join(f"({template.replace('#', name)})" for name in names)
