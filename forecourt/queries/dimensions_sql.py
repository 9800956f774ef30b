"""Reference SQL for the expected results of :mod:`forecourt.queries.dimensions`."""

from forecourt.queries.common_sql import (
    CATEGORY_EXPR,
    SALE_DATE_EXPR,
    union_for_each,
    latest_names_sql,
)


def _ids(dimension: str) -> str:
    return f"(SELECT DISTINCT {dimension}_id FROM car_source WHERE {dimension}_id IS NOT NULL)"


def _initial_load_sql(dimension: str, members_sql: str) -> str:
    return f"SELECT row_number() OVER (ORDER BY {dimension}_id) AS dim_{dimension}_key, * FROM {members_sql}"


def _upsert_sql(dimension: str, named: bool) -> str:
    name_column = ", if(m.#_id IS NULL, p.#_name, m.#_name) AS #_name" if named else ""
    return f"""
        WITH members AS {latest_names_sql(dimension) if named else _ids(dimension)}
        SELECT dim_#_key, p.#_id {name_column}, dim_#_key AS prior_key
        FROM prior_dim_# p LEFT JOIN members m ON p.#_id = m.#_id
        UNION ALL
        SELECT (SELECT greatest(max(dim_#_key), 0) FROM prior_dim_#) + row_number() OVER (ORDER BY #_id), *, NULL
        FROM members ANTI JOIN prior_dim_# USING (#_id)""".replace("#", dimension)


DIM_BRANCH_INITIAL = _initial_load_sql("branch", latest_names_sql("branch"))
DIM_DEALER_INITIAL = _initial_load_sql("dealer", latest_names_sql("dealer"))
DIM_MODEL_INITIAL = f"SELECT *, {CATEGORY_EXPR} AS model_category FROM ({_initial_load_sql('model', _ids('model'))})"
DIM_DATE_INITIAL = _initial_load_sql("date", _ids("date"))

DIM_BRANCH_UPSERT = _upsert_sql("branch", named=True)
DIM_DEALER_UPSERT = _upsert_sql("dealer", named=True)
DIM_MODEL_UPSERT = f"""
    SELECT dim_model_key, model_id, {CATEGORY_EXPR} AS model_category, prior_key FROM ({_upsert_sql("model", named=False)})"""
DIM_DATE_UPSERT = _upsert_sql("date", named=False)

_HISTORY_TEMPLATE = """
    WITH days AS (
        SELECT #_id, date_id, max(#_name) AS #_name FROM car_source
        WHERE #_id IS NOT NULL AND date_id IS NOT NULL AND #_name IS NOT NULL GROUP BY #_id, date_id),
    changes AS (
        SELECT * FROM days QUALIFY #_name IS DISTINCT FROM lag(#_name) OVER (PARTITION BY #_id ORDER BY date_id))
    SELECT #_id, (row_number() OVER w)::INT AS version_no, #_name, date_id AS valid_from,
           lead(date_id) OVER w AS valid_to, valid_to IS NULL AS is_current
    FROM changes WINDOW w AS (PARTITION BY #_id ORDER BY date_id)"""

DIM_BRANCH_HISTORY = _HISTORY_TEMPLATE.replace("#", "branch")
DIM_DEALER_HISTORY = _HISTORY_TEMPLATE.replace("#", "dealer")

DIM_BRANCH_REKEY = """
    WITH members AS (
        SELECT branch_id, row_number() OVER (ORDER BY branch_id) AS new_key,
               first(branch_name ORDER BY dim_branch_key) AS branch_name
        FROM prior_dim_branch WHERE branch_id IS NOT NULL GROUP BY branch_id),
    used AS (
        SELECT branch_id, count(*) AS n FROM prior_fact JOIN prior_dim_branch USING (dim_branch_key) GROUP BY branch_id)
    SELECT dim_branch_key AS old_key, branch_id, new_key, members.branch_name, coalesce(n, 0) AS fact_rows
    FROM prior_dim_branch LEFT JOIN members USING (branch_id) LEFT JOIN used USING (branch_id)"""

DIM_DATE_CALENDAR = f"""
    WITH votes AS (
        SELECT date_id, {SALE_DATE_EXPR} AS day, count(*) AS n FROM car_source WHERE date_id IS NOT NULL GROUP BY ALL)
    SELECT date_id, day AS calendar_date, year(day)::INT AS calendar_year, quarter(day)::INT AS calendar_quarter,
           month(day)::INT AS calendar_month, isodow(day)::INT AS weekday_no,
           count(day) OVER (PARTITION BY date_id) AS distinct_dates
    FROM votes QUALIFY row_number() OVER (PARTITION BY date_id ORDER BY day IS NULL, n DESC, day DESC) = 1"""

DIM_DISTINCT_MEMBERS = f"""
    SELECT *, count(*) OVER (PARTITION BY dimension, member_id) AS variant_count
    FROM (SELECT 'branch' AS dimension, branch_id AS member_id, branch_name AS attribute FROM bronze_rows
          UNION SELECT 'dealer', dealer_id, dealer_name FROM bronze_rows
          UNION SELECT 'model', model_id, {CATEGORY_EXPR} FROM bronze_rows
          UNION SELECT 'date', date_id, NULL FROM bronze_rows)"""

DIM_CHANGE_PREVIEW = union_for_each(
    f"""
    SELECT '#' AS dimension, coalesce(p.#_id, m.#_id) AS member_id,
           CASE WHEN p.#_id IS NULL THEN 'new' WHEN m.#_id IS NULL THEN 'absent'
                WHEN p.#_name IS NOT DISTINCT FROM m.#_name THEN 'unchanged' ELSE 'renamed' END AS status,
           dim_#_key AS stored_key, p.#_name AS stored_name, m.#_name AS incoming_name
    FROM (SELECT * FROM prior_dim_# WHERE #_id IS NOT NULL
          QUALIFY dim_#_key = min(dim_#_key) OVER (PARTITION BY #_id)) p
    FULL JOIN {latest_names_sql("#")} m ON p.#_id = m.#_id""",
    ("branch", "dealer"),
)

DIM_KEY_AUDIT = union_for_each("""
    SELECT '#' AS dimension, count(*) AS row_count, coalesce(max(dim_#_key) + 1, 1) AS next_key,
           count(*) - count(#_id) AS null_id_rows,
           (SELECT count(#_id) FROM (SELECT #_id FROM prior_dim_# GROUP BY #_id HAVING count(*) > 1)) AS repeated_ids,
           (SELECT count(*) FROM prior_dim_# ANTI JOIN prior_fact USING (dim_#_key)) AS unused_rows
    FROM prior_dim_#""")
