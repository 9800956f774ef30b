"""Reference SQL for the expected results of :mod:`forecourt.queries.landing`."""

from forecourt.queries.common_sql import SALES_COLUMNS, ascii_lower

_LINES = r"""(
    SELECT *, regexp_replace(line_text, if(is_header, '^\x{FEFF}|\r$', '\r$'), '', 'g') AS text
    FROM (SELECT *, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header FROM csv_lines))"""

_HEADER_NAMES = "branch_id dealer_id model_id revenue units_sold date_id day month year branchname dealername".split()
_NUMERIC_COLUMN_TYPES = {
    "Revenue": "BIGINT",
    "Units_Sold": "BIGINT",
    "Day": "INT",
    "Month": "INT",
    "Year": "INT",
}


def _text(name: str) -> str:
    return f"fields[list_position(names, '{name.lower()}')]"


def _parse_number_sql(name: str) -> str:
    is_integer = f"regexp_full_match({_text(name)}, ' *[+-]?[0-9]+ *')"
    return f"CASE WHEN {is_integer} THEN try_cast(trim({_text(name)}) AS {_NUMERIC_COLUMN_TYPES[name]}) END"


_INVALID_NUMBER_CASES = " ".join(
    f"WHEN {_text(name)} IS NOT NULL AND {_parse_number_sql(name)} IS NULL THEN '{name}'"
    for name in _NUMERIC_COLUMN_TYPES
)

VALIDATED_LINES = rf"""(
    WITH parsed AS (
        SELECT *, list_transform(
            regexp_extract_all(text || ',', '(?s)("(?:[^"\\]|\\.)*"|[^,]*),', 1),
            lambda f: nullif(CASE WHEN f LIKE '"%"' THEN regexp_replace(f[2:-2], '\\(["\\])', '\1', 'g') ELSE f END, '')
        ) AS fields
        FROM {_LINES} WHERE is_header OR text <> ''),
    headers AS (
        SELECT file_name, list_transform(fields, lambda f: {ascii_lower("f")}) AS names FROM parsed WHERE is_header)
    SELECT file_name, line_no, line_text, is_header,
           {_text("Branch_ID")} AS branch_id, {_text("Dealer_ID")} AS dealer_id, {_text("Model_ID")} AS model_id,
           {_parse_number_sql("Revenue")} AS revenue, {_parse_number_sql("Units_Sold")} AS units_sold, {_text("Date_ID")} AS date_id,
           {_parse_number_sql("Day")} AS sale_day, {_parse_number_sql("Month")} AS sale_month, {_parse_number_sql("Year")} AS sale_year,
           {_text("BranchName")} AS branch_name, {_text("DealerName")} AS dealer_name,
           CASE {_INVALID_NUMBER_CASES} END AS bad_number,
           CASE WHEN {" OR ".join(f"len(list_filter(names, lambda n: n = '{name}')) <> 1" for name in _HEADER_NAMES)}
                THEN 'header'
                WHEN is_header THEN NULL
                WHEN len(fields) <> len(names) THEN 'field_count'
                WHEN bad_number IS NOT NULL THEN 'number' END AS reason
    FROM parsed JOIN headers USING (file_name))"""

ACCEPTED_LINES = f"(SELECT file_name, {SALES_COLUMNS} FROM {VALIDATED_LINES} WHERE NOT is_header AND reason IS NULL)"

LAND_CSV_FILES = f"SELECT {SALES_COLUMNS} FROM car_source UNION ALL SELECT {SALES_COLUMNS} FROM {ACCEPTED_LINES}"

LAND_CSV_ALL_OR_NOTHING = f"""
    SELECT file_name, data_lines, bad_lines, if(is_clean, 'loaded', 'failed') AS status,
           if(is_clean, data_lines, 0) AS rows_landed, if(is_clean, coalesce(total, 0), 0)::BIGINT AS revenue
    FROM (SELECT file_name, count(*) FILTER (NOT is_header) AS data_lines,
                 count(reason) FILTER (NOT is_header) AS bad_lines, count(reason) = 0 AS is_clean, sum(revenue) AS total
          FROM {VALIDATED_LINES} GROUP BY file_name)"""

LAND_CSV_QUARANTINE = f"""
    SELECT file_name, line_no, reason, CASE WHEN reason = 'number' THEN bad_number END AS bad_field, line_text
    FROM {VALIDATED_LINES} WHERE NOT is_header AND reason IS NOT NULL"""

CSV_HEADER_DRIFT = f"""
    WITH headers AS (
        SELECT file_name, string_split(replace({ascii_lower("text")}, '"', ''), ',') AS names,
               {[*_HEADER_NAMES, "product_name"]} AS expected
        FROM {_LINES} WHERE is_header)
    SELECT file_name, len(names)::INT AS field_count,
           coalesce(array_to_string(list_filter(expected, lambda n: n NOT IN names), ','), '') AS missing_names,
           coalesce(array_to_string(list_filter(names, lambda n: n NOT IN expected), ','), '') AS extra_names,
           list_filter(names, lambda n, i: n IN expected AND list_position(names, n) = i)
               <> list_filter(expected, lambda n: n IN names) AS reordered
    FROM headers"""

CSV_REDELIVERED_FILES = f"""
    WITH files AS (
        SELECT file_name, max(text) FILTER (is_header) AS header,
               coalesce(list(text ORDER BY text) FILTER (NOT is_header AND text <> ''), []) AS content
        FROM {_LINES} GROUP BY file_name)
    SELECT file_name, len(content) AS data_lines, min(file_name) OVER (PARTITION BY header, content) AS first_file,
           first_file <> file_name AS is_repeat
    FROM files"""

LAND_CSV_SKIP_REDELIVERED = f"""
    SELECT * FROM {ACCEPTED_LINES} WHERE file_name IN (SELECT first_file FROM ({CSV_REDELIVERED_FILES}))"""
