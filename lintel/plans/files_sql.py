"""DuckDB reference queries for the jobs in `files`."""

from lintel.plans.homes_sql import VALUE_LISTS, cells

_IS_NULL_TOKEN = "IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null')"
_IS_INTEGER = "regexp_full_match(text, '[+-]?[0-9]+')"
_IS_DECIMAL = """(regexp_full_match(text, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
    AND coalesce(isfinite(try_cast(text AS DOUBLE)), false))"""

_WITH_FIELDS = f"""
WITH lines AS (
    SELECT *, regexp_replace(line_text, '\\r$', '') AS body,
           CASE WHEN regexp_full_match(body || ',', '(("([^"]|"")*"|[^",]*),)+')
                THEN regexp_extract_all(body || ',', '("(?:[^"]|"")*"|[^",]*),', 1) END AS fields
    FROM home_csv_lines),
fields AS (
    SELECT file_id, line_no, col_no,
           CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""',
               '"') ELSE field END AS unquoted
    FROM (SELECT file_id, line_no, unnest(fields) AS field,
        generate_subscripts(fields, 1) AS col_no FROM lines)),
names AS (SELECT file_id, col_no, unquoted AS col_name FROM fields WHERE line_no = 1),
headers AS (
    SELECT file_id, any_value(body) AS header, count(*) AS width,
           CASE WHEN bool_or(col_name = 'sale_price') THEN 'train' ELSE 'score' END AS origin
    FROM names JOIN lines USING (file_id) WHERE line_no = 1 GROUP BY file_id),
records AS (
    SELECT *, coalesce(len(fields) = width, false) AS has_shape
    FROM lines JOIN headers USING (file_id) WHERE line_no > 1 AND body <> ''),
texts AS (
    SELECT file_id, line_no, col_no, col_name, body = header AS in_header_copy,
           CASE WHEN unquoted NOT {_IS_NULL_TOKEN} THEN unquoted END AS text
    FROM records JOIN fields USING (file_id, line_no) JOIN names USING (file_id, col_no)
    WHERE has_shape)"""

WITH_VALIDATED_LINES = f"""{_WITH_FIELDS},
contents AS (
    SELECT file_id, line_no, max(try_cast(text AS BIGINT)) FILTER (col_name = 'id') AS id,
           bool_or(text IS NOT NULL AND NOT CASE col_type
               WHEN 'bigint' THEN {_IS_INTEGER} AND try_cast(text AS BIGINT) IS NOT NULL
               WHEN 'int' THEN {_IS_INTEGER} AND try_cast(text AS INT) IS NOT NULL
               WHEN 'double' THEN {_IS_DECIMAL} ELSE true END) AS has_bad_number
    FROM texts JOIN column_rules USING (col_name) GROUP BY ALL),
checked AS (
    SELECT file_id, line_no, line_text, origin, id,
           CASE WHEN NOT has_shape THEN 'bad_shape' WHEN has_bad_number THEN 'bad_number'
                WHEN id IS NULL THEN 'no_id' END AS fault
    FROM records LEFT JOIN contents USING (file_id, line_no)),
sorted_lines AS (
    SELECT *, coalesce(fault, CASE
        WHEN row_number() OVER (PARTITION BY origin, id, fault ORDER BY file_id, line_no) > 1
        THEN 'repeated_id' END) AS reason
    FROM checked)"""

INGEST_HOME_CSV = f"""{WITH_VALIDATED_LINES}
SELECT origin, id, file_id, line_no,
       max(try_cast(text AS DOUBLE)) FILTER (treatment = 'target') AS sale_price,
       {VALUE_LISTS.format(number="try_cast(text AS DOUBLE)", text="text")}
FROM sorted_lines JOIN column_rules ON treatment <> 'key' LEFT
JOIN texts USING (file_id, line_no, col_name)
WHERE reason IS NULL GROUP BY ALL"""

CSV_REJECTED_LINES = f"""{WITH_VALIDATED_LINES}
SELECT file_id, line_no, reason, line_text FROM sorted_lines WHERE reason IS NOT NULL"""

CSV_SCHEMA_INFERENCE = f"""{_WITH_FIELDS}
SELECT file_id, col_no::INT AS col_no, col_name,
       CASE WHEN bool_and({_IS_INTEGER} AND try_cast(text AS BIGINT) IS NOT NULL)
           FILTER (text IS NOT NULL)
                 THEN 'bigint'
            WHEN bool_or(NOT {_IS_DECIMAL}) FILTER (text IS NOT NULL) THEN 'string'
            ELSE 'double' END AS inferred_type,
       count(text) AS n_present, count(line_no) - count(text) AS n_missing
FROM names LEFT JOIN (FROM texts WHERE NOT in_header_copy) USING (file_id, col_no, col_name)
GROUP BY file_id, col_no, col_name"""

CSV_EXPORT_ROUNDTRIP = f"""
SELECT id, max(number) FILTER (treatment = 'target') AS sale_price,
       {VALUE_LISTS.format(number="number", text=f"CASE WHEN text NOT {_IS_NULL_TOKEN} THEN text END")}
FROM ({cells("homes_train", "id")}) GROUP BY id"""
