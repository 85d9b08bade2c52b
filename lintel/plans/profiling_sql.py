"""DuckDB reference queries for the jobs in `profiling`."""

from lintel.plans.homes_sql import PEARSON, WITH_HOMES

MISSING_RATIO = f"""{WITH_HOMES}
SELECT *, row_number() OVER (ORDER BY n_missing DESC, col_name)::INT AS place
FROM (SELECT col_name, count(*) - count(text) AS n_missing,
    100 * n_missing / count(*) AS missing_pct
      FROM stacked_cells GROUP BY col_name)
WHERE n_missing > 0 QUALIFY place <= 30"""

NEAR_CONSTANT_COLUMNS = f"""{WITH_HOMES}
SELECT *, (sum(n_top) OVER (PARTITION BY col_name))::BIGINT AS n_present,
       n_top / n_present AS top_share
FROM (SELECT col_name, CASE WHEN col_type = 'string' THEN text END AS top_text,
    number AS top_number,
             count(*) AS n_top
      FROM stacked_cells WHERE text IS NOT NULL GROUP BY ALL)
QUALIFY top_share >= 0.99"""

CLASS_MEANS = f"""{WITH_HOMES}
SELECT ms_sub_class, col_name, count(number) AS n_values, avg(number) AS mean_value
FROM kept_numbers JOIN kept USING (id)
WHERE ms_sub_class IS NOT NULL AND col_name <> 'ms_sub_class' GROUP BY ALL"""

# Subtract each column's minimum, since `corr` loses precision on values far from zero.
_WITH_CORRELATION_MATRIX = f"""{WITH_HOMES},
lows AS (SELECT *, min(number) OVER (PARTITION BY col_name) AS low FROM kept_numbers),
matrix AS (
    SELECT col_a, col_b, count(x) AS n_pairs, {PEARSON} AS r
    FROM (SELECT a.col_name AS col_a, b.col_name AS col_b,
                 CASE WHEN b.number IS NOT NULL THEN a.number - a.low END AS x,
                 CASE WHEN a.number IS NOT NULL THEN b.number - b.low END AS y
          FROM lows a JOIN lows b USING (id))
    GROUP BY col_a, col_b)"""

CORRELATION_MATRIX = f"{_WITH_CORRELATION_MATRIX} SELECT * FROM matrix"

PRICE_CORRELATED_FEATURES = f"""{_WITH_CORRELATION_MATRIX},
chosen AS (SELECT col_a, r AS price_r FROM matrix WHERE col_b = 'sale_price' AND abs(r) > 0.5)
SELECT col_a, col_b, r, price_r FROM matrix JOIN chosen USING (col_a)
WHERE col_b IN (SELECT col_a FROM chosen)"""

COLLINEAR_PAIRS = f"""{_WITH_CORRELATION_MATRIX}
SELECT * FROM matrix WHERE col_a < col_b AND abs(r) > 0.5 AND 'sale_price' NOT IN (col_a, col_b)"""
