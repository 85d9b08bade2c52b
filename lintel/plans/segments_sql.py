"""DuckDB reference queries for the jobs in `segments`."""

from lintel.plans.homes_sql import WITH_HOMES

BEST_SPLIT_PER_FEATURE = f"""{WITH_HOMES},
per_value AS (
    SELECT col_name AS feature, number AS threshold, count(*) AS n,
           sum(label - (SELECT avg(label) FROM labelled)) AS g
    FROM kept_numbers JOIN labelled USING (id) WHERE col_name <> 'sale_price'
    GROUP BY col_name, number),
sides AS (
    SELECT feature, threshold, missing_left, sum(n) OVER upto AS n_left, sum(g) OVER upto AS g_left,
           sum(n) OVER whole - n_left AS n_right, sum(g) OVER whole - g_left AS g_right
    FROM (SELECT *, unnest([true, false]) AS missing_left FROM per_value)
    WINDOW whole AS (PARTITION BY feature, missing_left),
           upto AS (PARTITION BY feature,
               missing_left ORDER BY (threshold IS NULL) <> missing_left, threshold)
    QUALIFY threshold < max(threshold) OVER whole),
near_best AS (
    SELECT feature, threshold, missing_left, n_left::BIGINT AS n_left, n_right::BIGINT AS n_right,
           (g_left ** 2 / (n_left + 1) + g_right ** 2 / (n_right + 1)
            - (g_left + g_right) ** 2 / (n_left + n_right + 1)) / 2 AS gain
    FROM sides
    QUALIFY max(gain) OVER (PARTITION BY feature) - gain <= 1e-9 * abs(gain))
SELECT * FROM near_best
QUALIFY row_number() OVER (PARTITION BY feature ORDER BY threshold, missing_left DESC) = 1"""
