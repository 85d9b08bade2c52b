"""DuckDB reference queries for the jobs in `distributions`."""

from lintel.plans.homes_sql import SKEW, WITH_HOMES

_WITH_PRICE_SCALES = f"""{WITH_HOMES},
scales AS (SELECT 'raw' AS price_scale, sale_price AS x FROM priced UNION ALL SELECT 'log', label
    FROM labelled)"""

PRICE_NORMAL_FIT = f"""{_WITH_PRICE_SCALES}
SELECT price_scale, count(x) AS n_values, avg(x) AS mu, stddev_pop(x) AS sigma, {SKEW} AS skew
FROM (VALUES ('raw'), ('log')) names(price_scale) LEFT JOIN scales USING (price_scale)
GROUP BY price_scale"""

PRICE_HISTOGRAM = f"""{_WITH_PRICE_SCALES},
layouts AS (
    SELECT price_scale, count(*) AS n, min(x) AS low, max(x) AS high,
           2 * (quantile_cont(x, 0.75) - quantile_cont(x, 0.25)) / pow(n, 1 / 3) AS h,
           least(50, CASE WHEN h > 0 THEN ceil((high - low) / h) ELSE floor(sqrt(n)) END)::INT AS k
    FROM scales GROUP BY price_scale HAVING low < high),
counts AS (
    SELECT price_scale, least(k - 1, floor(k * (x - low) / (high - low)))::INT AS bin_no,
           count(*) AS n_in_bin
    FROM scales JOIN layouts USING (price_scale) GROUP BY ALL)
SELECT price_scale, bin_no, low + bin_no * width AS bin_low, low + (bin_no + 1) * width AS bin_high,
       coalesce(n_in_bin, 0) AS n_homes, n_homes / (n * width) AS density
FROM (SELECT *, (high - low) / k AS width, unnest(range(k))::INT AS bin_no FROM layouts)
LEFT JOIN counts USING (price_scale, bin_no)"""

PRICE_DENSITY_CURVE = f"""{_WITH_PRICE_SCALES},
fits AS (
    SELECT price_scale, avg(x) AS mu, stddev_pop(x) AS sigma,
           stddev_samp(x) * pow(count(*), -0.2) AS h,
           min(x) - 3 * h AS low, max(x) + 3 * h AS high
    FROM scales GROUP BY price_scale HAVING min(x) < max(x)),
points AS (
    SELECT *, low + point_no * (high - low) / 99 AS point
    FROM (SELECT *, unnest(range(100))::INT AS point_no FROM fits)),
curves AS (
    SELECT price_scale, point_no, point,
           avg(exp(-pow((point - x) / h, 2) / 2) / h) / sqrt(2 * pi()) AS kernel,
           any_value(exp(-pow((point - mu) / sigma, 2) / 2) / sigma) / sqrt(2 * pi()) AS normal
    FROM points JOIN scales USING (price_scale) GROUP BY ALL)
SELECT price_scale, point_no, point AS x,
       CASE WHEN kernel < 1e-15 THEN 0 ELSE kernel END AS kernel_density,
       CASE WHEN normal < 1e-15 THEN 0 ELSE normal END AS normal_density
FROM curves"""

SCATTER_BINS = f"""{WITH_HOMES},
points AS (
    SELECT col_name, number - min(number) OVER feature AS x,
           sale_price - min(sale_price) OVER feature AS y,
           max(number) OVER feature - min(number) OVER feature AS x_range,
           max(sale_price) OVER feature - min(sale_price) OVER feature AS y_range
    FROM kept_numbers JOIN priced USING (id) WHERE number IS NOT NULL AND col_name <> 'sale_price'
    WINDOW feature AS (PARTITION BY col_name))
SELECT col_name, CASE WHEN x_range > 0 THEN least(19,
    floor(20 * x / x_range)) ELSE 0 END::INT AS x_bin,
       CASE WHEN y_range > 0 THEN least(19, floor(20 * y / y_range)) ELSE 0 END::INT AS y_bin,
       count(*) AS n_homes
FROM points GROUP BY ALL"""

BOXCOX_LAMBDA = f"""{WITH_HOMES},
usable AS (SELECT col_name, CASE WHEN number > -1 THEN number END AS x FROM kept_numbers),
trials AS (
    SELECT col_name, power,
           (power - 1) * sum(ln(1 + x)) - count(x) / 2
               * ln(var_pop(CASE WHEN power = 0 THEN ln(1 + x) ELSE pow(1 + x,
                   power) / power END)) AS likelihood
    FROM (SELECT *, unnest(range(-10, 21)) / 10 AS power FROM usable) GROUP BY col_name, power
    HAVING min(x) < max(x)),
best AS (
    SELECT col_name, first(power ORDER BY likelihood DESC, power) AS best_lambda,
           max(likelihood) AS log_likelihood
    FROM trials GROUP BY col_name)
SELECT * FROM (SELECT col_name, count(x) AS n_values FROM usable GROUP BY col_name) LEFT
JOIN best USING (col_name)"""
