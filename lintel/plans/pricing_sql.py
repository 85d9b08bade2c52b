"""DuckDB reference queries for the jobs in `pricing`."""

from lintel.plans.homes_sql import WITH_HOMES

BASELINE_PRICE_FILE = f"""{WITH_HOMES},
prices AS (
    SELECT id, local_mean, exp(coalesce(local_mean, (SELECT avg(label) FROM labelled))) - 1 AS price
    FROM homes_score
    LEFT JOIN (SELECT neighborhood, avg(label) AS local_mean FROM labelled
        GROUP BY ALL) USING (neighborhood))
SELECT id, price AS sale_price,
       CASE WHEN price IS NULL THEN 'unscored' WHEN local_mean IS NULL THEN 'overall'
            ELSE 'neighborhood' END AS basis
FROM price_template LEFT JOIN prices USING (id)"""
