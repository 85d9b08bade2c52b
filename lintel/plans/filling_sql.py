"""DuckDB reference queries for the jobs in `filling`."""

from lintel.plans.homes_sql import (
    STABLE_FOLD,
    WITH_HOMES,
    WITH_PREPARED,
    build_pivot_sql,
)

_MODE_COLUMNS = "ms_zoning exterior_1st exterior_2nd electrical kitchen_qual sale_type"

_CONSTANT_FILL_COLUMNS = """
    alley mas_vnr_type mas_vnr_area:DOUBLE
    bsmt_qual bsmt_cond bsmt_exposure bsmt_fin_type1 bsmt_fin_sf1:DOUBLE
    bsmt_fin_type2 bsmt_fin_sf2:DOUBLE bsmt_unf_sf:DOUBLE total_bsmt_sf:DOUBLE bsmt_full_bath:DOUBLE
    bsmt_half_bath:DOUBLE functional fireplace_qu garage_type garage_yr_blt:DOUBLE garage_finish
    garage_cars:DOUBLE garage_area:DOUBLE garage_qual garage_cond
    pool_qc fence misc_feature mo_sold:INT"""

_FRONTAGE = "CASE WHEN NOT isnan(lot_frontage) THEN lot_frontage END AS frontage"

FILL_CONSTANTS = f"""{WITH_PREPARED}
SELECT origin, id, {build_pivot_sql("text", _CONSTANT_FILL_COLUMNS)} FROM filled GROUP BY origin, id"""

IMPUTE_MODE = f"""{WITH_PREPARED}
SELECT origin, id, {build_pivot_sql("text", _MODE_COLUMNS)} FROM filled GROUP BY origin, id"""

WITH_IMPUTED_FRONTAGE = f"""{WITH_HOMES},
lots AS (SELECT origin, id, neighborhood, {_FRONTAGE} FROM stacked),
filled_lots AS (
    SELECT origin, id, neighborhood, coalesce(frontage, median) AS lot_frontage,
           frontage IS NULL AND median IS NOT NULL AS was_filled
    FROM lots LEFT JOIN (SELECT neighborhood, quantile_cont(frontage, 0.5) AS median FROM lots
        GROUP BY ALL)
    USING (neighborhood))"""

IMPUTE_GROUP_MEDIAN = f"{WITH_IMPUTED_FRONTAGE} SELECT * FROM filled_lots"

OUT_OF_FOLD_IMPUTE = f"""{WITH_HOMES},
folded AS (SELECT id, {STABLE_FOLD} AS fold, neighborhood, {_FRONTAGE} FROM kept),
others AS (SELECT * FROM (SELECT *, unnest(range(5)) AS for_fold FROM folded)
    WHERE for_fold <> fold),
medians AS (SELECT for_fold AS fold, neighborhood, quantile_cont(frontage, 0.5) AS median
    FROM others GROUP BY ALL),
categories AS (SELECT id, col_name, text FROM kept_cells WHERE fill_rule = 'mode'),
modes AS (
    SELECT for_fold AS fold, col_name, first(text ORDER BY n DESC, text) AS mode
    FROM (SELECT for_fold, col_name, text, count(*) AS n
          FROM categories JOIN others USING (id) WHERE text IS NOT NULL GROUP BY ALL)
    GROUP BY ALL)
SELECT id, fold, coalesce(frontage, median) AS lot_frontage,
       {build_pivot_sql("coalesce(text, mode)", _MODE_COLUMNS)}
FROM folded JOIN categories USING (id)
LEFT JOIN medians USING (fold, neighborhood) LEFT JOIN modes USING (fold, col_name)
GROUP BY id, fold, frontage, median"""
