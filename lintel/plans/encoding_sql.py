"""DuckDB reference queries for the jobs in `encoding`."""

from lintel.plans.filling_sql import WITH_IMPUTED_FRONTAGE
from lintel.plans.homes_sql import (
    CLASS_RANKS,
    STABLE_FOLD,
    WITH_HOMES,
    WITH_PREPARED,
    build_pivot_sql,
)

_ORDINAL_COLUMNS = """
    ms_sub_class street alley lot_shape land_slope exter_qual exter_cond
    bsmt_qual bsmt_cond bsmt_exposure bsmt_fin_type1 bsmt_fin_type2
    heating_qc central_air kitchen_qual functional fireplace_qu garage_finish
    garage_qual garage_cond paved_drive pool_qc fence mo_sold total_sf"""

ORDINAL_ENCODE = f"""{WITH_PREPARED}
SELECT origin, id, {build_pivot_sql("x", _ORDINAL_COLUMNS)} FROM quantities GROUP BY origin, id"""

DUMMY_ENCODE = f"""{WITH_PREPARED}
SELECT origin, id, col_name, feature FROM filled JOIN slots USING (col_name)
WHERE text = raw_level"""

TEXT_CARDINALITY = f"""{WITH_PREPARED}
SELECT col_name, count(DISTINCT text) AS n_levels
FROM filled WHERE col_type = 'string' AND treatment IN ('dummy', 'dropped') GROUP BY col_name"""

TARGET_RANK_ENCODE = f"""{WITH_HOMES}, ranks AS ({CLASS_RANKS})
SELECT origin, id, ms_sub_class, coalesce(
           class_code, CASE WHEN ms_sub_class = 150 THEN (SELECT class_code FROM ranks
               WHERE ms_sub_class = 120) END
       ) AS class_code
FROM stacked LEFT JOIN ranks USING (ms_sub_class)"""

_OUT_OF_FOLD_RANKS = """
    SELECT for_fold AS fold, {level},
           row_number() OVER (PARTITION BY for_fold ORDER BY avg(sale_price),
               {level})::INT AS {code}
    FROM (SELECT *, unnest(range(5)) AS for_fold FROM folded)
    WHERE for_fold <> fold AND NOT isnan(sale_price) AND {level} IS NOT NULL
    GROUP BY for_fold, {level}"""

OUT_OF_FOLD_RANK_ENCODE = f"""{WITH_HOMES},
folded AS (SELECT id, {STABLE_FOLD} AS fold, ms_sub_class, neighborhood, sale_price FROM kept),
classes AS ({_OUT_OF_FOLD_RANKS.format(level="ms_sub_class", code="class_code")}),
neighborhoods AS ({_OUT_OF_FOLD_RANKS.format(level="neighborhood", code="neighborhood_code")})
SELECT id, fold, class_code, neighborhood_code
FROM folded LEFT JOIN classes USING (fold, ms_sub_class) LEFT
JOIN neighborhoods USING (fold, neighborhood)"""

CLASS_PRICE_RANKING = f"""{WITH_IMPUTED_FRONTAGE}, ranks AS ({CLASS_RANKS})
SELECT ms_sub_class, n_homes, mean_price, avg(filled_lots.lot_frontage) AS mean_frontage,
       class_code AS place
FROM priced JOIN filled_lots USING (id) JOIN ranks USING (ms_sub_class) WHERE origin = 'train'
GROUP BY ALL"""

UNMAPPED_LEVELS = f"""{WITH_HOMES}
SELECT col_name, raw_level, count(*) FILTER (origin = 'train') AS n_train,
       count(*) FILTER (origin = 'score') AS n_score
FROM (SELECT *, text AS raw_level FROM stacked_cells WHERE treatment = 'coded' AND text IS NOT NULL)
ANTI JOIN level_codes USING (col_name, raw_level) GROUP BY ALL"""

UNSEEN_LEVELS = f"""{WITH_HOMES}
SELECT col_name, text AS raw_level, count(*) AS n_homes, min(id) AS first_id
FROM stacked_cells ANTI JOIN (FROM kept_cells SEMI JOIN priced USING (id)) USING (col_name, text)
WHERE origin = 'score' AND treatment IN ('coded', 'dummy') AND text IS NOT NULL GROUP BY ALL"""

CODE_ORDER_CHECK = f"""{WITH_HOMES},
holders AS (
    SELECT col_name, coalesce(text, CASE WHEN fill_rule = 'zero' THEN '0' END) AS raw_level,
           sale_price
    FROM kept_cells JOIN priced USING (id))
SELECT *, CASE WHEN n_homes > 0 THEN
           row_number() OVER (PARTITION BY col_name ORDER BY mean_price NULLS LAST,
               raw_level)::INT END AS price_place
FROM (SELECT col_name, raw_level, code_value, count(sale_price) AS n_homes,
    avg(sale_price) AS mean_price
      FROM level_codes LEFT JOIN holders USING (col_name, raw_level) GROUP BY ALL)"""
