"""DuckDB reference queries for the jobs in `features`."""

from lintel.plans.homes_sql import (
    PEARSON,
    SKEW,
    TRAINING_CELLS,
    WITH_PREPARED,
    build_preparation_ctes,
)

PREPARE_FEATURES = f"""{WITH_PREPARED}
SELECT origin, id, label, list(x ORDER BY feature) AS features
FROM prepared LEFT JOIN (SELECT 'train' AS origin, id, label FROM labelled) USING (origin, id)
GROUP BY ALL"""

_SCORING_CELLS = "FROM stacked_cells WHERE origin = 'score'"

APPLY_SAVED_PREPARATION = f"""{build_preparation_ctes(TRAINING_CELLS, _SCORING_CELLS, "id")}
SELECT id, list(x ORDER BY feature) AS features FROM prepared GROUP BY id"""

FEATURE_INDEX = f"""{WITH_PREPARED}
SELECT (row_number() OVER (ORDER BY feature) - 1)::INT AS slot_no, feature, col_name, raw_level,
       count(*) FILTER (x <> 0) AS n_nonzero, count(*) - count(x) AS n_missing
FROM slots JOIN prepared USING (feature) GROUP BY feature, col_name, raw_level"""

REMAINING_GAPS_AUDIT = f"""{WITH_PREPARED},
gaps AS (
    SELECT 'filled' AS stage_name, col_name, count(*) - count(text) AS n_missing FROM filled
    GROUP BY col_name
    UNION ALL SELECT 'coded', col_name, count(*) - count(text) FROM coded GROUP BY col_name)
SELECT stage_name, row_number() OVER (PARTITION BY stage_name ORDER BY n_missing DESC,
    col_name)::INT AS place,
       col_name, n_missing
FROM gaps QUALIFY place <= 3"""

_WITH_SKEWNESS = f"""{WITH_PREPARED},
skews AS (
    SELECT col_name, count(x) AS n_values, {SKEW} AS skew
    FROM (SELECT col_name, x - avg(x) OVER (PARTITION BY col_name) AS x FROM quantities)
    GROUP BY col_name)"""

SKEWNESS_PROFILE = f"""{_WITH_SKEWNESS}
SELECT col_name AS feature, n_values, skew, coalesce(abs(skew) > 0.75, false) AS is_skewed
FROM skews"""

BOXCOX_SKEWED_FEATURES = f"""{_WITH_SKEWNESS}
SELECT origin, id, col_name AS feature, x AS raw_value, transformed
FROM quantities JOIN skews USING (col_name) WHERE abs(skew) > 0.75"""

ENCODED_PRICE_CORRELATION = f"""{WITH_PREPARED}
SELECT feature, count(x) AS n_pairs, {PEARSON} AS r, coalesce(abs(r) > 0.5, false) AS is_strong
FROM slots LEFT JOIN (
    SELECT feature, x, label AS y FROM prepared JOIN labelled USING (id)
    WHERE origin = 'train' AND x IS NOT NULL
) USING (feature) GROUP BY feature"""
