"""DuckDB SQL for the results of the jobs in `tables`."""

from lintel.plans.homes_sql import (
    UNCHANGED_VALUE_LISTS,
    VALUE_LISTS,
    WITH_HOMES,
    WITH_PREPARED,
    cells,
)

DROP_OUTLIERS = f"""{WITH_HOMES}
SELECT id, max(try_cast(raw AS DOUBLE)) FILTER (treatment = 'target') AS sale_price,
       {UNCHANGED_VALUE_LISTS}
FROM kept_cells GROUP BY id"""

COMBINE_HOMES = f"""{WITH_HOMES}
SELECT origin, id, {VALUE_LISTS.format(number="number", text="text")} FROM stacked_cells
GROUP BY ALL"""

TABLE_SHAPES = f"""{WITH_PREPARED},
widths AS (SELECT (SELECT count(*) FROM column_rules)::INT AS raw,
    (SELECT count(*) FROM slots)::INT AS encoded)
SELECT 'train_read' AS step_name, count(*) AS n_rows, (SELECT raw FROM widths) AS n_columns
FROM homes_train
UNION ALL SELECT 'score_read', count(*), (SELECT raw - 1 FROM widths) FROM homes_score
UNION ALL SELECT 'train_kept', count(*), (SELECT raw - 1 FROM widths) FROM kept
UNION ALL SELECT 'stacked', count(*), (SELECT raw - 2 FROM widths) FROM stacked
UNION ALL SELECT 'encoded', count(*), (SELECT encoded FROM widths) FROM stacked
UNION ALL SELECT 'train_matrix', count(*), (SELECT encoded FROM widths) FROM kept
UNION ALL SELECT 'score_matrix', count(*), (SELECT encoded FROM widths) FROM homes_score"""

TEMPLATE_KEY_AUDIT = """
SELECT id, 'no_home' AS problem FROM price_template ANTI JOIN homes_score USING (id)
UNION ALL SELECT id, 'not_in_template' FROM homes_score ANTI JOIN price_template USING (id)
UNION ALL SELECT id, 'also_in_train' FROM homes_score SEMI JOIN homes_train USING (id)"""

MERGE_FEED_CORRECTIONS = f"""
WITH merged AS (
    SELECT * EXCLUDE (changed_at, sent_at),
           CASE WHEN id IN (SELECT id
               FROM homes_score) THEN 'updated' ELSE 'inserted' END AS outcome
    FROM home_feed
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC NULLS LAST,
        feed_id DESC) = 1
    UNION ALL BY NAME
    SELECT *, 'untouched' AS outcome FROM homes_score ANTI JOIN home_feed USING (id))
SELECT id, outcome, feed_id, {UNCHANGED_VALUE_LISTS}
FROM ({cells("merged", "id, outcome, feed_id")}) GROUP BY ALL"""
