"""DuckDB SQL for the final results of the jobs in `streams`."""

from lintel.plans.files_sql import WITH_VALIDATED_LINES
from lintel.plans.homes_sql import (
    CLASS_RANKS,
    TRAINING_CELLS,
    WITH_HOMES,
    cells,
    build_preparation_ctes,
)

_FEED_CELLS = cells(
    "(SELECT DISTINCT * FROM home_feed)", "feed_id, changed_at, sent_at, id"
)

STREAM_INGEST_CSV = f"""{WITH_VALIDATED_LINES}
SELECT file_id, headers.origin, count(checked.origin) - count(fault) AS n_loaded,
       count(fault) AS n_rejected,
       count(*) FILTER (line_no > 1 AND body = '') AS n_empty
FROM lines JOIN headers USING (file_id) LEFT JOIN checked USING (file_id, line_no) GROUP BY ALL"""

STREAM_PREPARE_FEED = f"""{build_preparation_ctes(TRAINING_CELLS, _FEED_CELLS, "feed_id, id")}
SELECT feed_id, id, list(x ORDER BY feature) AS features FROM prepared GROUP BY ALL"""

STREAM_DAILY_MISSING = f"""
SELECT changed_at::DATE AS change_day, col_name, count(*) AS n_versions,
       count(*) - count(text) AS n_missing,
       100 * n_missing / n_versions AS missing_pct
FROM ({_FEED_CELLS}) WHERE changed_at IS NOT NULL GROUP BY change_day, col_name
HAVING n_missing > 0"""

STREAM_CLASS_RANKING = f"{WITH_HOMES} {CLASS_RANKS}"
