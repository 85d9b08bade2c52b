"""DuckDB reference queries for the jobs in `folding`."""

from lintel.plans.homes_sql import STABLE_FOLD, WITH_HOMES

STABLE_FOLD_ASSIGN = f"""{WITH_HOMES}
SELECT *, count(*) OVER (PARTITION BY fold) AS fold_size
FROM (SELECT id, {STABLE_FOLD} AS fold FROM kept)"""

CV_MEAN_BASELINE = f"""{WITH_HOMES},
folded AS (SELECT {STABLE_FOLD} AS fold, label FROM labelled),
means AS (
    SELECT fold, (SELECT avg(label) FROM folded WHERE folded.fold <> folds.fold) AS prediction
    FROM (SELECT DISTINCT fold FROM folded) folds)
SELECT *, avg(fold_rmse) OVER () AS rmse
FROM (SELECT fold, count(*) AS n_homes, prediction,
    sqrt(avg(pow(label - prediction, 2))) AS fold_rmse
      FROM folded JOIN means USING (fold) GROUP BY ALL)"""
