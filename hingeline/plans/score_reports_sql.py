"""DuckDB reference queries for the score reports with exact results."""

from hingeline.plans import sql_fragments as sql

CONFUSION_COUNTS_F1 = f"""
    SELECT run_id, {sql.CONFUSION} FROM {sql.LOGGED_PREDICTIONS} GROUP BY run_id"""

CONFUSION_MATRIX = f"""
    WITH entries AS (
        FROM {sql.LOGGED_PREDICTIONS} WHERE label IS NOT NULL AND prediction IS NOT NULL),
    classes AS (SELECT run_id, label FROM entries UNION SELECT run_id, prediction FROM entries)
    SELECT run_id, label, prediction, count(entry_id) AS n
    FROM classes
    JOIN (SELECT run_id, label AS prediction FROM classes) USING (run_id)
    LEFT JOIN entries USING (run_id, label, prediction)
    GROUP BY run_id, label, prediction"""

FILTER_OUTCOME = f"""
    SELECT entry_id, run_id, score, if(label = 0, 'fp', 'fn') AS outcome
    FROM {sql.LOGGED_PREDICTIONS} WHERE label IN (0, 1) AND label <> prediction"""

BEST_F1_THRESHOLD = f"""
    SELECT *, {sql.F1} AS f1
    FROM (SELECT DISTINCT run_id, score + 0 AS threshold,
                 count(*) FILTER (label = 1) OVER from_top AS tp,
                 count(*) FILTER (label = 0) OVER from_top AS fp,
                 count(*) FILTER (label = 1) OVER whole_run - tp AS fn,
                 count(*) FILTER (label = 0) OVER whole_run - fp AS tn
          FROM {sql.LOGGED_PREDICTIONS} WHERE isfinite(score) AND label IN (0, 1)
          WINDOW whole_run AS (PARTITION BY run_id),
                 from_top AS (PARTITION BY run_id ORDER BY score DESC))
    WHERE tp + fn > 0
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY f1 DESC, threshold) = 1"""

SCORE_AUC = f"""
    SELECT run_id, count(*) FILTER (label = 1) AS n_positive,
           count(*) FILTER (label = 0) AS n_negative,
           avg(at_least - tied / 2) FILTER (label = 0) / nullif(n_positive, 0) AS roc_auc,
           avg(at_least / ranked) FILTER (label = 1) AS average_precision
    FROM (SELECT run_id, label, count(*) OVER from_top AS ranked,
                 count(*) FILTER (label = 1) OVER from_top AS at_least,
                 count(*) FILTER (label = 1) OVER (PARTITION BY run_id, score + 0) AS tied
          FROM {sql.LOGGED_PREDICTIONS} WHERE isfinite(score) AND label IN (0, 1)
          WINDOW from_top AS (PARTITION BY run_id ORDER BY score DESC))
    GROUP BY run_id"""
