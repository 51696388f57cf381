"""DuckDB reference queries for the jobs in :mod:`ridecast.plans.candidates` that do not fit a blend."""

LABELLED_PREDICTIONS = """
SELECT row_id, candidate_id, fold, prediction AS p, area_id, count, ln(count) AS y
FROM (SELECT DISTINCT * FROM candidate_predictions WHERE isfinite(prediction)) JOIN rental_hours USING (row_id)
WHERE count > 0
"""

ERROR_METRICS = """
count(*) AS n, sqrt(avg((p - y) * (p - y))) AS rmse, avg(abs(p - y)) AS mae,
CASE WHEN min(p) < max(p) AND min(y) < max(y) THEN corr(p, y) ** 2 END AS rsq
"""

FOLD_METRICS = f"SELECT candidate_id, fold, {ERROR_METRICS} FROM ({LABELLED_PREDICTIONS}) GROUP BY candidate_id, fold"

METRIC_SUMMARY = " UNION ALL ".join(f"""
    SELECT candidate_id, '{metric}' AS metric, family, count({metric}) AS n, avg({metric}) AS mean,
           stddev_samp({metric}) / sqrt(count({metric})) AS std_err
    FROM candidates LEFT JOIN ({FOLD_METRICS}) USING (candidate_id)
    GROUP BY candidate_id, family
    """ for metric in ("rmse", "mae", "rsq"))

BEST_CANDIDATES = f"""
WITH tied AS (
    SELECT family, candidate_id, penalty, mixture, mtry, min_n, trees, hidden_units, folds, mean_rmse
    FROM candidates
    JOIN (SELECT candidate_id, count(*) AS folds, avg(rmse) AS mean_rmse FROM ({FOLD_METRICS}) GROUP BY ALL)
        USING (candidate_id)
    QUALIFY mean_rmse <= min(mean_rmse) OVER (PARTITION BY family) + 1e-9
)
SELECT * FROM tied QUALIFY candidate_id = min(candidate_id) OVER (PARTITION BY family)
"""

ERRORS_BY_AREA = f"""
SELECT area_id, candidate_id, count(*) AS n, sqrt(avg((p - y) * (p - y))) AS log_rmse,
       avg(abs(exp(p) - count)) AS count_mae, sum(count)::BIGINT AS actual_total, sum(exp(p)) AS forecast_total
FROM ({LABELLED_PREDICTIONS})
GROUP BY ALL
"""

CANDIDATE_AUDIT = """
WITH entries AS (
    SELECT * FROM candidate_predictions SEMI JOIN candidates USING (candidate_id)
), usual AS (
    SELECT row_id, first(fold ORDER BY votes DESC, fold) AS usual_fold
    FROM (SELECT row_id, fold, count(DISTINCT candidate_id) AS votes FROM entries GROUP BY ALL)
    GROUP BY row_id
), contents AS (
    SELECT candidate_id, list_sort(list(DISTINCT (row_id, prediction + 0.0))) AS content
    FROM entries
    WHERE isfinite(prediction)
    GROUP BY candidate_id
), twins AS (
    SELECT candidate_id, nullif(min(candidate_id) OVER (PARTITION BY content), candidate_id) AS twin_of FROM contents
)
SELECT candidate_id, count(row_id) AS logged, count(DISTINCT row_id) AS predicted,
       count(DISTINCT row_id) FILTER (isfinite(prediction) IS NOT TRUE) AS unusable,
       (SELECT count(*) FROM usual) - count(DISTINCT row_id) AS missing,
       count(DISTINCT row_id) FILTER (fold <> usual_fold) AS fold_conflicts, twin_of
FROM candidates
LEFT JOIN entries USING (candidate_id) LEFT JOIN usual USING (row_id) LEFT JOIN twins USING (candidate_id)
GROUP BY candidate_id, twin_of
"""

STACK_TABLE = f"""
WITH pairs AS ({LABELLED_PREDICTIONS}), complete AS (
    SELECT * FROM pairs QUALIFY count(*) OVER (PARTITION BY row_id) = (SELECT count(DISTINCT candidate_id) FROM pairs)
), kept AS (
    SELECT min(candidate_id) AS candidate_id
    FROM (SELECT candidate_id, list(p + 0.0 ORDER BY row_id) AS content FROM complete GROUP BY candidate_id)
    GROUP BY content
)
SELECT row_id, y AS log_count,
       list(candidate_id ORDER BY candidate_id) AS candidate_ids, list(p ORDER BY candidate_id) AS predictions
FROM complete JOIN kept USING (candidate_id)
GROUP BY row_id, y
"""
