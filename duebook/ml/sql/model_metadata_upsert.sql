WITH runs AS (
    SELECT DISTINCT * REPLACE (
        TRY_CAST(round_even(accuracy, 4) AS DECIMAL(5, 4)) AS accuracy,
        TRY_CAST(round_even(auc_roc, 4) AS DECIMAL(5, 4)) AS auc_roc
    )
    FROM model_runs
)
SELECT
    * EXCLUDE (run_id),
    lag(auc_roc) OVER history AS previous_auc,
    coalesce(auc_roc < lag(auc_roc) OVER history, false) AS auc_dropped
FROM runs
WINDOW history AS (PARTITION BY model_name ORDER BY trained_at, run_id)
QUALIFY lead(run_id) OVER history IS NULL
