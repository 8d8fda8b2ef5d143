"""DuckDB reference queries for the final output of the streaming jobs."""

from hingeline.plans import sql_fragments as sql

STREAM_PREDICT = f"""
    SELECT id, model_id, {sql.dot(sql.MAPPED_FEATURES_WITH_BIAS, "weights")} AS score,
           (score > 0)::INT AS prediction
    FROM {sql.plane_points(sql.FEED)} p
    LEFT JOIN {sql.VALID_MODELS} m
        ON p.dataset_id = m.dataset_id AND published_at <= coalesce(observed_at, arrived_at)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY published_at DESC, model_id DESC) = 1"""

STREAM_CONFUSION_DAILY = f"""
    SELECT run_id, scored_at::DATE AS scored_on, {sql.CONFUSION}
    FROM {sql.LOGGED_PREDICTIONS} WHERE label IN (0, 1) AND prediction IS NOT NULL
    GROUP BY run_id, scored_on"""

STREAM_ZIP_LABELS = f"""
    SELECT label_id, vector_id, label, features
    FROM (SELECT DISTINCT * FROM wide_labels) JOIN {sql.WIDE_VECTORS} USING (vector_id)
    WHERE label IS NOT NULL
      AND labelled_at BETWEEN recorded_at AND recorded_at + INTERVAL 24 HOUR"""

STREAM_SCALER_STATS = f"""
    SELECT pos, count(*) AS n, avg(v) AS mean, stddev_pop(v) AS deviation
    FROM (SELECT (generate_subscripts(features, 1) - 1)::INT AS pos, unnest(features) AS v
          FROM {sql.WIDE_VECTORS})
    GROUP BY pos"""

_DAILY_EXAMPLES = f"""(
    SELECT dataset_id AS model, y, true AS is_train, learning_rate, svm_lambda,
           {sql.MAPPED_FEATURES_WITH_BIAS} AS f,
           dense_rank() OVER (PARTITION BY dataset_id ORDER BY arrived_at::DATE) AS nth_day
    FROM {sql.labelled_points(sql.FEED)} JOIN datasets USING (dataset_id) WHERE f IS NOT NULL)"""
_DAILY_STEP_SETTINGS = sql.zero_init_settings(
    "max(learning_rate)", "max(svm_lambda)", "max(nth_day)"
)

STREAM_SVM_DAILY_STEP = f"""
    {sql.descent(_DAILY_EXAMPLES, _DAILY_STEP_SETTINGS, in_step="nth_day = iteration + 1")}
    SELECT model AS dataset_id, {sql.POSITION}, iteration AS n_steps, unnest(w) AS weight
    FROM fitted"""
