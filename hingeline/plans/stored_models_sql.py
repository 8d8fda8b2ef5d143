"""DuckDB reference queries for the jobs that use stored models."""

from hingeline.plans import sql_fragments as sql

_POINTS = sql.plane_points(sql.FEED)
_LABELLED = sql.labelled_points(sql.FEED)


def _scored(points: str, models: str, join_type: str = "JOIN") -> str:
    return f"""(
        SELECT *, {sql.MAPPED_FEATURES_WITH_BIAS} AS f, {sql.dot("f", "weights")} AS score,
               (score > 0)::INT AS prediction
        FROM {points} {join_type} {models} USING (dataset_id))"""


SVM_PREDICT = f"""
    SELECT id, dataset_id, label, model_id, score, prediction
    FROM {_scored(_POINTS, sql.LATEST_MODELS, "LEFT JOIN")}"""

SVM_SCORE = f"SELECT id, model_id, score FROM {_scored(_POINTS, sql.VALID_MODELS)}"

KERNEL_SVM_PREDICT = f"""
    SELECT id, if(abs(total) >= 1e-300, total, 0) AS score, (score > 0)::INT AS prediction
    FROM (SELECT id, sum(weight * {sql.gaussian("x.features", "z.features")}) AS total
          FROM {sql.plane_points("swiss_roll")} x
          LEFT JOIN {sql.landmarks("spiral")} z ON isfinite(weight) GROUP BY id)"""

HINGE_LOSS = f"""
    SELECT id, dataset_id, y * score AS margin, 1 - margin AS loss,
           row_number() OVER (PARTITION BY dataset_id ORDER BY margin, id) AS place
    FROM {_scored(_LABELLED, sql.LATEST_MODELS)} WHERE margin < 1"""

HINGE_GRADIENT = f"""
    SELECT model_id, pos, count(*) AS n,
           n * 5e-5 * weight - sum(if(y * score < 1, y * term, 0)) AS gradient
    FROM (SELECT model_id, y, score, unnest(f) AS term, unnest(weights) AS weight,
                 (generate_subscripts(f, 1) - 1)::INT AS pos
          FROM {_scored(_LABELLED, sql.VALID_MODELS)})
    GROUP BY model_id, pos, weight"""

SVM_COST = f"""
    SELECT model_id, dataset_id, coalesce(size, 0) AS n, coalesce(inside, 0) AS n_inside,
           5e-5 * sqrt({sql.dot("weights", "weights")}) + hinge AS cost
    FROM {sql.VALID_MODELS}
    LEFT JOIN (SELECT model_id, count(*) AS size, count(*) FILTER (y * score < 1) AS inside,
                      avg(greatest(1 - y * score, 0)) AS hinge
               FROM {_scored(_LABELLED, sql.VALID_MODELS)} GROUP BY model_id)
    USING (model_id)"""

CONFUSION_COUNTS = f"""
    SELECT dataset_id, model_id, is_train, {sql.CONFUSION_COUNTS}
    FROM {_scored(_LABELLED, sql.LATEST_MODELS)} GROUP BY dataset_id, model_id, is_train"""

F1_SCORE = f"""
    SELECT model_id, dataset_id, f1
    FROM (SELECT model_id, dataset_id, {sql.CONFUSION}
          FROM {_scored(_LABELLED, sql.VALID_MODELS)} GROUP BY model_id, dataset_id)"""

_LATEST_TWO_MODELS = f"(SELECT *, {sql.MODEL_RECENCY_RANK} AS age FROM {sql.VALID_MODELS} QUALIFY age <= 2)"

COMPARE_MODEL_VERSIONS = f"""
    WITH scored AS {_scored(_POINTS, _LATEST_TWO_MODELS)},
    quality AS (SELECT model_id, {sql.CONFUSION} FROM scored GROUP BY model_id)
    SELECT *, (SELECT f1 FROM quality WHERE model_id = old_model_id) AS old_f1,
           (SELECT f1 FROM quality WHERE model_id = new_model_id) AS new_f1
    FROM (SELECT older.dataset_id, older.model_id AS old_model_id, newer.model_id AS new_model_id,
                 count(*) AS n, count(*) FILTER (older.prediction <> newer.prediction) AS n_changed
          FROM scored older JOIN scored newer USING (id)
          WHERE older.age = 2 AND newer.age = 1 GROUP BY ALL)"""

_RETRAIN_EXAMPLES = f"""(
    SELECT dataset_id AS model, y, f, true AS is_train
    FROM {_scored(_LABELLED, sql.LATEST_MODELS)} WHERE arrived_at > published_at)"""
_WARM_START_SETTINGS = f"""(
    SELECT dataset_id AS model, model_id, learning_rate AS rate, svm_lambda AS penalty,
           10 AS iterations, weights AS start
    FROM {sql.LATEST_MODELS} JOIN datasets USING (dataset_id))"""

RETRAIN_MODELS = f"""
    {sql.descent(_RETRAIN_EXAMPLES, _WARM_START_SETTINGS)}
    SELECT model AS dataset_id, {sql.POSITION}, model_id AS base_model_id,
           coalesce(size, 0) AS n_new, unnest(w) AS weight
    FROM fitted JOIN settings USING (model)
    LEFT JOIN (SELECT model, count(*) AS size FROM examples GROUP BY model) USING (model)"""
