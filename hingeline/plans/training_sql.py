"""DuckDB reference queries for the training jobs with exact expected results."""

from hingeline.plans import sql_fragments as sql

_WEIGHTS = f"SELECT {sql.POSITION}, unnest(w) AS weight FROM fitted"
_RADIAL_FIT = sql.feature_map_descent("circles", "radial", "0.0025", "0.00025")
_STANDARDISED_SETTINGS = sql.zero_init_settings("0.1", "0.00005")

_WIDE_ROWS = f"""(
    SELECT vector_id, label, 0 AS model, features AS f, {sql.LABEL_SIGN} AS y,
           {sql.trains("vector_id")} AS is_train
    FROM {sql.WIDE_POINTS})"""
_WIDE_EXAMPLES = sql.with_bias(sql.standardised(_WIDE_ROWS))

_BLOB_EXAMPLES = (
    f"(SELECT *, 0 AS model, [a, b, 1] AS f FROM {sql.labelled_points('blobs')})"
)

SVM_FIT = f"{sql.descent(_BLOB_EXAMPLES, sql.zero_init_settings('0.0001 * count(*)', '0.00005'))} {_WEIGHTS}"

SVM_COST_HISTORY = f"""
    {sql.feature_map_descent("moons", "cubic", "0.01", "0.00005")}
    SELECT iteration, cost FROM steps WHERE iteration > 0"""

SVM_FIT_RESUME = f"""
    {_RADIAL_FIT}
    SELECT iteration, {sql.POSITION}, unnest(w) AS weight FROM steps WHERE iteration > 0"""

MODEL_SAVE_LOAD_SCORE = f"""
    {_RADIAL_FIT}
    SELECT id, label, list_dot_product([{sql.FEATURE_MAP_TERMS["radial"]}, 1], w) AS score,
           (score > 0)::INT AS prediction
    FROM {sql.plane_points("circles")}, fitted WHERE label IS NULL OR NOT {sql.trains()}"""

_DATASET_EXAMPLES = f"""(
    SELECT dataset_id AS model, y, is_train, learning_rate, svm_lambda, max_iteration,
           {sql.MAPPED_FEATURES_WITH_BIAS} AS f
    FROM {sql.labelled_points(sql.FEED)} JOIN datasets USING (dataset_id) WHERE f IS NOT NULL)"""
_PER_DATASET_SETTINGS = sql.zero_init_settings(
    "max(learning_rate)", "max(svm_lambda)", "max(max_iteration)"
)

SVM_FIT_PER_DATASET = f"""
    {sql.descent(_DATASET_EXAMPLES, _PER_DATASET_SETTINGS)}
    SELECT model AS dataset_id, {sql.POSITION}, n_train, unnest(w) AS weight
    FROM fitted
    JOIN (SELECT model, count(*) AS n_train FROM examples WHERE is_train GROUP BY model)
    USING (model)"""

SVM_FIT_WIDE = f"{sql.descent(_WIDE_EXAMPLES, _STANDARDISED_SETTINGS)} {_WEIGHTS}"

_CLASS_EXAMPLES = f"""(
    SELECT vector_id, label, f, is_train, class AS model, if(label = class, 1, -1) AS y
    FROM {_WIDE_EXAMPLES}, (SELECT DISTINCT label AS class FROM {_WIDE_ROWS} WHERE is_train))"""

SVM_ONE_VS_REST = f"""
    {sql.descent(_CLASS_EXAMPLES, _STANDARDISED_SETTINGS)}
    SELECT vector_id, label, model AS prediction, score FROM tested
    QUALIFY row_number() OVER (PARTITION BY vector_id ORDER BY score DESC, model) = 1"""

_GAUSSIAN_EXAMPLES = f"""(
    SELECT y, is_train, 0 AS model,
           list_transform(zs, lambda z: {sql.gaussian("features", "z")}) AS f
    FROM {sql.labelled_points("moons")}, {sql.landmark_list("moons")})"""

RBF_SVM_FIT = f"""
    {sql.descent(_GAUSSIAN_EXAMPLES, sql.zero_init_settings("0.00025 * 1800", "0.000001"))}
    SELECT landmark_id, w[row_number() OVER (ORDER BY landmark_id)] AS weight
    FROM {sql.landmarks("moons")}, fitted"""

_POLYNOMIAL_ROWS = f"""(
    SELECT y, is_train, 0 AS model,
           list_transform(zs, lambda z: pow(1 + {sql.dot("features", "z")}, 2)) AS f
    FROM {sql.labelled_points("circles")}, {sql.landmark_list("circles")})"""

POLY_SVM_FIT = f"""
    {sql.descent(sql.with_bias(sql.standardised(_POLYNOMIAL_ROWS)), _STANDARDISED_SETTINGS)}
    {_WEIGHTS}"""

_SET_MEMBERS = sql.labelled_points("small_sets")
_GRAM_EXAMPLES = f"""(
    SELECT x.id, set_id AS model, x.y, x.is_train,
           list({sql.gaussian("x.features", "z.features")} ORDER BY z.id) AS f
    FROM {_SET_MEMBERS} x JOIN {_SET_MEMBERS} z USING (set_id) GROUP BY ALL)"""

RBF_SVM_PER_SET = f"""
    {sql.descent(_GRAM_EXAMPLES, sql.zero_init_settings("0.02 * count(*)", "0.00001"))}
    SELECT id, model AS set_id, is_train,
           coalesce(w[row_number() OVER (PARTITION BY model ORDER BY id)], 0) AS weight,
           coalesce({sql.dot("f", "w")}, 0) AS score
    FROM examples LEFT JOIN fitted USING (model)"""
