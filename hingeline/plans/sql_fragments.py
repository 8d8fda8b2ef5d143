"""Shared SQL fragments for the DuckDB reference queries of jobs with exact expected results.

The queries read the input tables as views of the same name. They are deliberately naive, using
whatever joins and sorts the definition implies, and share no code or configuration with the Spark
jobs, so that tests can compare two independent implementations.
"""

FEATURE_MAP_TERMS = {
    "linear": "a, b",
    "quadratic": "a, b, a * b, a * a, b * b",
    "cubic": "a, b, a * b, a * a * b, a * b * b, a * a * a, b * b * b",
    "radial": "a, b, a * a + b * b",
}
MAPPED_FEATURES_WITH_BIAS = (
    "CASE feature_map "
    + " ".join(
        f"WHEN '{name}' THEN [{terms}, 1]" for name, terms in FEATURE_MAP_TERMS.items()
    )
    + " END"
)
WEIGHT_COUNT = """
    CASE feature_map
        WHEN 'linear' THEN 3 WHEN 'quadratic' THEN 6 WHEN 'cubic' THEN 8 WHEN 'radial' THEN 4
    END"""
LABEL_SIGN = "if(label < 1, -1, 1)"
SIGMAS = "(SELECT unnest([0.05, 0.1, 0.2, 0.5, 1]::DOUBLE[]) AS sigma)"

CONFUSION_COUNTS = """
    count(*) FILTER (label = 1 AND prediction = 1) AS tp,
    count(*) FILTER (label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (label = 1 AND prediction = 0) AS fn,
    count(*) FILTER (label = 0 AND prediction = 0) AS tn"""
F1 = "2 * tp / nullif(2 * tp + fp + fn, 0)"
CONFUSION = f"{CONFUSION_COUNTS}, {F1} AS f1"


def is_finite_vector(vector: str) -> str:
    return f"len(list_filter({vector}, lambda v: isfinite(v))) = len({vector})"


def is_valid_vector(vector: str, width: int | str) -> str:
    return f"(len({vector}) = {width} AND {is_finite_vector(vector)})"


def trains(key: str = "id") -> str:
    return f"(md5('805:split:' || {key}) < 'e666666666666')"


def random_integer(key: str, salt: str) -> str:
    return f"('0x' || left(md5('805:{salt}:' || {key}), 13))::BIGINT"


def elementwise(left: str, right: str, expr: str) -> str:
    """Return SQL that applies ``expr`` to each pair of vector elements, ``p[1]`` and ``p[2]``."""
    return f"list_transform(list_zip({left}, {right}), lambda p: {expr})"


def dot(left: str, right: str) -> str:
    return f"list_sum({elementwise(left, right, 'p[1] * p[2]')})"


def squared_distance(left: str, right: str) -> str:
    return f"list_sum({elementwise(left, right, '(p[1] - p[2]) * (p[1] - p[2])')})"


def gaussian(left: str, right: str, sigma: str = "1e-1") -> str:
    return f"exp(-{squared_distance(left, right)} / (2 * {sigma} * {sigma}))"


def plane_points(table: str) -> str:
    """Return a subquery of rows with a valid vector, with 2D coordinates as ``a`` and ``b``."""
    if table == "swiss_roll":
        return f"""(
            SELECT id, if(isfinite(t), (t >= 10)::INT, NULL) AS label, a, b, [a, b] AS features
            FROM (SELECT id, t, features[1] AS a, features[3] AS b
                  FROM swiss_roll WHERE {is_valid_vector("features", 3)}))"""
    return f"""(
        SELECT *, features[1] AS a, features[2] AS b FROM {table} WHERE {is_valid_vector("features", 2)})"""


def labelled_points(table: str) -> str:
    return f"""(
        SELECT *, {LABEL_SIGN} AS y, {trains()} AS is_train
        FROM {plane_points(table)} WHERE label IS NOT NULL)"""


def landmarks(set_name: str) -> str:
    return f"(FROM landmarks WHERE landmark_set = '{set_name}' AND {is_valid_vector('features', 2)})"


def landmark_list(set_name: str) -> str:
    return (
        f"(SELECT list(features ORDER BY landmark_id) AS zs FROM {landmarks(set_name)})"
    )


def standardised(relation: str) -> str:
    """Return a subquery that standardises ``f`` per ``model`` using training set statistics."""
    return f"""(
        WITH raw AS (FROM {relation}),
        moments AS (
            SELECT model, pos,
                   if(min(v) = max(v), min(v), avg(v)) AS mean,
                   if(min(v) = max(v), 1, stddev_pop(v)) AS divisor
            FROM (SELECT model, unnest(f) AS v, generate_subscripts(f, 1) AS pos
                  FROM raw WHERE is_train)
            GROUP BY model, pos),
        scalers AS (
            SELECT model, list(mean ORDER BY pos) AS means, list(divisor ORDER BY pos) AS divisors
            FROM moments GROUP BY model)
        SELECT raw.* REPLACE (list_transform(f, lambda v, i: (v - means[i]) / divisors[i]) AS f)
        FROM raw JOIN scalers USING (model))"""


def with_bias(relation: str) -> str:
    return f"(SELECT * REPLACE (list_append(f, 1) AS f) FROM {relation})"


def zero_init_settings(rate: str, penalty: str, iterations: str = "50") -> str:
    """Return per-model settings with zero initial weights; ``rate`` applies to the mean gradient."""
    return f"""(
        SELECT model, ({rate})::DOUBLE AS rate, ({penalty})::DOUBLE AS penalty,
               {iterations} AS iterations, list_transform(any_value(f), lambda v: 0e0) AS start
        FROM examples WHERE is_train GROUP BY model)"""


def descent(examples: str, settings: str, in_step: str = "is_train") -> str:
    """Return a WITH clause that fits each ``model`` on ``y`` and ``f`` by subgradient descent.

    ``steps`` holds ``w`` after and ``cost`` before every iteration, ``fitted`` each model's final
    iteration, and ``tested`` the test examples with their score and prediction.
    """
    return f"""
        WITH RECURSIVE
        examples AS MATERIALIZED (FROM {examples}),
        settings AS MATERIALIZED (FROM {settings}),
        steps AS (
            SELECT model, 0 AS iteration, start AS w, NULL::DOUBLE AS cost FROM settings
            UNION ALL
            SELECT model, iteration + 1, list(stepped ORDER BY pos), any_value(cost_before)
            FROM (
                SELECT model, iteration, pos,
                       weight - rate * (penalty * weight - avg(if(margin < 1, y * term, 0)))
                           AS stepped,
                       penalty * norm + avg(greatest(1 - margin, 0)) AS cost_before
                FROM (
                    SELECT model, iteration, rate, penalty, y, margin, norm, unnest(f) AS term,
                           unnest(w) AS weight, generate_subscripts(w, 1) AS pos
                    FROM (
                        SELECT model, iteration, rate, penalty, y, f, w,
                               y * list_dot_product(f, w) AS margin,
                               sqrt(list_dot_product(w, w)) AS norm
                        FROM steps JOIN settings USING (model) JOIN examples USING (model)
                        WHERE iteration < iterations AND {in_step}))
                GROUP BY model, iteration, pos, weight, rate, penalty, norm)
            GROUP BY model, iteration),
        fitted AS (FROM steps QUALIFY iteration = max(iteration) OVER (PARTITION BY model)),
        tested AS (
            SELECT examples.*, coalesce(list_dot_product(f, w), 0) AS score,
                   (score > 0)::INT AS prediction
            FROM examples JOIN fitted USING (model) WHERE NOT is_train)"""


def feature_map_descent(table: str, feature_map: str, rate: str, penalty: str) -> str:
    """Return SQL that fits one model on mapped features plus bias, with ``rate`` scaled for 1,800 rows."""
    terms = FEATURE_MAP_TERMS[feature_map]
    examples = (
        f"(SELECT *, 0 AS model, [{terms}, 1] AS f FROM {labelled_points(table)})"
    )
    return descent(examples, zero_init_settings(f"{rate} * 1800", penalty))


POSITION = "(generate_subscripts(w, 1) - 1)::INT AS pos"

FEED = "(SELECT DISTINCT ON (id) * FROM points)"
VALID_MODELS = f"(FROM linear_models WHERE {is_valid_vector('weights', WEIGHT_COUNT)})"
MODEL_RECENCY_RANK = "row_number() OVER (PARTITION BY dataset_id ORDER BY published_at DESC, model_id DESC)"
LATEST_MODELS = f"(FROM {VALID_MODELS} QUALIFY {MODEL_RECENCY_RANK} = 1)"

WIDE_VECTORS = f"(FROM wide_vectors WHERE {is_valid_vector('features', 32)})"
CURRENT_LABELS = """(
    FROM wide_labels
    QUALIFY row_number() OVER (PARTITION BY vector_id ORDER BY labelled_at DESC, label_id DESC) = 1
)"""
WIDE_POINTS = f"""(
    SELECT vector_id, label, features
    FROM {WIDE_VECTORS} JOIN {CURRENT_LABELS} USING (vector_id) WHERE label IS NOT NULL)"""
EMBEDDINGS = f"""(
    SELECT vec_id AS id, label, embedding::DOUBLE[] AS features
    FROM embeddings WHERE {is_valid_vector("embedding", 64)})"""

LOGGED_PREDICTIONS = """(
    SELECT DISTINCT ON (entry_id) *, if(isnan(score), NULL, (score > 0)::INT) AS prediction
    FROM score_log)"""
