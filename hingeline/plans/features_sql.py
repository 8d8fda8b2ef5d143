"""DuckDB reference queries for the feature engineering jobs with exact results."""

from hingeline.plans import sql_fragments as sql


def _feature_map_query(table: str, terms: str) -> str:
    return f"SELECT id, label, [{terms}] AS features FROM {sql.plane_points(table)}"


SELECT_FEATURES = """
    SELECT vector_id, features[1:2] AS features
    FROM wide_vectors WHERE isfinite(features[1]) AND isfinite(features[2])"""

DROP_FEATURE = f"SELECT id, features FROM {sql.plane_points('swiss_roll')}"

APPEND_BIAS = _feature_map_query("blobs", "a, b, 1")
MAP_QUADRATIC = _feature_map_query("swiss_roll", sql.FEATURE_MAP_TERMS["quadratic"])
MAP_CUBIC = _feature_map_query("moons", sql.FEATURE_MAP_TERMS["cubic"])
MAP_RADIAL = _feature_map_query("circles", sql.FEATURE_MAP_TERMS["radial"])

TRAINING_ROWS = f"""
    SELECT id, dataset_id, y, {sql.MAPPED_FEATURES_WITH_BIAS} AS features
    FROM {sql.labelled_points(sql.FEED)} JOIN datasets USING (dataset_id)
    WHERE is_train AND {sql.WEIGHT_COUNT} IS NOT NULL"""

_UNSCALED = f"""(
    SELECT vector_id, 0 AS model, features AS f, {sql.trains("vector_id")} AS is_train
    FROM {sql.WIDE_VECTORS})"""

STANDARD_SCALE = (
    f"SELECT vector_id, is_train, f AS features FROM {sql.standardised(_UNSCALED)}"
)

SELECT_LANDMARKS = f"""
    SELECT dataset_id, (row_number() OVER draw)::INT AS place, id AS landmark_id, features
    FROM {sql.labelled_points(sql.FEED)} WHERE is_train
    WINDOW draw AS (PARTITION BY dataset_id ORDER BY md5('805:landmark:' || id), id)
    QUALIFY place <= 32"""

KERNEL_FEATURES_RBF = f"""
    SELECT id, label,
           list_transform(coalesce(zs, []), lambda z: {sql.gaussian("features", "z")}) AS features
    FROM {sql.plane_points("moons")}, {sql.landmark_list("moons")}"""

KERNEL_FEATURES_POLY = f"""
    WITH members AS {sql.plane_points("small_sets")}
    SELECT x.id, set_id, x.label,
           list(pow(1 + x.a * z.a + x.b * z.b, 2) ORDER BY z.id) AS features
    FROM members x JOIN members z USING (set_id) GROUP BY x.id, set_id, x.label"""
