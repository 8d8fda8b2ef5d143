"""DuckDB reference queries for the exploration jobs with exact results."""

from hingeline.plans import sql_fragments as sql


def _scatter_grid_query(figure: str, table: str, cell_size: float) -> str:
    return f"""
        SELECT '{figure}' AS figure, label, floor(a / {cell_size})::BIGINT AS cell_x,
               floor(b / {cell_size})::BIGINT AS cell_y, count(*) AS n
        FROM {sql.labelled_points(table)} WHERE abs(a) <= 1e9 AND abs(b) <= 1e9 GROUP BY ALL"""


def _with_centroid(relation: str, group_key: str) -> str:
    return f"""(
        WITH members AS (FROM {relation}),
        means AS (
            SELECT {group_key}, pos, avg(v) AS mean
            FROM (SELECT {group_key}, unnest(features) AS v, generate_subscripts(features, 1) AS pos
                  FROM members)
            GROUP BY ALL)
        FROM members
        JOIN (SELECT {group_key}, list(mean ORDER BY pos) AS centroid FROM means GROUP BY ALL)
        USING ({group_key}))"""


_POINTS_WITH_CLASS_CENTROID = _with_centroid(sql.WIDE_POINTS, "label")
_POINTS_WITH_SET_CENTROID = _with_centroid(sql.plane_points("small_sets"), "set_id")
_DOT_PRODUCT = sql.dot("features", "centroid")
_SQUARED_DISTANCE = sql.squared_distance("features", "centroid")

DATASET_SHAPE = f"""
    SELECT dataset_id, count(*) AS n_points, count(*) FILTER ({sql.trains()}) AS n_train,
           count(*) FILTER (features IS NULL) AS n_no_features,
           min(len(features))::INT AS min_width, max(len(features))::INT AS max_width
    FROM {sql.FEED} GROUP BY dataset_id"""

DISTINCT_LABELS = f"""
    SELECT dataset_id, label, count(*) AS n,
           count(*) / sum(count(*)) OVER (PARTITION BY dataset_id) AS share
    FROM {sql.FEED} WHERE label IS NOT NULL GROUP BY dataset_id, label"""

CLASS_SCATTER_GRID = f"""
    {_scatter_grid_query("blobs", "blobs", 0.5)} UNION ALL {_scatter_grid_query("spiral", "swiss_roll", 0.5)} UNION ALL
    {_scatter_grid_query("moons", "moons", 0.0625)} UNION ALL {_scatter_grid_query("circles", "circles", 0.0625)}"""

VEC_NORM = f"""
    SELECT vector_id, norm,
           if(norm > 0, list_transform(features, lambda v: v / norm), NULL) AS unit_vector
    FROM (
        SELECT *, if({sql.is_finite_vector("features")}, sqrt(coalesce(squares, 0)), NULL) AS norm
        FROM (SELECT *, list_sum(list_transform(features, lambda v: v * v)) AS squares
              FROM wide_vectors))"""

CENTROID_DISTANCE = f"""
    SELECT vector_id, label, {_DOT_PRODUCT} AS inner_product,
           sqrt({_SQUARED_DISTANCE}) AS distance
    FROM {_POINTS_WITH_CLASS_CENTROID}"""

VEC_ARITHMETIC = f"""
    SELECT vector_id,
           {sql.elementwise("features", "centroid", "p[1] - p[2]")} AS difference,
           {sql.elementwise("features", "centroid", "(p[1] + p[2]) / 2")} AS midpoint,
           {sql.elementwise("features", "centroid", "p[1] * p[2]")} AS product
    FROM {_POINTS_WITH_CLASS_CENTROID}"""

VEC_DOT = f"""
    SELECT id, set_id, {_DOT_PRODUCT} AS inner_product FROM {_POINTS_WITH_SET_CENTROID}"""

VEC_DISTANCE = f"""
    SELECT id, set_id, sqrt({_SQUARED_DISTANCE}) AS distance,
           {_SQUARED_DISTANCE} AS squared_distance
    FROM {_POINTS_WITH_SET_CENTROID}"""

RBF_KERNEL = f"SELECT id, set_id, {sql.gaussian('features', 'centroid')} AS k FROM {_POINTS_WITH_SET_CENTROID}"

POLY_KERNEL = f"""
    SELECT id, set_id, pow(1 + {_DOT_PRODUCT}, 2) AS k FROM {_POINTS_WITH_SET_CENTROID}"""
