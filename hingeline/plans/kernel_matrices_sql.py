"""Brute-force, all-pairs DuckDB reference queries for the kernel matrix jobs with exact results."""

from hingeline.plans import sql_fragments as sql

_SMALL_SETS = sql.plane_points("small_sets")
_SET_PAIRS = f"{_SMALL_SETS} x JOIN {_SMALL_SETS} z USING (set_id)"
_GAUSSIAN = sql.gaussian("x.features", "z.features")

GRAM_RBF = f"SELECT set_id, x.id AS i, z.id AS j, {_GAUSSIAN} AS k FROM {_SET_PAIRS}"

GRAM_POLY = f"""
    SELECT set_id, x.id AS i, z.id AS j, pow(1 + x.a * z.a + x.b * z.b, 2) AS k FROM {_SET_PAIRS}"""

PAIRWISE_KERNEL = f"""
    SELECT set_id, x.id AS i, z.id AS j, {_GAUSSIAN} AS k_gaussian,
           exp(-(abs(x.a - z.a) + abs(x.b - z.b)) / 2) AS k_laplacian
    FROM {_SET_PAIRS} WHERE NOT {sql.trains("x.id")} AND {sql.trains("z.id")}"""

KERNEL_ALIGNMENT = f"""
    WITH members AS {sql.labelled_points("small_sets")}
    SELECT set_id, sigma, count(DISTINCT id) AS n,
           sum(agreement * k) / (n * sqrt(sum(k * k))) AS alignment
    FROM (SELECT set_id, sigma, x.id, x.y * z.y AS agreement,
                 {sql.gaussian("x.features", "z.features", "sigma")} AS k
          FROM members x JOIN members z USING (set_id), {sql.SIGMAS})
    GROUP BY set_id, sigma"""

GRAM_RBF_WHOLE_TABLE = f"""
    SELECT x.id AS i, z.id AS j, {sql.gaussian("x.features", "z.features", "1")} AS k
    FROM {sql.EMBEDDINGS} x JOIN {sql.EMBEDDINGS} z ON x.id <= z.id"""

GRAM_RBF_SPARSE = f"""
    WITH vectors AS MATERIALIZED {sql.WIDE_VECTORS}
    SELECT x.vector_id AS i, z.vector_id AS j, {_GAUSSIAN} AS k
    FROM vectors x JOIN vectors z ON x.vector_id < z.vector_id WHERE k >= 1e-6"""

GRAM_RBF_TOP_K = f"""
    WITH members AS {sql.plane_points("moons")},
    nearest AS (
        SELECT x.id AS i, min({{'d2': pow(x.a - z.a, 2) + pow(x.b - z.b, 2), 'j': z.id}}, 5) AS five
        FROM members x JOIN members z ON x.id <> z.id GROUP BY x.id)
    SELECT i, place, other.j, exp(-other.d2 / 2e-2) AS k
    FROM (SELECT i, generate_subscripts(five, 1)::INT AS place, unnest(five) AS other
          FROM nearest)"""
