"""DuckDB reference queries for the data generation jobs."""

from hingeline.plans.sql_fragments import random_integer


def _uniform(salt: str, key: str = "id") -> str:
    return f"(({random_integer(key, salt)} + 5e-1) / pow(2, 52))"


def _noise(axis: int) -> str:
    return f"(sqrt(-2 * ln({_uniform(f'n{axis}a')})) * cos(2 * pi() * {_uniform(f'n{axis}b')}))"


def _ids(table: str) -> str:
    return f"(SELECT row_number() OVER () - 1 AS id, count(*) OVER () // 2 AS h FROM {table})"


GEN_BLOBS = f"""
    SELECT id, label,
           20 * {_uniform("c1", "label")} - 10 + {_noise(1)} AS x1,
           20 * {_uniform("c2", "label")} - 10 + {_noise(2)} AS x2
    FROM (SELECT id, (id % 2)::INT AS label FROM {_ids("blobs")})"""

GEN_SWISS_ROLL = f"""
    SELECT id, 1.5 * pi() * (1 + 2 * {_uniform("t")}) AS t,
           t * cos(t) + 0.375 * {_noise(1)} AS x1,
           21 * {_uniform("height")} + 0.375 * {_noise(2)} AS x2,
           t * sin(t) + 0.375 * {_noise(3)} AS x3
    FROM {_ids("swiss_roll")}"""

GEN_SPIRAL = f"SELECT id, (t >= 10)::INT AS label, x1, x3 AS x2 FROM ({GEN_SWISS_ROLL})"

GEN_MOONS = f"""
    SELECT id, (id >= h)::INT AS label,
           if(id < h, cos(t), 1 - cos(t)) + 0.05 * {_noise(1)} AS x1,
           if(id < h, sin(t), 0.5 - sin(t)) + 0.05 * {_noise(2)} AS x2
    FROM (SELECT *, pi() * (id % h) / greatest(h - 1, 1) AS t FROM {_ids("moons")})
    WHERE id < 2 * h"""

GEN_CIRCLES = f"""
    SELECT id, (id >= h)::INT AS label,
           if(id < h, 1, 0.75) * cos(t) + 0.05 * {_noise(1)} AS x1,
           if(id < h, 1, 0.75) * sin(t) + 0.05 * {_noise(2)} AS x2
    FROM (SELECT *, 2 * pi() * (id % h) / h AS t FROM {_ids("circles")})
    WHERE id < 2 * h"""
