"""DuckDB reference queries for the experiments with exact results."""

from hingeline.plans import sql_fragments as sql


def _report(table: str, feature_map: str, learning_rate: str, penalty: str) -> str:
    return f"""
        {sql.feature_map_descent(table, feature_map, learning_rate, penalty)}
        SELECT (SELECT count(*) FROM examples WHERE is_train) AS n_train,
               (SELECT count(*) FROM {table}) - (SELECT count(*) FROM examples) AS n_rejected,
               {sql.CONFUSION}, (SELECT cost FROM fitted) AS last_cost
        FROM tested"""


BLOBS_LINEAR = _report("blobs", "linear", "0.0001", "0.00005")
SPIRAL_LINEAR = _report("swiss_roll", "linear", "0.0001", "0.00005")
SPIRAL_QUADRATIC = _report("swiss_roll", "quadratic", "0.000001", "0.00005")
MOONS_CUBIC = _report("moons", "cubic", "0.01", "0.00005")
CIRCLES_RADIAL = _report("circles", "radial", "0.0025", "0.00025")
