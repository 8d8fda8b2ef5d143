"""DuckDB reference queries for the ingestion jobs."""

from hingeline.plans import sql_fragments as sql

LOAD_POINTS = f"SELECT * FROM {sql.EMBEDDINGS} WHERE label IS NOT NULL"

VALIDATE_POINTS = f"""
    SELECT dataset_id,
           CASE WHEN dataset_id NOT IN (SELECT dataset_id FROM datasets) THEN 'unknown_dataset'
                WHEN features IS NULL THEN 'no_features'
                WHEN len(features) <> 2 THEN 'wrong_width'
                WHEN NOT {sql.is_finite_vector("features")} THEN 'not_finite'
                WHEN label IS NULL THEN 'unlabelled'
                ELSE 'ok' END AS status,
           count(*) AS n_rows, count(DISTINCT id) AS n_points
    FROM points GROUP BY dataset_id, status"""

SPIRAL_FROM_ROLL = (
    f"SELECT id, label, features FROM {sql.labelled_points('swiss_roll')}"
)

THRESHOLD_LABEL = (
    "SELECT id, if(isfinite(t), (t >= 10)::INT, NULL) AS label FROM swiss_roll"
)

SIGNED_LABEL = (
    f"SELECT id, label, {sql.LABEL_SIGN} AS y FROM {sql.FEED} WHERE label IS NOT NULL"
)

ZIP_LABELS = f"SELECT * FROM {sql.WIDE_POINTS}"

UNZIP_POINTS = f"SELECT id, label, features FROM {sql.FEED}"

MERGE_LABELS = f"SELECT vector_id, label_id, label FROM {sql.CURRENT_LABELS}"

RANDOM_SPLIT = f"""
    SELECT id, dataset_id, if({sql.trains()}, 'train', 'test') AS side FROM {sql.FEED}"""
