"""DuckDB reference queries for the hyperparameter tuning jobs."""

from hingeline.plans import sql_fragments as sql

_GRID_EXAMPLES = f"""(
    SELECT label, y, is_train, [rate, svm_lambda] AS model, [{sql.FEATURE_MAP_TERMS["cubic"]}, 1] AS f
    FROM {sql.labelled_points("moons")},
         (SELECT unnest([0.0001, 0.0025, 0.01, 0.02]::DOUBLE[]) AS rate),
         (SELECT unnest([0.00001, 0.00005, 0.00025]::DOUBLE[]) AS svm_lambda))"""

SVM_GRID_SEARCH = f"""
    {sql.descent(_GRID_EXAMPLES, sql.zero_init_settings("model[1] * 1800", "model[2]"))}
    SELECT *, (row_number() OVER (ORDER BY f1 DESC NULLS LAST, rate, svm_lambda))::INT AS place
    FROM (SELECT model[1] AS rate, model[2] AS svm_lambda, {sql.CONFUSION}
          FROM fitted LEFT JOIN tested USING (model) GROUP BY model)"""

_FOLD_EXAMPLES = f"""(
    SELECT label, y, model, [{sql.FEATURE_MAP_TERMS["radial"]}, 1] AS f,
           {sql.random_integer("id", "fold")} % 10 <> model AS is_train
    FROM {sql.labelled_points("circles")}, (SELECT unnest(range(10))::INT AS model))"""

SVM_CROSS_VALIDATION = f"""
    {sql.descent(_FOLD_EXAMPLES, sql.zero_init_settings("0.0025 * 1800", "0.00025"))}
    SELECT model AS fold, n_train, {sql.CONFUSION}
    FROM (SELECT model, count(*) AS n_train FROM examples WHERE is_train GROUP BY model)
    LEFT JOIN tested USING (model)
    GROUP BY model, n_train"""

_SIGMA_EXAMPLES = f"""(
    SELECT label, y, is_train, sigma AS model,
           list_transform(zs, lambda z: {sql.gaussian("features", "z", "sigma")}) AS f
    FROM {sql.labelled_points("moons")}, {sql.landmark_list("moons")}, {sql.SIGMAS})"""

RBF_SIGMA_SWEEP = f"""
    {sql.descent(_SIGMA_EXAMPLES, sql.zero_init_settings("0.00025 * 1800", "0.000001"))}
    SELECT model AS sigma, {sql.CONFUSION}
    FROM fitted LEFT JOIN tested USING (model) GROUP BY model"""

_MAPPED_ROWS = " UNION ALL ".join(
    f"""SELECT label, y, is_train, ['{table}', '{name}'] AS model, [{terms}] AS f
        FROM {sql.labelled_points(table)}"""
    for table in ("blobs", "swiss_roll", "moons", "circles")
    for name, terms in sql.FEATURE_MAP_TERMS.items()
)
_MAPPED_EXAMPLES = sql.with_bias(sql.standardised(f"({_MAPPED_ROWS})"))

COMPARE_FEATURE_MAPS = f"""
    {sql.descent(_MAPPED_EXAMPLES, sql.zero_init_settings("0.1", "0.00005"))}
    SELECT model[1] AS source_table, model[2] AS feature_map, {sql.CONFUSION}
    FROM fitted LEFT JOIN tested USING (model) GROUP BY model"""
