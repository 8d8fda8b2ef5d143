"""Train single models, or one per dataset, and return their weights or predictions."""

from __future__ import annotations

from dataclasses import replace

from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode, when

from hingeline import models
from hingeline.functions.kernels import Gaussian
from hingeline.functions.margins import signed
from hingeline.models.linear_svm import linear_basis
from hingeline.models.stage import cost_table, to_training_examples, weight_table
from hingeline.models.svc import SUPPORT_VECTOR_GAP
from hingeline.operators.evaluation import confusion_counts
from hingeline.operators.splitting import is_training, split
from hingeline.plans import presets
from hingeline.sources import inputs
from hingeline.sources.stored_table import StoredTable, register_job_settings
from hingeline.training.descent import TrainingProblem
from hingeline.training.gram_descent import fit_gram_per_group
from hingeline.training.per_group import fit_per_group
from hingeline.training.resumable import run_resumable_descent
from hingeline.workspace import cached, make_unique_path


def svm_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear SVM on ``blobs`` with the unscaled summed subgradient and return its weights."""
    svm = models.LinearSvm(replace(presets.LINEAR, nominal_rows=None))
    return weight_table(
        spark, svm.fit(inputs.load_training_points(spark, data_dir, "blobs")).weights
    )


def svm_cost_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a cubic SVM on ``moons`` and return the cost before each iteration, to check convergence."""
    svm = models.LinearSvm(presets.MOONS_CUBIC_DESCENT, [models.FeatureMap("cubic")])
    return cost_table(
        spark, svm.fit(inputs.load_training_points(spark, data_dir, "moons")).costs
    )


def svm_fit_optimum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quadratic SVM to convergence on the spiral data, where fixed-step descent oscillates."""
    points = inputs.load_training_points(spark, data_dir, "swiss_roll")
    svm = models.ConvergedSvm(presets.PENALTY, [models.FeatureMap("quadratic")])
    return weight_table(spark, svm.fit(points).weights)


def svm_fit_resume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stop_after: int = 20,
) -> DataFrame:
    """Fit a radial SVM on ``circles`` in two runs and return its weights after every iteration.

    The first run stops after ``stop_after`` iterations. The second resumes from only the input table
    and the ``progress`` checkpoint. An ``output_dir`` initialised for another ``data_dir`` is rejected.
    """
    output_dir = output_dir or make_unique_path(spark, "svm_fit_resume")
    examples = to_training_examples(
        inputs.load_training_points(spark, data_dir, "circles")
    )
    basis = linear_basis([models.FeatureMap("radial")])
    progress = StoredTable(spark, f"{output_dir}/progress")
    descent = presets.CIRCLES_RADIAL_DESCENT
    register_job_settings(spark, output_dir, data_dir=data_dir, descent=descent)
    for iterations in (min(stop_after, descent.iterations), descent.iterations):
        run_resumable_descent(
            examples,
            TrainingProblem(replace(descent, iterations=iterations), basis),
            progress,
        )
    return progress.read()


def model_save_load_score(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a radial SVM on ``circles``, save and reload it, and score test and unlabelled points."""
    output_dir = output_dir or make_unique_path(spark, "model_save_load_score")
    svm = models.LinearSvm(
        presets.CIRCLES_RADIAL_DESCENT, [models.FeatureMap("radial")]
    )
    _fit_and_save(
        svm, inputs.load_training_points(spark, data_dir, "circles"), output_dir
    )
    model = models.load_model(spark, f"{output_dir}/model")
    scored = model.transform(
        _filter_test_or_unlabelled(inputs.load_plane_points(spark, data_dir, "circles"))
    )
    return scored.select("id", "label", "score", "prediction")


def svm_fit_per_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one linear SVM per dataset in the feed, each with its own feature map and hyperparameters."""
    points = inputs.load_labelled_feed_points(spark, data_dir).filter(is_training())
    fitted = fit_per_group(
        points, inputs.load_untrained_models(spark, data_dir), "dataset_id"
    )
    weights = fitted.select("*", posexplode("weights").alias("pos", "weight"))
    return weights.select("dataset_id", "pos", col("n").alias("n_train"), "weight")


def svm_fit_wide(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a linear SVM (class 0 vs. rest) on standardised wide vectors and save it as ``model``."""
    svm = models.LinearSvm(presets.STANDARDISED_DESCENT, [models.Scaler()])
    with cached(
        inputs.load_wide_points(spark, data_dir).filter(is_training())
    ) as train:
        return weight_table(spark, _fit_and_save(svm, train, output_dir).weights)


def svm_one_vs_rest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a one-vs-rest multiclass SVM and classify the held-out wide vectors."""
    train, test = split(inputs.load_wide_points(spark, data_dir))
    with cached(train):
        model = models.OneVsRestSvm(
            presets.STANDARDISED_DESCENT, [models.Scaler()]
        ).fit(train)
    scored = model.transform(test)
    return scored.select(col("id").alias("vector_id"), "label", "prediction", "score")


def rbf_svm_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a Gaussian-kernel SVM on ``moons``, save it as ``model`` and return the landmark weights."""
    landmarks = inputs.landmark_set(spark, data_dir, "moons")
    svm = models.LandmarkSvm(
        presets.GAUSSIAN, landmarks, presets.MOONS_LANDMARKS_DESCENT
    )
    model = _fit_and_save(
        svm, inputs.load_training_points(spark, data_dir, "moons"), output_dir
    )
    return model.landmarks.select("landmark_id", "weight")


def poly_svm_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a polynomial-kernel SVM on ``circles``; save it with its landmarks and scaler as ``model``.

    Raw polynomial kernel rows are large and nearly identical, so training requires standardising them.
    """
    landmarks = inputs.landmark_set(spark, data_dir, "circles")
    feature_stages = [
        models.KernelRows.of(landmarks, presets.POLYNOMIAL),
        models.Scaler(),
    ]
    svm = models.LinearSvm(presets.STANDARDISED_DESCENT, feature_stages)
    model = _fit_and_save(
        svm, inputs.load_training_points(spark, data_dir, "circles"), output_dir
    )
    return weight_table(spark, model.weights)


def rbf_svm_per_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an exact Gaussian-kernel SVM for each small set, using every point as a landmark."""
    points = inputs.filter_labelled(
        inputs.load_plane_points(spark, data_dir, "small_sets")
    )
    y = when(is_training(), signed(col("label"))).otherwise(0)
    fitted = fit_gram_per_group(
        points.withColumn("y", y),
        "set_id",
        presets.GAUSSIAN,
        presets.SMALL_SET_GRAM_DESCENT,
    )
    return fitted.select(
        "id", "set_id", (col("y") != 0).alias("is_train"), "weight", "score"
    )


def rbf_svm_full_gram_wide(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a Gaussian-kernel SVM with all labelled wide vectors as landmarks; score non-training rows.

    The scaler, landmarks and weights are saved as ``model``, and scoring uses only the reloaded
    model. Scores are written to ``predictions``, alongside ``costs`` and the hold-out ``metrics``.
    """
    output_dir = output_dir or make_unique_path(spark, "rbf_svm_full_gram_wide")
    svm = models.FullGramSvm(
        Gaussian.from_gamma(presets.SVC_GAMMA), rate=0.00025, penalty=0.000001
    )
    predictions = StoredTable(spark, f"{output_dir}/predictions")
    with cached(
        inputs.load_wide_points(spark, data_dir, keep_unlabelled=True)
    ) as points:
        landmarks = _mask_test_labels(inputs.filter_labelled(points))
        scaler = models.Scaler().fit(inputs.filter_labelled(landmarks))
        model = svm.fit(scaler.transform(landmarks))
        models.save_model(spark, PipelineModel([scaler, model]), f"{output_dir}/model")
        scored = models.load_model(spark, f"{output_dir}/model").transform(
            _filter_test_or_unlabelled(points)
        )
        scored = scored.select(
            col("id").alias("vector_id"), "label", "score", "prediction"
        )
        predictions.replace(scored)
    binary_predictions = predictions.read().withColumn(
        "label", (col("label") >= 1).cast("int")
    )
    _write_reports(model.costs, binary_predictions, output_dir)
    return predictions.read()


def poly_svm_full_gram(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a polynomial-kernel SVM on ``circles``, using every labelled point as a landmark.

    Save ``model``, ``costs`` and the hold-out ``metrics``, and return each point's weight and score.
    """
    output_dir = output_dir or make_unique_path(spark, "poly_svm_full_gram")
    points = inputs.filter_labelled(
        inputs.load_plane_points(spark, data_dir, "circles")
    )
    svm = models.PolynomialGramSvm(
        presets.POLYNOMIAL.degree, presets.NORMALISED_GRAM_DESCENT
    )
    model = _fit_and_save(svm, _mask_test_labels(points), output_dir)
    _write_reports(
        model.costs, model.transform(_filter_test_or_unlabelled(points)), output_dir
    )
    return model.with_weights(model.transform(points)).select(
        "id",
        is_training().alias("is_train"),
        "weight",
        lit(model.bias).alias("bias"),
        "score",
    )


def svc_rbf_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit an SVC on ``moons`` and return its support vectors with their coefficients.

    Support vectors are the training rows on or inside the margin, in standardised coordinates. Every
    row repeats the intercept, gamma and scaler statistics, so the table alone is enough to score a
    point. The saved ``model`` is the same classifier on a few landmarks, which scores much faster.
    """
    points = inputs.load_training_points(spark, data_dir, "moons")
    svc = models.GaussianSvc(
        presets.SVC_GAMMA, max_iterations=100, gap=SUPPORT_VECTOR_GAP
    )
    scaler, svc = _fit_and_save(
        Pipeline(stages=[models.Scaler(), svc]), points, output_dir
    ).stages
    support_vectors = svc.support_vectors(scaler.transform(points)).select(
        "id", col("features").alias("support_vector"), "coefficient"
    )
    model_params = {
        "intercept": svc.intercept,
        "gamma": presets.SVC_GAMMA,
        "means": scaler.means,
        "deviations": scaler.deviations,
    }
    return support_vectors.withColumns(
        {name: lit(value) for name, value in model_params.items()}
    )


def svc_rbf_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify held-out and unlabelled wide vectors with an SVC (class 0 vs. rest)."""
    label = col("label")
    points = inputs.load_wide_points(spark, data_dir, keep_unlabelled=True)
    points = points.withColumn("label", (label >= 1).cast("int"))
    stages = [
        models.Scaler(),
        models.GaussianSvc(presets.SVC_GAMMA, landmarks="centres"),
    ]
    with cached(inputs.filter_labelled(points).filter(is_training())) as train:
        scored = (
            Pipeline(stages=stages)
            .fit(train)
            .transform(_filter_test_or_unlabelled(points))
        )
    return scored.select(col("id").alias("vector_id"), "label", "score", "prediction")


def _fit_and_save(
    estimator: Estimator, points: DataFrame, output_dir: str | None
) -> Model:
    spark = points.sparkSession
    model = estimator.fit(points)
    models.save_model(
        spark, model, f"{output_dir or make_unique_path(spark, 'training')}/model"
    )
    return model


def _write_reports(
    costs: list[float], test_predictions: DataFrame, output_dir: str
) -> None:
    spark = test_predictions.sparkSession
    StoredTable(spark, f"{output_dir}/costs").replace(cost_table(spark, costs))
    StoredTable(spark, f"{output_dir}/metrics").replace(
        confusion_counts(test_predictions)
    )


def _mask_test_labels(points: DataFrame) -> DataFrame:
    return points.withColumn("label", when(is_training(), col("label")))


def _filter_test_or_unlabelled(points: DataFrame) -> DataFrame:
    return points.filter(col("label").isNull() | ~is_training())
