"""Experiments that split a dataset, fit a pipeline on the training set and score the test set."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from dataclasses import dataclass
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline
from pyspark.ml.param import Params
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count_if, lit, when

from hingeline.errors import NoTrainingRowsError
from hingeline.functions.vectors import is_vector
from hingeline.models import save_model
from hingeline.models.stage import cost_table
from hingeline.operators.evaluation import confusion_counts
from hingeline.operators.splitting import is_training
from hingeline.sources.stored_table import StoredTable
from hingeline.sources.tables import create_small_table
from hingeline.workspace import cached

log = logging.getLogger(__name__)

REPORT_SCHEMA = (
    "n_train bigint, n_rejected bigint, tp bigint, fp bigint, fn bigint, tn bigint,"
    " f1 double, last_cost double"
)


@dataclass(frozen=True)
class Experiment:
    """A named ML pipeline of ``stages`` to train and evaluate on one ``table``.

    A ``transductive`` pipeline is also fitted on the test rows, with their labels set to null.
    """

    name: str
    table: str
    stages: Sequence[Params]
    transductive: bool = False
    width: int = 2

    def marked(self, df: DataFrame) -> DataFrame:
        """Add the ``is_usable`` and ``is_train`` flag columns to the raw input."""
        is_usable = is_vector("features", self.width) & col("label").isNotNull()
        return df.withColumns({"is_usable": is_usable, "is_train": is_training()})

    def run(self, df: DataFrame, output_dir: str) -> DataFrame:
        """Fit and evaluate the pipeline on the raw input ``df``.

        Returns one row: ``(n_train, n_rejected, tp, fp, fn, tn, f1, last_cost)``. Saves the fitted
        pipeline to ``model`` and any gradient descent history to ``costs`` under ``output_dir``.
        """
        df = self.marked(df)
        label = col("label")
        is_usable = col("is_usable")
        is_train = col("is_train")
        valid_df = df.filter(is_usable)
        masked_df = valid_df.withColumn("label", when(is_train, label))
        pipeline = Pipeline(stages=list(self.stages))
        try:
            model = pipeline.fit(
                masked_df if self.transductive else valid_df.filter(is_train)
            )
        except NoTrainingRowsError:
            n_rejected = df.filter(~is_usable).count()
            raise NoTrainingRowsError(
                f"table {self.table!r} ({n_rejected} rows rejected)"
            ) from None

        spark = df.sparkSession
        save_model(spark, model, f"{output_dir}/model")
        costs = getattr(model.stages[-1], "costs", [])
        if costs:
            StoredTable(spark, f"{output_dir}/costs").replace(cost_table(spark, costs))

        counts = Observation()
        observed_df = df.observe(
            counts,
            count_if(is_usable & is_train).alias("train"),
            count_if(~is_usable).alias("rejected"),
        )
        metrics = confusion_counts(
            model.transform(observed_df.filter(is_usable & ~is_train))
        ).first()
        report = (
            counts.get["train"],
            counts.get["rejected"],
            *metrics,
            costs[-1] if costs else None,
        )
        log.info("%s: trained on %d rows, %d rejected", self.name, *report[:2])
        return create_small_table(spark, REPORT_SCHEMA, *([value] for value in report))


def run_suite(
    experiments: Sequence[Experiment],
    load_table: Callable[[str], DataFrame],
    results: StoredTable,
    output_dir: str,
    concurrency: int = 4,
) -> None:
    """Run each experiment that is not yet in ``results`` and append its report row.

    Writing the row is the final step and marks the experiment as complete. Experiments run
    concurrently because a single one leaves the cluster idle between passes. A failure is raised
    only after the others finish. Each table is read, validated and split once, then shared.
    """
    write_lock = Lock()

    @inheritable_thread_target(results.spark)
    def run_experiment(experiment: Experiment) -> None:
        report_df = experiment.run(
            input_dfs[experiment.table], f"{output_dir}/{experiment.name}"
        )
        result_df = report_df.select(lit(experiment.name).alias("experiment"), "*")
        with write_lock:
            results.append(result_df, batch=experiment.name)

    pending = [
        experiment
        for experiment in experiments
        if not results.has_batch(experiment.name)
    ]
    log.info("%d of %d experiments to run", len(pending), len(experiments))
    experiment_by_table = {experiment.table: experiment for experiment in pending}
    input_dfs = {table: load_table(table) for table in experiment_by_table}
    with ExitStack() as caches, ThreadPoolExecutor(concurrency) as pool:
        for table, experiment in experiment_by_table.items():
            caches.enter_context(cached(experiment.marked(input_dfs[table])))
        for future in [
            pool.submit(run_experiment, experiment) for experiment in pending
        ]:
            future.result()
