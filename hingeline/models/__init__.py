"""Estimators and models that compose in a ``pyspark.ml.Pipeline``.

Every stage reads and writes ``features`` as ``array<double>``. Estimators also read ``label``, and
classifiers add ``score`` and ``prediction``.
"""

from hingeline.models.approximations import Nystroem, NystroemModel, RandomFourier
from hingeline.models.features import FeatureMap, KernelRows, Scaler, ScalerModel
from hingeline.models.kernel_svm import FullGramSvm, KernelSvmModel, LandmarkSvm
from hingeline.models.linear_svm import (
    ConvergedSvm,
    LinearSvm,
    LinearSvmModel,
    OneVsRestModel,
    OneVsRestSvm,
)
from hingeline.models.persistence import load_model, save_model
from hingeline.models.polynomial_gram import PolynomialGramModel, PolynomialGramSvm
from hingeline.models.svc import GaussianSvc, GaussianSvcModel

__all__ = [
    "ConvergedSvm",
    "FeatureMap",
    "FullGramSvm",
    "GaussianSvc",
    "GaussianSvcModel",
    "KernelRows",
    "KernelSvmModel",
    "LandmarkSvm",
    "LinearSvm",
    "LinearSvmModel",
    "Nystroem",
    "NystroemModel",
    "OneVsRestModel",
    "OneVsRestSvm",
    "PolynomialGramModel",
    "PolynomialGramSvm",
    "RandomFourier",
    "Scaler",
    "ScalerModel",
    "load_model",
    "save_model",
]
