"""Kernel and hyperparameter presets used by the jobs."""

from hingeline.functions.kernels import Gaussian, Polynomial
from hingeline.sources.inputs import PLANE_WIDTH
from hingeline.training.descent import DescentConfig

SIGMA = 0.1
CANDIDATE_SIGMAS = (0.05, 0.1, 0.2, 0.5, 1.0)
GAUSSIAN = Gaussian(SIGMA, PLANE_WIDTH)
POLYNOMIAL = Polynomial(2, PLANE_WIDTH)
# Embeddings have unit norm, so they need a much larger kernel bandwidth than the 2D points.
EMBEDDING_GAUSSIAN = Gaussian(1.0)
# RBF kernel coefficient for the support vector classifier on standardised features.
SVC_GAMMA = 0.1

# Per-dataset learning rates and regularisation penalties. The learning rates assume a gradient
# summed over 1,800 training rows.
NOMINAL_ROWS = 1800
PENALTY = 0.00005
LINEAR = DescentConfig(0.0001, PENALTY, nominal_rows=NOMINAL_ROWS)
SPIRAL_QUADRATIC_DESCENT = DescentConfig(0.000001, PENALTY, nominal_rows=NOMINAL_ROWS)
MOONS_CUBIC_DESCENT = DescentConfig(0.01, PENALTY, nominal_rows=NOMINAL_ROWS)
CIRCLES_RADIAL_DESCENT = DescentConfig(0.0025, 0.00025, nominal_rows=NOMINAL_ROWS)
MOONS_LANDMARKS_DESCENT = DescentConfig(0.00025, 0.000001, nominal_rows=NOMINAL_ROWS)

# Small sets use the summed gradient without rescaling.
SMALL_SET_GRAM_DESCENT = DescentConfig(0.02, 0.00001, nominal_rows=None)

# A single learning rate on the mean gradient works well for all standardised features.
STANDARDISED_DESCENT = DescentConfig(0.1, PENALTY)
# Standardised Gram rows scaled to a mean squared norm of 1 tolerate a much higher learning rate.
NORMALISED_GRAM_DESCENT = DescentConfig(2.0, PENALTY)
