"""Available learners, each with its default hyperparameters and search space."""

from tabsmith.models.learners.base import Learner, Settings
from tabsmith.models.learners.linear import Logistic, Ridge
from tabsmith.models.learners.perceptron import Perceptron
from tabsmith.models.learners.trees import BoostedClassifier, BoostedRegressor, Forest
from tabsmith.operators.target import CLASSIFICATION, REGRESSION

__all__ = [
    "GBC",
    "GBR",
    "LEARNERS",
    "LOG_REG",
    "MLPC",
    "RFC",
    "RFR",
    "RIDGE_REG",
    "Learner",
    "Settings",
]

LOG_REG = Logistic("log_reg")
RFC = Forest("rfc")
GBC = BoostedClassifier("gbc")
MLPC = Perceptron("mlpc")

RIDGE_REG = Ridge("ridge_reg")
RFR = Forest("rfr")
GBR = BoostedRegressor("gbr")

LEARNERS = {
    CLASSIFICATION: (LOG_REG, RFC, GBC, MLPC),
    REGRESSION: (RIDGE_REG, RFR, GBR),
}
