"""Load saved models by name."""

from pyspark.sql import SparkSession

from tapwarden.models.classifier import Classifier
from tapwarden.models.logistic import LinearModel
from tapwarden.models.networks.network import ARCHITECTURES, Network

MODEL_NAMES = ("lr", *ARCHITECTURES)


def load_model(spark: SparkSession, folder: str, name: str = "lr") -> Classifier:
    """Load a saved model from ``folder``. ``name`` must be one of ``MODEL_NAMES``."""
    return (
        LinearModel.load(spark, folder)
        if name == "lr"
        else Network.load(spark, folder, name)
    )
