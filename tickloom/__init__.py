"""Profiling, feature engineering and forecasting of panel time series on Spark."""

import sys

from pyspark import cloudpickle

from tickloom.spec import PANEL, PanelSpec

__all__ = ["PANEL", "PanelSpec"]

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
