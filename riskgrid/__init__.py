"""riskgrid: incident-risk analytics and forecasting by place and time, on Spark.

The package turns raw police feeds and census boundaries into located,
classified incidents, measures risk per resident by tract and calendar cell,
trains and blends year-ahead forecasts, and answers per-request reports.
Every step is a DataFrame (or MLlib) job, so the same code runs on one
machine or a large cluster.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value, so Python workers run them
    without the package being installed on executors."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
