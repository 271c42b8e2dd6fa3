"""Collect row counts and other metrics during a job using Spark observations."""

from __future__ import annotations

import time

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation

_WAIT_SECONDS = 60


def _get_observed_metrics(observation: Observation) -> dict[str, int] | None:
    """Return an observation's metrics, or None if they are unavailable.

    Metrics arrive through an event queue that drops events under load, in which case a plain ``get`` would block
    forever. An empty stage is also pruned from the plan together with its observation.
    """
    deadline = time.monotonic() + _WAIT_SECONDS
    while not observation._jo.future().isCompleted():
        if time.monotonic() > deadline:
            return None
        time.sleep(0.005)
    try:
        return observation.get
    except Py4JJavaError:
        return None


class MetricsCollector:
    """Collects metrics from intermediate DataFrames during a single action, so reports need no second pass."""

    def __init__(self) -> None:
        self._watched: list[tuple[Observation, DataFrame, list[Column]]] = []

    def watch(self, df: DataFrame, **aggregates: Column) -> DataFrame:
        """Attach an observation of ``aggregates`` to ``df``. Use the returned DataFrame downstream instead."""
        observation = Observation()
        metric_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
        self._watched.append((observation, df, metric_exprs))
        return df.observe(observation, *metric_exprs)

    def read(self) -> dict[str, int]:
        """Return all metrics after the action has run, recomputing any that are unavailable.

        Metrics observed under the same name in several branches of the plan are summed.
        """
        metrics: dict[str, int] = {}
        for observation, df, metric_exprs in self._watched:
            for name, value in (
                _get_observed_metrics(observation)
                or df.agg(*metric_exprs).first().asDict()
            ).items():
                metrics[name] = metrics[name] + value if name in metrics else value
        return metrics
