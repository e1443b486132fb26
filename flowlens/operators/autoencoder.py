"""An autoencoder that learns what benign flows look like.

The network squeezes the features through a narrow layer and reproduces them; flows
unlike the training rows come back with a larger error.  It starts from the principal
directions of the training rows and adds a layer of ``tanh`` units, whose weights are
learned by full-batch gradient steps: every step is one pass in which each task sums
the gradient over its rows, and only the sums reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.operators.features import covariance, principal_components

#: Units of the narrow layer and of the layer that refines its output.
NARROW = 12
WIDE = 24
STEPS = 30
#: Scaled values are heavy-tailed; rows beyond this length pull no harder than one at it.
FAR = 30.0

Network = dict[str, np.ndarray]


def _times(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    """``x @ w.T``, summed in the same order for every row, so equal rows give equal results."""
    return np.einsum("ij,kj->ik", x, w)


def reproduce(net: Network, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The narrow layer, the ``tanh`` layer and the reproduced rows of ``x``."""
    narrow = _times(x - net["centre"], net["squeeze"])
    wide = np.tanh(_times(narrow, net["mix"]) + net["shift"])
    return narrow, wide, net["centre"] + _times(narrow, net["widen"]) + _times(wide, net["refine"])


def _start(train: DataFrame, width: int, vec: str, seed: int) -> Network:
    directions, values = principal_components(covariance(train, width, vec), min(NARROW, width - 1))
    centre = train.agg(*[F.avg(F.col(vec)[k]).alias(str(k)) for k in range(width)]).first()
    draw = np.random.default_rng(seed)
    spread = np.sqrt(np.maximum(values, 1e-12))
    return {
        "centre": np.array(centre, np.float64),
        "squeeze": directions,
        "mix": draw.normal(size=(WIDE, len(directions))) / spread / np.sqrt(len(directions)),
        "shift": draw.normal(size=WIDE),
        "widen": directions.T.copy(),
        "refine": np.zeros((width, WIDE)),
    }


def _gradient(train: DataFrame, net: Network, vec: str) -> tuple[float, Network]:
    """The mean loss over all rows and its gradient for every learned weight."""
    learned = [name for name in net if name != "centre"]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = 0.0, 0
        grads = {name: np.zeros_like(net[name]) for name in learned}
        for batch in batches:
            if not len(batch):
                continue
            x = batch.column(0).flatten().to_numpy().reshape(len(batch), -1)
            narrow, wide, out = reproduce(net, x)
            gap = out - x
            length = np.sqrt((gap**2).sum(axis=1, keepdims=True))
            pull = gap * np.minimum(1.0, FAR / np.maximum(length, 1e-12))
            total += float(np.where(length <= FAR, length**2 / 2, FAR * length - FAR**2 / 2).sum())
            rows += len(x)
            bent = (pull @ net["refine"]) * (1 - wide**2)
            grads["refine"] += pull.T @ wide
            grads["widen"] += pull.T @ narrow
            grads["mix"] += bent.T @ narrow
            grads["shift"] += bent.sum(axis=0)
            grads["squeeze"] += (pull @ net["widen"] + bent @ net["mix"]).T @ (x - net["centre"])
        flat = np.concatenate([[total, rows], *(grads[name].ravel() for name in learned)])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat)], ["at", "value"])

    cells = train.select(vec).mapInArrow(sums, "at long, value double").groupBy("at").agg(F.sum("value")).toPandas()
    total, rows, *flat = cells.sort_values("at").iloc[:, 1].to_numpy()
    grads, at = {}, 0
    for name in learned:
        size = net[name].size
        grads[name] = np.array(flat[at : at + size]).reshape(net[name].shape) / rows
        at += size
    return total / rows, grads


def fit_autoencoder(train: DataFrame, width: int, vec: str = "scaled", steps: int = STEPS, rate: float = 0.02, seed: int = 42) -> Network:
    """The network of least loss met in ``steps`` gradient steps (Adam) on the rows of ``train``."""
    net = _start(train, width, vec, seed)
    best, least = net, np.inf
    mean = {name: np.zeros_like(w) for name, w in net.items()}
    square = {name: np.zeros_like(w) for name, w in net.items()}
    for step in range(1, steps + 1):
        loss, grads = _gradient(train, net, vec)
        if loss < least:
            best, least = net, loss
        net = dict(net)
        for name, g in grads.items():
            mean[name] = 0.9 * mean[name] + 0.1 * g
            square[name] = 0.999 * square[name] + 0.001 * g**2
            move = (mean[name] / (1 - 0.9**step)) / (np.sqrt(square[name] / (1 - 0.999**step)) + 1e-8)
            net[name] = net[name] - rate * (1 - step / (steps + 1)) * move * np.abs(net[name]).mean().clip(0.01)
    return best


def save_network(spark: SparkSession, net: Network, path: str) -> None:
    rows = [(name, list(w.shape), w.ravel().tolist()) for name, w in net.items()]
    spark.createDataFrame(rows, "layer string, shape array<int>, weights array<double>").coalesce(1).write.mode("overwrite").parquet(path)


def load_network(spark: SparkSession, path: str) -> Network:
    return {r.layer: np.array(r.weights).reshape(r["shape"]) for r in spark.read.parquet(path).collect()}


def reproduction_error(net: Network, vec: Column) -> Column:
    """The mean squared difference between a row's features and what the network gives back."""

    @F.pandas_udf("double")
    def error(rows: pd.Series) -> pd.Series:
        if not len(rows):
            return pd.Series([], dtype=np.float64)
        x = np.stack(rows.to_numpy())
        return pd.Series(((reproduce(net, x)[2] - x) ** 2).mean(axis=1))

    return error(vec)
