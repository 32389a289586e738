"""Stage 1 learned forecast: one small recurrent network per junction, fitted on executors.

Each junction's normalised hourly series is one group of a grouped pandas function. A group holds
at most one value per hour of the covered period, whatever the ticket volume, so the hot junction
costs the same as any other. The network is a single-layer GRU (Cho et al. 2014) with 16 units and
a sigmoid read-out, trained with mean squared error and Adam on windows of 8 values; its random
state is seeded from the junction name, so reruns give the same forecast.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.operators.timeseries import normalized_series, smoothed_stress
from curbflow.session import group_parallelism, ship_package

HIDDEN = 16
WINDOW = 8
EPOCHS = 15
LEARNING_RATE = 5e-3
MAX_BATCH = 64
MIN_GRU_POINTS = WINDOW + 2
SERIES_TASKS_PER_CORE = 4  # several tasks even out series of different lengths


def _sigmoid(a):
    return 1.0 / (1.0 + np.exp(-a))


def parameters(flat: np.ndarray, hidden: int = HIDDEN) -> dict[str, np.ndarray]:
    """Views of one vector: weights of the gates r, z and n, stacked in this order, and of the read-out."""
    out, at = {}, 0
    for name, shape in (("Wi", (3 * hidden, 1)), ("Wh", (3 * hidden, hidden)), ("bi", (3 * hidden,)), ("bh", (3 * hidden,)),
                        ("Wo", (1, hidden)), ("bo", (1,))):
        size = int(np.prod(shape))
        out[name] = flat[at:at + size].reshape(shape)
        at += size
    return out


def init_params(rng: np.random.Generator, hidden: int = HIDDEN) -> np.ndarray:
    """Uniform(-1/sqrt(H), 1/sqrt(H)) initial weights for the gates (r, z, n) and the read-out, as one vector."""
    k = 1.0 / np.sqrt(hidden)
    gates = [[rng.uniform(-k, k, size=n) for n in (hidden, hidden * hidden, hidden, hidden)] for _ in "rzn"]
    return np.concatenate([gate[part] for part in range(4) for gate in gates] + [rng.uniform(-k, k, size=hidden), rng.uniform(-k, k, size=1)])


def forward(p: dict, x: np.ndarray):
    """x: (batch, T). Returns predictions (batch,) and the cache for back-propagation."""
    hidden = p["Wo"].shape[1]
    h = np.zeros((len(x), hidden))
    from_input = x[:, :, None] * p["Wi"][:, 0] + p["bi"]
    cache = []
    for t in range(x.shape[1]):
        from_state = h @ p["Wh"].T + p["bh"]
        gates = _sigmoid(from_input[:, t, :2 * hidden] + from_state[:, :2 * hidden])
        r, z, hn = gates[:, :hidden], gates[:, hidden:], from_state[:, 2 * hidden:]
        n = np.tanh(from_input[:, t, 2 * hidden:] + r * hn)
        cache.append((h, r, z, n, hn))
        h = (1.0 - z) * n + z * h
    y = _sigmoid(h @ p["Wo"].T + p["bo"])[:, 0]
    return y, (cache, h)


def loss_and_grads(p: dict, x: np.ndarray, target: np.ndarray):
    """Mean squared error and its gradient, as one vector, by back-propagation through time."""
    y, (cache, h_last) = forward(p, x)
    b, steps = x.shape
    hidden = h_last.shape[1]
    loss = float(np.mean((y - target) ** 2))
    dlogit = (2.0 * (y - target) / b * y * (1.0 - y))[:, None]
    dh, from_states = dlogit @ p["Wo"], np.zeros_like(p["Wh"])
    # the gradients of what the gates get from the input and from the state differ only in n
    d_input, d_state = np.empty((2, steps, b, 3 * hidden))
    for t in reversed(range(steps)):
        h_prev, r, z, n, hn = cache[t]
        dan = dh * (1.0 - z) * (1.0 - n * n)
        d_state[t, :, :hidden] = dan * hn * r * (1.0 - r)
        d_state[t, :, hidden:2 * hidden] = dh * (h_prev - n) * z * (1.0 - z)
        d_state[t, :, 2 * hidden:] = dan * r
        d_input[t, :, 2 * hidden:] = dan
        from_states += d_state[t].T @ h_prev
        dh = dh * z + d_state[t] @ p["Wh"]
    d_input[:, :, :2 * hidden] = d_state[:, :, :2 * hidden]
    d_input, d_state = d_input.reshape(-1, 3 * hidden), d_state.reshape(-1, 3 * hidden)
    return loss, np.concatenate([x.T.reshape(-1) @ d_input, from_states.ravel(), d_input.sum(axis=0), d_state.sum(axis=0),
                                 (dlogit.T @ h_last).ravel(), dlogit.sum(axis=0)])


def windows(series: np.ndarray, length: int = WINDOW):
    n = len(series) - length
    x = np.stack([series[i:i + length] for i in range(n)]).astype(np.float32)
    y = series[length:].astype(np.float32)
    return x.astype(np.float64), y.astype(np.float64)


def train(series: np.ndarray, seed: int, epochs: int = EPOCHS, lr: float = LEARNING_RATE) -> dict:
    """Adam on shuffled mini-batches of at most 64 windows."""
    rng = np.random.default_rng(seed)
    flat = init_params(rng)
    p = parameters(flat)
    x, y = windows(series)
    m, v = np.zeros((2, len(flat)))
    b1, b2, eps, step = 0.9, 0.999, 1e-8, 0
    batch = min(MAX_BATCH, len(x))
    for _ in range(epochs):
        order = rng.permutation(len(x))
        for start in range(0, len(x), batch):
            idx = order[start:start + batch]
            _, g = loss_and_grads(p, x[idx], y[idx])
            step += 1
            m = b1 * m + (1 - b1) * g
            v = b2 * v + (1 - b2) * g * g
            flat -= lr * (m / (1 - b1 ** step)) / (np.sqrt(v / (1 - b2 ** step)) + eps)
    return p


def key_seed(key: str) -> int:
    return zlib.crc32(key.encode("utf-8"))


def forecast_series(key: str, series: np.ndarray) -> float:
    """Next-value forecast of the recurrent network trained on a series of at least MIN_GRU_POINTS points."""
    y, _ = forward(train(series, key_seed(key)), series[-WINDOW:].astype(np.float32).astype(np.float64)[None, :])
    return float(np.clip(y[0], 0.0, 1.0))


FORECAST_SCHEMA = "junction_name string, predicted_stress_next_h double"


def _forecast_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("hour_bucket")
    key = str(pdf["junction_name"].iloc[0])
    value = forecast_series(key, pdf["x"].to_numpy(dtype=np.float64))
    return pd.DataFrame({"junction_name": [key], "predicted_stress_next_h": [float(np.round(value, 4))]})


def stress_forecast(hourly: DataFrame) -> DataFrame:
    """(junction_name, predicted_stress_next_h) for every named junction with a timed ticket.

    Series too short for the network take their exponentially smoothed value.
    """
    ship_package(hourly.sparkSession)
    short = smoothed_stress(hourly).filter(F.col("data_hours") < MIN_GRU_POINTS)
    series = normalized_series(hourly).filter(F.col("n") >= MIN_GRU_POINTS).select(
        "junction_name", "hour_bucket", F.col("x").cast("double"))
    # an explicit repartition by key keeps one junction per group spread over all cores; adaptive
    # execution would otherwise coalesce this small shuffle into a single task
    series = series.repartition(SERIES_TASKS_PER_CORE * group_parallelism(hourly.sparkSession), "junction_name")
    learned = series.groupBy("junction_name").applyInPandas(_forecast_group, FORECAST_SCHEMA)
    return learned.union(short.select("junction_name", "smoothed_stress"))
