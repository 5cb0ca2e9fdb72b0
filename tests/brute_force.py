"""Naive row-based reference implementations of the models. They share no code with the library."""

import csv
import hashlib
import math
import re
from dataclasses import dataclass

import numpy as np
import pandas as pd

from foldfit.columns import FEATURES, MEASURES

_DECIMAL = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", re.ASCII)


@dataclass
class Sample:
    rows: pd.DataFrame
    x: np.ndarray
    y: np.ndarray

    def __len__(self):
        return len(self.y)

    def __getitem__(self, mask):
        mask = np.asarray(mask)
        return Sample(self.rows[mask], self.x[mask], self.y[mask])

    def columns(self, indices):
        return Sample(self.rows, self.x[:, list(indices)], self.y)

    def hashes(self, seed):
        digests = (
            hashlib.md5(f"{url}:{seed}".encode()).hexdigest() for url in self.rows.url
        )
        return np.array([int(digest[:8], 16) for digest in digests])

    def split(self, seed):
        train_mask = self.hashes(seed) % 100 < 70
        return self[train_mask], self[~train_mask]


def usable(articles, features=FEATURES, target="shares"):
    rows = articles[
        np.isfinite(articles[list(features)]).all(axis=1) & (articles[target] > 0)
    ]
    return Sample(
        rows, rows[list(features)].to_numpy(float), np.log(rows[target].to_numpy(float))
    )


def decimal(field):
    return float(field) if _DECIMAL.fullmatch(field.strip(" ")) else None


def parse_complete_lines(lines, target="shares"):
    """Parse data lines with all fields, keyed by line index. Invalid or infinite numbers are NaN."""
    parsed_rows = {}
    for line_index, line in enumerate(lines):
        url, *fields = [field.strip(" ") for field in next(csv.reader([line])) or [""]]
        if url != "url" and len(fields) == 60:
            parsed_rows[line_index] = [url, *map(decimal, fields)]
    dtypes = dict.fromkeys([*MEASURES, target], float)
    rows = pd.DataFrame(
        parsed_rows.values(), list(parsed_rows), ["url", *dtypes]
    ).astype(dtypes)
    return rows.replace([math.inf, -math.inf], math.nan)


def parse_labelled_lines(lines):
    rows = parse_complete_lines(lines, "label").dropna()
    rows = rows[rows.url != ""]
    return Sample(rows, rows[list(FEATURES)].to_numpy(), rows.label.to_numpy())


def rms(values):
    return float(np.sqrt(np.mean(np.square(values)))) if len(values) else None


class Scaler:
    def __init__(self, x):
        self.mean = x.mean(axis=0)
        self.stddev = np.where(np.ptp(x, axis=0) > 0, x.std(axis=0, ddof=1), np.inf)

    def __call__(self, x):
        return (x - self.mean) / self.stddev


def principal_components(z):
    """Return PCA variances and loadings from the SVD of standardized rows."""
    _, singular_values, vt = np.linalg.svd(z, full_matrices=False)
    signs = np.sign([vector[np.abs(vector).argmax()] for vector in vt])
    return singular_values**2 / (len(z) - 1), vt.T * signs


@dataclass
class Model:
    scaler: Scaler
    effects: np.ndarray
    level: float

    @property
    def coefficients(self):
        return self.effects / self.scaler.stddev

    @property
    def intercept(self):
        return self.level - self.scaler.mean @ self.coefficients

    def terms(self):
        return dict(zip([*FEATURES, "intercept"], [*self.coefficients, self.intercept]))

    def predict(self, x):
        return (self.scaler(x) * self.effects).sum(axis=1) + self.level

    def residuals(self, sample):
        return sample.y - self.predict(sample.x)

    def rmse(self, sample):
        return rms(self.residuals(sample))


def fit(train, components=None):
    scaler, y_mean = Scaler(train.x), train.y.mean()
    z = scaler(train.x)
    basis = (
        np.eye(z.shape[1])
        if components is None
        else principal_components(z)[1][:, :components]
    )
    return Model(
        scaler,
        basis @ np.linalg.lstsq(z @ basis, train.y - y_mean, rcond=1e-9)[0],
        y_mean,
    )


def holdout_errors(train, test, components=None):
    model = fit(train, components)
    return model.rmse(train), model.rmse(test)


def fit_elastic_net(train, penalty):
    """Fit an elastic net by accelerated proximal gradient descent, run well past convergence."""
    scaler, y_mean = Scaler(train.x), train.y.mean()
    z = scaler(train.x)
    gram = z.T @ z / len(z) + 0.2 * penalty * np.eye(z.shape[1])
    target = z.T @ (train.y - y_mean) / len(z)
    step_size = 1 / np.linalg.eigvalsh(gram)[-1]
    rate = math.sqrt(0.2 * penalty * step_size)
    weights = lookahead = np.zeros(z.shape[1])
    for _ in range(int(60 / rate)):
        updated = lookahead + step_size * (target - gram @ lookahead)
        thresholded = np.sign(updated) * np.maximum(
            np.abs(updated) - step_size * 0.8 * penalty, 0
        )
        weights, lookahead = thresholded, thresholded + (1 - rate) / (1 + rate) * (
            thresholded - weights
        )
    return Model(scaler, weights, y_mean)


def leverages(sample):
    """Return the diagonal of the hat matrix and the rank of the design matrix."""
    design = np.column_stack([Scaler(sample.x)(sample.x), np.ones(len(sample))])
    _, singular_values, vt = np.linalg.svd(design, full_matrices=False)
    rank_mask = singular_values > 1e-9 * singular_values[0]
    basis = vt[rank_mask] / singular_values[rank_mask, None]
    return np.array([np.sum((basis @ row) ** 2) for row in design]), int(
        rank_mask.sum()
    )


def predict_deliveries(model, deliveries):
    """Return a prediction for each delivery, or None where any feature is not finite."""
    x = deliveries[list(FEATURES)].to_numpy()
    finite_mask = np.isfinite(x).all(axis=1)
    predictions = model.predict(np.where(finite_mask[:, None], x, 0))
    return [
        value if is_finite else None
        for value, is_finite in zip(predictions.tolist(), finite_mask)
    ]


def latest_versions(deliveries):
    ordered = deliveries.sort_values(["edited_at", "delivery_id"])
    return ordered.drop_duplicates("article_id", keep="last")


def latest_share_counts(readings):
    valid = readings[readings.shares > 0].sort_values(["read_at", "reading_id"])
    return dict(zip(valid.article_id, valid.shares))
