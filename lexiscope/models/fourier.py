"""Random Fourier features for the radial kernel ``exp(-gamma * ||x - y||^2)``.

With ``m`` features, ``z_j(x) = sqrt(2/m) * cos(w_j . x + b_j)`` where
``w_j ~ N(0, 2 gamma I)`` and ``b_j ~ U(0, 2 pi)``; then ``z(x) . z(y)``
approaches the kernel as ``m`` grows.  The draws come from a seeded generator,
so a map is fully described by ``(gamma, m, d, seed)`` and is rebuilt rather
than stored.  The map is applied as Spark column expressions (``columns``
gives one expression per feature; ``array`` one compact array expression built
with ``transform``), so it runs in the JVM with no Python per row.
"""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class FourierMap:
    gamma: float
    n_features: int
    n_inputs: int
    seed: int = 7

    def draws(self) -> tuple[np.ndarray, np.ndarray]:
        rng = np.random.default_rng(self.seed)
        w = rng.normal(0.0, math.sqrt(2.0 * self.gamma), size=(self.n_features, self.n_inputs))
        b = rng.uniform(0.0, 2.0 * math.pi, size=self.n_features)
        return w, b

    def columns(self, inputs: list[Column]) -> list[Column]:
        """The ``n_features`` feature expressions of the input columns."""
        w, b = self.draws()
        scale = math.sqrt(2.0 / self.n_features)
        out = []
        for j in range(self.n_features):
            dot = F.lit(float(b[j]))
            for i, x in enumerate(inputs):
                dot = dot + F.lit(float(w[j, i])) * x
            out.append(F.lit(scale) * F.cos(dot))
        return out

    def array(self, inputs: list[Column]) -> Column:
        """All features as one array column, built with ``transform`` over literal weight arrays.

        The expression stays small whatever ``n_features`` is, so plans with
        many features optimise and compile quickly.
        """
        w, b = self.draws()
        scale = F.lit(math.sqrt(2.0 / self.n_features))
        offsets = F.array(*[F.lit(float(v)) for v in b])
        rows = [F.array(*[F.lit(float(w[j, i])) for j in range(self.n_features)]) for i in range(len(inputs))]

        def feature(offset: Column, j: Column) -> Column:
            dot = offset
            for i, x in enumerate(inputs):
                dot = dot + F.get(rows[i], j) * x
            return scale * F.cos(dot)

        return F.transform(offsets, feature)

    def to_dict(self) -> dict:
        return asdict(self)
