"""Synthetic shop sales with a known signal, for testing the models independently of the rental schema."""

import numpy as np
import pandas as pd
import pyarrow as pa

from ridecast.operators.recipe import Recipe, nominal, numeric

RECIPE = Recipe(
    [
        numeric("price"),
        numeric("shelf"),
        nominal("town"),
        nominal("promoted", levels=(0, 1)),
    ]
)
TOWN_EFFECTS = {"Aston": 0.0, "Brill": 1.5, "Cowes": -1.0, "D'Arcy": 1.0}
NOISE = 0.3


def sales(n_rows: int = 1500, seed: int = 1) -> pd.DataFrame:
    """Generate sales where a promotion reverses the price effect, an interaction no additive model can capture."""
    rng = np.random.default_rng(seed)
    pdf = pd.DataFrame(
        {
            "row_id": np.arange(n_rows) * 7 - 100,
            "price": rng.integers(-12, 13, n_rows) / 8,
            "shelf": rng.integers(0, 6, n_rows),
            "town": rng.choice(list(TOWN_EFFECTS), n_rows),
            "promoted": rng.integers(0, 2, n_rows),
        }
    )
    signal = (
        5
        + pdf["town"].map(TOWN_EFFECTS)
        + pdf["price"] * (2 * pdf["promoted"] - 0.8)
        + 0.1 * pdf["shelf"]
    )
    return pdf.assign(signal=signal, label=signal + rng.normal(0, NOISE, n_rows))


def to_spark(spark, pdf: pd.DataFrame):
    return spark.createDataFrame(pa.Table.from_pandas(pdf, preserve_index=False))


def design(pdf: pd.DataFrame) -> np.ndarray:
    town_dummies = pd.get_dummies(pdf["town"], drop_first=True)
    return np.column_stack(
        [pdf[["price", "shelf"]], town_dummies, pdf["promoted"]]
    ).astype(float)
