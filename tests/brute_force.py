"""Single-machine reference implementations of the rental models, fitted on raw rows without any ridecast code."""

import hashlib

import numpy as np
import pandas as pd

WEATHER_FEATURES = ["temp", "atemp", "humidity", "windspeed"]
CATEGORICAL_FEATURES = [
    "season",
    "holiday",
    "workingday",
    "weather",
    "full_weather",
    "weekday",
    "hour",
    "year",
]

DAILY_FEATURES = [
    "seconds",
    *WEATHER_FEATURES,
    "season",
    "holiday",
    "workingday",
    "full_weather",
    "weekday",
]
HOURLY_FEATURES = [
    *WEATHER_FEATURES,
    "season",
    "holiday",
    "workingday",
    "weather",
    "weekday",
    "hour",
]
HOURLY_TREND_FEATURES = ["seconds", *HOURLY_FEATURES]
INTERACTION_FEATURES = [*HOURLY_FEATURES, "working_hour"]
TREE_FEATURES = [
    name for name in INTERACTION_FEATURES if name not in ("temp", "holiday")
]
TREE_FEATURES_WITH_YEAR = [*TREE_FEATURES, "year"]


def predictors(hourly_df: pd.DataFrame) -> pd.DataFrame:
    """Compute all predictors as floats, with NaN for invalid values."""
    df = hourly_df.astype(
        {
            name: float
            for name in hourly_df
            if name != "datetime" and not name.endswith("_id")
        }
    )
    dt = df["datetime"].dt
    df[WEATHER_FEATURES] = df[WEATHER_FEATURES].replace([np.inf, -np.inf], np.nan)
    for name, low, high in (
        ("season", 1, 4),
        ("weather", 1, 4),
        ("holiday", 0, 1),
        ("workingday", 0, 1),
    ):
        df[name] = df[name].where(df[name].between(low, high))
    return df.assign(
        seconds=(df["datetime"] - pd.Timestamp(0)).dt.total_seconds(),
        full_weather=df["weather"],
        weather=df["weather"].clip(upper=3),
        weekday=(dt.dayofweek + 1) % 7 + 1,
        hour=dt.hour,
        year=dt.year,
        working_hour=df["workingday"] * dt.hour,
        working_hour_season=df["workingday"] * dt.hour * df["season"],
    )


def training(
    hourly_df: pd.DataFrame, names: list[str], label_col: str = "count", lowest: int = 1
) -> pd.DataFrame:
    df = predictors(hourly_df).dropna(subset=names)
    return df[df[label_col] >= lowest].reset_index(drop=True)


def assign_folds(df: pd.DataFrame, num_folds: int) -> np.ndarray:
    return np.array(
        [
            int(hashlib.md5(f"50:0:{row_id}".encode()).hexdigest()[:8], 16) % num_folds
            for row_id in df["row_id"]
        ]
    )


def encode(
    df: pd.DataFrame, training_df: pd.DataFrame, names: list[str]
) -> pd.DataFrame:
    """Build the design matrix, with NaN in rows that have an invalid predictor or a level unseen in training."""
    columns = {}
    is_valid = df[names].notna().all(axis=1)
    for name in names:
        if name in CATEGORICAL_FEATURES:
            levels = sorted(training_df[name].unique())
            is_valid &= df[name].isin(levels)
            columns |= {
                f"{name}_{level:.0f}": df[name] == level for level in levels[1:]
            }
        else:
            columns[name] = df[name]
    return pd.DataFrame(columns).astype(float).where(is_valid, axis=0)


class LinearModel:
    """A linear predictor on standardised features. Constant features are set to zero."""

    def __init__(self, x):
        x = np.asarray(x)
        self.centre = x.mean(axis=0)
        self.scale = np.where(np.ptp(x, axis=0) > 0, x.std(axis=0), np.inf)
        self.coefficients = np.zeros(x.shape[1] + 1)

    def design(self, x) -> np.ndarray:
        return np.column_stack(
            [np.ones(len(x)), (np.asarray(x) - self.centre) / self.scale]
        )

    def __call__(self, x) -> np.ndarray:
        return self.design(x) @ self.coefficients

    def in_own_units(self) -> np.ndarray:
        slopes = self.coefficients[1:] / self.scale
        return np.append(self.coefficients[0] - slopes @ self.centre, slopes)


def find_independent_columns(design: np.ndarray) -> list[int]:
    independent_cols = []
    r_factor = np.linalg.qr(design, mode="r")
    for column in range(design.shape[1]):
        if np.linalg.matrix_rank(
            r_factor[:, [*independent_cols, column]], tol=1e-7
        ) > len(independent_cols):
            independent_cols.append(column)
    return independent_cols


def least_squares(x, y) -> LinearModel:
    model = LinearModel(x)
    independent_cols = find_independent_columns(model.design(x))
    model.coefficients[independent_cols] = np.linalg.lstsq(
        model.design(x)[:, independent_cols], y
    )[0]
    return model


def poisson(x, y) -> LinearModel:
    """Fit a Poisson regression with a log link by iteratively reweighted least squares."""
    model, y = LinearModel(x), np.asarray(y)
    independent_cols = find_independent_columns(model.design(x))
    design = model.design(x)[:, independent_cols]
    mean = y + 0.1
    for _ in range(15):
        sqrt_w = np.sqrt(mean)
        model.coefficients[independent_cols] = np.linalg.lstsq(
            design * sqrt_w[:, None], (np.log(mean) + y / mean - 1) * sqrt_w
        )[0]
        mean = np.exp(model(x))
    return model


def elastic_net(x, y, penalty: float, mixture: float) -> LinearModel:
    """Fit an elastic net by accelerated proximal gradient descent with adaptive restarts."""
    model, y = LinearModel(x), np.asarray(y)
    model.coefficients[0] = y.mean()
    if np.ptp(y) == 0:
        return model
    z = model.design(x)[:, 1:]
    gram = z.T @ z / len(y) + penalty * (1 - mixture) / y.std() * np.eye(z.shape[1])
    rhs = z.T @ y / len(y)
    if mixture == 0:
        model.coefficients[1:] = np.linalg.solve(gram, rhs)
        return model
    step_size = 1 / np.linalg.norm(gram, 2)
    slopes = np.zeros(len(rhs))
    lookahead = np.zeros(len(rhs))
    momentum_steps = 0
    for _ in range(50_000):
        prox_input = lookahead - step_size * (gram @ lookahead - rhs)
        next_slopes = np.sign(prox_input) * np.maximum(
            np.abs(prox_input) - step_size * penalty * mixture, 0
        )
        if np.abs(next_slopes - lookahead).max() < 1e-13:
            break
        momentum_steps = (
            0
            if (lookahead - next_slopes) @ (next_slopes - slopes) > 0
            else momentum_steps + 1
        )
        slopes, lookahead = next_slopes, next_slopes + momentum_steps / (
            momentum_steps + 3
        ) * (next_slopes - slopes)
    model.coefficients[1:] = next_slopes
    return model


def forecast(
    training_df: pd.DataFrame,
    hourly_df: pd.DataFrame,
    names: list[str],
    y,
    fit=least_squares,
    **params,
):
    """Fit on ``training_df`` and return the linear predictor for each row of ``hourly_df``."""
    return fit(encode(training_df, training_df, names), y, **params)(
        encode(predictors(hourly_df), training_df, names)
    )


def held_out(
    df: pd.DataFrame,
    names: list[str],
    y,
    folds: np.ndarray,
    fit=least_squares,
    **params,
) -> np.ndarray:
    x = encode(df, df, names).to_numpy()
    y = np.asarray(y)
    predictions = np.empty(len(df))
    for fold in np.unique(folds):
        predictions[folds == fold] = fit(x[folds != fold], y[folds != fold], **params)(
            x[folds == fold]
        )
    return predictions


def metrics(y, prediction) -> dict[str, float]:
    y = np.asarray(y)
    prediction = np.asarray(prediction)
    has_variance = np.ptp(y) > 0 and np.ptp(prediction) > 0
    return {
        "n": len(y),
        "rmse": np.sqrt(np.mean((y - prediction) ** 2)),
        "mae": np.mean(np.abs(y - prediction)),
        "rsq": np.corrcoef(y, prediction)[0, 1] ** 2 if has_variance else np.nan,
    }


def fold_metrics(y, prediction: np.ndarray, folds: np.ndarray) -> pd.DataFrame:
    return pd.DataFrame(
        [
            metrics(y[folds == fold], prediction[folds == fold])
            for fold in np.unique(folds)
        ]
    )


def predict_hourly_baseline(training_df: pd.DataFrame, df: pd.DataFrame) -> np.ndarray:
    """Predict the mean log count by ``workingday`` and ``hour``, a baseline that any useful model must beat."""
    means = (
        np.log(training_df["count"])
        .groupby([training_df["workingday"], training_df["hour"]])
        .mean()
    )
    return means.reindex(
        pd.MultiIndex.from_frame(df[["workingday", "hour"]])
    ).to_numpy()


def baseline_rmse(training_df: pd.DataFrame) -> float:
    return metrics(
        np.log(training_df["count"]), predict_hourly_baseline(training_df, training_df)
    )["rmse"]
