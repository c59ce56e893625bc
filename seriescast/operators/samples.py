"""Supervised samples: a temperature (the label ``y``) with its lagged values (``x``, oldest first)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriescast.functions.scaling import (
    LABEL,
    ScalerEntry,
    feature_names,
    lag_names,
    scale,
    scaler_entry,
    unscale,
)
from seriescast.functions.splits import TRAIN, Cuts
from seriescast.functions.values import (
    has_no_missing_values,
    last_values,
    integer_divide,
)
from seriescast.operators.ordered import BlockAggregate, OrderedSeries

#: The default window length: one week of daily values.
N_LAGS = 7


@dataclass(frozen=True)
class Features:
    """Configuration for building and scaling samples.

    Each series is min-max scaled to ``[lo, hi]`` using its own bounds: one pair per feature if ``per_column``,
    otherwise one pair shared by the label and all lags. By default the bounds are fitted on all samples, which leaks
    holdout data into the scaler. Set ``fit_on`` to fit them only on the train split of the given cuts.
    """

    n_lags: int = N_LAGS
    per_column: bool = True
    lo: float = 0.0
    hi: float = 1.0
    fit_on: Cuts | None = None

    def __post_init__(self) -> None:
        if self.n_lags < 1 or not self.lo < self.hi:
            raise ValueError(f"Features need at least one lag and lo below hi: {self}")

    def extremes(self, condition: Column | None = None) -> dict[str, BlockAggregate]:
        """Return the min/max aggregates that fit the scaler on samples matching ``condition``, keyed by column name."""
        values = (
            self.values()
            if condition is None
            else [F.when(condition, value) for value in self.values()]
        )
        if not self.per_column:
            return {
                "data_min": BlockAggregate.min(F.least(*values)),
                "data_max": BlockAggregate.max(F.greatest(*values)),
            }
        aggs = {}
        for name, value in zip(feature_names(self.n_lags), values):
            aggs |= {
                f"{name}_min": BlockAggregate.min(value),
                f"{name}_max": BlockAggregate.max(value),
            }
        return aggs

    def values(self) -> list[Column]:
        """Return a sample's lags and label, in time order."""
        x = F.col("x")
        return [*(x[index] for index in range(self.n_lags)), F.col("y")]

    def entry(self, feature: str) -> ScalerEntry:
        """Return a feature's scaler entry. Requires the columns produced by ``extremes``."""
        prefix = feature if self.per_column else "data"
        return {
            "data_min": F.col(f"{prefix}_min"),
            "data_max": F.col(f"{prefix}_max"),
            "lo": self.lo,
            "hi": self.hi,
        }

    def scaler(self) -> Column:
        """Return the scaler in its storage format."""
        return F.array(
            *(
                scaler_entry(name, **self.entry(name))
                for name in feature_names(self.n_lags)
            )
        )

    def scaled(self) -> dict[str, Column]:
        """Return the ``x_scaled`` and ``y_scaled`` column expressions."""
        *x, y = (
            scale(value, self.entry(name))
            for name, value in zip(feature_names(self.n_lags), self.values())
        )
        return {"x_scaled": F.array(*x), "y_scaled": y}

    def in_degrees(self, output: Column) -> Column:
        """Convert a scaled output back to degrees by inverting the label's scaling."""
        return unscale(output, self.entry(LABEL))

    def out_of_range(self) -> Column:
        """Return whether any of a sample's values lies outside the fitted bounds of its feature."""
        entries = map(self.entry, feature_names(self.n_lags))
        out_of_bounds = [
            ~value.between(e["data_min"], e["data_max"])
            for value, e in zip(self.values(), entries)
        ]
        return F.greatest(*out_of_bounds)


def with_lags(series: OrderedSeries, n_lags: int) -> OrderedSeries:
    """Add the lags ``x`` and the label ``y`` to every row, including incomplete ones."""
    return series.with_previous("temp", n_lags, "x").with_columns(y=F.col("temp"))


def own_lags(lags_col: str = "n_lags") -> Column:
    """Truncate ``x`` to its most recent lags, keeping the number given by ``lags_col``."""
    return last_values("x", lags_col)


def is_complete() -> Column:
    """Return whether the label and all lags are present."""
    return F.col("y").isNotNull() & has_no_missing_values("x")


def build_samples(series: OrderedSeries, n_lags: int) -> OrderedSeries:
    """Build complete samples, dropping each series' first ``n_lags`` rows and any row with a missing label or lag."""
    return with_lags(series, n_lags).where(is_complete())


def with_sample_positions(
    series: OrderedSeries, **totals: BlockAggregate
) -> OrderedSeries:
    """Add the columns needed for splitting: the zero-based ``pos`` and the series' ``n_samples``."""
    return series.with_position(n_samples=BlockAggregate.count(), **totals)


def with_scaler_bounds(
    series: OrderedSeries, features: Features, **totals: BlockAggregate
) -> OrderedSeries:
    """Build samples with their positions and their series' min/max bounds.

    When fitting on the train split, series with no train samples are dropped.
    """
    samples = build_samples(series, features.n_lags)
    if features.fit_on is None:
        return with_sample_positions(samples, **features.extremes(), **totals)
    n_train, _ = features.fit_on.points()
    return (
        with_sample_positions(samples, **totals)
        .where(n_train > 0)
        .with_folds({}, features.extremes(F.col("pos") < n_train))
    )


def scaled_samples(series: OrderedSeries, features: Features) -> OrderedSeries:
    """Apply ``with_scaler_bounds`` and add ``x_scaled`` and ``y_scaled``."""
    return with_scaler_bounds(series, features).with_columns(**features.scaled())


def lag_columns(n_lags: int) -> list[Column]:
    """Expand ``x`` into the columns ``lag_1`` (the most recent) to ``lag_n``."""
    return [
        F.col("x")[n_lags - lag].alias(name)
        for lag, name in enumerate(lag_names(n_lags), start=1)
    ]


def scaler_table(
    scaled: DataFrame, keys: Sequence[str], features: Features
) -> DataFrame:
    """Extract one ``scaler`` row per series from its scaled samples."""
    return (
        scaled.select(*keys, *features.extremes())
        .distinct()
        .select(*keys, features.scaler().alias("scaler"))
    )


def feature_bounds(series: OrderedSeries, n_lags: int) -> DataFrame:
    """Return one row per series and feature with the feature's min/max and the min/max across all features."""
    features = Features(n_lags)
    min_max_exprs = [
        agg.aggregate(agg.value).alias(name)
        for name, agg in features.extremes().items()
    ]
    fitted = (
        build_samples(series, n_lags)
        .rows.groupBy(*series.keys)
        .agg(F.count("*").alias("n_samples"), *min_max_exprs)
    )
    bounds = fitted.withColumn("scaler", features.scaler()).select(
        *series.keys,
        F.inline("scaler"),
        F.array_min("scaler.data_min").alias("global_min"),
        F.array_max("scaler.data_max").alias("global_max"),
        "n_samples",
    )
    return bounds.drop("lo", "hi")


def build_block_windows(
    sample_series: OrderedSeries, n_rows: int, x: str = "x", y: str = "y"
) -> DataFrame:
    """Build sliding windows of whole samples, each sample represented as the vector ``[label, lag_1, ..., lag_n]``.

    In the result, ``y`` is a sample's own vector and ``x`` holds those of the ``n_rows`` preceding samples, newest first.
    """
    vectors = sample_series.with_columns(y=F.reverse(F.array_append(x, F.col(y))))
    windows = vectors.with_previous("y", n_rows, "x").where(F.col("x")[0].isNotNull())
    return windows.rows.withColumn("x", F.reverse("x"))


def build_block_sequences(windows: DataFrame) -> DataFrame:
    """Reshape each block window into single-precision sequences, one per label element, indexed by ``piece``."""
    df = windows.withColumns(
        {"_length": F.size("x"), "x": F.flatten("x").cast("array<float>")}
    )
    df = df.select("*", F.posexplode("y").alias("piece", "_label"))
    sequence = F.slice("x", F.col("piece") * F.col("_length") + 1, F.col("_length"))
    return df.withColumns({"x": sequence, "y": F.col("_label").cast("float")}).drop(
        "_length", "_label"
    )


def compute_split_points(
    sample_series: OrderedSeries, settings: Sequence[Cuts], time_col: str
) -> DataFrame:
    """Return the split sizes and the start times of the test and validation splits, per series and split setting."""
    start_times = []
    for index, cuts in enumerate(settings):
        for split in ("test", "val"):
            start_times.append(
                F.min(F.when(cuts.split() == split, F.col(time_col))).alias(
                    f"{split}_{index}"
                )
            )
    per_series = (
        with_sample_positions(sample_series)
        .rows.groupBy(*sample_series.keys, "n_samples")
        .agg(*start_times)
    )
    per_setting = [
        F.struct(
            F.lit(str(cuts)).alias("cuts"),
            *(size.alias(name) for name, size in cuts.sizes().items()),
            F.col(f"test_{index}").alias("test_from"),
            F.col(f"val_{index}").alias("val_from"),
        )
        for index, cuts in enumerate(settings)
    ]
    return per_series.select(*sample_series.keys, F.inline(F.array(*per_setting)))


def assign_shuffled_batches(
    sample_series: OrderedSeries,
    cuts: Cuts,
    epochs: int,
    batch_size: int,
    seed: int = 0,
) -> DataFrame:
    """Assign each train sample a ``slot`` and ``batch_no`` per ``epoch``, shuffled deterministically by ``seed``."""
    n_train, _ = cuts.points()
    train = (
        with_sample_positions(sample_series.drop("x", "y"))
        .where(cuts.split() == TRAIN)
        .with_columns(n_train=n_train)
    )
    per_epoch = train.with_columns(
        epoch=F.explode(F.sequence(F.lit(0), F.lit(epochs - 1)))
    ).subdivide("epoch")
    hashed = per_epoch.with_columns(
        _draw=F.xxhash64(F.lit(seed), *per_epoch.keys, "pos")
    )
    shuffled = hashed.reorder("_draw", "pos").with_position("slot")
    return shuffled.rows.withColumn(
        "batch_no", integer_divide("slot", batch_size)
    ).drop("_draw")
