"""Split each series chronologically into train, test and validation (holdout) sets, in that order."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from seriescast.functions.values import as_column

TRAIN, TEST, VAL = SPLITS = ("train", "test", "val")


class Cuts(NamedTuple):
    """Start boundaries of the test and validation splits, as fractions of a series' sample count.

    Boundaries are computed in double precision and floored, so 0.7 of 90 samples is 62 rather than 63.
    """

    test_from: Column | float
    val_from: Column | float

    def __str__(self) -> str:
        return f"{self.test_from}/{self.val_from}"

    def points(self, n_samples: Column | str = "n_samples") -> tuple[Column, Column]:
        """Return the start positions of the test and validation splits."""
        n_samples = as_column(n_samples)
        return F.floor(n_samples * self.test_from), F.floor(n_samples * self.val_from)

    def sizes(self, n_samples: Column | str = "n_samples") -> dict[str, Column]:
        """Return the split sizes as the columns ``n_train``, ``n_test`` and ``n_val``."""
        test_start, val_start = self.points(n_samples)
        return {
            "n_train": test_start,
            "n_test": val_start - test_start,
            "n_val": as_column(n_samples) - val_start,
        }

    def split(
        self, pos: Column | str = "pos", n_samples: Column | str = "n_samples"
    ) -> Column:
        """Return the split name for the sample at ``pos``."""
        pos, (test_start, val_start) = as_column(pos), self.points(n_samples)
        return (
            F.when(pos < test_start, TRAIN).when(pos < val_start, TEST).otherwise(VAL)
        )

    def position_in_split(
        self, pos: Column | str = "pos", n_samples: Column | str = "n_samples"
    ) -> Column:
        """Return the sample's offset from the start of its split."""
        pos, (test_start, val_start) = as_column(pos), self.points(n_samples)
        return pos - F.when(pos < test_start, 0).when(
            pos < val_start, test_start
        ).otherwise(val_start)


LONG_HOLDOUT = Cuts(0.7, 0.85)
SHORT_HOLDOUT = Cuts(0.9, 0.95)
MINIMAL_HOLDOUT = Cuts(0.9, 0.99)
