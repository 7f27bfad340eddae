"""Standard scaling of features, using the population standard deviation."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


@dataclass(frozen=True)
class Scaler:
    """The mean and scale of each feature, in the model's input order."""

    columns: tuple[str, ...]
    mean: tuple[float, ...]
    scale: tuple[float, ...]

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the feature columns with standardized values. Nulls are imputed with the mean, so they become 0."""
        return df.withColumns(
            {
                name: expr(
                    f"coalesce(({name} - double('{mean!r}')) / double('{scale!r}'), 0D)"
                )
                for name, mean, scale in zip(
                    self.columns, self.mean, self.scale, strict=True
                )
            }
        )


def fit_scaler(df: DataFrame, columns: Sequence[str]) -> Scaler:
    """Fit a scaler on the non-null feature values in one pass. Constant features get a scale of 1."""
    return count_and_fit_scaler(df, columns)[1]


def count_and_fit_scaler(df: DataFrame, columns: Sequence[str]) -> tuple[int, Scaler]:
    """Return the row count and the `fit_scaler` result, computed in a single pass."""
    n_rows, *moments = df.selectExpr(
        "count(*)",
        *(
            f"if(min({name}) < max({name}), array(avg({name}), coalesce(nullif(stddev_pop({name}), 0D), 1D)), "
            f"array(coalesce(min({name}), 0D), 1D)) AS {name}"
            for name in columns
        ),
    ).first()
    mean, scale = zip(*moments, strict=True)
    return n_rows, Scaler(tuple(columns), mean, scale)
