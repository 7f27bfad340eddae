"""Feature attribution for invoice scores that no rule-based reason explains."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from tallyhawk.operators.forest import Forest, mean_path_length, raw_score


def compute_feature_contributions(
    scored_df: DataFrame, forest: Forest, keys: Sequence[str] = ("invoice_id",)
) -> DataFrame:
    """Return one row per scored invoice and model `feature`, with its `value`, `typical_value` and `contribution`.

    The contribution is the drop in `raw_score` when that feature alone is replaced with its training mean.
    Features interact, so the contributions rank them but do not sum to the score.
    """
    features = forest.scaler.columns

    def replace_with_mean(feature: str, mean: float) -> Column:
        return struct(
            lit(feature).alias("feature"),
            col(feature).alias("value"),
            lit(mean).alias("typical_value"),
            array(
                *(lit(mean) if name == feature else col(name) for name in features)
            ).alias("vector"),
        )

    ablated_df = scored_df.select(
        *keys,
        "raw_score",
        inline(array(*map(replace_with_mean, features, forest.scaler.mean)))
    )
    contribution = col("raw_score") - raw_score(
        mean_path_length(scored_df.sparkSession, forest, col("vector"))
    )
    return ablated_df.select(
        *keys, "feature", "value", "typical_value", contribution.alias("contribution")
    )
