"""A multiclass decision list classifier, trained by aggregation and applied with a single join.

A context is a list of expressions, such as category and province. For each context value, the model
stores the most frequent label and its reliability. Each row is assigned the label of its most
reliable context, so rare or missing values automatically fall back to broader contexts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.operators.joins import join_lookup
from civiclake.sources.scratch import materialize

Contexts = Sequence[Sequence[Column]]

# Pseudo-count of counterexamples added to every context to avoid overconfidence on small samples.
UNCERTAINTY_PENALTY = 2.0


def _context_keys(contexts: Contexts) -> Column:
    """Explode into one hash key per context without nulls, plus a fallback key that matches any row."""
    keys = [F.xxhash64(F.lit(-1))]
    for index, columns in enumerate(contexts):
        all_non_null = F.array_min(F.array(*map(F.isnotnull, columns)))
        keys.append(F.when(all_non_null, F.xxhash64(F.lit(index), *columns)))
    return F.explode(F.array_compact(F.array(*keys)))


def fit_decision_list(
    train_df: DataFrame, contexts: Contexts, label_col: str
) -> DataFrame:
    """Fit the model and return it as a DataFrame of ``context``, ``decision`` and ``reliability``."""
    most_frequent = F.max(F.struct("count", "decision"))
    return materialize(
        train_df.select(
            _context_keys(contexts).alias("context"), F.col(label_col).alias("decision")
        )
        .groupBy("context", "decision")
        .count()
        .groupBy("context")
        .agg(
            most_frequent["decision"].alias("decision"),
            (most_frequent["count"] / (F.sum("count") + UNCERTAINTY_PENALTY)).alias(
                "reliability"
            ),
        )
    )


def predict_labels(
    df: DataFrame,
    model: DataFrame,
    contexts: Contexts,
    id_cols: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Return ``id_cols``, which must be unique per row, and the predicted label (null if the model is empty)."""
    candidates = join_lookup(
        df.select(*id_cols, _context_keys(contexts).alias("context")),
        model,
        ["context"],
        id_cols,
    )
    best = F.max(F.struct("reliability", "decision"))
    return candidates.groupBy(*id_cols).agg(best["decision"].alias(output_col))
