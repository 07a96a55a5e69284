"""Reusable DataFrame operators."""

from tabmend.operators.columns import cast_columns
from tabmend.operators.dedup import exact_dedup, latest_per_key
from tabmend.operators.filters import (
    complete_cases,
    label_missing_column,
    missing_column_label,
    require,
    rows_missing,
    rows_with_n_missing,
)
from tabmend.operators.histogram import histogram
from tabmend.operators.impute import fill_constant, impute_mean, impute_mode, mode_choice, patch
from tabmend.operators.merge import append_rows, read_latest, upsert_latest
from tabmend.operators.models import (
    ForestFit,
    LinearFit,
    feature_array,
    fit_forest,
    fit_linear,
    fit_quality,
    impute_linear,
    keyed_bucket,
    keyed_split,
    rmse,
    score_forest,
    split,
    usable_rows,
)
from tabmend.operators.profile import (
    describe,
    describe_text,
    distinct_count,
    distinct_values,
    missing_audit,
    missing_counts,
    mode,
    modes,
    preview,
    row_count_audit,
    summary,
    table_shape,
    top_values,
    value_counts,
)
from tabmend.operators.panel import forest_holdout_rmse, hashed_holdout, impute_forest, impute_panel
from tabmend.operators.quantiles import (
    approx_quantiles,
    boxplot_stats,
    exact_quantiles_disc,
    iqr_bounds,
    iqr_fences,
    quantiles,
)

__all__ = [name for name in dir() if not name.startswith("_")]
