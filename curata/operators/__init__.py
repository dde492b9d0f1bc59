"""DataFrame operators: each takes and returns DataFrames and composes with ``transform``."""

from curata.operators.casting import (
    apply_types,
    cast_numeric_strings,
    cast_temporal_strings,
    decide_types,
    profile_text,
    rewrite_numeric_text,
    rewrite_temporal_text,
    type_text_columns,
)
from curata.operators.columns import (
    header_mapping,
    normalize_columns,
    numeric_columns,
    run_instant,
    select_numeric,
    stamp_ingestion,
)
from curata.operators.dedup import deduplicate, duplicate_summary
from curata.operators.joins import auto_join, broadcast_if_small, hot_keys, shared_key
from curata.operators.quantiles import (
    approx_quantiles,
    exact_quantiles,
    label_by_cut_points,
    quantile_bucket,
)
from curata.operators.summaries import (
    facet_value_counts,
    facet_values,
    filter_facets,
    histogram,
    is_empty,
    kpis,
    numeric_stats,
    preview,
    row_counts,
    value_counts,
)

__all__ = [
    "apply_types",
    "approx_quantiles",
    "auto_join",
    "broadcast_if_small",
    "cast_numeric_strings",
    "cast_temporal_strings",
    "decide_types",
    "deduplicate",
    "duplicate_summary",
    "exact_quantiles",
    "facet_value_counts",
    "facet_values",
    "filter_facets",
    "header_mapping",
    "histogram",
    "hot_keys",
    "is_empty",
    "kpis",
    "label_by_cut_points",
    "normalize_columns",
    "numeric_columns",
    "numeric_stats",
    "preview",
    "profile_text",
    "quantile_bucket",
    "rewrite_numeric_text",
    "rewrite_temporal_text",
    "row_counts",
    "run_instant",
    "select_numeric",
    "shared_key",
    "stamp_ingestion",
    "type_text_columns",
    "value_counts",
]
