"""Generic ``DataFrame -> DataFrame`` operators."""

from cleanframe.operators.aggregate import (
    collated_sum,
    count_distinct_collated,
    distinct_mapping,
    distinct_values,
    sum_by,
)
from cleanframe.operators.audit import (
    filter_all_null,
    filter_any_of,
    filter_null_or_blank,
    filter_prefix,
    peer_pairs_summary,
    preview_transform,
)
from cleanframe.operators.cleaning import (
    backfill_from_peers,
    blank_to_null,
    canonicalize_prefix,
    drop_all_null_rows,
    override_by_key,
    parse_date_column,
    peer_values,
    strip_trailing_where,
    trim_column,
)
from cleanframe.operators.dedup import find_duplicates, number_duplicates, remove_duplicates
from cleanframe.operators.window import (
    dense_rank_within,
    running_total,
    running_values_within,
    sort_by,
    top_k,
    top_ranks_per_group,
)

__all__ = [
    "backfill_from_peers", "blank_to_null", "canonicalize_prefix", "collated_sum",
    "count_distinct_collated", "dense_rank_within", "distinct_mapping", "distinct_values",
    "drop_all_null_rows", "filter_all_null", "filter_any_of",
    "filter_null_or_blank", "filter_prefix",
    "find_duplicates",
    "number_duplicates", "override_by_key", "parse_date_column", "peer_pairs_summary",
    "peer_values", "preview_transform", "remove_duplicates", "running_total",
    "running_values_within", "sort_by", "strip_trailing_where", "sum_by",
    "top_k", "top_ranks_per_group", "trim_column",
]
