"""Generic DataFrame -> DataFrame operators (they know no warehouse column names)."""

from starling.operators.profile import (
    table_shape, missing_profile, column_summary, distinct_row_check, histogram, unpivot_stats,
)
from starling.operators.clean import (
    sparse_columns, drop_all_missing_rows, clean_table, clean_report,
)
from starling.operators.keys import dense_ids, materialize, Sized
from starling.operators.joins import lookup_join, broadcast_if_small, BROADCAST_MAX_ROWS
from starling.operators.topk import top_n_per_group, with_share

__all__ = [
    "table_shape", "missing_profile", "column_summary", "distinct_row_check", "histogram",
    "unpivot_stats", "sparse_columns", "drop_all_missing_rows", "clean_table", "clean_report",
    "dense_ids", "materialize", "Sized", "lookup_join", "broadcast_if_small",
    "BROADCAST_MAX_ROWS", "top_n_per_group", "with_share",
]
