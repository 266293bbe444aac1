"""Column expressions shared by the operators."""

from rawloom.functions.flags import active_expr, deleted_expr, find_column, flag_column
from rawloom.functions.hashing import LINEAGE_COLUMNS, hash_columns, row_hash_expr
from rawloom.functions.names import column_identifier, fold_ascii, table_identifier, unique_names
from rawloom.functions.text import MISSING_TOKENS, is_missing, render_text, unify_missing

__all__ = [
    "LINEAGE_COLUMNS",
    "MISSING_TOKENS",
    "active_expr",
    "column_identifier",
    "deleted_expr",
    "find_column",
    "flag_column",
    "fold_ascii",
    "hash_columns",
    "is_missing",
    "render_text",
    "row_hash_expr",
    "table_identifier",
    "unify_missing",
    "unique_names",
]
