"""Explicit schemas for the input tables. Types are never inferred from the data."""

POSITIONS = (
    "simulation string, trade_date date, rsymbol string, quantity double, mark double, "
    "cmark double, pl double, note string, filename string, received_at timestamp_ntz"
)
POSITION_FILES = "file_id bigint, folder string, filename string, modified_at timestamp_ntz, csv_text string"
INDUSTRY = "symbol string, orig_industry string, new_industry string"
INDUSTRY_FILES = "file_id bigint, modified_at timestamp_ntz, csv_text string"
INDUSTRY_LABELS = "code string, group_level string, group_label string"
SIMULATIONS = "simulation string, folder string, fallback_prefix string"
COMPARISONS = "comparison_id bigint, list_order int, simulation string"

# Schema of Spark's ``binaryFile`` source. Declaring it keeps partition columns as specified.
BINARY_FILE = "path string, modificationTime timestamp, length bigint, content binary"
