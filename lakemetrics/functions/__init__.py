"""Column expressions used by the jobs, built only from Spark's built-in
functions so they stay inside whole-stage code generation."""

from lakemetrics.functions.columns import (
    age_in_years,
    audit_timestamp,
    date_from_parts,
    day_of_key,
    full_name,
    gross_profit,
    is_equal_flag,
    is_missing_text,
    iso_text,
    margin_pct,
    normalize_email,
    parse_utc_text,
    run_id_text,
    score_sum,
    segment_label,
    title_case,
    utc_month_text,
    utc_wall_clock,
    utc_year_text,
    RFM_SEGMENT_BANDS,
)

__all__ = [
    "age_in_years", "audit_timestamp", "date_from_parts", "day_of_key", "full_name",
    "gross_profit", "is_equal_flag", "is_missing_text", "iso_text", "margin_pct",
    "normalize_email", "parse_utc_text", "run_id_text", "score_sum",
    "segment_label", "title_case", "utc_month_text", "utc_wall_clock",
    "utc_year_text", "RFM_SEGMENT_BANDS",
]
