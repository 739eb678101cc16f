"""Column expressions: text normalization, business rules, dates."""

from .dates import (
    day_range, format_date_br, format_datetime_br, format_text_date_br, format_text_datetime_br, iso_date,
    period_label, upload_date,
)
from .rules import (
    DIVISIONS, FOUND, MENU_PAGES, NOT_FOUND, PAGES, SEARCHING, STATUSES,
    accepted_status, audit_details, count_if, exact_note_missing, flag_missing, grant_target, is_located,
    located_true, normalized_status, note_missing, percent, round_half_even_exact, split_grant_target,
)
from .text import (
    blank_to_null, compose_notation, division_key, division_upper_key, escape_like, fill_default,
    fold_text, format_count_br, ilike_term, is_blank, like_pattern, matches, normalize_key, shorten, slugify,
    strip, strip_accents, strip_or_null, trim_spaces, trimmed_or_null,
)

__all__ = [
    "day_range", "format_date_br", "format_datetime_br", "format_text_date_br", "format_text_datetime_br",
    "iso_date", "period_label", "upload_date",
    "DIVISIONS", "FOUND", "MENU_PAGES", "NOT_FOUND", "PAGES", "SEARCHING", "STATUSES",
    "accepted_status", "audit_details", "count_if", "exact_note_missing", "flag_missing", "grant_target",
    "is_located", "located_true", "normalized_status", "note_missing", "percent", "round_half_even_exact",
    "split_grant_target",
    "blank_to_null", "compose_notation", "division_key", "division_upper_key", "escape_like",
    "fill_default", "fold_text", "format_count_br", "ilike_term", "is_blank", "like_pattern", "matches",
    "normalize_key", "shorten", "slugify", "strip", "strip_accents", "strip_or_null", "trim_spaces",
    "trimmed_or_null",
]
