"""Parse and build log filenames of the form ``YYYY-MM-DD_hh_mm_ss-<category>.dat``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    regexp_extract,
    regexp_replace,
    sha1,
    substring,
    translate,
    when,
)

from brewlake.categories import CATEGORY_NAMES

_CATEGORY_PATTERN = f"({'|'.join(CATEGORY_NAMES)})"


def parse_file_time(name_col: str, strict: bool = False) -> Column:
    """Parse a filename's timestamp prefix, returning null if it is missing or invalid.

    Unless ``strict`` is set, a space is also accepted between the date and the time.
    """
    separator = "_" if strict else "[_ ]"
    pattern = rf"\A(?!0000)\d{{4}}-\d\d-\d\d{separator}\d\d_\d\d_\d\d-"
    iso_sql = f"substr({name_col}, 1, 10) || ' ' || replace(substr({name_col}, 12, 8), '_', ':')"
    return expr(
        f"try_cast(IF({name_col} RLIKE r'{pattern}', {iso_sql}, NULL) AS timestamp_ntz)"
    )


def parse_file_date(name_col: str) -> Column:
    """Return the date of a filename's timestamp prefix, or null if it is missing or invalid."""
    return parse_file_time(name_col).cast("date")


def category(name_col: str) -> Column:
    """Extract the category from an original or versioned filename, or null if there is none."""
    return _extract_first_group(
        name_col, rf"-{_CATEGORY_PATTERN}(?:__[0-9a-f]{{8}})?\.dat\z"
    )


def parse_slot_category(name_col: str) -> Column:
    """Extract the category if the filename is exactly ``<timestamp>-<category>.dat``, else null."""
    return _extract_first_group(
        name_col, rf"\A[0-9_-]{{19}}-{_CATEGORY_PATTERN}\.dat\z"
    )


def build_slot_filename(slot: Column, category_name: Column) -> Column:
    """Build the expected filename for a time slot and category."""
    timestamp_prefix = translate(slot.cast("string"), " :", "__")
    return concat(timestamp_prefix, lit("-"), category_name, lit(".dat"))


def build_versioned_filename(name_col: str, source_path_col: str) -> Column:
    """Append a source path hash to distinguish a changed file from its earlier version."""
    stem = regexp_replace(name_col, r"\.dat\z", "")
    return concat(stem, lit("__"), substring(sha1(source_path_col), 1, 8), lit(".dat"))


def _extract_first_group(column: str, pattern: str) -> Column:
    return when(col(column).rlike(pattern), regexp_extract(column, pattern, 1))
