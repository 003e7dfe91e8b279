"""DuckDB expressions for parsing numbers and dates from text, shared by the other SQL modules."""


def parse_decimal_sql(text: str) -> str:
    """Build SQL that parses ``text`` as a plain decimal, or returns null if it is invalid."""
    matches_format = rf"regexp_full_match({text}, ' *-?\d+(\.\d+)? *')"
    return f"CASE WHEN {matches_format} THEN try_cast({text} AS DOUBLE) END"


def day(text: str) -> str:
    """Build SQL that parses all of ``text`` as a calendar date, or returns null if invalid."""
    matches_format = (
        rf"regexp_full_match({text}, '\d{{4}}-\d\d?-\d\d?') AND {text} NOT LIKE '0000%'"
    )
    return f"CASE WHEN {matches_format} THEN try_cast({text} AS DATE) END"


def age_in_days_sql(text: str) -> str:
    """Build SQL for the number of days from the date in ``text`` to 2020-01-01."""
    return f"CAST(DATE '2020-01-01' - {day(text)} AS INTEGER)"


def latest_per_key_sql(relation: str, key: str) -> str:
    """Build SQL that deduplicates ``relation`` by ``key``, keeping the highest ``seq``."""
    row_number = f"row_number() OVER (PARTITION BY {key} ORDER BY seq DESC)"
    return f"(SELECT * FROM {relation} QUALIFY {row_number} = 1)"
