"""Building blocks of the result SQL (DuckDB dialect): statements of what the jobs return."""

# White-space word pattern (see postline.functions.text.WORD_PATTERN), RE2 syntax.
WORD_RE = (
    r"[^\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"
)
# Accepted stored time text (see postline.functions.times.TIME_TEXT_PATTERN).
TIME_RE = r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?[+-]\d{2}(:\d{2})?"


def words(col: str) -> str:
    return f"CAST(len(regexp_extract_all({col}, '{WORD_RE}')) AS BIGINT)"


def parsed(col: str) -> str:
    return f"(CASE WHEN regexp_full_match({col}, '{TIME_RE}') THEN timezone('UTC', try_cast({col} AS TIMESTAMPTZ)) END)"


def norm(col: str) -> str:
    return f"coalesce(nullif({col}, ''), 'Unknown')"
