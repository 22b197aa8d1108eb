"""Strict parsing of a single CSV line.

Spark's CSV reader silently repairs stray quotes and assumes one column order per directory. Ingestion must
report malformed lines and use each file's own header, so lines are split with built-in string functions.
"""

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD = '"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_VALID_LINE_PATTERN = rf"\A(?:{_FIELD})(?:,(?:{_FIELD}))*+\z"
_UNQUOTE = """field -> IF(startswith(field, '"'), replace(substr(field, 2, length(field) - 2), '""', '"'), field)"""

# In Spark's parser, only a leading quote opens a quoted field; a later one, as in 12" pipe, is a literal.
_QUOTED_FIELD_PREFIX = '"[^"]*+(?:""[^"]*+)*+'
ENDS_INSIDE_QUOTES = (
    rf'\A(?:(?:{_QUOTED_FIELD_PREFIX}"|(?!"))[^,]*+,)*+{_QUOTED_FIELD_PREFIX}\z'
)


def split_fields(line: str) -> str:
    """Return SQL that splits a CSV line into field values, or null if it has an unclosed or stray quote."""
    quoted_fields = f"regexp_extract_all({line} || ',', r'({_FIELD}),', 1)"
    return f"""CASE WHEN NOT contains({line}, '"') THEN split({line}, ',')
        WHEN {line} RLIKE r'{_VALID_LINE_PATTERN}' THEN transform({quoted_fields}, {_UNQUOTE}) END"""
