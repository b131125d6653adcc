"""SQL expressions for whitespace trimming and CSV parsing."""

from ratewright.functions.sql import text

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
BYTE_ORDER_MARK = "\ufeff"

_QUOTED_CONTENT_PATTERN = '(?:[^"]++|"")*+'
# Matches lines where quotes only enclose whole fields with no embedded commas or quotes.
_SIMPLE_QUOTING_PATTERN = r"""r'^(?:(?:"[^",]*+"|[^",]*+)(?:,|\z))*+\z'"""


def strip(value: str) -> str:
    """Strip leading and trailing Unicode whitespace; ``trim`` removes only ASCII spaces."""
    # Fast path: most values start and end with a visible ASCII character, and checking is much cheaper than trimming.
    is_trimmed = f"{value} >= '!' AND {value} < '~' AND substr({value}, -1) >= '!' AND substr({value}, -1) < '~'"
    return f"IF({is_trimmed}, {value}, btrim({value}, {text(WHITE_SPACE)}))"


def strip_carriage_return(line: str) -> str:
    """Remove a single trailing carriage return."""
    return rf"IF(endswith({line}, '\r'), left({line}, length({line}) - 1), {line})"


def parse_csv_fields(line: str) -> str:
    """Parse a CSV line into a variable-length array of unquoted fields.

    ``from_csv`` pads or truncates a line to a fixed schema, which hides field count mismatches.
    """
    field_pattern = f""",(?:"({_QUOTED_CONTENT_PATTERN})"?)?+([^,]*+)"""
    quoted, unquoted = (
        f"regexp_extract_all(',' || {line}, '{field_pattern}', {group})"
        for group in (1, 2)
    )
    return f"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',')
        WHEN {line} RLIKE {_SIMPLE_QUOTING_PATTERN} THEN split(replace({line}, '"'), ',')
        ELSE zip_with({quoted}, {unquoted}, (quoted, rest) -> replace(quoted, '""', '"') || rest)
    END"""


def parse_csv_header(line: str) -> str:
    """Parse a CSV header into lowercase column names, stripping the byte order mark, quotes and surrounding spaces."""
    fields = parse_csv_fields(f"trim(LEADING {text(BYTE_ORDER_MARK)} FROM {line})")
    return f"""transform({fields}, name -> lower(btrim(name, ' "')))"""
