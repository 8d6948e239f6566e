"""SQL expressions for parsing and validating a single CSV line.

Spark's CSV reader applies one schema by position and silently repairs malformed quoting. A delivery
can mix column orders and must be rejected if malformed, so lines are read as text and parsed
with built-in string functions.
"""

from collections.abc import Iterable

from riskgrove.functions import sql

# Tokens treated as missing values.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#NA",
    "#N/A N/A",
    "<NA>",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "NULL",
    "null",
    "None",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# All quantifiers are possessive, so matching runs in linear time and long fields can't overflow the stack.
_QUOTED_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD_PATTERN = rf'{_QUOTED_PATTERN}|(?!")[^,]*+'
_HEADER_NAME_PATTERN = rf'(?:{_QUOTED_PATTERN}|(?!"))[^,]*+'
_INTEGER_PATTERN = r"\A *+[+-]?+[0-9]++ *+\z"
_NUMBER_PATTERN = r"\A *+(?:[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+|-?+inf) *+\z"
_PLAIN_FIELD_PATTERNS = {
    "int": "[0-9]{1,9}+",
    "tinyint": "[0-9]{1,2}+",
    "double": r"-?+[0-9]++\.?+[0-9]*+",
    "string": '[^",]*+',
}


def split_fields(line: str, field_pattern: str = _FIELD_PATTERN) -> str:
    """Split a line into fields, keeping quotes. Null if a quoted field doesn't end with its closing quote."""
    record_pattern = rf"\A(?:{field_pattern})(?:,(?:{field_pattern}))*+\z"
    return f"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',')
        WHEN {line} RLIKE r'{record_pattern}' THEN regexp_extract_all(concat({line}, ','), r'({field_pattern}),', 1)
    END"""


def parse_header_names(header: str) -> str:
    """Parse a header into column names; empty if a quote is unclosed. Names with text after the quotes stay as is."""
    name_expr = rf"IF(name RLIKE r'\A{_QUOTED_PATTERN}\z', {unquote('name')}, name)"
    return f"transform(coalesce({split_fields(header, _HEADER_NAME_PATTERN)}, array()), name -> {name_expr})"


def is_plain_line(line: str, data_types: Iterable[str]) -> str:
    """Check whether a line is trivially valid: one unquoted field per data type, with simple number formats only."""
    pattern = ",".join(_PLAIN_FIELD_PATTERNS[data_type] for data_type in data_types)
    return rf"{line} RLIKE r'\A{pattern}\z'"


def unquote(field: str) -> str:
    """Strip a field's enclosing quotes and unescape the doubled quotes inside them."""
    inner = f"substring({field}, 2, length({field}) - 2)"
    return f"""IF(startswith({field}, '"'), replace({inner}, '""', '"'), {field})"""


def null_if_missing(text: str) -> str:
    """Replace missing-value tokens with null."""
    is_missing = sql.is_in(text, map(sql.text, MISSING_TOKENS))
    return f"IF({is_missing}, NULL, {text})"


def is_invalid_integer(text: str, data_type: str) -> str:
    """Check whether the text is null, not an integer, or out of range for ``data_type``."""
    return f"(try_cast({text} AS {data_type}) IS NULL OR {text} NOT RLIKE r'{_INTEGER_PATTERN}')"


def is_invalid_number(text: str) -> str:
    """Check whether non-null text is anything other than a decimal number, ``inf`` or ``-inf``."""
    return f"({text} NOT RLIKE r'{_NUMBER_PATTERN}')"
