"""Column expressions that parse CSV text into records and cells.

Spark's CSV source is unsuitable for externally supplied files: it matches columns by position across files,
rewrites CRLF inside cells, and does not report unclosed quotes. Every repeated group in these patterns
is possessive, so matching takes linear time and constant stack space regardless of cell length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clipledger.functions.values import join_list, or_empty_list, parse_integer

_QUOTED_TEXT = r'(?:[^"]+|"")*+'
_PLAIN_TEXT = r"(?:[^,\r\n]+|\r(?!\n))*+"
_CELL = rf'(?:"{_QUOTED_TEXT}"?+)?+{_PLAIN_TEXT}'
_CLOSED_CELL = rf'(?:"{_QUOTED_TEXT}"|(?!")){_PLAIN_TEXT}'

# Used to strip a quoted cell's opening quote, the first of each doubled quote, and the closing quote.
_UNQUOTE_PATTERN = r'(?s)(?:\A"|\G)([^"]*)"("|.*)'

_LIST_ELEMENT = r"""(?:'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+")"""


def split_records(content: Column) -> Column:
    """Split file content into raw records, dropping line terminators, empty lines and any byte-order mark."""
    pattern = rf"\G(?:\A\uFEFF)?+({_CELL}(?:,{_CELL})*+)(?:\r?\n|\z)"
    return F.array_remove(F.regexp_extract_all(content, F.lit(pattern), 1), "")


def ends_inside_quotes(record: Column) -> Column:
    """Return whether the text ends inside an unclosed quoted cell. It must start at a record boundary."""
    return ~record.rlike(rf"\A{_CLOSED_CELL}(?:,{_CLOSED_CELL})*+\z")


def split_cells(record: Column) -> Column:
    """Split a record into cells, preserving quotes."""
    return F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(rf'\G,((?:"{_QUOTED_TEXT})?+[^,]*)'), 1
    )


def cell_text(cell: Column) -> Column:
    """Return a cell's unquoted value. An empty cell becomes null and ``""`` becomes an empty string."""
    return F.when(
        cell.startswith('"'), F.regexp_replace(cell, _UNQUOTE_PATTERN, "$1$2")
    ).when(cell != "", cell)


def cell_integer(text: Column) -> Column:
    """Parse an integer, allowing the ``.0`` suffix that some tools add to integer columns containing nulls."""
    return parse_integer(F.regexp_replace(text, r"\.0\z", ""))


def bracketed_list(text: Column) -> Column:
    """Parse a legacy-format list such as ``['a', "b's"]`` into an array, or return null if it is malformed."""
    is_well_formed = text.rlike(
        rf"(?s)\A\[(?:{_LIST_ELEMENT}(?:, {_LIST_ELEMENT})*+)?\]\z"
    )
    elements = F.regexp_extract_all(text, F.lit(f"(?s){_LIST_ELEMENT}"), 0)

    def unquote(element: Column) -> Column:
        return F.regexp_replace(
            F.substr(element, F.lit(2), F.length(element) - 2), r"""\\(['"\\])""", "$1"
        )

    return F.when(is_well_formed, F.transform(elements, unquote))


def bracketed_text(terms: Column | str) -> Column:
    """Serialize an array to the legacy list format that ``bracketed_list`` parses, skipping null elements."""

    def quote_term(term: Column) -> Column:
        quote = F.when(term.contains("'") & ~term.contains('"'), '"').otherwise("'")
        escaped = F.replace(
            F.replace(term, F.lit("\\"), F.lit("\\\\")),
            quote,
            F.concat(F.lit("\\"), quote),
        )
        return F.concat(quote, escaped, quote)

    return F.concat(
        F.lit("["), join_list(F.transform(or_empty_list(terms), quote_term)), F.lit("]")
    )
