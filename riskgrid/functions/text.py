"""Text columns: literal term matching, labels, address prefixes and code padding."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def term_matches(col: Column, term: str) -> Column:
    """Case-sensitive literal test. A term starting with '=' must equal the whole value;
    any other term is a substring. No regular expressions, so '$' and '(' are literal."""
    if term.startswith("="):
        return col == F.lit(term[1:])
    return col.contains(F.lit(term))


def contains_any(col: Column, terms) -> Column:
    """True when ``col`` matches any of ``terms`` (see ``term_matches``)."""
    return reduce(lambda a, b: a | b, [term_matches(col, t) for t in terms])


def type_label(primary_type: Column, description: Column) -> Column:
    """'TYPE | DESCRIPTION'; null if either part is null."""
    return F.concat(primary_type, F.lit(" | "), description)


# Digits at the very start, then 'X' or 'XX', then white space: '043XX S ELM ST' -> '043'.
ADDRESS_PREFIX_PATTERN = r"^([0-9]*)XX?\s"


def address_prefix(address: Column) -> Column:
    """Leading block number of a masked street address, or null when the value has none."""
    return F.when(address.rlike(ADDRESS_PREFIX_PATTERN),
                  F.regexp_extract(address, ADDRESS_PREFIX_PATTERN, 1))


def pad_block_code(code: Column) -> Column:
    """One leading zero for a 4-character census block code, two otherwise."""
    return F.when(F.length(code) == 4, F.concat(F.lit("0"), code)).otherwise(F.concat(F.lit("00"), code))


def literal_contains(col: Column, pattern: str) -> Column:
    """Case-sensitive substring test with every character of ``pattern`` literal."""
    return F.instr(col, pattern) > 0
