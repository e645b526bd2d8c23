"""Column expressions for parsing the names, flags and query plan lines that the warehouse reports as text."""

from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values and patterns found in the warehouse's system tables.
RUNNING = "Running"
WAITING = "QueuedWaiting"
RETURNING = "Returning"
FLAG_SET = "t"
INTERLEAVED = "INTERLEAVED"
BROADCAST_JOIN_PATTERN = "%DS_BCAST_INNER%"
COLOCATED_JOIN = "DS_DIST_NONE"
TABLE_SCAN_REGEX = r"(?s)Seq Scan on (.*?) \(cost="
TOTAL_COST_REGEX = r"\(cost=[0-9.]+?\.\.([0-9.]+)"
ESTIMATED_ROWS_REGEX = r" rows=([0-9]+)"
INNER_COLUMN_REGEX = r'(?U)"inner"\."?(\w+)'
FILTER_COLUMN_REGEX = (
    r'(?U)\("?([^\W\d]\w*+)"?(?:\)::[a-z ]+?)? (?:[=<>!~]|IS |IN |LIKE |BETWEEN )'
)

# SQL token patterns. An unterminated comment, string or quoted identifier (as in truncated SQL) matches to the end.
_COMMENT = r"--[^\n]*|/\*.*?(?:\*/|\z)"
_STRING = r"[beBEnNxX]?'(?:[^'\\]++|\\.?|'')*+'?|\$\$.*?(?:\$\$|\z)"
_NUMBER = r"(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][-+]?[0-9]++)?"
_QUOTED_NAME = r'"(?:[^"]++|"")*+"?'
_WORD_OR_OPERATOR = r"\w[\w$]*+|[<>!]=|<>|::|\|\||\S"

# A plus or minus after one of these operators or keywords is a unary sign.
_SIGN_CONTEXT = r"[-+*/%=<>(,\[|]|\b(?:select|where|having|on|and|or|not|between|when|then|else|limit|offset)"


def strip_padding(
    column: str | Column, side: Literal["both", "right"] = "both"
) -> Column:
    """Trim space padding from a fixed-width value. Tabs and other whitespace are treated as data and preserved."""
    return {"both": F.trim, "right": F.rtrim}[side](column)


def in_state(state: str, column: str = "state") -> Column:
    """Return whether a state column equals `state`, ignoring trailing spaces."""
    return strip_padding(column, "right") == state


def is_set(flag_col: str) -> Column:
    """Return whether a single-character flag column is set, treating null as false."""
    return F.col(flag_col).eqNullSafe(FLAG_SET)


def normalize_sortkey(sortkey: Column) -> Column:
    """Normalize interleaved sort keys to 'INTERLEAVED', since they have no leading column."""
    return F.when(sortkey.contains(INTERLEAVED), INTERLEAVED).otherwise(sortkey)


def sort_kind(sortkey: Column) -> Column:
    """Classify a table's first sort key as 'none', 'interleaved' or 'compound'."""
    return (
        F.when(sortkey.isNull(), "none")
        .when(sortkey.contains(INTERLEAVED), "interleaved")
        .otherwise("compound")
    )


def is_broadcast_join(plannode: Column) -> Column:
    """Return whether a plan node is a join that broadcasts its inner side. `_` in the pattern matches any character."""
    # The cheap substring check short-circuits the much slower LIKE match for most rows.
    return (
        plannode.isNotNull()
        & plannode.contains("BCAST")
        & plannode.like(BROADCAST_JOIN_PATTERN)
    )


def scanned_table(plannode: Column) -> Column:
    """Extract the name of the table scanned by a plan node, or null if it is not a table scan."""
    return F.get(F.regexp_extract_all(plannode, F.lit(TABLE_SCAN_REGEX), 1), 0)


def estimated_cost(plannode: Column) -> Column:
    """Extract the planner's total cost estimate from a plan node, or null if absent."""
    return F.regexp_extract(plannode, TOTAL_COST_REGEX, 1).try_cast("double")


def estimated_rows(plannode: Column) -> Column:
    """Extract the planner's row count estimate from a plan node, or null if absent."""
    return F.regexp_extract(plannode, ESTIMATED_ROWS_REGEX, 1).try_cast("double")


def is_colocated_join(plannode: Column) -> Column:
    """Return whether a plan node is a join with both sides distributed on the join key, needing no redistribution."""
    return plannode.contains(COLOCATED_JOIN)


def inner_join_column(condition: Column) -> Column:
    """Extract the first inner-side column from a join condition, or null if absent."""
    return F.nullif(F.regexp_extract(condition, INNER_COLUMN_REGEX, 1), F.lit(""))


def filter_columns(condition: Column) -> Column:
    """Extract the distinct columns compared anywhere in a filter condition, ignoring string literals."""
    without_literals = F.regexp_replace(condition, "'[^']*'", "''")
    return F.array_distinct(
        F.regexp_extract_all(without_literals, F.lit(FILTER_COLUMN_REGEX), 1)
    )


def statement_shape(statement: Column) -> Column:
    """Normalize a SQL statement: strip comments, single-space tokens and replace each literal or literal list with `?`.

    Numeric literals include their sign and exponent. Quoted identifiers are preserved; other tokens are lowercased.
    """

    def normalize_token(token: Column) -> Column:
        is_literal = token.rlike(rf"(?s)\A(?:{_STRING}|{_NUMBER})")
        is_comment = token.startswith("--") | token.startswith("/*")
        return (
            F.when(is_literal, "?")
            .when(token.startswith('"'), token)
            .when(~is_comment, F.lower(token))
        )

    token_regex = "(?sU)" + "|".join(
        [_COMMENT, _STRING, _NUMBER, _QUOTED_NAME, _WORD_OR_OPERATOR]
    )
    normalized = F.array_join(
        F.transform(
            F.regexp_extract_all(statement, F.lit(token_regex), 0), normalize_token
        ),
        " ",
    )
    for removal_regex in (rf"(?<=(?:{_SIGN_CONTEXT}) )[-+] (?=\?)", r"(?<=\?) , \?"):
        # Capture quoted identifiers first and restore them with $1 so their contents are not rewritten.
        normalized = F.regexp_replace(
            normalized, f"({_QUOTED_NAME})|{removal_regex}", "$1"
        )
    return F.trim(normalized, F.lit(" ;"))
