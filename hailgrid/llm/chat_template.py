r"""Chat template that renders each turn as `<turn>role<text>text</turn>` plus a newline.

Control tokens inside a role or text are escaped with a backslash after the `<`, in addition to any
backslashes already there. This prevents content from injecting a turn. Other text is unchanged.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

OPEN = "<turn>"
BODY = "<text>"
CLOSE = "</turn>\n"

# Template overhead: three control tokens plus the role.
TOKENS_PER_TURN = 4

_CONTROL_TOKEN_LOOKAHEAD = r"(?=\\*+(?:turn|text|/turn)>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, f"<{_CONTROL_TOKEN_LOOKAHEAD}", r"<\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"<\\{_CONTROL_TOKEN_LOOKAHEAD}", "<")


def format_turn(role: Column, text: Column) -> Column:
    return F.concat(F.lit(OPEN), escape(role), F.lit(BODY), escape(text), F.lit(CLOSE))


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into an array with the `role` and `text` of each turn."""

    def parse_turn(turn: Column) -> Column:
        role, text = (F.substring_index(turn, BODY, side) for side in (1, -1))
        role = F.substr(role, F.lit(len(OPEN) + 1))
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(F.array_remove(F.split(formatted, CLOSE), ""), parse_turn)
