"""Code lists from the arrival record description file.

The description file holds ``value NAME`` blocks of ``CODE = 'LABEL'`` pairs,
with ``/* */`` comments around them.  It arrives as numbered lines and is
parsed line by line: whether a line starts inside a comment, and which block
it continues, is state carried forward from earlier lines by a chunked ordered
scan (:mod:`visitstar.operators.scan`), so no task or group ever holds the
whole text.  A pair must sit on one line; blocks and comments may span lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitstar.operators.scan import DEFAULT_CHUNK_ROWS, carry_forward

# 'value' and the list name (a leading '$' marks text codes), before any quoted text:
# the word may also occur inside a label.
_VALUE = r"(?i)^[^']*?\bvalue\s+(\$?[A-Za-z_][A-Za-z0-9_]*)"
# A ';' outside quotes: an even number of quotes follows it on the line.
_END = r";(?=(?:[^']*'[^']*')*[^']*$)"
# A pair: a quoted or bare code, '=' with any blanks or tabs, a quoted label.
_PAIR = r"('[^']*+(?:''[^']*+)*+'|[^\s=';]++)\s*+=\s*+'([^']*+(?:''[^']*+)*+)'"
_DELIMITER = r"/\*|\*/"


def _unquote(c: Column) -> Column:
    inner = F.when(c.startswith("'") & c.endswith("'") & (F.length(c) >= 2),
                   F.expr("substring(__raw, 2, length(__raw) - 2)")).otherwise(c)
    return inner


def visible_lines(label_lines: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """``line_no`` and ``text``: each line without its comments and line end.

    Comments do not nest, so a line starts inside a comment exactly when the
    last ``/*`` or ``*/`` on earlier lines is a ``/*``.
    """
    lines = label_lines.select("line_no", F.regexp_replace("line", r"\r$", "").alias("line"))
    delimiters = F.regexp_extract_all("line", F.lit(_DELIMITER), 0)
    lines = lines.withColumn("__opens", F.when(F.size(delimiters) > 0,
                                               F.element_at(delimiters, -1) == "/*"))
    lines = carry_forward(lines, "line_no", "__opens", "__in_comment", chunk_rows)
    after_close = F.when(F.instr("line", "*/") > 0,
                         F.expr("substring(line, instr(line, '*/') + 2)")).otherwise(F.lit(""))
    text = F.when(F.coalesce("__in_comment", F.lit(False)), after_close).otherwise(F.col("line"))
    text = F.regexp_replace(F.regexp_replace(text, r"/\*.*?\*/", ""), r"/\*.*$", "")
    return lines.select("line_no", text.alias("text"))


def parse_code_lists(label_lines: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """One row per code: list_name, code, label, text_codes.

    Comments are ignored, also across lines; a list ends at the next ``;``
    outside quotes; a doubled quote in a label is one quote; codes and labels
    lose surrounding blanks, and codes keep leading zeros.
    """
    lines = visible_lines(label_lines, chunk_rows).withColumn(
        "__parts", F.split("text", _END))
    # The block open after a line: named by a 'value' in its last, unended part;
    # closed ('') when the line ends a block; otherwise unchanged (NULL).
    last_name = F.regexp_extract(F.element_at("__parts", -1), _VALUE, 1)
    lines = lines.withColumn("__block_after", F.when(last_name != "", last_name)
                             .when(F.size("__parts") > 1, F.lit("")))
    lines = carry_forward(lines, "line_no", "__block_after", "__block_before", chunk_rows)
    parts = lines.select("__block_before", F.posexplode("__parts").alias("__pos", "__part"))
    name_here = F.regexp_extract("__part", _VALUE, 1)
    parts = parts.select(
        F.when(name_here != "", name_here)
        .when(F.col("__pos") == 0, F.nullif("__block_before", F.lit(""))).alias("name"),
        F.when(name_here != "",
               F.regexp_replace("__part", r"(?is)^[^']*?\bvalue\s+\$?[A-Za-z_][A-Za-z0-9_]*", ""))
        .otherwise(F.col("__part")).alias("body"))
    pairs = parts.filter(F.col("name").isNotNull()).select(
        "name",
        F.explode(F.arrays_zip(
            F.regexp_extract_all("body", F.lit(_PAIR), 1).alias("code"),
            F.regexp_extract_all("body", F.lit(_PAIR), 2).alias("label"))).alias("p"))
    raw = pairs.select("name", F.col("p.code").alias("__raw"), F.col("p.label").alias("label"))
    code = F.trim(F.regexp_replace(_unquote(F.col("__raw")), "''", "'"))
    return raw.select(
        F.regexp_replace("name", r"^\$", "").alias("list_name"),
        code.alias("code"),
        F.trim(F.regexp_replace("label", "''", "'")).alias("label"),
        F.col("name").startswith("$").alias("text_codes"),
    )


def code_list(codes: DataFrame, name: str) -> DataFrame:
    """The (code, label) pairs of one list."""
    return codes.filter(F.col("list_name") == name).select("code", "label")


def valid_states(codes: DataFrame, states_list: str = "addrl", other_code: str = "99") -> DataFrame:
    """State codes of the address list, without the catch-all code."""
    return code_list(codes, states_list).filter(F.col("code") != other_code).select(
        F.col("code").alias("state_cd")).distinct()


def classify_codes(codes: DataFrame, code_col: str = "code", name_col: str = "Name") -> DataFrame:
    """Tell valid codes from those the list marks invalid, collapsed, unassigned or unknown."""
    n = F.upper(F.trim(F.col(name_col)))
    status = (F.when(n.startswith("INVALID"), "invalid")
              .when(n.startswith("COLLAPSED"), "collapsed")
              .when(n.startswith("NO ") & n.contains("CODE"), "unassigned")
              .when(n.startswith("UNKNOWN"), "unknown")
              .otherwise("valid"))
    return codes.select(F.trim(F.col(code_col)).try_cast("int").alias("code"),
                        F.col(name_col).alias("name"), status.alias("status"))


def split_port_labels(ports: DataFrame, states: DataFrame) -> DataFrame:
    """Split 'PLACE, ST' port labels into place and a valid state code.

    ``states`` is a one-column (``state_cd``) list of valid codes; it is a
    fixed code list, so it is broadcast.
    """
    label = F.regexp_replace(F.col("address"), r"^[ \t]+|[ \t]+$", "")
    status = (F.when(label.startswith("No PORT Code"), "unassigned")
              .when(label.startswith("Collapsed"), "collapsed")
              .otherwise("valid"))
    base = ports.select(F.col("code"), label.alias("label"), status.alias("status"))
    s = F.trim(F.regexp_replace(F.regexp_replace(F.col("label"), r"\s*\([^()]*\)\s*$", ""),
                                r"\s*#.*$", ""))
    staged = base.withColumn("__s", s)
    has_comma = F.instr(F.col("__s"), ",") > 0
    after_comma = F.expr("substring(__s, length(__s) - instr(reverse(__s), ',') + 2)")
    before_comma = F.expr("substring(__s, 1, length(__s) - instr(reverse(__s), ','))")
    last_word = F.regexp_extract(F.col("__s"), r"([^ ]*)$", 1)
    staged = staged.select(
        "*",
        F.when(has_comma, F.trim(after_comma)).otherwise(last_word).alias("__cand"),
        F.when(has_comma, before_comma)
        .otherwise(F.expr("substring(__s, 1, length(__s) - length(regexp_extract(__s, '([^ ]*)$', 1)))"))
        .alias("__before"),
        F.when(has_comma, F.expr("substring(__s, 1, length(__s) - instr(reverse(__s), ',') )"))
        .otherwise(F.col("__s")).alias("__no_state_place"),
    )
    st = F.broadcast(states.select(F.col("state_cd").alias("__state")).distinct())
    joined = staged.join(st, staged["__cand"] == st["__state"], "left")
    valid = F.col("status") == "valid"
    has_state = F.col("__state").isNotNull()
    trimmed_before = F.trim(F.regexp_replace(F.trim(F.col("__before")), ",$", ""))
    return joined.select(
        "code",
        F.when(valid & has_state, trimmed_before)
        .when(valid, F.col("__no_state_place")).alias("place"),
        F.when(valid & has_state, F.col("__state")).alias("state_cd"),
        "status",
    )
