"""Parsing the code-list description text, splitting port labels, classifying codes."""

from pyspark.sql import types as T

from visitstar.operators import codelists

# Made-up description text in the layout of the real file: comments (one of
# them spanning lines and holding '1 = Word' pairs), a numeric list, a text
# list with tabs and doubled quotes, a list without '$' but with quoted codes,
# and a ';' on its own line.  CRLF line ends, as such files often have.
LABEL_TEXT = (
    "/* Country codes */\r\n"
    "value ctry\r\n"
    "   901 =  'NORTHLAND '\r\n"
    "   902 = 'INVALID: SOUTHLAND'\r\n"
    "   903 = 'Collapsed Eastland (should not show)'\r\n"
    "   904 = 'No Country Code (904)'\r\n"
    "   905 = 'UNKNOWN'  ;\r\n"
    "/* Ports\r\n"
    "   1 = Word\r\n"
    "*/\r\n"
    "value $prt\r\n"
    "\t'AAA'\t=\t'ALDER, AA   '\r\n"
    "\t'BBB' = 'O''BIRCH, AA'\r\n"
    "\t'CCC' = 'BAY, CEDAR, BB'\r\n"
    "\t'DD1' = 'ELM, AA (BPS)'\r\n"
    "\t'DD2' = 'ELM, AA #ARPT'\r\n"
    "\t'DD3' = 'ELM,AA'\r\n"
    "\t'DD4' = 'ELM AA'\r\n"
    "\t'EEE' = 'FIR, ZZ'\r\n"
    "\t'007' = 'SEVEN, BB'\r\n"
    "\t'AB ' = 'No PORT Code (AB)'\r\n"
    "\t'FFF' = 'Collapsed (FFF)'\r\n"
    ";\r\n"
    "value states\r\n"
    "\t'AA'='ALDERSTATE'\r\n"
    "\t'BB'='BIRCHSTATE'\r\n"
    "\t'99'='All Other Codes' ;\r\n"
)


def _lines(spark):
    rows = [(i + 1, line) for i, line in enumerate(LABEL_TEXT.split("\n"))]
    return spark.createDataFrame(rows, "line_no bigint, line string")


def test_parse_code_lists(spark):
    codes = codelists.parse_code_lists(_lines(spark))
    got = {(r["list_name"], r["code"]): (r["label"], r["text_codes"]) for r in codes.collect()}
    assert got[("ctry", "901")] == ("NORTHLAND", False)
    assert got[("prt", "AAA")] == ("ALDER, AA", True)
    assert got[("prt", "BBB")] == ("O'BIRCH, AA", True)
    assert got[("prt", "007")] == ("SEVEN, BB", True)
    assert got[("prt", "AB")] == ("No PORT Code (AB)", True)
    assert got[("states", "AA")] == ("ALDERSTATE", False)
    assert ("ctry", "1") not in got and ("prt", "1") not in got
    assert sum(1 for k in got if k[0] == "ctry") == 5
    assert sum(1 for k in got if k[0] == "prt") == 11
    assert sum(1 for k in got if k[0] == "states") == 3



def test_parse_code_lists_does_not_depend_on_chunking(spark):
    whole = sorted(tuple(r) for r in codelists.parse_code_lists(_lines(spark)).collect())
    for chunk_rows in [1, 4]:
        chunked = codelists.parse_code_lists(_lines(spark), chunk_rows=chunk_rows)
        assert sorted(tuple(r) for r in chunked.collect()) == whole, chunk_rows


def test_visible_lines_drop_comments(spark):
    got = {r["line_no"]: r["text"] for r in codelists.visible_lines(_lines(spark), 3).collect()}
    assert got[1] == "" and got[8] == "" and got[9] == "" and got[10] == ""
    assert got[2] == "value ctry" and got[11] == "value $prt"

def test_split_port_labels(spark):
    codes = codelists.parse_code_lists(_lines(spark))
    states = codelists.valid_states(codes, "states")
    ports = codelists.code_list(codes, "prt").withColumnRenamed("label", "address")
    got = {r["code"]: (r["place"], r["state_cd"], r["status"])
           for r in codelists.split_port_labels(ports, states).collect()}
    assert got["AAA"] == ("ALDER", "AA", "valid")
    assert got["BBB"] == ("O'BIRCH", "AA", "valid")
    assert got["CCC"] == ("BAY, CEDAR", "BB", "valid")
    for code in ["DD1", "DD2", "DD3", "DD4"]:
        assert got[code] == ("ELM", "AA", "valid"), code
    assert got["EEE"] == ("FIR", None, "valid")
    assert got["AB"] == (None, None, "unassigned")
    assert got["FFF"] == (None, None, "collapsed")


def test_classify_codes(spark):
    df = spark.createDataFrame(
        [(" 901", "NORTHLAND"), ("902", "INVALID: SOUTHLAND"), ("903", "Collapsed Eastland"),
         ("904", "No Country Code (904)"), ("905", "UNKNOWN"), ("906", "NORWAY (INCL. ISLANDS)")],
        T.StructType([T.StructField("code", T.StringType()), T.StructField("Name", T.StringType())]))
    got = {r["code"]: r["status"] for r in codelists.classify_codes(df).collect()}
    assert got == {901: "valid", 902: "invalid", 903: "collapsed", 904: "unassigned",
                   905: "unknown", 906: "valid"}
