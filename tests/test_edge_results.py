"""Results worked out by hand for small made-up inputs."""

import io
import zipfile

from loggerlake.operators import clogging
from loggerlake.operators.stations import resolve_alias_chains
from loggerlake.plans import ingest_jobs as J
from loggerlake.sources import exports as X
from loggerlake.sources import tables as T
from loggerlake.sources import workbooks as W

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def made_up_workbook(rows: dict[int, list]) -> bytes:
    """A workbook whose first tab isn't the first sheet file; texts are inline strings."""

    def cell(column: str, row: int, value: object) -> str:
        if isinstance(value, str):
            return f'<c r="{column}{row}" t="inlineStr"><is><t>{value}</t></is></c>'
        return "" if value is None else f'<c r="{column}{row}"><v>{value}</v></c>'

    body = "".join(f'<row r="{n}">{"".join(cell(c, n, v) for c, v in zip("ABCDEF", cells))}</row>' for n, cells in rows.items())
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {NS} xmlns:r="{REL}"><sheets><sheet name="a" sheetId="1" r:id="r2"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships><Relationship Id="r2" Target="worksheets/sheet2.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet2.xml", f"<worksheet {NS}><sheetData>{body}</sheetData></worksheet>")
    return out.getvalue()


def test_workbook_with_commas_in_cells(spark, root):
    catalog = T.catalog(spark, root)
    station = catalog.where("source = 'level'").select("station", "file_prefix", "network").first()
    book = made_up_workbook(
        {
            10: ["Sample", "Date Time", "Water Temp", "Logger Temp", "Water Height"],
            11: ["", "", "deg, C", "deg, C", "mm"],
            13: [1, "05/03/2021 10:00:00", 4.5, 5, "Dry"],
            14: ["2, late", "05/03/2021 10:10:00", 4.25, None, 12],
        }
    )
    path = f"data-{station['network']}/2021/03_20_21/WL_{station['file_prefix'].removeprefix('WL_')}_210320.xlsx"
    rows = W.workbook_rows(spark.createDataFrame([(path, book), ("x/broken.xlsx", b"none")], "path string, content binary"))
    got = W.parse_level_workbooks(rows, catalog, T.read_table(spark, root, "station_aliases"))
    values = {(r["parameter"], r["row_seq"]): r["value"] for r in got.collect()}
    assert values == {
        ("water_temp", 13): 4.5, ("logger_temp", 13): 5, ("water_height", 13): None,
        ("water_temp", 14): 4.25, ("logger_temp", 14): None, ("water_height", 14): 12,
    }


def test_given_workbooks_add_readings(spark, root):
    merged = J.ingest_level_xlsx(spark, root)
    assert merged.count() > T.archive(spark, root).where("source = 'level' AND value IS NOT NULL").count()


def test_file_without_values_keeps_its_row(spark):
    rows = spark.createDataFrame([("a", "f", "Precipitation", None)] * 3, "station string, file string, parameter string, value double")
    assert [tuple(r) for r in X.tip_factors(rows).collect()] == [("a", "f", 0, None, 1.0)]


def test_header_without_data_rows_is_good(spark):
    header = '"#","Date Time, GMT+00:00","Temp, °C","Niederschlag, mm"'
    lines = spark.createDataFrame([("p", 1, "title"), ("p", 2, header), ("q", 2, '"#","Date Time","Temp","Temp"')], "path string, line_no bigint, line string")
    matched = spark.createDataFrame([("p", "rain"), ("q", "rain")], "path string, kind string")
    assert {r["path"]: r["header_ok"] for r in X.header_verdicts(lines, matched).collect()} == {"p": True, "q": False}


def test_alias_chains_loops_and_forks(spark):
    chain = [(f"a{i}", f"a{i + 1}") for i in range(20)] + [("a20", "Spring"), ("x", "y"), ("y", "x"), ("f", "a0"), ("f", "a1"), ("g", "f"), ("d", "nowhere")]
    aliases = spark.createDataFrame(chain, "alias string, station string")
    got = {r["alias"]: (r["final"], r["hops"]) for r in resolve_alias_chains(aliases, spark.createDataFrame([("Spring",)], "station string")).collect()}
    assert got == {f"a{i}": ("Spring", 21 - i) for i in range(21)} | dict.fromkeys("xyfgd", (None, None))


def test_clog_labels_follow_range_rules(spark):
    notes = spark.sql(
        """SELECT * FROM VALUES ('s', ' Clogged', TIMESTAMP '2021-01-02 10:00', TIMESTAMP '2021-01-03 09:00', NULL),
        ('s', 'clogged', TIMESTAMP '2021-01-06 00:00', TIMESTAMP '2021-01-01 00:00', NULL),
        ('open', 'clogged', TIMESTAMP '2021-01-07 00:00', NULL, NULL) AS t(station, label, start_ts, end_ts, batch_seq)"""
    )
    days = spark.sql("SELECT station, day FROM VALUES ('s'), ('open') AS t(station), LATERAL (SELECT explode(sequence(DATE '2021-01-01', DATE '2021-01-09')) AS day)")
    none = spark.createDataFrame([], "station string, ts timestamp, batch_seq bigint")
    got = {(r["station"], r["day"].day) for r in clogging.clog_labels(notes, none, days).collect()}
    assert got == {("s", 2), ("s", 3), ("open", 7), ("open", 8), ("open", 9)}
