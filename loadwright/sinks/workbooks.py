"""Write a DataFrame as .xlsx workbooks. Spark renders the sheet XML; Python only zips it."""

import io
import zipfile
from urllib.parse import quote
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    concat_ws,
    expr,
    format_string,
    lit,
    replace,
    split,
    substr,
    transform,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from loadwright.functions.typed import to_text
from loadwright.functions.xml import escape_xml
from loadwright.operators.numbering import number_rows
from loadwright.schema import named
from loadwright.sources.workbooks import EXCEL_EPOCH
from loadwright.storage.scratch import materialize
from loadwright.storage.task_files import open_whole, register_pickle_by_value

# Excel limits a sheet to 1,048,576 rows, one of which is the header.
MAX_ROWS_PER_WORKBOOK = 1_048_575

# Static package parts of a single-sheet workbook. Cell style 1 formats a number as a datetime.
_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006"
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_STATIC_PARTS = {
    "[Content_Types].xml": f"""<Types xmlns="{_PACKAGE_NS}/content-types">
        <Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>
        <Override PartName="/xl/workbook.xml" ContentType="{_CONTENT_TYPE_PREFIX}.sheet.main+xml"/>
        <Override PartName="/xl/worksheets/sheet1.xml" ContentType="{_CONTENT_TYPE_PREFIX}.worksheet+xml"/>
        <Override PartName="/xl/styles.xml" ContentType="{_CONTENT_TYPE_PREFIX}.styles+xml"/></Types>""",
    "_rels/.rels": f"""<Relationships xmlns="{_PACKAGE_NS}/relationships">
        <Relationship Id="rId1" Type="{_RELATIONSHIPS_NS}/officeDocument" Target="xl/workbook.xml"/></Relationships>""",
    "xl/_rels/workbook.xml.rels": f"""<Relationships xmlns="{_PACKAGE_NS}/relationships">
        <Relationship Id="rId1" Type="{_RELATIONSHIPS_NS}/worksheet" Target="worksheets/sheet1.xml"/>
        <Relationship Id="rId2" Type="{_RELATIONSHIPS_NS}/styles" Target="styles.xml"/></Relationships>""",
    "xl/workbook.xml": f"""<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}">
        <sheets><sheet name={{sheet}} sheetId="1" r:id="rId1"/></sheets></workbook>""",
    "xl/styles.xml": f"""<styleSheet xmlns="{_SPREADSHEET_NS}">
        <fonts><font/></fonts><fills><fill><patternFill/></fill></fills><borders><border/></borders>
        <cellStyleXfs><xf/></cellStyleXfs>
        <cellXfs><xf/><xf numFmtId="22" applyNumberFormat="1"/></cellXfs></styleSheet>""",
}

# Characters to escape as _xHHHH_ in cell text: those illegal in XML, and an underscore that looks like an escape.
_ESCAPE_PATTERN = r"[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]|_(?=x\p{XDigit}{4})"


def write_workbooks(
    df: DataFrame,
    output_dir: str,
    sheet_name: str,
    columns: list[str],
    order_by: str,
    group_by: str | None = None,
    rows_per_book: int = MAX_ROWS_PER_WORKBOOK,
) -> DataFrame:
    """Write each group's sorted rows to workbooks of at most ``rows_per_book`` rows and return the manifest.

    The manifest contains the group column, book_no, row_count, first_key, last_key and file_path. A task holds at
    most one workbook in memory, regardless of group size.
    """
    group_cols = [group_by] if group_by else []
    numbered_df = number_rows(
        df.select(*map(named, {*group_cols, order_by, *columns})),
        [order_by],
        "_number",
        group_cols,
    )
    row_no = expr(f"(_number - 1) % {rows_per_book} + 2")
    cells = [
        _build_cell_xml(
            named(name),
            df.schema[name].dataType,
            concat(lit(_column_letters(index)), row_no),
        )
        for index, name in enumerate(columns)
    ]
    xml_df = numbered_df.select(
        *group_cols,
        expr(f"int((_number - 1) DIV {rows_per_book} + 1)").alias("book_no"),
        row_no.alias("_line"),
        named(order_by).alias("_key"),
        concat_ws("", lit('<row r="'), row_no, lit('">'), *cells, lit("</row>")).alias(
            "_xml"
        ),
    )
    header_xml = "".join(
        f'<c r="{_column_letters(index)}1" t="inlineStr"><is><t>{escape(name)}</t></is></c>'
        for index, name in enumerate(columns)
    )

    def write_workbook(table: pa.Table) -> pa.Table:
        table = table.sort_by("_line")
        workbook_key = table.select([*group_cols, "book_no"]).slice(0, 1)
        file_name = _build_file_name(workbook_key.to_pylist()[0])
        with open_whole(output_dir, file_name) as stream:
            stream.write(
                _build_xlsx(sheet_name, f'<row r="1">{header_xml}</row>', table["_xml"])
            )
        keys = table["_key"]
        path = f"{output_dir}/{file_name}"
        metadata = {
            "row_count": [len(table)],
            "first_key": keys[:1],
            "last_key": keys[-1:],
            "file_path": [path],
        }
        return pa.table(
            dict(zip(workbook_key.column_names, workbook_key.columns)) | metadata
        )

    key_type = df.schema[order_by].dataType
    manifest_schema = xml_df.select(*group_cols, "book_no").schema.add(
        "row_count", "long"
    )
    manifest_schema = (
        manifest_schema.add("first_key", key_type)
        .add("last_key", key_type)
        .add("file_path", "string")
    )
    return materialize(
        xml_df.groupBy(*group_cols, "book_no").applyInArrow(
            write_workbook, manifest_schema
        )
    )


def _build_cell_xml(value: Column, data_type: DataType, cell_ref: Column) -> Column:
    """Return the XML for a cell. A null value returns null, which leaves the cell empty."""

    def build_cell(prefix: str, content: Column, suffix: str = "</v>") -> Column:
        return concat(
            lit('<c r="'),
            cell_ref,
            lit(f'"{prefix}'),
            content.cast("string"),
            lit(f"{suffix}</c>"),
        )

    def build_text_cell() -> Column:
        text = _escape_cell_text(to_text(value, data_type))
        return build_cell(
            ' t="inlineStr"><is><t xml:space="preserve">', text, "</t></is>"
        )

    match data_type:
        case BooleanType():
            return build_cell(' t="b"><v>', value.cast("int"))
        case DoubleType() | FloatType():
            return when(
                F.abs(value) < float("inf"), build_cell("><v>", value)
            ).otherwise(build_text_cell())
        case NumericType():
            return build_cell("><v>", value)
        case TimestampNTZType() | TimestampType() | DateType():
            elapsed = value.cast("timestamp_ntz") - lit(EXCEL_EPOCH).cast(
                "timestamp_ntz"
            )
            return build_cell(' s="1"><v>', elapsed.cast("decimal(20,8)") / 86400)
    return build_text_cell()


def _escape_cell_text(text: Column) -> Column:
    def escape_first_char(segment: Column, index: Column) -> Column:
        escaped_segment = format_string(
            "_x%04X_%s", F.ascii(segment), substr(segment, lit(2))
        )
        return when(index > 0, escaped_segment).otherwise(substr(segment, lit(2)))

    segments = split(concat(lit(" "), text), f"(?={_ESCAPE_PATTERN})")
    escaped = when(
        text.rlike(_ESCAPE_PATTERN),
        array_join(transform(segments, escape_first_char), ""),
    ).otherwise(text)
    return replace(escape_xml(escaped), lit("\r"), lit("&#13;"))


def _column_letters(index: int) -> str:
    return (_column_letters(index // 26 - 1) if index >= 26 else "") + chr(
        ord("A") + index % 26
    )


def _build_file_name(workbook_key: dict[str, object]) -> str:
    """Build a name such as ``territory=7,book_no=1.xlsx``. Values are URL-encoded; a null value omits the ``=``."""
    parts = (
        name if value is None else f"{name}={quote(str(value), safe='')}"
        for name, value in workbook_key.items()
    )
    return ",".join(parts) + ".xlsx"


def _build_xlsx(sheet_name: str, header_xml: str, xml_rows: pa.ChunkedArray) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as archive:
        for name, text in _STATIC_PARTS.items():
            archive.writestr(name, text.replace("{sheet}", quoteattr(sheet_name)))
        with archive.open("xl/worksheets/sheet1.xml", "w") as stream:
            stream.write(
                f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{header_xml}'.encode()
            )
            for start in range(0, len(xml_rows), 10_000):
                stream.write(
                    "".join(xml_rows.slice(start, 10_000).to_pylist()).encode()
                )
            stream.write(b"</sheetData></worksheet>")
    return buffer.getvalue()


register_pickle_by_value(__name__)
