"""HTML table rows from stored pages.

Spark has no HTML reader (its XPath functions need well-formed XML), so the
one Python step of the warehouse splits each page into table rows inside
``mapInArrow``: pages stay in their partitions, no shuffle is needed, and
rows travel to and from the Python worker as Arrow batches.  Everything
after this step is plain DataFrame code.

Parsing rules, kept close to what a browser's DOM gives:

* one row per (table, ``tr`` descendant) pair, nested tables included, so a
  row of an inner table is also a row of each enclosing table;
* ``header_texts`` are all ``th`` descendants of the table, ``cell_texts``
  the ``td`` descendants of the row, in document order; ``colspan`` and
  ``rowspan`` are ignored;
* an element's text is all of its descendant text with entities decoded and
  Unicode white space stripped at both ends;
* a ``td``/``th`` closes at the next ``td``, ``th`` or ``tr`` of its own
  table, or when its row or table ends; tag names are case-insensitive.
"""

from __future__ import annotations

import sys
from html.parser import HTMLParser

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROW_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType(), False),
    T.StructField("table_pos", T.IntegerType(), False),
    T.StructField("row_pos", T.IntegerType(), False),
    T.StructField("table_classes", T.ArrayType(T.StringType(), False), False),
    T.StructField("header_texts", T.ArrayType(T.StringType(), False), False),
    T.StructField("cell_texts", T.ArrayType(T.StringType(), False), False),
])


class _TableScanner(HTMLParser):
    """Collects tables, their rows and cells from one page."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tables: list[dict] = []   # {"classes", "rows": [row ids], "headers": [cell ids]}
        self.rows: list[list[int]] = []  # row id -> td cell ids
        self.cells: list[list[str]] = []  # cell id -> text parts
        # One context per open table: [table id, open row id or None, open cell id or None]
        self.stack: list[list] = []

    def _close_cell(self, ctx):
        ctx[2] = None

    def _close_row(self, ctx):
        ctx[2] = None
        ctx[1] = None

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            classes = ""
            for name, value in attrs:
                if name == "class" and value:
                    classes = value
            self.tables.append({"classes": classes.split(), "rows": [], "headers": []})
            self.stack.append([len(self.tables) - 1, None, None])
            return
        if not self.stack:
            return
        ctx = self.stack[-1]
        if tag == "tr":
            self._close_row(ctx)
            row_id = len(self.rows)
            self.rows.append([])
            for outer in self.stack:
                self.tables[outer[0]]["rows"].append(row_id)
            ctx[1] = row_id
        elif tag in ("td", "th"):
            self._close_cell(ctx)
            cell_id = len(self.cells)
            self.cells.append([])
            if tag == "th":
                for outer in self.stack:
                    self.tables[outer[0]]["headers"].append(cell_id)
            else:
                for outer in self.stack:
                    if outer[1] is not None:
                        self.rows[outer[1]].append(cell_id)
            ctx[2] = cell_id

    def handle_endtag(self, tag):
        if not self.stack:
            return
        if tag == "table":
            self.stack.pop()
            return
        ctx = self.stack[-1]
        if tag == "tr":
            self._close_row(ctx)
        elif tag in ("td", "th"):
            self._close_cell(ctx)

    def handle_data(self, data):
        for ctx in self.stack:
            if ctx[2] is not None:
                self.cells[ctx[2]].append(data)

    def text(self, cell_id: int) -> str:
        return "".join(self.cells[cell_id]).strip()

    def table_rows(self):
        for table_pos, table in enumerate(self.tables):
            headers = [self.text(c) for c in table["headers"]]
            for row_pos, row_id in enumerate(table["rows"]):
                yield table_pos, row_pos, table["classes"], headers, [self.text(c) for c in self.rows[row_id]]


def parse_table_rows(html: str):
    """(table_pos, row_pos, classes, header_texts, cell_texts) for one page."""
    scanner = _TableScanner()
    scanner.feed(html)
    scanner.close()
    return list(scanner.table_rows())


def _rows_of_batches(batches):
    import pyarrow as pa

    schema = pa.schema([
        pa.field("page_id", pa.int64(), False),
        pa.field("table_pos", pa.int32(), False),
        pa.field("row_pos", pa.int32(), False),
        pa.field("table_classes", pa.list_(pa.field("element", pa.string(), False)), False),
        pa.field("header_texts", pa.list_(pa.field("element", pa.string(), False)), False),
        pa.field("cell_texts", pa.list_(pa.field("element", pa.string(), False)), False),
    ])
    for batch in batches:
        ids = batch.column("page_id").to_pylist()
        pages = batch.column("html").to_pylist()
        out = {name: [] for name in schema.names}
        for page_id, html in zip(ids, pages):
            if html is None:
                continue
            for table_pos, row_pos, classes, headers, cells in parse_table_rows(html):
                out["page_id"].append(page_id)
                out["table_pos"].append(table_pos)
                out["row_pos"].append(row_pos)
                out["table_classes"].append(classes)
                out["header_texts"].append(headers)
                out["cell_texts"].append(cells)
        yield pa.RecordBatch.from_pydict(out, schema=schema)


# The parser travels to Python workers by value, so executors need only the
# standard library and pyarrow, not an installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def html_table_rows(pages: DataFrame) -> DataFrame:
    """One row per (table, row) of every page with HTML; see the module notes."""
    src = pages.where(F.col("html").isNotNull()).select(
        F.col("page_id").cast("long").alias("page_id"), "html"
    )
    return src.mapInArrow(_rows_of_batches, ROW_SCHEMA)
