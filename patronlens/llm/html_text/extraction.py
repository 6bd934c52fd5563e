"""Extract text from HTML pages within each partition, without a shuffle."""

import pyarrow as pa
from pyspark.sql import DataFrame

from patronlens.functions.columns import evaluate_once
from patronlens.llm.html_text.layout import render
from patronlens.llm.html_text.tree import parse
from patronlens.llm.support.tasks import map_texts

_PAGE_TYPE = pa.struct([("title", pa.string()), ("text", pa.string())])


def extract_text(pages: DataFrame) -> DataFrame:
    """Return each row's ``page_id`` with the ``title`` and all visible ``text`` extracted from its ``html``.

    Omitted tags are inferred as in a browser. Scripts, styles, comments, fallback content and elements hidden by
    attributes or the page's own styles are excluded. External style sheets are not fetched, and collapsed ``details``
    count as visible. Menus and footers are visible, so they are included. Block spacing, list markers and table
    columns are preserved.

    Pages are parsed in full regardless of length or nesting depth. Null or empty HTML yields empty text and a null
    title. Null ids and duplicate rows get no special handling. Empty input returns no rows, and other columns are
    ignored.
    """
    extracted = pages.select(
        "page_id",
        map_texts(_extract_batch, "title string, text string", "html").alias("page"),
    )
    return extracted.withColumn("page", evaluate_once(extracted["page"])).select(
        "page_id", "page.*"
    )


def _extract_batch(markup: pa.Array) -> pa.Array:
    return pa.array(
        [(title, render(content)) for title, content in map(parse, markup.to_pylist())],
        _PAGE_TYPE,
    )
