"""The field values of XML documents as rows, counted per document."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame

from docweave.operators.validation import check_xml


def leaf_entries(text: str | None) -> Counter[tuple[str, str]] | None:
    """How often each (path, value) occurs among the elements without child elements.

    ``path`` joins the names from the root down by '/'; ``value`` is the text,
    '' when there is none.  None for a text that is not a well-formed, safe document.
    """
    found: Counter[tuple[str, str]] = Counter()
    path: list[str] = []
    pieces: list[str] = []
    is_leaf = False

    def opened(name, _attributes):
        nonlocal is_leaf
        path.append(name)
        pieces.clear()
        is_leaf = True

    def closed(_name):
        nonlocal is_leaf
        if is_leaf:
            found["/".join(path), "".join(pieces)] += 1
        path.pop()
        is_leaf = False

    error = check_xml(text, StartElementHandler=opened, EndElementHandler=closed, CharacterDataHandler=pieces.append)
    return None if error else found


def document_entries(docs: DataFrame) -> DataFrame:
    """``DocumentID``, ``path``, ``value`` and ``times`` for every well-formed document of
    ``docs(DocumentID, xml)``; a document that is not well-formed gives no row."""

    def run(batches):
        for batch in batches:
            for key, text in zip(batch.column("DocumentID").to_pylist(), batch.column("xml").to_pylist()):
                found = leaf_entries(text)
                if found:
                    paths, values = zip(*found)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([key] * len(found), pa.int64()), pa.array(paths, pa.string()),
                         pa.array(values, pa.string()), pa.array(found.values(), pa.int64())],
                        names=["DocumentID", "path", "value", "times"])

    return docs.select("DocumentID", "xml").mapInArrow(run, "DocumentID bigint, path string, value string, times bigint")
