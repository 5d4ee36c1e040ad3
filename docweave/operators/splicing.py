"""Adding elements to stored XML documents without rebuilding them.

A parser reports where the wanted element ends, and the new text goes in at that
byte.  Everything else of the document stays as stored, to the character.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame

from docweave.operators.validation import check_xml


def insert_last_child(text: str, path: list[str], fragment: str) -> str | None:
    """``text`` with ``fragment`` as the last child of the first element at ``path`` below the root.

    Without such an element, or with an empty path, the fragment goes to the root.
    None for a text that is not a well-formed, safe document.
    """
    data = text.encode("utf-8", "surrogatepass")
    open_tags: list[str] = []
    ends: dict[bool, tuple[int, str, bool]] = {}
    empty = False

    def prepare(parser):
        def opened(name, _attributes):
            nonlocal empty
            open_tags.append(name)
            empty = True

        def filled(*_):
            nonlocal empty
            empty = False

        def closed(name):
            nonlocal empty
            at = parser.CurrentByteIndex
            wanted = open_tags[1:] == path
            if wanted and True not in ends or len(open_tags) == 1:
                # Nothing but "/>" ends an element that has no end tag.
                ends.setdefault(wanted, (at, name, empty and data[at - 2:at] == b"/>"))
            open_tags.pop()
            empty = False

        parser.StartElementHandler, parser.EndElementHandler = opened, closed
        parser.CharacterDataHandler = parser.CommentHandler = parser.ProcessingInstructionHandler = filled

    if check_xml(text, prepare):
        return None
    at, name, without_end = ends.get(True) or ends[False]
    new = fragment.encode()
    if without_end:
        return (data[:at - 2] + b">" + new + f"</{name}>".encode() + data[at:]).decode("utf-8", "surrogatepass")
    return (data[:at] + new + data[at:]).decode("utf-8", "surrogatepass")


def insert_subtree(docs: DataFrame, path: str, keep: list[str]) -> DataFrame:
    """Add ``fragment`` to ``xml`` in every row of ``docs``, under ``path`` ('a/b', below the root) or the root.

    Returns the columns ``keep`` and ``xml``, which is null for a document that is not well-formed.
    """
    steps = [step for step in path.split("/") if step]

    def run(batches):
        for batch in batches:
            *kept, xml, fragment = batch.columns
            found = [None if x is None or f is None else insert_last_child(x, steps, f)
                     for x, f in zip(xml.to_pylist(), fragment.to_pylist())]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(found, pa.string())], names=[*keep, "xml"])

    kinds = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep]
    return docs.select(*keep, "xml", "fragment").mapInArrow(run, ", ".join([*kinds, "xml string"]))
