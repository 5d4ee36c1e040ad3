"""Well-formedness and safety check of stored XML documents.

Spark's XML expressions accept trailing junk and a second root, so the check
uses a real XML 1.0 parser (expat, from the standard library) inside
``mapInArrow``: each task parses its own batch of documents, one bad
document gives ``ok = false`` with the parser's message, and nothing ever
fails the job.  A document type declaration is refused whatever it holds,
which also shuts out entity-expansion attacks.
"""

from __future__ import annotations

from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import DataFrame


class _Refused(Exception):
    pass


def check_xml(text: str | None, prepare=None, **handlers) -> str | None:
    """None when ``text`` is a well-formed, safe XML document, else the reason.

    ``handlers`` are called while it is parsed, under the parser's names for them.
    ``prepare`` is given the parser first, for handlers that need its position.
    """
    if text is None:
        return "no document"
    parser = expat.ParserCreate(encoding="utf-8")

    def refuse_doctype(*_args):
        raise _Refused("document type declaration is not allowed")

    def refuse_entity(*_args):
        raise _Refused("entity declaration is not allowed")

    parser.StartDoctypeDeclHandler = refuse_doctype
    parser.EntityDeclHandler = refuse_entity
    if prepare:
        prepare(parser)
    for name, handler in handlers.items():
        setattr(parser, name, handler)
    try:
        parser.Parse(text.encode("utf-8", "surrogatepass"), True)
    except _Refused as exc:
        return str(exc)
    except expat.ExpatError as exc:
        return f"not well-formed: {expat.ErrorString(exc.code)} at line {exc.lineno}, column {exc.offset}"
    except (UnicodeError, ValueError) as exc:
        return f"cannot read text: {exc}"
    return None


def check_documents(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``docs`` (``DocumentID`` unless given), with ``ok`` and ``error`` for its ``xml``."""
    keep = keep or ["DocumentID"]

    def run(batches):
        for batch in batches:
            errors = [check_xml(d) for d in batch.column("xml").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([e is None for e in errors], pa.bool_()), pa.array(errors, pa.string())],
                names=[*keep, "ok", "error"])

    kinds = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep]
    return docs.select(*keep, "xml").mapInArrow(run, ", ".join([*kinds, "ok boolean", "error string"]))
