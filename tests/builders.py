"""Small raw inputs built in tests: commit records, stored documents and catalog entries.

All of it is made up for the tests.
"""

from __future__ import annotations

import hashlib
import json

EX = "http://example.org/"
OWL = "http://www.w3.org/2002/07/owl#"
DC = "http://purl.org/dc/elements/1.1/"
XSD_STRING = "^^<http://www.w3.org/2001/XMLSchema#string>"
BASE = "http://models.example.org/"
TITLE = DC + "title"
STATE = "http://vocab.example.org/terms/modelstate"


def git_oid(content: bytes) -> str:
    return hashlib.sha1(b"blob " + str(len(content)).encode() + b"\0" + content).hexdigest()


def sha_of(*parts) -> str:
    return hashlib.sha1("|".join(map(str, parts)).encode()).hexdigest()


def record(sha: str, time: str, changes) -> str:
    """changes: (status, path, new_oid) triples."""
    lines = [f"@{sha}|{time}"]
    for status, path, oid in changes:
        old = "0" * 40 if status == "A" else "1" * 40
        lines.append(f":100644 100644 {old} {oid} {status}\t{path}")
    return "\n".join(lines)


def annotated(label: str, relation: tuple[str, str, str], **notes: str) -> str:
    """A blank node that annotates a relation; ``notes`` are Dublin Core values such as contributor."""
    names = ("annotatedSource", "annotatedProperty", "annotatedTarget")
    parts = [f"_:{label} a <{OWL}Axiom>", *(f"<{OWL}{name}> <{iri}>" for name, iri in zip(names, relation)),
             *(f'<{DC}{name}> "{value}"' for name, value in notes.items())]
    return " ;\n\t".join(parts) + " .\n"


def triple(s: str, p: str, o: str) -> str:
    return f"<{s}> <{p}> {o} .\n"


class History:
    """Saves of models with documents; one commit per save unless grouped."""

    def __init__(self):
        self.records = []
        self.blobs = {}
        self.catalog = []

    def save(self, model_id: str, time: str, document: str | None, store: bool = True) -> str:
        content = (document or "").encode()
        oid = git_oid(content) if document is not None else sha_of("missing", model_id, time)
        if store and document is not None:
            self.blobs[oid] = content
        sha = sha_of(model_id, time, len(self.records))
        self.records.append(record(sha, time, [("M", f"models/{model_id}.ttl", oid)]))
        return sha

    def member(self, model_id: str, **fields):
        entry = {"id": f"model:{model_id}", "title": "t", "status": "production", "taxon_label": "Homo sapiens",
                 "number_of_activities": 3, "length_of_longest_causal_association_path": 2,
                 "number_of_strongly_connected_components": 1, "date_modified": "2025-01-01"}
        entry.update(fields)
        self.catalog.append(json.dumps(entry))

    def frames(self, spark):
        commit_log = spark.createDataFrame([(r,) for r in self.records], "record string")
        blobs = spark.createDataFrame([(k, bytearray(v)) for k, v in self.blobs.items()],
                                      "blob_oid string, content binary")
        catalog = spark.createDataFrame([(e,) for e in self.catalog], "entry string")
        return commit_log, blobs, catalog

    def build(self, spark, **kwargs):
        from editscope.plans.history import EditHistory

        return EditHistory(*self.frames(spark), **kwargs)
