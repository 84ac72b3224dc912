"""Long-form Turtle documents to statements, on the JVM, one document per row.

The accepted subset: full IRIs in angle brackets, labelled blank nodes, the keyword
``a``, double-quoted literals with backslash escapes and an optional ``^^<IRI>`` or
``@tag``, ``#`` comments, and the ``;`` ``,`` ``.`` separators.  Anything else
(``@prefix``, prefixed names, a statement cut off, invalid UTF-8) rejects the whole
document with a reason, so a parse problem is never mistaken for an edit.

How it runs: one regular expression encodes the grammar of a whole statement
(subject, predicate-object lists, ``;`` and ``,`` separators, comments anywhere
between terms, final ``.``).  A document is accepted when its grammatical
statements, plus trailing white space and comments, cover every character; what
is left over names the first problem.  Accepted documents are exploded into one
row per statement, and each statement is tokenized on its own: the common
``subject predicate object .`` form becomes a row with plain column expressions,
and only statements with ``;`` or ``,`` lists walk their tokens with array
functions.  All of it runs in the JVM on each row, with no shuffle and no Python
worker.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editscope.functions.expressions import RDF_TYPE, XSD_STRING

STATEMENT_TYPE = "struct<subj:string,subj_is_bnode:boolean,pred:string,obj:string,obj_is_literal:boolean>"

# Java regular expressions for the terms of the subset.  Runs of a class are matched fastest when they are greedy
# and the class names its characters one by one; no class holds what may follow it, so nothing is tried again at length.
_CONTROL_AND_SPACE = "".join(f"\\x{code:02x}" for code in range(0x21))
IRI = r'<[^<>"{}|^`\\' + _CONTROL_AND_SPACE + "]*>"
BNODE = r"_:[\p{L}\p{N}_](?:[\p{L}\p{N}_.\-]*[\p{L}\p{N}_\-])?"
LITERAL = r'"[^"\\\r\n]*(?:\\.[^"\\\r\n]*)*+"(?:\^\^' + IRI + r"|@[A-Za-z]++(?:-[A-Za-z0-9]++)*+)?"
KEYWORD_A = r'a(?=[\s<"_#])'
FILLER = r"(?:\s++|#[^\r\n]*+)"
_W = r"\s*+(?:#[^\r\n]*\s*)*+"
_SUBJ = f"(?:{IRI}|{BNODE})"
_VERB = f"(?:{IRI}|{KEYWORD_A})"
_OBJ = f"(?:{IRI}|{BNODE}|{LITERAL})"
_OBJLIST = f"{_OBJ}(?:{_W},{_W}{_OBJ})*+"
_POLIST = f"{_VERB}{_W}{_OBJLIST}(?:{_W};(?:{_W}{_VERB}{_W}{_OBJLIST})?+)*+"
# A grammatical statement with the filler before it, or the filler that ends the document.
STATEMENT = f"{_W}{_SUBJ}{_W}{_POLIST}{_W}\\.|{FILLER}++\\z"
# One term or separator, with any comments before it (group 1 is the token).
TOKEN = f"(?:#[^\\r\\n]*\\s*)*+({IRI}|{BNODE}|{LITERAL}|{KEYWORD_A}|[;,.])"

_XSD_STRING_SUFFIX = f"^^<{XSD_STRING}>"


def _subject(tok: Column) -> Column:
    return F.when(tok.startswith("_:"), F.substring(tok, 3, 1 << 30)).otherwise(
        F.substring(tok, 2, F.length(tok) - 2))


def _predicate(tok: Column) -> Column:
    return F.when(tok == "a", F.lit(RDF_TYPE)).otherwise(F.substring(tok, 2, F.length(tok) - 2))


def _object(tok: Column) -> Column:
    return (
        F.when(tok.startswith("<"), F.substring(tok, 2, F.length(tok) - 2))
        .when(tok.startswith("_:"), F.substring(tok, 3, 1 << 30))
        .when(tok.endswith(_XSD_STRING_SUFFIX), F.substring(tok, F.lit(1), F.length(tok) - len(_XSD_STRING_SUFFIX)))
        .otherwise(tok)
    )


def _triple(subj: Column, pred: Column, obj: Column) -> Column:
    return F.struct(
        _subject(subj).alias("subj"),
        subj.startswith("_:").alias("subj_is_bnode"),
        _predicate(pred).alias("pred"),
        _object(obj).alias("obj"),
        obj.startswith('"').alias("obj_is_literal"),
    )


def _list_rows(toks: Column, ends: Column) -> Column:
    """Rows of a statement with ``;`` or ``,`` lists, given its tokens and the positions that close its parts.

    The statement is already known to be grammatical.  Each part between two ends is a predicate
    with its objects and is cut out once, so the work grows with the length of the statement.
    """
    subj = F.element_at(toks, 1)

    def part(begin: Column, k: Column) -> Column:
        size = F.get(ends, k + 1) - begin - 1
        objects = F.filter(F.slice(toks, begin + 2, F.greatest(size - 1, F.lit(0))), lambda t: t != ",")
        return F.transform(objects, lambda o: _triple(subj, F.element_at(toks, begin + 1), o))

    return F.flatten(F.transform(F.slice(ends, 1, F.size(ends) - 1), part))


def _is_even(toks: Column) -> Column:
    """Whether each predicate has one object and one ``;`` or the final ``.`` after it, so that they come every three tokens."""
    n = F.size(toks)
    return ~F.array_contains(toks, ",") & ((n - F.size(F.array_remove(toks, ";"))) * 3 == n - 4)


def _even_rows(toks: Column) -> Column:
    """Rows of a statement for which :func:`_is_even` holds, without looking for the ends of its parts."""
    places = F.sequence(F.lit(2), F.size(toks) - 2, F.lit(3))
    return F.transform(places, lambda i: _triple(F.element_at(toks, 1), F.element_at(toks, i), F.element_at(toks, i + 1)))


def _part_ends(toks: Column) -> Column:
    """Positions of the subject, of each ``;`` and of the final ``.``."""
    n = F.size(toks)
    return F.concat(F.array(F.lit(1)), F.filter(F.sequence(F.lit(2), n), lambda i: F.element_at(toks, i) == ";"), F.array(n))


def parse_documents(docs: DataFrame, oid: str = "blob_oid", content: str = "content") -> DataFrame:
    """Check each document against the subset and cut it into statements.

    Returns ``blob_oid, accepted, reason, statements, scattered``: ``statements`` holds the
    text of each statement in document order (NULL for a rejected document),
    ``reason`` names the first problem of a rejected one, and ``scattered`` says that
    a blank node is the subject of more than one statement.
    """
    text = F.col("_text")
    pieces = F.regexp_extract_all(text, F.lit(STATEMENT), 0)
    base = docs.select(F.col(oid).alias("blob_oid"), F.col(content).cast("string").alias("_text"))
    checked = base.select(
        "blob_oid", "_text", F.is_valid_utf8(text).alias("_utf8"),
    ).select("blob_oid", "_text", "_utf8", F.when(F.col("_utf8"), pieces).alias("_pieces"))
    covered = F.octet_length(F.array_join("_pieces", "")) == F.octet_length(text)
    residual = F.regexp_replace(text, STATEMENT, "")
    reason = (
        F.when(~F.col("_utf8"), F.lit("invalid UTF-8"))
        .when(~covered, F.concat(F.lit("not in the long-form subset: "), F.substring(F.trim(residual), 1, 60)))
    )
    # Only the last piece may be the trailing filler.
    n = F.size("_pieces")
    statements = F.when(F.get("_pieces", n - 1).rlike(f"^{FILLER}++$"), F.slice("_pieces", F.lit(1), n - 1)).otherwise(F.col("_pieces"))
    labelled = F.filter("statements", lambda s: s.contains("_:"))
    nodes = F.filter(F.transform(labelled, lambda s: F.regexp_extract(s, f"^{_W}({BNODE})", 1)), lambda n: n != "")
    return checked.select(
        "blob_oid",
        reason.isNull().alias("accepted"),
        reason.alias("reason"),
        F.when(reason.isNull(), statements).alias("statements"),
    ).withColumn("_nodes", nodes).withColumn("scattered", F.size(F.array_distinct("_nodes")) < F.size("_nodes")).drop("_nodes")


def statement_triples(parsed: DataFrame, mentioning: list[str] | None = None, carried: Sequence[str] = ()) -> DataFrame:
    """One row per statement of each accepted document, with its ``triples`` as an array of STATEMENT_TYPE.

    Columns of the document named in ``carried`` go with each of its statements.
    With ``mentioning``, only statements whose text contains one of those strings are
    tokenized: a cheap exact pre-filter when the caller wants rows with particular
    IRIs, which always appear in full inside their statement.
    """
    stmts = parsed.where("accepted").select("blob_oid", *carried, F.explode("statements").alias("_s"))
    if mentioning:
        hit = F.lit(False)
        for text in mentioning:
            hit = hit | (F.instr("_s", text) > 0)
        stmts = stmts.where(hit)
    toks = F.regexp_extract_all(F.col("_s"), F.lit(TOKEN), 1)
    t = F.col("_t")
    is_simple = F.size(t) == 4
    staged = stmts.select("blob_oid", *carried, toks.alias("_t")).select("blob_oid", *carried, "_t", (~is_simple & _is_even(t)).alias("_even")) \
        .select("blob_oid", *carried, "_t", "_even", F.when(~is_simple & ~F.col("_even"), _part_ends(t)).alias("_p"))
    simple = F.array(_triple(F.element_at(t, 1), F.element_at(t, 2), F.element_at(t, 3)))
    rows = F.when(is_simple, simple).when(F.col("_even"), _even_rows(t)).otherwise(_list_rows(t, F.col("_p")))
    return staged.select("blob_oid", *carried, rows.alias("triples"))


def statement_rows(parsed: DataFrame, mentioning: list[str] | None = None) -> DataFrame:
    """One row per triple that a document states, duplicates kept; see :func:`statement_triples`."""
    return statement_triples(parsed, mentioning).select("blob_oid", F.inline_outer("triples"))


def rejected(parsed: DataFrame) -> DataFrame:
    return parsed.where(~F.col("accepted")).select("blob_oid", "reason")
