"""Turtle documents -> raw triples, one document at a time.

Turtle cannot be split: prefixes, the base and blank-node labels hold for
the whole document.  So a document is the unit of work, and
:mod:`graphloom.sources.documents` runs this parser over many documents in
Arrow batches on the executors.  The parser follows the W3C Turtle grammar
(directives in both spellings, prefixed names with escapes, ``[ ]`` nodes,
collections, the three numeric forms, booleans, long strings, ``a``).  A
syntax error raises :class:`RdfSyntaxError`, and the caller rejects the
document whole.

Each triple is ``(s, p, o, o_kind, o_datatype, o_lang)``; blank nodes are
``_:`` plus a document-local label, made document-unique by the caller.
"""

from __future__ import annotations

import re
from urllib.parse import urljoin

from graphloom import vocab as V


class RdfSyntaxError(ValueError):
    """The document is not valid in its declared syntax."""


# Character classes of the Turtle grammar (PN_CHARS_BASE, PN_CHARS_U, PN_CHARS).
_BASE = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u02ff\u0370-\u037d\u037f-\u1fff\u200c-\u200d\u2070-\u218f\u2c00-\u2fef\u3001-\ud7ff\uf900-\ufdcf\ufdf0-\ufffd\U00010000-\U000effff"
_U = _BASE + "_"
_CH = _U + r"\-0-9\u00b7\u0300-\u036f\u203f-\u2040"
_PLX = r"%[0-9A-Fa-f]{2}|\\[_~.\-!$&'()*+,;=/?#@%]"
_PREFIX = rf"(?:[{_BASE}](?:[{_CH}.]*[{_CH}])?)?"
_LOCAL = rf"(?:[{_U}:0-9]|{_PLX})(?:(?:[{_CH}.:]|{_PLX})*(?:[{_CH}:]|{_PLX}))?"
_UCHAR = r"\\u[0-9A-Fa-f]{4}|\\U[0-9A-Fa-f]{8}"
_ECHAR = r"\\[tbnrf\"'\\]"

_TOKEN = re.compile(
    "|".join(
        [
            r"(?P<ws>(?:[ \t\r\n]|#[^\r\n]*)+)",
            rf"(?P<iri><(?:[^\x00-\x20<>\"{{}}|^`\\]|{_UCHAR})*>)",
            rf"(?P<long>\"\"\"(?:(?:\"|\"\")?(?:[^\"\\]|{_ECHAR}|{_UCHAR}))*\"\"\"|'''(?:(?:'|'')?(?:[^'\\]|{_ECHAR}|{_UCHAR}))*''')",
            rf"(?P<str>\"(?:[^\"\\\n\r]|{_ECHAR}|{_UCHAR})*\"|'(?:[^'\\\n\r]|{_ECHAR}|{_UCHAR})*')",
            rf"(?P<bnode>_:[{_U}0-9](?:[{_CH}.]*[{_CH}])?)",
            r"(?P<lang>@[a-zA-Z]+(?:-[a-zA-Z0-9]+)*)",
            r"(?P<num>[+-]?(?:[0-9]+\.[0-9]*[eE][+-]?[0-9]+|\.[0-9]+[eE][+-]?[0-9]+|[0-9]+[eE][+-]?[0-9]+|[0-9]*\.[0-9]+|[0-9]+))",
            r"(?P<dt>\^\^)",
            r"(?P<punct>[.;,\[\]()])",
            rf"(?P<pname>{_PREFIX}:(?:{_LOCAL})?)",
            r"(?P<word>[A-Za-z]+)",
        ]
    )
)

_ESCAPES = {"t": "\t", "b": "\b", "n": "\n", "r": "\r", "f": "\f", '"': '"', "'": "'", "\\": "\\"}
_STRING_ESCAPE = re.compile(r"\\u([0-9A-Fa-f]{4})|\\U([0-9A-Fa-f]{8})|\\(.)", re.S)
_LOCAL_ESCAPE = re.compile(r"\\(.)")


def _unescape(text: str, iri: bool = False) -> str:
    def sub(m):
        if m.group(1) or m.group(2):
            return chr(int(m.group(1) or m.group(2), 16))
        if iri:
            raise RdfSyntaxError("string escape in an IRI")
        return _ESCAPES[m.group(3)]

    return _STRING_ESCAPE.sub(sub, text) if "\\" in text else text


def _tokens(text: str):
    pos, n = 0, len(text)
    out = []
    while pos < n:
        m = _TOKEN.match(text, pos)
        if not m or m.end() == pos:
            raise RdfSyntaxError(f"unexpected text at offset {pos}")
        kind = m.lastgroup
        if kind != "ws":
            out.append((kind, m.group()))
        pos = m.end()
    out.append(("eof", ""))
    return out


class _Parser:
    def __init__(self, text: str, base: str | None):
        self.toks = _tokens(text)
        self.i = 0
        self.base = base
        self.prefixes: dict[str, str] = {}
        self.triples: list[tuple] = []
        self.fresh = 0

    # -- token helpers
    def peek(self):
        return self.toks[self.i]

    def take(self):
        t = self.toks[self.i]
        self.i += 1
        return t

    def expect(self, value: str):
        kind, text = self.take()
        if text != value or kind not in ("punct", "dt"):
            raise RdfSyntaxError(f"expected {value!r}, got {text!r}")

    def new_bnode(self) -> tuple:
        self.fresh += 1
        return ("_:~" + str(self.fresh), "bnode")

    # -- terms
    def resolve(self, ref: str) -> str:
        if self.base is None or re.match(r"^[A-Za-z][A-Za-z0-9+.\-]*:", ref):
            return ref
        return urljoin(self.base, ref)

    def iri_token(self, kind: str, text: str) -> str:
        if kind == "iri":
            return self.resolve(_unescape(text[1:-1], iri=True))
        prefix, _, local = text.partition(":")
        if prefix not in self.prefixes:
            raise RdfSyntaxError(f"undeclared prefix {prefix!r}")
        return self.prefixes[prefix] + _LOCAL_ESCAPE.sub(r"\1", local)

    # -- grammar
    def document(self):
        while self.peek()[0] != "eof":
            self.statement()
        return self.triples

    def statement(self):
        kind, text = self.peek()
        low = text.lower()
        if kind == "lang" and text in ("@prefix", "@base"):
            self.take()
            self.directive(text[1:], sparql=False)
        elif kind == "word" and low in ("prefix", "base"):
            self.take()
            self.directive(low, sparql=True)
        else:
            self.triples_block()
            self.expect(".")

    def directive(self, name: str, sparql: bool):
        if name == "prefix":
            kind, text = self.take()
            if kind != "pname" or not text.endswith(":"):
                raise RdfSyntaxError("bad prefix declaration")
            k2, t2 = self.take()
            if k2 != "iri":
                raise RdfSyntaxError("prefix needs an IRI")
            self.prefixes[text[:-1]] = self.iri_token(k2, t2)
        else:
            k2, t2 = self.take()
            if k2 != "iri":
                raise RdfSyntaxError("base needs an IRI")
            self.base = self.iri_token(k2, t2)
        if not sparql:
            self.expect(".")

    def triples_block(self):
        kind, text = self.peek()
        if kind == "punct" and text == "[":
            subj = self.bnode_property_list()
            if self.peek()[1] != ".":
                self.predicate_object_list(subj)
            return
        subj = self.subject()
        self.predicate_object_list(subj)

    def subject(self) -> tuple:
        kind, text = self.take()
        if kind in ("iri", "pname"):
            return (self.iri_token(kind, text), "iri")
        if kind == "bnode":
            return (text, "bnode")
        if kind == "punct" and text == "(":
            return self.collection()
        raise RdfSyntaxError(f"bad subject {text!r}")

    def predicate_object_list(self, subj: tuple):
        while True:
            pred = self.verb()
            self.object_list(subj, pred)
            if self.peek()[1] != ";":
                return
            while self.peek()[1] == ";":
                self.take()
            if self.peek()[1] in (".", "]") or self.peek()[0] == "eof":
                return

    def verb(self) -> str:
        kind, text = self.take()
        if kind == "word" and text == "a":
            return V.RDF_TYPE
        if kind in ("iri", "pname"):
            return self.iri_token(kind, text)
        raise RdfSyntaxError(f"bad predicate {text!r}")

    def object_list(self, subj: tuple, pred: str):
        while True:
            self.emit(subj, pred, self.object())
            if self.peek()[1] != ",":
                return
            self.take()

    def emit(self, subj: tuple, pred: str, obj: tuple):
        value, kind = obj[0], obj[1]
        dt = obj[2] if kind == "literal" else ""
        lang = obj[3] if kind == "literal" else ""
        self.triples.append((subj[0], pred, value, kind, dt, lang))

    def object(self) -> tuple:
        kind, text = self.take()
        if kind in ("iri", "pname"):
            return (self.iri_token(kind, text), "iri")
        if kind == "bnode":
            return (text, "bnode")
        if kind == "punct" and text == "[":
            self.i -= 1
            return self.bnode_property_list()
        if kind == "punct" and text == "(":
            return self.collection()
        if kind in ("str", "long"):
            q = 3 if kind == "long" else 1
            lexical = _unescape(text[q:-q])
            nk, nt = self.peek()
            if nk == "lang":
                self.take()
                return (lexical, "literal", V.RDF_LANGSTRING, nt[1:])
            if nk == "dt":
                self.take()
                k2, t2 = self.take()
                if k2 not in ("iri", "pname"):
                    raise RdfSyntaxError("datatype must be an IRI")
                return (lexical, "literal", self.iri_token(k2, t2), "")
            return (lexical, "literal", V.XSD_STRING, "")
        if kind == "num":
            if "e" in text.lower():
                dt = V.XSD_DOUBLE
            elif "." in text:
                dt = V.XSD_DECIMAL
            else:
                dt = V.XSD_INTEGER
            return (text, "literal", dt, "")
        if kind == "word" and text in ("true", "false"):
            return (text, "literal", V.XSD_BOOLEAN, "")
        raise RdfSyntaxError(f"bad object {text!r}")

    def bnode_property_list(self) -> tuple:
        self.expect("[")
        node = self.new_bnode()
        if self.peek()[1] != "]":
            self.predicate_object_list(node)
        self.expect("]")
        return node

    def collection(self) -> tuple:
        items = []
        while self.peek()[1] != ")":
            if self.peek()[0] == "eof":
                raise RdfSyntaxError("unterminated collection")
            items.append(self.object())
        self.take()
        if not items:
            return (V.RDF + "nil", "iri")
        head = cur = self.new_bnode()
        for k, item in enumerate(items):
            self.emit(cur, V.RDF + "first", item)
            nxt = self.new_bnode() if k + 1 < len(items) else (V.RDF + "nil", "iri")
            self.emit(cur, V.RDF + "rest", nxt)
            cur = nxt
        return head


def parse_turtle(text: str, base: str | None = None) -> list[tuple]:
    """All triples of one Turtle document; raises :class:`RdfSyntaxError`."""
    return _Parser(text, base).document()
