"""RDF/XML documents -> raw triples, one document at a time.

Follows the RDF/XML grammar: node elements (``rdf:Description`` or typed),
``rdf:about`` / ``rdf:ID`` / ``rdf:nodeID`` subjects, property attributes,
property elements with ``rdf:resource``, ``rdf:nodeID``, ``rdf:datatype``,
nested node elements, ``rdf:parseType`` ``Resource``, ``Literal`` and
``Collection``, ``rdf:li`` numbering, statements named by ``rdf:ID``, and
``xml:base`` and ``xml:lang`` scoping.  Documents with a DOCTYPE are refused (no external entities are
ever fetched), and so is anything that is not well-formed XML.

Triples are ``(s, p, o, o_kind, o_datatype, o_lang)``; blank nodes are
``_:`` plus a document-local label, made document-unique by the caller.
"""

from __future__ import annotations

import re
import xml.etree.ElementTree as ET
from urllib.parse import urljoin

from graphloom import vocab as V
from graphloom.sources.turtle import RdfSyntaxError

_XML = "{http://www.w3.org/XML/1998/namespace}"
_R = "{" + V.RDF + "}"
_SYNTAX_ATTRS = {_R + n for n in ("about", "ID", "nodeID", "resource", "datatype", "parseType", "bagID", "aboutEach", "aboutEachPrefix")}
_ABSOLUTE = re.compile(r"^[A-Za-z][A-Za-z0-9+.\-]*:")


def _iri(tag: str) -> str:
    if not tag.startswith("{"):
        raise RdfSyntaxError(f"element {tag!r} has no namespace")
    ns, local = tag[1:].split("}", 1)
    return ns + local


class _Converter:
    def __init__(self, base):
        self.triples: list[tuple] = []
        self.fresh = 0
        self.doc_base = base
        self.ids: set[str] = set()

    def bnode(self) -> str:
        self.fresh += 1
        return "_:~" + str(self.fresh)

    def resolve(self, base, ref: str) -> str:
        if _ABSOLUTE.match(ref) or not base:
            return ref
        return urljoin(base, ref)

    def named(self, base, ident: str) -> str:
        """The IRI that an ``rdf:ID`` gives; a document may give it once."""
        iri = self.resolve(base, "#" + ident)
        if iri in self.ids:
            raise RdfSyntaxError(f"rdf:ID {ident!r} is given twice")
        self.ids.add(iri)
        return iri

    def scope(self, el, base, lang):
        b = el.get(_XML + "base")
        if b is not None:
            base = self.resolve(base, b)
        lg = el.get(_XML + "lang")
        if lg is not None:
            lang = lg
        return base, lang

    def emit(self, s, p, o, kind, dt="", lang=""):
        self.triples.append((s, p, o, kind, dt if kind == "literal" else "", lang if kind == "literal" else ""))

    def literal(self, text, dt, lang) -> tuple:
        if dt:
            return (text, "literal", dt, "")
        return (text, "literal", V.RDF_LANGSTRING, lang) if lang else (text, "literal", V.XSD_STRING, "")

    def node_element(self, el, base, lang) -> tuple[str, str]:
        base, lang = self.scope(el, base, lang)
        about, ident, node_id = el.get(_R + "about"), el.get(_R + "ID"), el.get(_R + "nodeID")
        if sum(x is not None for x in (about, ident, node_id)) > 1:
            raise RdfSyntaxError("a node has more than one identifier")
        if about is not None:
            subj, kind = self.resolve(base, about), "iri"
        elif ident is not None:
            subj, kind = self.named(base, ident), "iri"
        elif node_id is not None:
            subj, kind = "_:" + node_id, "bnode"
        else:
            subj, kind = self.bnode(), "bnode"
        if el.tag != _R + "Description":
            self.emit(subj, V.RDF_TYPE, _iri(el.tag), "iri")
        self.property_attributes(el, subj, base, lang)
        li = 0
        for child in el:
            if child.tag == _R + "li":
                li += 1
                pred = V.RDF + "_" + str(li)
            else:
                pred = _iri(child.tag)
            self.property_element(child, subj, pred, base, lang)
        return subj, kind

    def property_attributes(self, el, subj, base, lang):
        for name, value in el.attrib.items():
            if name in _SYNTAX_ATTRS or name.startswith(_XML) or not name.startswith("{"):
                continue
            pred = _iri(name)
            if pred == V.RDF_TYPE:
                self.emit(subj, pred, self.resolve(base, value), "iri")
            else:
                self.emit(subj, pred, *self.literal(value, "", lang))

    def property_element(self, el, subj, pred, base, lang):
        base, lang = self.scope(el, base, lang)
        value = self.property_value(el, base, lang)
        self.emit(subj, pred, *value)
        if el.get(_R + "ID") is not None:
            statement = self.named(base, el.get(_R + "ID"))
            self.emit(statement, V.RDF_TYPE, V.RDF + "Statement", "iri")
            self.emit(statement, V.RDF + "subject", subj, "bnode" if subj.startswith("_:") else "iri")
            self.emit(statement, V.RDF + "predicate", pred, "iri")
            self.emit(statement, V.RDF + "object", *value)

    def property_value(self, el, base, lang) -> tuple:
        """The object that a property element states: value, kind, and a literal's datatype and language."""
        parse_type = el.get(_R + "parseType")
        children = list(el)
        if parse_type == "Resource":
            node = self.bnode()
            li = 0
            for child in children:
                if child.tag == _R + "li":
                    li += 1
                    p2 = V.RDF + "_" + str(li)
                else:
                    p2 = _iri(child.tag)
                self.property_element(child, node, p2, base, lang)
            return node, "bnode"
        if parse_type == "Literal":
            inner = (el.text or "") + "".join(ET.tostring(c, encoding="unicode") for c in children)
            return inner, "literal", V.RDF + "XMLLiteral", ""
        if parse_type == "Collection":
            items = [self.node_element(c, base, lang) for c in children]
            if not items:
                return V.RDF + "nil", "iri"
            cells = [self.bnode() for _ in items]
            for k, (value, kind) in enumerate(items):
                self.emit(cells[k], V.RDF + "first", value, kind)
                if k + 1 < len(cells):
                    self.emit(cells[k], V.RDF + "rest", cells[k + 1], "bnode")
                else:
                    self.emit(cells[k], V.RDF + "rest", V.RDF + "nil", "iri")
            return cells[0], "bnode"
        if parse_type is not None:
            inner = (el.text or "") + "".join(ET.tostring(c, encoding="unicode") for c in children)
            return inner, "literal", V.RDF + "XMLLiteral", ""
        if children:
            if len(children) != 1 or (el.text or "").strip():
                raise RdfSyntaxError("a property element holds one node element")
            return self.node_element(children[0], base, lang)
        resource, node_id = el.get(_R + "resource"), el.get(_R + "nodeID")
        others = [n for n in el.attrib if n not in _SYNTAX_ATTRS and not n.startswith(_XML) and n.startswith("{")]
        if resource is not None or node_id is not None or others:
            if resource is not None and node_id is not None:
                raise RdfSyntaxError("rdf:resource and rdf:nodeID together")
            if resource is not None:
                obj, kind = self.resolve(base, resource), "iri"
            elif node_id is not None:
                obj, kind = "_:" + node_id, "bnode"
            else:
                obj, kind = self.bnode(), "bnode"
            self.property_attributes(el, obj, base, lang)
            return obj, kind
        dt = el.get(_R + "datatype")
        return self.literal(el.text or "", self.resolve(base, dt) if dt else "", lang)


def parse_rdfxml(text: str, base: str | None = None) -> list[tuple]:
    """All triples of one RDF/XML document; raises :class:`RdfSyntaxError`."""
    if "<!DOCTYPE" in text or "<!ENTITY" in text:
        raise RdfSyntaxError("DOCTYPE and entity declarations are refused")
    try:
        root = ET.fromstring(text)
    except ET.ParseError as exc:
        raise RdfSyntaxError(f"not well-formed XML: {exc}") from None
    conv = _Converter(base)
    b, lang = conv.scope(root, base, "")
    if root.tag == _R + "RDF":
        for child in root:
            conv.node_element(child, b, lang)
    else:
        conv.node_element(root, base, "")
    return conv.triples
