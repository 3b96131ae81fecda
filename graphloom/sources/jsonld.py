"""JSON-LD documents -> raw triples, one document at a time.

Covers what catalogue uploads use of JSON-LD 1.1 expansion and RDF
conversion: inline contexts (prefixes, term definitions with ``@id``,
``@type`` coercion, ``@language``, list, language, index, id and type
containers), ``@base``, ``@vocab``, ``@graph``, nested, embedded and included
node objects, value objects, lists and sets, ``@reverse`` and ``@nest``.  A remote context is refused, since a
parallel job must not fetch from the network per document; the document is
then rejected whole, as is one that is not valid JSON.

Triples are ``(s, p, o, o_kind, o_datatype, o_lang)``; blank nodes are
``_:`` plus a document-local label, made document-unique by the caller.
"""

from __future__ import annotations

import json
import math
import re
from urllib.parse import urljoin

from graphloom import vocab as V
from graphloom.sources.turtle import RdfSyntaxError

_ABSOLUTE = re.compile(r"^[A-Za-z][A-Za-z0-9+.\-]*:")
_KEYWORDS = {
    "@base", "@container", "@context", "@direction", "@graph", "@id", "@import", "@included",
    "@index", "@json", "@language", "@list", "@nest", "@none", "@prefix", "@propagate",
    "@protected", "@reverse", "@set", "@type", "@value", "@version", "@vocab",
}


class _Context:
    __slots__ = ("base", "vocab", "language", "terms")

    def __init__(self, base):
        self.base = base
        self.vocab = None
        self.language = None
        self.terms: dict[str, dict] = {}

    def copy(self) -> "_Context":
        c = _Context(self.base)
        c.vocab, c.language, c.terms = self.vocab, self.language, dict(self.terms)
        return c


class _Converter:
    def __init__(self, base):
        self.triples: list[tuple] = []
        self.fresh = 0
        self.doc_base = base

    def bnode(self) -> str:
        self.fresh += 1
        return "_:~" + str(self.fresh)

    # -- contexts
    def process_context(self, active: _Context, local) -> _Context:
        result = active.copy()
        for ctx in local if isinstance(local, list) else [local]:
            if ctx is None:
                result = _Context(self.doc_base)
                continue
            if isinstance(ctx, str):
                raise RdfSyntaxError("remote contexts are not loaded")
            if not isinstance(ctx, dict):
                raise RdfSyntaxError("invalid context")
            if "@import" in ctx:
                raise RdfSyntaxError("remote contexts are not loaded")
            if "@base" in ctx:
                b = ctx["@base"]
                result.base = None if b is None else (b if _ABSOLUTE.match(b) or result.base is None else urljoin(result.base, b))
            if "@vocab" in ctx:
                v = ctx["@vocab"]
                result.vocab = None if v is None else self.expand_iri(result, v, vocab=True, doc_rel=True)
            if "@language" in ctx:
                lang = ctx["@language"]
                result.language = lang if isinstance(lang, str) else None
            pending = {k: v for k, v in ctx.items() if k not in _KEYWORDS}
            for term in pending:
                self.define(result, pending, term, set())
        return result

    def define(self, active: _Context, local: dict, term: str, busy: set):
        if term in busy:
            raise RdfSyntaxError("cyclic term definition")
        busy.add(term)
        value = local[term]
        if value is None:
            active.terms[term] = {"id": None}
            return
        if isinstance(value, str):
            value = {"@id": value}
        if not isinstance(value, dict):
            raise RdfSyntaxError("invalid term definition")
        d: dict = {}
        # A prefix used inside this definition may itself be defined in the same context.
        raw_id = value.get("@id", term if "@reverse" not in value else None)
        for ref in (raw_id, value.get("@type"), value.get("@reverse")):
            if isinstance(ref, str) and ":" in ref:
                pre = ref.split(":", 1)[0]
                if pre in local and pre != term and pre not in active.terms:
                    self.define(active, local, pre, busy)
        if "@reverse" in value:
            d["id"] = self.expand_iri(active, value["@reverse"], vocab=True)
            d["reverse"] = True
        elif raw_id is None:
            d["id"] = None
        elif raw_id == term and ":" not in term and active.vocab is None and "@id" not in value:
            raise RdfSyntaxError(f"term {term!r} has no IRI")
        else:
            d["id"] = self.expand_iri(active, raw_id, vocab=True)
        if "@type" in value:
            t = value["@type"]
            d["type"] = t if t in ("@id", "@vocab", "@json", "@none") else self.expand_iri(active, t, vocab=True)
        if "@language" in value:
            lang = value["@language"]
            d["language"] = lang if isinstance(lang, str) else False
        container = value.get("@container")
        if container is not None:
            d["container"] = container if isinstance(container, list) else [container]
        if "@index" in value:
            d["index"] = value["@index"]
        if "@context" in value:
            d["context"] = value["@context"]
        active.terms[term] = d

    def expand_iri(self, active: _Context, value, vocab: bool = False, doc_rel: bool = False):
        if value is None or not isinstance(value, str):
            return None
        if value in _KEYWORDS:
            return value
        if value.startswith("@"):
            return None
        if vocab and value in active.terms:
            return active.terms[value].get("id")
        if ":" in value:
            prefix, suffix = value.split(":", 1)
            if prefix == "_" or suffix.startswith("//"):
                return value
            if prefix in active.terms and active.terms[prefix].get("id"):
                return active.terms[prefix]["id"] + suffix
            if _ABSOLUTE.match(value):
                return value
        if vocab and active.vocab is not None:
            return active.vocab + value
        if doc_rel or not vocab:
            return urljoin(active.base, value) if active.base else value
        return None

    # -- nodes and values
    def node(self, active: _Context, obj: dict) -> str | None:
        """Emit the triples of a node object; return its subject."""
        if "@context" in obj:
            active = self.process_context(active, obj["@context"])
        if "@value" in obj:
            raise RdfSyntaxError("value object where a node was expected")
        raw_id = obj.get("@id")
        subject = None
        for key, val in obj.items():
            if self.expand_iri(active, key, vocab=True) == "@id":
                raw_id = val
        if raw_id is not None:
            if not isinstance(raw_id, str):
                raise RdfSyntaxError("@id must be a string")
            subject = raw_id if raw_id.startswith("_:") else self.expand_iri(active, raw_id)
        if subject is None:
            subject = self.bnode()
        self.properties(active, obj, subject)
        return subject

    def properties(self, active: _Context, obj: dict, subject: str):
        for key, val in obj.items():
            if key == "@context":
                continue
            exp = self.expand_iri(active, key, vocab=True)
            if exp is None:
                continue
            if exp == "@id":
                continue
            if exp == "@type":
                for t in val if isinstance(val, list) else [val]:
                    if not isinstance(t, str):
                        raise RdfSyntaxError("@type must be a string")
                    ti = t if t.startswith("_:") else self.expand_iri(active, t, vocab=True, doc_rel=True)
                    if ti:
                        self.emit(subject, V.RDF_TYPE, self.ref(ti))
                continue
            if exp == "@graph":
                for item in val if isinstance(val, list) else [val]:
                    if isinstance(item, dict):
                        self.node(active, item)
                continue
            if exp == "@included":
                for item in val if isinstance(val, list) else [val]:
                    if not isinstance(item, dict):
                        raise RdfSyntaxError("@included holds node objects")
                    self.node(active, item)
                continue
            if exp == "@reverse":
                if not isinstance(val, dict):
                    raise RdfSyntaxError("@reverse needs an object")
                for rk, rv in val.items():
                    rp = self.expand_iri(active, rk, vocab=True)
                    if rp and not rp.startswith("@"):
                        for item in rv if isinstance(rv, list) else [rv]:
                            if isinstance(item, dict):
                                self.emit(self.node(active, item), rp, self.ref(subject))
                continue
            if exp == "@nest":
                for item in val if isinstance(val, list) else [val]:
                    if isinstance(item, dict):
                        self.properties(active, item, subject)
                continue
            if exp.startswith("@"):
                continue
            if exp.startswith("_:"):
                continue
            term = active.terms.get(key, {})
            scoped = active
            if "context" in term:
                scoped = self.process_context(active, term["context"])
            containers = term.get("container", [])
            if isinstance(val, dict) and {"@index", "@id", "@type"} & set(containers):
                val = self.map_items(scoped, val, term)
            if term.get("reverse"):
                for item in val if isinstance(val, list) else [val]:
                    obj_term = self.value(scoped, item, term)
                    if obj_term is not None and obj_term[1] != "literal":
                        self.emit(obj_term[0], exp, self.ref(subject))
                continue
            if "@list" in containers and not (isinstance(val, dict) and "@list" in val):
                val = {"@list": val if isinstance(val, list) else [val]}
            if "@language" in containers and isinstance(val, dict):
                items = []
                for lang, texts in val.items():
                    for t in texts if isinstance(texts, list) else [texts]:
                        if isinstance(t, str):
                            items.append({"@value": t, "@language": lang} if lang != "@none" else t)
                val = items
            for item in _set_items(val):
                obj_term = self.value(scoped, item, term)
                if obj_term is not None:
                    self.emit(subject, exp, obj_term)

    def map_items(self, active: _Context, entries: dict, term: dict) -> list:
        """The values of an index, id or type map; ids, types and indexed properties go to their nodes."""
        containers = term["container"]
        items = []
        for key, values in entries.items():
            for item in _set_items(values):
                unnamed = self.expand_iri(active, key, vocab=True) == "@none"
                if "@type" in containers and isinstance(item, str):
                    item = {"@id": item}
                if not unnamed and isinstance(item, dict) and "@value" not in item:
                    if "@id" in containers:
                        item = {"@id": key, **item}
                    elif "@type" in containers:
                        item = {**item, "@type": [key, *_set_items(item.get("@type", []))]}
                    elif "index" in term:
                        item = {**item, term["index"]: [key, *_set_items(item.get(term["index"], []))]}
                items.append(item)
        return items

    def ref(self, value: str) -> tuple:
        return (value, "bnode" if value.startswith("_:") else "iri", "", "")

    def value(self, active: _Context, item, term: dict):
        coerce = term.get("type")
        if item is None:
            return None
        if isinstance(item, list):
            return self.rdf_list(active, item, term)
        if isinstance(item, dict):
            if "@list" in item:
                lst = item["@list"]
                return self.rdf_list(active, lst if isinstance(lst, list) else [lst], term)
            if "@set" in item:
                raise RdfSyntaxError("@set is only allowed as a property value")
            if "@value" in item:
                v = item["@value"]
                if v is None:
                    return None
                if "@language" in item:
                    if not isinstance(v, str):
                        raise RdfSyntaxError("a language-tagged value must be a string")
                    return (v, "literal", V.RDF_LANGSTRING, str(item["@language"]))
                dt = item.get("@type")
                dt = self.expand_iri(active, dt, vocab=True, doc_rel=True) if dt else None
                return self.native(v, dt)
            subject = self.node(active, item)
            return self.ref(subject)
        if isinstance(item, str):
            if coerce == "@id":
                return self.ref(item if item.startswith("_:") else self.expand_iri(active, item))
            if coerce == "@vocab":
                return self.ref(self.expand_iri(active, item, vocab=True, doc_rel=True))
            if coerce and coerce not in ("@none", "@json"):
                return (item, "literal", coerce, "")
            lang = term.get("language", active.language) if "language" in term else active.language
            if lang:
                return (item, "literal", V.RDF_LANGSTRING, lang)
            return (item, "literal", V.XSD_STRING, "")
        return self.native(item, coerce if coerce and not str(coerce).startswith("@") else None)

    def native(self, v, dt):
        if isinstance(v, bool):
            return ("true" if v else "false", "literal", dt or V.XSD_BOOLEAN, "")
        if isinstance(v, (int, float)):
            fractional = isinstance(v, float) and not float(v).is_integer()
            if fractional or dt == V.XSD_DOUBLE or abs(v) >= 1e21:
                return (_double(v), "literal", dt or V.XSD_DOUBLE, "")
            return (str(int(v)), "literal", dt or V.XSD_INTEGER, "")
        if isinstance(v, str):
            return (v, "literal", dt or V.XSD_STRING, "")
        raise RdfSyntaxError("invalid @value")

    def rdf_list(self, active, items, term):
        terms = []
        for it in items:
            t = self.value(active, it, term)
            if t is not None:
                terms.append(t)
        if not terms:
            return (V.RDF + "nil", "iri", "", "")
        head = self.bnode()
        cur = head
        for k, t in enumerate(terms):
            self.emit(cur, V.RDF + "first", t)
            nxt = self.bnode() if k + 1 < len(terms) else V.RDF + "nil"
            self.emit(cur, V.RDF + "rest", self.ref(nxt))
            cur = nxt
        return self.ref(head)

    def emit(self, s: str, p: str, o: tuple):
        if s is None or p is None or o is None or o[0] is None:
            return
        if o[1] == "iri" and not _ABSOLUTE.match(o[0]):
            return
        if not s.startswith("_:") and not _ABSOLUTE.match(s):
            return
        self.triples.append((s, p, o[0], o[1], o[2] if o[1] == "literal" else "", o[3] if o[1] == "literal" else ""))


def _set_items(value) -> list:
    """The members of a property's value: sets within sets are one set."""
    if isinstance(value, dict) and "@set" in value:
        value = value["@set"]
    if not isinstance(value, list):
        return [value]
    return [member for item in value for member in _set_items(item)]


def _double(v) -> str:
    """Canonical xsd:double text, as JSON-LD writes native numbers: ``1.5E0``."""
    f = float(v)
    if math.isnan(f) or math.isinf(f):
        raise RdfSyntaxError("non-finite number")
    mant, _, exp = ("%.15E" % f).partition("E")
    mant = mant.rstrip("0")
    if mant.endswith("."):
        mant += "0"
    return f"{mant}E{int(exp)}"


def parse_jsonld(text: str, base: str | None = None) -> list[tuple]:
    """All triples of one JSON-LD document; raises :class:`RdfSyntaxError`."""
    try:
        doc = json.loads(text)
    except ValueError as exc:
        raise RdfSyntaxError(f"not JSON: {exc}") from None
    conv = _Converter(base)
    active = _Context(base)
    items = doc if isinstance(doc, list) else [doc]
    for item in items:
        if not isinstance(item, dict):
            raise RdfSyntaxError("top level must be an object or an array of objects")
        ctx = active
        if "@context" in item:
            ctx = conv.process_context(active, item["@context"])
        keys = {conv.expand_iri(ctx, k, vocab=True) for k in item if k != "@context"}
        if keys <= {"@graph", "@id"} and "@graph" in keys and "@id" not in keys:
            graph = item[[k for k in item if conv.expand_iri(ctx, k, vocab=True) == "@graph"][0]]
            for node in graph if isinstance(graph, list) else [graph]:
                if isinstance(node, dict):
                    conv.node(ctx, node)
        else:
            body = {k: v for k, v in item.items() if k != "@context"}
            conv.node(ctx, body)
    return conv.triples
