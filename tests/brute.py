"""Slow, obviously-correct Python versions of graph jobs, to test the Spark ones against.

They read small tables whole into memory, which only a test may do.
"""

from __future__ import annotations

import hashlib

XSD = "http://www.w3.org/2001/XMLSchema#"
RDF = "http://www.w3.org/1999/02/22-rdf-syntax-ns#"
RDFS = "http://www.w3.org/2000/01/rdf-schema#"
DCAT = "http://www.w3.org/ns/dcat#"
DCT = "http://purl.org/dc/terms/"
FOAF = "http://xmlns.com/foaf/0.1/"
VCARD = "http://www.w3.org/2006/vcard/ns#"

_ESC = {"t": "\t", "b": "\b", "n": "\n", "r": "\r", "f": "\f", '"': '"', "'": "'", "\\": "\\"}
_BAD_IRI = set('<>"{}|^`\\') | {chr(i) for i in range(0x21)}


class Bad(Exception):
    pass


def bnode(doc, label):
    return "_:b" + hashlib.sha256(f"{doc}\u0001{label}".encode()).hexdigest()[:32]


def _uchar(text, i):
    n = 4 if text[i + 1] == "u" else 8
    hexd = text[i + 2:i + 2 + n]
    if len(hexd) != n or any(c not in "0123456789abcdefABCDEF" for c in hexd):
        raise Bad("uchar")
    return chr(int(hexd, 16)), i + 2 + n


def _iri(text, i):
    out = []
    i += 1
    while True:
        if i >= len(text):
            raise Bad("iri")
        c = text[i]
        if c == ">":
            return "".join(out), i + 1
        if c == "\\":
            if i + 1 < len(text) and text[i + 1] in "uU":
                ch, i = _uchar(text, i)
                out.append(ch)
                continue
            raise Bad("iri escape")
        if c in _BAD_IRI:
            raise Bad("iri char")
        out.append(c)
        i += 1


def _label(text, i):
    i += 2
    j = i
    while j < len(text) and (text[j].isalnum() or text[j] in "_-.·" or ord(text[j]) > 0x7f):
        j += 1
    lab = text[i:j]
    while lab.endswith("."):
        lab = lab[:-1]
        j -= 1
    if not lab or lab[0] in "-.":
        raise Bad("label")
    return lab, j


def _string(text, i):
    out = []
    i += 1
    while True:
        if i >= len(text):
            raise Bad("string")
        c = text[i]
        if c == '"':
            return "".join(out), i + 1
        if c in "\n\r":
            raise Bad("newline")
        if c == "\\":
            if i + 1 >= len(text):
                raise Bad("escape")
            e = text[i + 1]
            if e in "uU":
                ch, i = _uchar(text, i)
                out.append(ch)
                continue
            if e not in _ESC:
                raise Bad("escape")
            out.append(_ESC[e])
            i += 2
            continue
        out.append(c)
        i += 1


def _ws(text, i):
    while i < len(text) and text[i] in " \t":
        i += 1
    return i


def parse_line(doc, line):
    """None for a skipped line, a 6-tuple triple, or raises Bad."""
    stripped = line.strip(" \t\r\n\f\x0b")
    if stripped == "" or stripped.startswith("#"):
        return None
    i = _ws(line, 0)
    if line.startswith("<", i):
        s, i = _iri(line, i)
    elif line.startswith("_:", i):
        lab, i = _label(line, i)
        s = bnode(doc, lab)
    else:
        raise Bad("subject")
    i = _ws(line, i)
    if not line.startswith("<", i):
        raise Bad("predicate")
    p, i = _iri(line, i)
    i = _ws(line, i)
    if line.startswith("<", i):
        o, i = _iri(line, i)
        kind, dt, lang = "iri", "", ""
    elif line.startswith("_:", i):
        lab, i = _label(line, i)
        o, kind, dt, lang = bnode(doc, lab), "bnode", "", ""
    elif line.startswith('"', i):
        o, i = _string(line, i)
        kind, dt, lang = "literal", XSD + "string", ""
        if line.startswith("@", i):
            j = i + 1
            while j < len(line) and (line[j].isascii() and (line[j].isalnum() or line[j] == "-")):
                j += 1
            lang = line[i + 1:j]
            if not lang or not lang[0].isalpha():
                raise Bad("lang")
            dt, i = RDF + "langString", j
        elif line.startswith("^^", i):
            if not line.startswith("<", i + 2):
                raise Bad("datatype")
            dt, i = _iri(line, i + 2)
    else:
        raise Bad("object")
    i = _ws(line, i)
    if not line.startswith(".", i):
        raise Bad("dot")
    i = _ws(line, i + 1)
    if i < len(line) and line[i] != "#":
        raise Bad("trailing")
    return (s, p, o, kind, dt, lang)


def scan(rows):
    """(triples set, rejected (file, line_no, line) list) of (file, line_no, line) rows."""
    triples, rejects = set(), []
    for f, n, line in rows:
        try:
            t = parse_line(f, line)
        except Bad:
            rejects.append((f, n, line))
            continue
        if t is not None:
            triples.add(t)
    return triples, rejects


def typed(triples, cls):
    return {t[0] for t in triples if t[1] == RDF + "type" and t[2] == cls}


def ingest_solutions(triples):
    ds = typed(triples, DCAT + "Dataset")
    out = []
    by = {}
    for t in triples:
        by.setdefault((t[0], t[1]), []).append(t[2])
    for d in ds:
        for name in by.get((d, DCT + "title"), []):
            for desc in by.get((d, DCT + "description"), [None]):
                for hp in by.get((d, FOAF + "homepage"), [None]):
                    mails = [e for c in by.get((d, DCAT + "contactPoint"), [])
                             for e in by.get((c, VCARD + "hasEmail"), [])]
                    for e in mails or [None]:
                        out.append((d, name, desc, hp, e))
    return out


def ingest_rows(solutions):
    """(name, description, website, contactEmail) rows, ids left out."""
    rows = []
    for d, name, desc, hp, e in solutions:
        name = name.strip()
        if not name:
            continue
        desc = (desc or "").strip() or None
        hp = (hp or "").strip() or None
        e = (e or "").strip() or None
        if e is not None and e.startswith("mailto:"):
            e = e[len("mailto:"):]
        rows.append((name, desc, hp, e))
    return rows


def closure(edges):
    """(a, b, depth) with the fewest edges, for the pairs reachable by one or more edges."""
    nxt = {}
    for a, b in edges:
        nxt.setdefault(a, set()).add(b)
    out = {}
    for start in list(nxt):
        frontier, depth, seen = {start}, 0, set()
        while frontier:
            depth += 1
            new = set()
            for x in frontier:
                for y in nxt.get(x, ()):
                    if y not in seen:
                        seen.add(y)
                        out[(start, y)] = depth
                        new.add(y)
            frontier = new
    return out
