"""Canonical graphs against a plain, sequential version of the standard's steps."""

import json
import os
import random
from collections import defaultdict
from glob import glob
from hashlib import sha256
from itertools import permutations

import pytest

import brute as B
from graphloom.operators import canonical
from graphloom.operators.canonical import TooAlike, canonical_lines, write_canonical
from graphloom.plans.graph import canonicalize_dump_graph
from graphloom.session import fresh_dir
from test_graph import _lines

COLUMNS = "s string, p string, o string, o_kind string, o_datatype string, o_lang string"
STRING = "http://www.w3.org/2001/XMLSchema#string"


def sha(text):
    return sha256(text.encode()).hexdigest()


def written(triple, name):
    s, p, o, kind, datatype, lang = triple
    if kind == "literal":
        for a, b in (("\\", "\\\\"), ('"', '\\"'), ("\n", "\\n"), ("\r", "\\r"), ("\t", "\\t"), ("\x7f", "\\u007F")):
            o = o.replace(a, b)
        o = f'"{o}"' + (f"@{lang}" if lang else "" if datatype == STRING else f"^^<{datatype}>")
    else:
        o = name(o) if kind == "bnode" else f"<{o}>"
    return f"{name(s) if s.startswith('_:') else f'<{s}>'} <{p}> {o} .\n"


def plain_canonical(triples):
    """All steps of the standard one after another, without shortcuts."""
    quads = defaultdict(list)
    for t in triples:
        for node in {t[0]} | ({t[2]} if t[3] == "bnode" else set()):
            if node.startswith("_:"):
                quads[node].append(t)
    first = {n: sha("".join(sorted(written(t, lambda x: "_:a" if x == n else "_:z") for t in ts))) for n, ts in quads.items()}
    labels = {}

    def issue(names, node, prefix):
        return names.setdefault(node, f"{prefix}{len(names)}")

    def around(node, names):
        related = defaultdict(list)
        for s, p, o, kind, *_ in quads[node]:
            for place, other in (("s", s), ("o", o if kind == "bnode" else "")):
                if other.startswith("_:") and other != node:
                    name = labels.get(other) or names.get(other)
                    related[sha(f"{place}<{p}>" + (f"_:{name}" if name else first[other]))].append(other)
        data = ""
        for key in sorted(related):
            options = []
            for order in permutations(related[key]):
                copy, path, later = dict(names), "", []
                for other in order:
                    if other not in labels and other not in copy:
                        later.append(other)
                    path += "_:" + (labels.get(other) or issue(copy, other, "b"))
                for other in later:
                    digest, copy = around(other, copy)
                    path += f"_:{copy[other]}<{digest}>"
                options.append((path, copy))
            path, names = min(options, key=lambda x: x[0])
            data += key + path
        return sha(data), names

    groups = defaultdict(list)
    for node, digest in first.items():
        groups[digest].append(node)
    for digest in sorted(groups):
        if len(groups[digest]) == 1:
            issue(labels, groups[digest][0], "c14n")
    for digest in sorted(groups):
        found = [around(n, {n: "b0"}) for n in groups[digest] if n not in labels]
        for _, names in sorted(found, key=lambda x: x[0]):
            for node in names:
                issue(labels, node, "c14n")
    return sorted(written(t, lambda x: "_:" + labels[x])[:-1] for t in triples)


def lines_of(spark, triples):
    rows = canonical_lines(spark.createDataFrame(sorted(triples), COLUMNS)).orderBy("line_no").collect()
    assert [r.line_no for r in rows] == list(range(1, len(rows) + 1))
    return [r.line for r in rows]


def link(s, p, o):
    return (s, f"http://x/{p}", o, "bnode" if o.startswith("_:") else "iri", "", "")


def renamed(triples, seed):
    names = {x for t in triples for x in (t[0], t[2]) if x.startswith("_:")}
    new = dict(zip(sorted(names), random.Random(seed).sample(range(1000), len(names))))
    return {(f"_:r{new[s]}" if s in new else s, p, f"_:r{new[o]}" if o in new else o, *rest) for s, p, o, *rest in triples}


def test_random_graphs_match_the_plain_version(spark):
    # Many small graphs side by side, so that most blank nodes need their surroundings.
    rng, triples = random.Random(3), set()
    for part in range(40):
        size = rng.randrange(1, 6)
        nodes = [f"_:n{part}x{i}" for i in range(size)]
        for _ in range(rng.randrange(1, 8)):
            triples.add(link(rng.choice([*nodes, "http://x/a"]), rng.choice("pq"), rng.choice(nodes)))
    want = plain_canonical(triples)
    assert lines_of(spark, triples) == want == lines_of(spark, renamed(triples, 1))


def test_lists_loops_and_twins(spark):
    triples = {link(f"_:{k}{i}", "rest", f"_:{k}{i + 1}") for k in "ab" for i in range(60)}
    triples |= {link(f"_:hub{k}", "part", f"_:leaf{k}x{i}") for k in range(2) for i in range(30)}
    triples |= {link(f"_:ring{i}", "next", f"_:ring{(i + 1) % 7}") for i in range(7)} | {link("_:self", "next", "_:self")}
    found = lines_of(spark, triples)
    assert len(found) == len(triples) and found == lines_of(spark, renamed_many(triples))


def renamed_many(triples):
    def new(x):
        return "_:" + sha(x) if x.startswith("_:") else x

    return {(new(s), p, new(o), *rest) for s, p, o, *rest in triples}


def test_text_escapes_and_an_empty_graph(spark):
    value = 'é "q" \\ \n\r\t\x7f 😀'
    triples = {("http://x/s", "http://x/p", value, "literal", STRING, ""), ("http://x/s", "http://x/p", "a", "literal", "http://x/t", "")}
    assert lines_of(spark, triples) == plain_canonical(triples)
    assert canonical_lines(spark.createDataFrame([], COLUMNS)).isEmpty()


def test_endless_comparisons_fail(spark):
    cube = {link(f"_:{g}{i}", "near", f"_:{g}{i ^ (1 << b)}") for g in "ab" for i in range(32) for b in range(5)}
    with pytest.raises(Exception, match=TooAlike.__name__):
        canonical_lines(spark.createDataFrame(sorted(cube), COLUMNS), most_steps=1000).collect()


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_dump_matches_the_plain_version(spark, data_root, name):
    want = plain_canonical(B.scan(_lines(f"{data_root}/{name}"))[0])
    rows = canonicalize_dump_graph(spark, f"{data_root}/{name}").orderBy("line_no").collect()
    assert [tuple(r) for r in rows] == list(enumerate(want, 1))


def test_written_graph_and_its_hash(spark, scratch):
    triples = {link("_:a", "p", f"http://x/{i}") for i in range(50)}
    lines = canonical_lines(spark.createDataFrame(sorted(triples), COLUMNS))
    assert write_canonical(lines, scratch + "/out").count() == 50
    text = "".join(open(f, encoding="utf-8").read() for f in sorted(glob(scratch + "/out/graph/part-*")))
    assert text == "".join(line + "\n" for line in plain_canonical(triples))
    summary = "".join(open(f).read() for f in glob(scratch + "/out/summary/part-*"))
    assert json.loads(summary) == {"sha256": sha(text)}


def test_the_hash_reads_packed_blocks_in_order(spark, scratch, monkeypatch):
    monkeypatch.setattr(canonical, "BLOCK_LINES", 7)
    numbered = [(n, f"line {n} ü") for n in range(1, 101)]
    lines = spark.createDataFrame(numbered, "line_no long, line string").repartition(5)
    write_canonical(lines, f"{scratch}/packed")
    [summary] = [json.loads(line) for f in glob(f"{scratch}/packed/summary/*.json") for line in open(f)]
    assert summary == {"sha256": sha("".join(f"{line}\n" for _, line in numbered))}
    blocks = glob(f"{os.path.dirname(fresh_dir(spark, 'x'))}/packed-lines-*")
    assert 15 in [spark.read.parquet(b).count() for b in blocks]
