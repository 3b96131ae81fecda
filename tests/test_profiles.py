"""General shapes, property paths and typed literals against plain Python versions."""

import random

import pytest
from pyspark.sql import functions as F

import brute as B
from graphloom.functions import literals as L
from graphloom.operators.closure import transitive_closure
from graphloom.operators.paths import Path, path_pairs
from graphloom.operators.profiles import Rule, Target, shape_levels, validate_shapes
from graphloom.plans import profiles
from oracle import assert_same
from test_graph import _lines

TRIPLES = "s string, p string, o string, o_kind string, o_datatype string, o_lang string"
INT, STR, TAGGED = B.XSD + "integer", B.XSD + "string", B.RDF + "langString"
TYPE = B.RDF + "type"


def term(s):
    return (s, "bnode" if s.startswith("_:") else "iri", "", "")


def small_graph(seed, nodes=40):
    """A made-up graph of nodes that link to each other and carry labels and numbers."""
    rng = random.Random(seed)
    names = [f"urn:n{i}" if i % 4 else f"_:n{i}" for i in range(nodes)]
    rows = set()
    for s in names:
        if rng.random() < 0.8:
            rows.add((s, TYPE, rng.choice(["urn:A", "urn:B"]), "iri", "", ""))
        for _ in range(rng.randrange(4)):
            rows.add((s, "urn:link", *term(rng.choice(names))))
        for p in ("urn:label", "urn:note"):
            for _ in range(rng.randrange(3)):
                tag = rng.choice(["", "en", "EN", "de-AT"])
                rows.add((s, p, rng.choice(["x", "yy", "zzz"]), "literal", TAGGED if tag else STR, tag))
        for p in ("urn:low", "urn:high"):
            for _ in range(rng.randrange(3)):
                rows.add((s, p, str(rng.choice([2, 9, 10, 33])), "literal", rng.choice([INT, INT, INT, STR]), ""))
    return rows


RULES = [
    Rule("Numbered", "MinCount", "urn:low", number=1),
    Rule("Numbered", "Datatype", "urn:low", text=INT),
    Rule("Named", "MaxCount", "urn:label", number=1),
    Rule("Named", "MinLength", "urn:label", number=2),
    Rule("IsA", "Class", text="urn:A"),
    Rule("English", "LanguageIn", members=("en",)),
    Rule("NotBoth", "Not", members=("Numbered",)),
    Rule("Linked", "QualifiedMinCount", "urn:link", number=1, members=("IsA",)),
    Rule("Linked", "QualifiedMaxCount", "urn:link", number=1, members=("IsA", "Numbered")),
    Rule("Any", "Or", members=("Numbered", "Named", "Linked")),
    Rule("One", "Xone", members=("Numbered", "Named", "NotBoth")),
    Rule("Top", "And", members=("Any", "One")),
    Rule("Top", "Node", "urn:link", members=("Any",)),
    Rule("Top", "Not", "urn:label", members=("English",)),
    Rule("Top", "Closed", members=(TYPE, "urn:link", "urn:label", "urn:low")),
    Rule("Top", "UniqueLang", "urn:label"),
    Rule("Top", "Disjoint", "urn:label", text="urn:note"),
    Rule("Top", "Equals", "urn:label", text="urn:note"),
    Rule("Top", "LessThan", "urn:low", text="urn:high"),
    Rule("Top", "LessThanOrEquals", "urn:low", text="urn:high"),
    Rule("Top", "In", "urn:label", members=("x", "yy")),
    Rule("Top", "Pattern", "urn:label", text="^x|z$"),
    Rule("Top", "NodeKind", "urn:link", text="IRI"),
    Rule("Top", "HasValue", "urn:label", text="yy"),
    Rule("Top", "MaxLength", "urn:label", number=2),
    Rule("Top", "MinCount", Path("urn:link") / ~Path("urn:link"), number=3),
]
TARGETS = [Target("Top", "class", "urn:A"), Target("Any", "subjects_of", "urn:low"), Target("Named", "objects_of", "urn:link"),
           Target("One", "node", "urn:n1"), Target("One", "node", "urn:absent")]


class Plain:
    """Checks one node at a time."""

    def __init__(self, rows, rules):
        self.rows, self.rules = rows, rules

    def values(self, node, path):
        if path is None:
            return {node}
        if isinstance(path, Path):
            ends = self.values(node, "urn:link")
            return {term(s) for s, p, *o in self.rows if p == "urn:link" and tuple(o) in ends}
        return {tuple(o) for s, p, *o in self.rows if p == path and term(s) == node}

    def meets(self, shape, node):
        return not any(True for r in self.rules if r.shape == shape for _ in self.failures(r, node))

    @staticmethod
    def before(a, b, or_equal):
        if a[1] != "literal" or b[1] != "literal" or a[2] != b[2] or a[2] == TAGGED:
            return False
        x, y = (int(a[0]), int(b[0])) if a[2] == INT else (a[0], b[0])
        return x < y or or_equal and x == y

    def failures(self, r, node):
        """(path, value) of everything that fails."""
        values = self.values(node, r.path)
        if r.component == "Closed":
            yield from ((p, tuple(o)) for s, p, *o in self.rows if term(s) == node and p not in r.members)
            return
        path = None if r.path is None else str(r.path)
        results = {v: [self.meets(m, v) for m in r.members] for v in values} if r.members and r.component not in ("In", "LanguageIn") else {}
        good = sum(all(x) for x in results.values())
        tags = [v[3].lower() for v in values if v[3]]
        other = self.values(node, r.text) if r.component in ("Equals", "Disjoint", "LessThan", "LessThanOrEquals") else set()
        whole = {
            "MinCount": lambda: len(values) < r.number,
            "MaxCount": lambda: len(values) > r.number,
            "QualifiedMinCount": lambda: good < r.number,
            "QualifiedMaxCount": lambda: good > r.number,
            "HasValue": lambda: r.text not in {v[0] for v in values},
        }
        each = {
            "Datatype": lambda v: v[1] == "literal" and v[2] == r.text,
            "NodeKind": lambda v: v[1] == "iri",
            "Pattern": lambda v: v[0].startswith("x") or v[0].endswith("z"),
            "MinLength": lambda v: v[1] != "bnode" and len(v[0]) >= r.number,
            "MaxLength": lambda v: v[1] != "bnode" and len(v[0]) <= r.number,
            "In": lambda v: v[0] in r.members,
            "LanguageIn": lambda v: any(v[3].lower() == m or v[3].lower().startswith(m + "-") for m in r.members),
            "Class": lambda v: any(p == TYPE and o[0] == r.text and term(s) == v for s, p, *o in self.rows),
            "And": lambda v: all(results[v]),
            "Node": lambda v: all(results[v]),
            "Or": lambda v: any(results[v]),
            "Xone": lambda v: sum(results[v]) == 1,
            "Not": lambda v: not any(results[v]),
            "Disjoint": lambda v: v not in other,
            "Equals": lambda v: v in other,
            "LessThan": lambda v: all(self.before(v, o, False) for o in other),
            "LessThanOrEquals": lambda v: all(self.before(v, o, True) for o in other),
        }
        if r.component in whole:
            if whole[r.component]():
                yield path, None
        elif r.component == "UniqueLang":
            yield from ((path, None) for t in set(tags) if tags.count(t) > 1)
        else:
            yield from ((path, v) for v in values if not each[r.component](v))
            if r.component == "Equals":
                yield from ((path, v) for v in other - values)


@pytest.mark.parametrize("seed", [1, 2])
def test_shapes_equal_a_check_of_each_node(spark, seed):
    rows = small_graph(seed)
    plain = Plain(rows, RULES)
    nodes = {
        "Top": {term(s) for s, p, o, *_ in rows if p == TYPE and o == "urn:A"},
        "Any": {term(s) for s, p, *_ in rows if p == "urn:low"},
        "Named": {tuple(o) for _, p, *o in rows if p == "urn:link"},
        "One": {term("urn:n1"), term("urn:absent")},
    }
    want = {(r.shape, n, r.component, *f) for r in RULES for n in nodes.get(r.shape, ()) for f in plain.failures(r, n)}
    found = validate_shapes(spark.createDataFrame(list(rows), TRIPLES), RULES, TARGETS).collect()
    got = {(r.shape, tuple(r.focus), r.component, r.path, r.value and tuple(r.value)) for r in found}
    assert len({r[2] for r in want}) >= 15
    assert got == want and len(found) == len(got)


def test_shapes_must_exist_and_not_refer_in_a_cycle():
    with pytest.raises(ValueError, match="cycle"):
        shape_levels([Rule("a", "Not", members=("b",)), Rule("b", "Not", members=("a",))])
    with pytest.raises(ValueError, match="no rules"):
        shape_levels([Rule("a", "Not", members=("b",))])


def test_paths_equal_steps_through_a_dictionary(spark):
    rows = small_graph(3)
    graph = spark.createDataFrame(list(rows), TRIPLES)
    link = {(term(s), tuple(o)) for s, p, *o in rows if p == "urn:link"}
    kind = {(term(s), tuple(o)) for s, p, *o in rows if p == TYPE}
    back = {(b, a) for a, b in link}
    far = {(a, b) for a, b in B.closure(link)}
    nodes = {x for s, _, *o in rows for x in (term(s), tuple(o))}
    a, t = Path("urn:link"), Path(TYPE)

    def then(x, y):
        return {(a, d) for a, b in x for c, d in y if b == c}

    for path, want in {
        ~a: back,
        ~a / t: then(back, kind),
        ~t / a.plus(): then({(b, a) for a, b in kind}, far),
        a.star() / t: then(far | {(n, n) for n in nodes}, kind),
        (a | ~t).maybe(): link | {(b, a) for a, b in kind} | {(n, n) for n in nodes},
    }.items():
        got = [(tuple(r.a), tuple(r.b)) for r in path_pairs(graph, path).collect()]
        assert len(got) == len(set(got)) and set(got) == want, str(path)


def test_a_long_chain_is_closed_in_few_rounds(spark, monkeypatch):
    rounds = []
    kept = type(spark.range(1)).isEmpty
    monkeypatch.setattr(type(spark.range(1)), "isEmpty", lambda self: rounds.append(1) or kept(self))
    edges = spark.range(1000).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    closed = transitive_closure(edges)
    total, deepest, wrong = closed.agg(F.count("*"), F.max("depth"), F.count_if(F.col("ancestor") - F.col("src") != F.col("depth"))).first()
    assert (total, deepest, wrong) == (1000 * 1001 // 2, 1000, 0)
    assert len(rounds) <= 11


def test_typed_values(spark):
    values = {
        "ten": ("10", INT), "nine": ("9.0", B.XSD + "decimal"), "text": ("10", STR), "bad": ("ten", INT), "inf": ("INF", B.XSD + "double"),
        "early": ("2024-01-01T00:30:00+01:00", B.XSD + "dateTime"), "late": ("2023-12-31T23:45:00Z", B.XSD + "dateTime"), "zero": ("0", INT),
        "yes": ("1", B.XSD + "boolean"), "true": ("true", B.XSD + "boolean"), "hex": ("0a", B.XSD + "hexBinary"),
    }
    row = spark.range(1).select(*[L.typed_value(F.lit(t), F.lit("literal"), F.lit(d), F.lit("")).alias(n) for n, (t, d) in values.items()])
    c = F.col
    got = row.select(
        L.less(c("nine"), c("ten")), L.less(c("text"), c("ten")), L.less(c("early"), c("late")), L.less(c("ten"), c("inf")),
        c("bad").isNull(), L.equal(c("yes"), c("true")), L.equal(c("text"), c("ten")), L.quotient(c("nine"), c("ten")), L.quotient(c("ten"), c("zero")),
        L.one_of(c("ten"), numbers=(10,)), L.one_of(c("text"), texts=("10",)), L.matches(c("text"), "^1"), L.matches(c("ten"), "^1"),
        L.less(c("bad"), c("ten")) | L.less(c("nine"), c("ten")), L.less(c("hex"), c("hex")),
    ).first()
    assert tuple(got) == (True, None, True, True, True, True, False, 0.9, None, True, True, True, None, True, None)


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_sample_studies_match_sql(spark, data_root, name):
    folder = f"{data_root}/{name}"
    assert_same(profiles.find_sample_studies(spark, folder), folder, profiles.SAMPLE_STUDIES_SQL)


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_profile_report_matches_a_check_of_each_node(spark, data_root, name):
    folder = f"{data_root}/{name}"
    rows = {tuple(r) for r in profiles.dump_graph(spark, folder).collect()} | {
        tuple(r) for r in profiles.rdfs_closure(profiles.dump_graph(spark, folder)).collect()
    }
    by = {}
    for s, p, *o in rows:
        by.setdefault((s, p), set()).add(tuple(o))
    used = {}
    for s, p, *o in rows:
        used.setdefault(s, set()).add((p, o[0]))
    title, description, contact, mail = B.DCT + "title", B.DCT + "description", B.DCAT + "contactPoint", B.VCARD + "hasEmail"

    def good(node):
        found = by.get((node, mail), set())
        return len(found) == 1 and next(iter(found))[1] == "iri"

    want = set()
    contacts = {o[0] for s, p, *o in rows if p == contact}
    for d in B.typed(rows, B.DCAT + "Dataset"):
        titles, texts = by.get((d, title), set()), by.get((d, description), set())
        tags = [t[3].lower() for t in titles if t[3]]
        allowed = {TYPE, title, description, B.DCT + "identifier", B.FOAF + "homepage", contact}
        want |= {(d, "Closed", p, o) for p, o in used[d] if p not in allowed}
        want |= {(d, "Disjoint", title, t[0]) for t in titles & texts}
        checks = {
            "Or": texts or any(good(c[0]) for c in by.get((d, contact), ())),
            "Xone": 0 < len(tags) == len(titles) or titles and not tags,
            "Not": d not in B.typed(rows, B.DCAT + "Catalog"),
            "QualifiedMaxCount": len(titles) - len(tags) <= 1,
            "UniqueLang": len(tags) == len(set(tags)),
        }
        want |= {(d, c, None, None) for c, ok in checks.items() if not ok}
    want |= {(c, "Node", None, None) for c in contacts if not good(c)}
    want |= {(s, "Class", None, None) for s, p, *_ in rows if p == B.FOAF + "homepage" and s not in B.typed(rows, B.DCAT + "Dataset")}
    got = [tuple(r) for r in profiles.validate_profile_shapes(spark, folder).collect()]
    assert set(got) == want and len(got) == len(want)


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_contact_dataset_classes(spark, data_root, name):
    folder = f"{data_root}/{name}"
    rows, _ = B.scan(_lines(folder))
    up = {(a, b) for a, b in B.closure({(s, o) for s, p, o, k, *_ in rows if p == B.RDFS + "subClassOf"})}
    kinds = {(s, o) for s, p, o, *_ in rows if p == TYPE}
    kinds |= {(s, b) for s, o in kinds for a, b in up if a == o}
    want = {(o, c) for s, p, o, *_ in rows if p == B.DCAT + "contactPoint" for d, c in kinds if d == s}
    got = [tuple(r) for r in profiles.contact_dataset_classes(spark, folder).collect()]
    assert set(got) == want and len(got) == len(want)
