"""Namespace IRIs of the vocabularies the catalogue graphs use."""

RDF = "http://www.w3.org/1999/02/22-rdf-syntax-ns#"
RDFS = "http://www.w3.org/2000/01/rdf-schema#"
XSD = "http://www.w3.org/2001/XMLSchema#"
OWL = "http://www.w3.org/2002/07/owl#"
DCAT = "http://www.w3.org/ns/dcat#"
DCT = "http://purl.org/dc/terms/"
FOAF = "http://xmlns.com/foaf/0.1/"
VCARD = "http://www.w3.org/2006/vcard/ns#"
SKOS = "http://www.w3.org/2004/02/skos/core#"
ODRL = "http://www.w3.org/ns/odrl/2/"
SCHEMA = "http://schema.org/"
HEALTH = "http://healthdataportal.eu/ns/health#"
SH = "http://www.w3.org/ns/shacl#"

RDF_TYPE = RDF + "type"
RDF_LANGSTRING = RDF + "langString"
XSD_STRING = XSD + "string"
XSD_INTEGER = XSD + "integer"
XSD_BOOLEAN = XSD + "boolean"
XSD_DOUBLE = XSD + "double"
XSD_DECIMAL = XSD + "decimal"
XSD_DATE = XSD + "date"
XSD_DATETIME = XSD + "dateTime"
XSD_GYEAR = XSD + "gYear"
XSD_NON_NEGATIVE_INTEGER = XSD + "nonNegativeInteger"

# Default namespaces of the canonical record graph.
BASE_URI = "https://catalogue.org/"
FIELD_NS = BASE_URI + "field/"
ENTITY_NS = BASE_URI + "entity/"
CONCEPT_NS = BASE_URI + "concept/"

# Prefixes written by the Turtle, JSON-LD and RDF/XML sinks.
PREFIXES = {
    "rdf": RDF,
    "rdfs": RDFS,
    "xsd": XSD,
    "dcat": DCAT,
    "dct": DCT,
    "foaf": FOAF,
    "vcard": VCARD,
    "skos": SKOS,
    "odrl": ODRL,
    "schema": SCHEMA,
    "healthdcatap": HEALTH,
}
