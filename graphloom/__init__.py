"""graphloom: move catalogue data between nested records and RDF graphs with Spark.

Records become a triple table, graph patterns become DataFrame operators,
catalogues are published as DCAT, HealthDCAT-AP and Schema.org, graphs are
validated against table-driven shape constraints, and RDF documents turn back
into clean rows for loading.  Every operator is a DataFrame -> DataFrame (or
Column -> Column) function, so Spark plans and runs all of the work.
"""

__version__ = "0.1.0"


def _ship_helpers_by_value() -> None:
    """Serialise this package's Python helpers by value.

    Arrow-batched helpers defined here then run on executors that do not
    have the package installed.
    """
    import sys

    try:
        from pyspark import cloudpickle

        cloudpickle.register_pickle_by_value(sys.modules[__name__])
    except Exception:
        pass


_ship_helpers_by_value()
