"""The corpus pipeline's stages on odd rows, on empty tables, and on documents that they must act on.

All texts here, the credential among them, are made up for the tests.
"""

import random
import tempfile

import pytest

import corpus_pipeline
from graphloom.session import saved

WORDS = [a + b for a in ("ba", "ke", "li", "mo", "nu", "pra") for b in ("den", "fal", "gor", "hin", "jut", "sk")]
DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


def write_tables(spark, docs, labels, items):
    folder = tempfile.mkdtemp(prefix="graphloom-corpus-")
    spark.createDataFrame(docs, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.mark.parametrize("stage", [name for name, _ in corpus_pipeline.STAGES])
def test_stages_take_odd_rows_and_empty_tables(spark, stage):
    long = prose(1, 30_000)
    rows = [
        (1, None, None, None, None), (2, "", "en", None, 0), (3, " \n", None, "web", 2), (4, long, "en", "web", 9),
        (4, long, "en", "web", 9), (None, prose(2, 60), "en", "books", 9), (5, prose(3, 60), "xx", "books", 9),
    ]
    apply = dict(corpus_pipeline.STAGES)[stage]
    for docs, labels, items in ((rows, [(5, None, 0), (None, 1, 1)], [(1, None), (None, "short")]), ([], [], [])):
        folder = write_tables(spark, docs, labels, items)
        kept = apply(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder)
        assert set(DOCS.replace(",", "").split()[::2]) <= set(kept.columns)
        found = {r.doc_id for r in kept.select("doc_id").collect()}
        # Texts without words give a mix nothing; every other document is clean and stays.
        words = {r[0] for r in docs if r[1] and r[1].strip()}
        assert found <= {r[0] for r in docs}
        assert stage == "source mixing" or words <= found


def test_every_stage_takes_effect(spark):
    item, twin = prose("item", 40), prose("twin", 200)
    docs = [(i, prose(i, 80) + (" vilest grimble" if i % 4 == 0 else ""), "en", "web", 0) for i in range(1, 401)]
    docs += [
        (1001, twin, "en", "web", 0), (1002, twin, "en", "books", 0),
        (1003, f"{prose(-1, 50)} {item} {prose(-2, 50)}", "en", "web", 0),
        (1004, f"{prose(-3, 80)} password = abcdefgh123", "en", "web", 0),
    ]
    folder = write_tables(spark, docs, [(i, 1, int(i % 4 == 0)) for i in range(1, 301)], [(1, item)])
    table = spark.read.parquet(f"{folder}/documents.parquet")
    kept = table
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = saved(stage(spark, kept, folder), "stage")
        assert kept.columns == table.columns
    texts = {r.doc_id: r.text for r in kept.collect()}
    assert not any(i % 4 == 0 for i in texts if i <= 400)
    assert sum(i % 4 != 0 for i in texts if i <= 400) >= 295
    assert 1001 in texts and 1002 not in texts and 1003 not in texts
    assert texts[1004].endswith("[SECRET]")
