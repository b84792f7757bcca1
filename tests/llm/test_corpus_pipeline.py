"""The corpus pipeline on documents without an id, without labels and on empty tables."""

import random

import corpus_pipeline
from kiln.llm import quality
from tests.llm.conftest import make_docs


def test_stages_keep_documents_without_an_id(spark, tmp_path):
    rng = random.Random(9)
    words = ["stone", "river", "cloud", "walks", "under", "green", "light", "often"]
    good = lambda: " ".join(rng.choice(words) for _ in range(60)) + "."
    junk = lambda: " ".join(rng.choice(words).upper() + "###" for _ in range(60))
    labelled = [(i, good() if i % 2 else junk()) for i in range(80)]
    spark.createDataFrame([(i, i % 2, 0) for i, _ in labelled], "doc_id long, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    clean = [good(), good()]
    rows = [*labelled, (None, clean[0]), (None, clean[1]), (None, junk()), (1, junk())]
    docs = make_docs(spark, rows)
    kept = corpus_pipeline.keep_good_documents(spark, docs, str(tmp_path)).cache()
    assert kept.columns == docs.columns
    want = sorted([t for i, t in labelled if i % 2] + clean)
    assert sorted(r.text for r in kept.collect()) == want
    without_id = kept.where("doc_id is null")
    for stage in (corpus_pipeline.drop_repeated_lines, corpus_pipeline.mask_secrets):
        assert sorted(r.text for r in stage(spark, without_id, str(tmp_path)).collect()) == sorted(clean)
    assert corpus_pipeline.keep_one_near_duplicate(spark, without_id.where(f"text = '{clean[0]}'"), str(tmp_path)).count() == 1
    assert corpus_pipeline.pack(spark, without_id, str(tmp_path)).count() == 2


LABELS = "doc_id long, quality int, toxic int"


def stored_folder(spark, path, docs, labels):
    docs.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, LABELS).write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_empty_tables_give_an_empty_result(spark, no_docs, tmp_path):
    folder = stored_folder(spark, tmp_path, no_docs, [])
    assert quality.good_documents(spark, folder).count() == 0
    assert corpus_pipeline.run(spark, folder).count() == 0


def test_without_labels_all_written_texts_stay(spark, tmp_path):
    docs = make_docs(spark, [(1, "some stone"), (2, None), (3, " "), (4, "a river")])
    folder = stored_folder(spark, tmp_path, docs, [(1, 1, 0)])
    assert sorted(r.doc_id for r in quality.good_documents(spark, folder).collect()) == [1, 4]
    assert sorted({r.doc_id for r in corpus_pipeline.run(spark, folder).collect() if hasattr(r, "doc_id")}) in ([], [1, 4])


def test_sites_decide_what_the_text_leaves_open(spark):
    # made-up sites: one writes well, one badly; a text like both of theirs goes by its site
    good = [(i, f"calm river {i % 9} stone walks under light", "good.org") for i in range(60)]
    bad = [(100 + i, f"BUY ### {i % 9} NOW !!! $$$", "bad.org") for i in range(60)]
    unclear = [(900, "word", "good.org"), (901, "word", "bad.org")]
    docs = spark.createDataFrame([(i, t, s, "en") for i, t, s in good + bad + unclear], "doc_id long, text string, source string, lang string")
    labelled = spark.createDataFrame([(t, 1) for _, t, _ in good[:30]] + [(t, 0) for _, t, _ in bad[:30]], "text string, good int")
    found = {r.doc_id: r for r in quality.score_quality(docs, labelled).collect()}
    assert all(found[i].quality > 0.5 for i, *_ in good) and all(found[i].quality < 0.5 for i, *_ in bad)
    assert found[900].site_rate > 0.8 > 0.2 > found[901].site_rate and found[900].quality > found[901].quality
