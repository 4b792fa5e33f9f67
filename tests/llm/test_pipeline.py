"""The corpus pipeline from end to end."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import ODD, SMALL
from tests.llm.test_corpus_operators import made_up_words
from tillroll.sources.tables import read_table


def test_stages_drop_copies_and_pack_the_rest(spark):
    docs = read_table(spark, SMALL, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, SMALL)
        assert kept.columns == docs.columns
        assert 0 < kept.count() <= docs.count(), name
        docs = kept
    packed = corpus_pipeline.run(spark, SMALL)
    assert packed.count() == packed.select("doc_id").distinct().count() == docs.count()


def test_odd_rows_pass(spark):
    assert corpus_pipeline.run(spark, ODD).count() > 0


def test_each_stage_drops_what_it_should_and_nothing_else(spark, tmp_path):
    # Made-up texts: the marked ones hold an invented insult.
    def text(i, mark=False):
        words = made_up_words(i, 60).split()
        return " ".join([*words[:30], *["grumblor snarfwit blunkhead"] * mark, *words[30:]])

    rows = [(i, text(i, i % 3 == 0)) for i in range(300)] + [(400, text(1)), (401, text(2) + " more"), (402, None), (403, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("mine"))
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(240)], "doc_id long, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    folder = str(tmp_path)
    mild = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert {r.doc_id for r in mild.collect()} == {i for i, _ in rows if i >= 300 or i % 3}
    assert {r.score for r in mild.collect()} == {"mine"}
    single = corpus_pipeline.drop_copies(spark, mild, folder)
    assert {r.doc_id for r in mild.collect()} - {r.doc_id for r in single.collect()} == {1, 402}
    apart = corpus_pipeline.drop_near_duplicates(spark, single, folder)
    assert {r.doc_id for r in single.collect()} - {r.doc_id for r in apart.collect()} == {401}
    assert corpus_pipeline.pack(spark, apart, folder).count() == apart.count()


def test_without_labels_all_documents_stay(spark, tmp_path):
    docs = spark.createDataFrame([(i, made_up_words(i, 20)) for i in range(20)], "doc_id long, text string")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).count() == 20
