"""The pipeline on a small corpus, stage by stage, and on rows that are mostly odd."""

import corpus_pipeline
from corpus_rows import odd_texts


def test_stages_keep_the_columns_and_pack_what_is_left(spark, sf0001, tmp_path):
    docs = first = spark.read.parquet(f"{sf0001}/documents.parquet")
    kept = []
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, sf0001).write.parquet(str(tmp_path / str(k)))
        before, docs = docs, spark.read.parquet(str(tmp_path / str(k)))
        if k < len(corpus_pipeline.STAGES) - 1:
            assert docs.schema.names == first.schema.names, name
            assert [t for _, t in docs.dtypes] == [t for _, t in first.dtypes], name
            kept.append({r[0] for r in docs.select("doc_id").collect()})
    assert kept[0] == kept[1] >= kept[2] == kept[3]
    assert {r[0] for r in docs.select("doc_id").distinct().collect()} == kept[3]
    assert docs.where("piece = 0").count() == before.count()


def test_pipeline_survives_odd_documents(spark, sf0001, tmp_path):
    folder = str(tmp_path / "tables")
    rows = [(i, t, None, None, None if t is None else len(t)) for i, t in odd_texts()]
    kinds = dict(spark.read.parquet(f"{sf0001}/documents.parquet").dtypes)
    spark.createDataFrame(rows, ", ".join(f"{c} {kinds[c]}" for c in ("doc_id", "text", "lang", "source", "n_chars"))) \
        .write.parquet(f"{folder}/documents.parquet")
    spark.read.parquet(f"{sf0001}/labels.parquet").write.parquet(f"{folder}/labels.parquet")
    packed = corpus_pipeline.run(spark, folder)
    ids = {r[0] for r in packed.select("doc_id").distinct().collect()}
    assert ids and ids <= {i for i, _ in odd_texts()}
    assert packed.where("offset + length > 1024").isEmpty()
