"""All stages of the corpus pipeline on a small lake."""

import corpus_pipeline
from menulake.sources.tables import read_table, write_and_reload
from menulake.workspace import run_folder


def test_stages_keep_the_columns_and_pack_what_is_left(spark, data_root):
    lake = f"{data_root}/sf0.001"
    docs = read_table(spark, lake, "documents")
    schema = docs.schema
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = write_and_reload(stage(spark, docs, lake), run_folder(spark, f"test_{name}"))
        assert left.schema == schema and 0 < left.count() <= docs.count()
        docs = left
    packed = corpus_pipeline.pack_sequences(spark, docs, lake)
    assert packed.select("doc_id").distinct().count() == docs.count()
