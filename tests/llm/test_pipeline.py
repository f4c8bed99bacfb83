"""The pipeline's stages on odd rows and on an empty table."""

from pyspark.sql import functions as F

import corpus_pipeline

#: Columns that stages use for themselves.
OWN = ["score", "kind", "n_tokens", "probability", "sampled", "cell"]


def test_stages_keep_the_columns_of_documents(spark, odd_docs, no_docs, tmp_path):
    labels = spark.createDataFrame([(i, int(i % 7 == 0)) for i in range(60)], "doc_id long, toxic int")
    for name, docs in (("odd", odd_docs), ("none", no_docs)):
        folder = str(tmp_path / name)
        labels.write.parquet(f"{folder}/labels.parquet")
        docs.withColumns({c: F.lit(f"their {c}") for c in OWN}).write.parquet(f"{folder}/documents.parquet")
        rows = spark.read.parquet(f"{folder}/documents.parquet")
        for _, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, rows, folder).checkpoint()
            assert kept.columns == rows.columns and kept.count() <= rows.count()
            assert kept.where(" or ".join(f"{c} != 'their {c}'" for c in OWN)).count() == 0
            rows = kept
        packed = corpus_pipeline.run(spark, folder)
        assert packed.select("doc_id").distinct().count() == rows.select("doc_id").distinct().count()
