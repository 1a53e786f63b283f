from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_clean_documents_and_columns(spark, prose, tmp_path):
    # Made up: clean prose, copies and near copies of it, and texts full of one invented insult.
    clean = [(i, prose(i, 60)) for i in range(40)]
    near = clean[0][1].split()
    near[30] = "changed"
    rows = clean + [(100, clean[1][1].upper()), (101, " ".join(near))]
    toxic = [(200 + i, prose(900 + i, 30) + " zorgle" * 3) for i in range(20)]
    docs = spark.createDataFrame([(i, t, "xx", "s", len(t)) for i, t in rows + toxic], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = spark.createDataFrame([(i, int(i >= 200)) for i, _ in rows + toxic], "doc_id long, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))

    kept, left = docs, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.materialize(stage(spark, kept, str(tmp_path)), "test/documents")
        assert kept.columns == docs.columns
        left.append({r.doc_id for r in kept.select("doc_id").collect()})
    expected = {i for i, _ in rows}
    assert left[0] == left[1] == expected
    assert left[2] == expected - {1}
    assert left[3] == expected - {1, 101}
    packed = corpus_pipeline.STAGES[-1][1](spark, kept, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == left[3]


def test_rows_of_one_doc_id_are_judged_by_their_own_text(spark, prose, tmp_path):
    # Made up: clean prose, some of it delivered twice, and further texts that came under ids already in use.
    clean = [(i, prose(i, 60)) for i in range(40)]
    near = clean[0][1].split()
    near[30] = "changed"
    toxic = [(200 + i, prose(900 + i, 30) + " zorgle" * 3) for i in range(20)]
    further = [(5, toxic[0][1]), (6, "12 34 !?"), (7, clean[1][1]), (8, " ".join(near)), (9, prose(700, 60))]
    rows = clean + clean[10:14] + clean[12:14] + toxic + further
    docs = spark.createDataFrame([(i, t, "xx") for i, t in rows], "doc_id long, text string, lang string")
    # Columns whose names the stages use themselves.
    own = ["row_key", "text_sha256", "copy", "key", "row", "group"]
    docs = docs.select("*", *(F.concat(F.lit(f"{c} "), F.col("doc_id")).alias(c) for c in own))
    labels = spark.createDataFrame([(i, int(i >= 200)) for i, _ in clean + toxic], "doc_id long, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))

    kept, left = corpus_pipeline.materialize(docs, "test/documents"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.materialize(stage(spark, kept, str(tmp_path)), "test/documents")
        assert kept.columns == docs.columns and all(r[c] == f"{c} {r.doc_id}" for r in kept.collect() for c in own)
        left.append(sorted((r.doc_id, r.text) for r in kept.collect()))
    rows = [r for r in rows if "zorgle" not in r[1]]
    assert left[0] == sorted(rows)
    rows.remove(further[1])
    assert left[1] == sorted(rows)
    rows = set(rows) - {clean[1]}
    assert left[2] == sorted(rows)
    assert left[3] == sorted(rows - {further[3]})


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_dropping_rows_moves_no_texts(spark, frame):
    docs = frame([(1, "one"), (2, "two"), (3, None)])
    dropped = corpus_pipeline._by_key(docs).where("text = 'two'")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        left = corpus_pipeline._without(docs, dropped)
        assert sorted(r.doc_id for r in left.collect()) == [1, 3]
        assert "SortMergeJoin" not in left._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_dropping_copies_moves_no_texts(spark, frame, tmp_path):
    docs = frame([(1, "one"), (2, "ONE"), (3, "two"), (3, "two"), (4, None), (5, "")])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        left = corpus_pipeline.drop_copies(spark, docs, str(tmp_path))
        assert sorted((r.doc_id, r.text) for r in left.collect()) == [(2, "ONE"), (3, "two"), (5, "")]
        assert "SortMergeJoin" not in left._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
