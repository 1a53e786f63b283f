import hashlib

from tickerlake.llm.exact_dedup import DigestIndex


def test_batches_are_deduplicated_against_the_index(spark, frame, tmp_path):
    path = str(tmp_path / "index")
    rows = [(1, "Same"), (7, "same"), (3, "SAME"), (4, None), (5, ""), (6, "É"), (8, "é"), (9, "x" * 50_000)]
    found = {r.doc_id: r for r in DigestIndex(spark, path, buckets=3).add(frame(rows)).collect()}
    assert {i: r.keep_id for i, r in found.items()} == {1: 7, 7: 7, 3: 7, 4: 5, 5: 5, 6: 6, 8: 8, 9: 9}
    assert {i for i, r in found.items() if r.kept} == {7, 5, 6, 8, 9}
    assert found[1].group_size == 3
    assert found[1].text_sha256 == hashlib.sha256(b"same").hexdigest()

    later = DigestIndex(spark, path)  # opened again, it knows its own buckets
    assert later.buckets == 3
    found = {r.doc_id: r for r in later.add(frame([(20, "sAme"), (21, "new"), (21, "new"), (22, "")])).collect()}
    assert (found[20].keep_id, found[20].kept, found[20].group_size) == (7, False, 1)
    assert (found[21].keep_id, found[21].kept, found[21].group_size) == (21, True, 2)
    assert found[22].keep_id == 5
    assert later.rows().count() == 6
    assert later.add(frame([])).count() == 0


def test_index_is_joined_without_moving_it(spark, frame, tmp_path):
    index = DigestIndex(spark, str(tmp_path / "index"), buckets=4)
    index.add(frame([(i, str(i)) for i in range(50)]))
    batch = frame([(99, "1")]).selectExpr("sha2(text, 256) text_sha256").distinct()
    plan = batch.hint("merge").join(index.rows().hint("merge"), "text_sha256", "left_anti")._jdf.queryExecution().toString()
    scan = plan.split("== Physical Plan ==")[1]
    assert "SortMergeJoin" in scan and "Bucketed: true" in scan and "Python" not in scan
