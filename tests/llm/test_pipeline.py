"""Each stage of the corpus pipeline on a few made-up documents."""

import corpus_pipeline

SHAPE = "doc_id long, text string, lang string, source string, n_chars long"


def words(name, count=60):
    return " ".join(f"{name}{i}" for i in range(count))


def table(spark, texts):
    return spark.createDataFrame([(i, text, "en", "s", len(text or "")) for i, text in texts.items()], SHAPE)


def kept(stage, spark, texts, folder=""):
    rows = stage(spark, table(spark, texts), folder).collect()
    assert not rows or rows[0].__fields__ == [part.split()[0] for part in SHAPE.split(", ")]
    return {row["doc_id"]: row["text"] for row in rows}


def test_quality_rules_drop_short_and_repetitive_texts(spark):
    texts = {1: words("a"), 2: "too short", 3: "again and again " * 40, 4: None, 5: words("b")}
    assert kept(corpus_pipeline.keep_good_documents, spark, texts).keys() == {1, 5}


def test_line_dedup_leaves_no_scraps(spark):
    passage = "\n".join(words(name, 30) for name in "pqr")
    texts = {1: passage, 2: f"{passage}\nleft over", 3: f"{passage}\n{words('own')}", 4: "short but whole"}
    assert kept(corpus_pipeline.cut_repeated_passages, spark, texts) == {1: passage, 3: words("own"), 4: texts[4]}


def test_near_dedup_keeps_one_of_each_group(spark):
    long = words("a", 3000)
    texts = {1: long, 2: long, 3: long + " end", 4: words("b", 3000)}
    assert kept(corpus_pipeline.drop_near_copies, spark, texts).keys() == {1, 4}


def test_decontamination_drops_benchmark_passages(spark, scratch):
    spark.createDataFrame([(1, words("item", 20))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    texts = {1: f"before {words('item', 20)} after", 2: words("clean")}
    assert kept(corpus_pipeline.drop_benchmark_leaks, spark, texts, scratch).keys() == {2}


def test_packing_places_every_document(spark):
    packed = corpus_pipeline.pack(spark, table(spark, {1: words("a"), 2: words("b", 5000)}), "").collect()
    assert {row["doc_id"] for row in packed} == {1, 2} and all(row["offset"] + row["length"] <= 4096 for row in packed)
