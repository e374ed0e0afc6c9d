"""Token files give back exactly what the tokenizer says, whole and in part."""

import glob

import numpy as np
import pyarrow.parquet as pq
from tokenizers import Tokenizer

from staywatch.llm import jobs
from staywatch.llm.token_files import read_span, read_tokens, write_tokens
from staywatch.llm.tokens import WordTokens

TEXTS = [None, "", " \n", "Ünï, don't<|endoftext|> stop.", "Wort " * 9000, "same text", "same text"]


def expected(rows):
    tokenizer = Tokenizer.from_file(jobs.default_tokenizer())
    found, start = [], 0
    for i, text in sorted(rows):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        found.append((i, start, start := start + len(ids), ids))
    return found


def test_files_give_back_every_token(spark, scratch):
    rows = [(7 * i % 101, TEXTS[i % 7] or "") for i in range(101)] + [(5, "twice"), (5, "twice")]
    docs = spark.createDataFrame([(i, text, "x", 1) for i, text in rows], "doc_id long, text string, ids string, file int")
    write_tokens(docs, f"{scratch}/out", jobs.default_tokenizer(), files=6, page_rows=5)
    got = sorted((tuple(row) for row in read_tokens(spark, f"{scratch}/out").collect()), key=lambda row: row[1])
    plain = expected(rows)
    assert [row[:3] for row in got if row[0] != 5] == [row[:3] for row in plain if row[0] != 5]
    assert [token for row in got for token in row[3]][: plain[5][1]] == [t for row in plain[:5] for t in row[3]]
    everything = [token for row in got for token in row[3]]
    for first, last in ((0, 10), (plain[20][1] + 3, plain[90][1] + 5), (everything.__len__() - 4, 10**9), (50, 50), (10**9, 10**9 + 1)):
        part = read_span(spark, f"{scratch}/out", first, last).orderBy("start").collect()
        assert [token for row in part for token in row["ids"]] == everything[first:last]
        assert all(row["end"] - row["start"] == len(row["ids"]) > 0 for row in part)


def test_layout_lets_readers_skip(spark, scratch):
    docs = spark.range(4000).selectExpr("id as doc_id", "repeat(concat('word', id, ' '), 40) as text")
    write_tokens(docs, f"{scratch}/out", jobs.default_tokenizer(), files=2, row_group_bytes=30_000, page_rows=50)
    files = [pq.ParquetFile(f).metadata for f in sorted(glob.glob(f"{scratch}/out/tokens/*.parquet"))]
    groups = [file.row_group(i) for file in files for i in range(file.num_row_groups)]
    assert len(files) == 2 and len(groups) > 4
    for group in groups:
        columns = {group.column(i).path_in_schema: group.column(i) for i in range(group.num_columns)}
        assert "DELTA_BINARY_PACKED" in columns["id"].encodings and "DELTA_BINARY_PACKED" in columns["end_in_file"].encodings
        assert "RLE_DICTIONARY" in columns["ids.list.element"].encodings
        assert all(column.has_column_index and column.has_offset_index for column in columns.values())
    plan = read_tokens(spark, f"{scratch}/out").where("id = 3000").select("start")._jdf.queryExecution().toString()
    assert "EqualTo(id,3000)" in plan and "ids:array" not in plan.split("ReadSchema")[1]


def test_missing_identifiers_texts_and_rows(spark, scratch):
    docs = spark.createDataFrame([(None, "b"), (2, None), (None, None)], "doc_id long, text string")
    write_tokens(docs, f"{scratch}/odd", jobs.default_tokenizer())
    got = read_tokens(spark, f"{scratch}/odd").orderBy("start").collect()
    assert [row["id"] for row in got] == [None, None, 2] and got[2]["ids"] == [1]
    write_tokens(docs.where("false"), f"{scratch}/none", jobs.default_tokenizer())
    assert read_tokens(spark, f"{scratch}/none").count() == read_span(spark, f"{scratch}/none", 0, 9).count() == 0


def test_plain_words_are_encoded_jointly_and_without_punctuation():
    class Recorder:
        """Stands for the whole tokenizer and keeps what it is given."""

        given = []

        def encode_batch_fast(self, texts, **options):
            self.given += texts
            return tokenizer.encode_batch_fast(texts, **options)

    tokenizer = Tokenizer.from_file(jobs.default_tokenizer())
    words = WordTokens(tokenizer)
    words.tokenizer = Recorder()
    texts = ["Été, übel. stop!! a&&& don't.", "ÉTÉ? übel; Stop... e\u0301te\u0301, x.y ²", "stop.<|endoftext|>."]
    found = [np.frombuffer(ids, "<u4").tolist() for ids in words.encode(texts)]
    assert found == [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    rest = [".", ",", "!!", "&&&", "?", ";", "...", "don't", ".y", "²", "e\u0301te\u0301,", ".<|endoftext|>."]
    assert sorted(Recorder.given) == sorted(rest)
