"""End-to-end jobs over a small table folder: written files, formats and refusals."""

import datetime as dt

import pytest

from quill.plans import corpus, jobs, service

FILES = [
    ("docs/a.txt", "The modem is a Device.\n\nA good modem, a GOOD computer!\n"),
    ("docs/b.txt", "computer-device 42 don't\r\n\r\nmail@host.com x86 3com\r\n"),
    ("docs/c.txt", "no go 123"),
    ("docs/d.txt", ""),
    ("docs/e.txt", "good good modem modem"),
    ("other/my file.txt", "modem"),
]
LEXICON = [",word", "0,good", "1,Device", "2,great,extra", "3, modem", '4,"computer"', "5", "6,"]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    t = dt.datetime(2026, 1, 1)
    spark.createDataFrame(
        [(p, x, len(x.encode()), t) for p, x in FILES], "path string, text string, size_bytes long, modified_at timestamp"
    ).coalesce(1).write.parquet(f"{folder}/text_files.parquet")
    spark.createDataFrame(list(enumerate(LEXICON, 1)), "line_no long, line string").coalesce(1).write.parquet(
        f"{folder}/lexicon_lines.parquet"
    )
    return folder


def text_lines(spark, path):
    return [r.value for r in spark.read.text(path).collect()]


def test_search_phrase_job_writes_formatted_lines(spark, tables, scratch_dir):
    result = jobs.search_phrase_job(spark, tables, mode="OR", query="modem device", out_dir=scratch_dir)
    assert result.count() == 5
    lines = text_lines(spark, f"{scratch_dir}/result_text")
    assert "(1@a.txt,2 5 the modem is a device.)" in lines
    assert "(1@my file.txt,1 modem)" in lines


def test_search_phrase_job_rejects_bad_input(spark, tables):
    with pytest.raises(ValueError):
        jobs.search_phrase_job(spark, tables, mode="NEAR", query="modem")
    with pytest.raises(ValueError):
        jobs.search_phrase_job(spark, tables, mode="OR", query="modem a[b")


def test_ranking_file_in_rank_order(spark, tables, scratch_dir):
    jobs.positivity_rank_job(spark, tables, out_dir=scratch_dir)
    assert text_lines(spark, f"{scratch_dir}/ranking") == ["(2,a.txt)", "(2,e.txt)", "(0,b.txt)", "(0,my file.txt)"]


def test_build_index_job_keeps_existing_index(spark, tables, scratch_dir):
    stored = jobs.build_index_job(spark, tables, out_dir=scratch_dir)
    assert stored.count() == 14
    assert "(modem,a.txt:1#2;2#3; e.txt:1#3;1#4;)" in text_lines(spark, f"{scratch_dir}/index_tuple")
    assert [r.doc for r in spark.read.parquet(f"{scratch_dir}/unwritable_docs").collect()] == ["my file.txt"]
    with pytest.raises(Exception):
        jobs.build_index_job(spark, tables, out_dir=scratch_dir)
    assert jobs.build_index_job(spark, tables, out_dir=scratch_dir, overwrite=True).count() == 14


def test_searches_read_only_a_stored_index(spark, tables, scratch_dir):
    jobs.build_index_job(spark, tables, out_dir=scratch_dir)
    index = f"{scratch_dir}/index"
    found = corpus.search_word(spark, "no-such-folder", "modem", index_dir=index)
    assert sorted((r.doc, len(r.hits)) for r in found.collect()) == [("a.txt", 2), ("e.txt", 2), ("my file.txt", 1)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(term,modem)" in plan and "text_files" not in plan
    for search in (corpus.match_terms, corpus.search_any, corpus.search_all, corpus.search_all_grouped):
        stored = search(spark, "no-such-folder", "modem goo.", index_dir=index)
        assert sorted(stored.collect()) == sorted(search(spark, tables, "modem goo.").collect())


def test_phrase_job_on_a_stored_index(spark, tables, scratch_dir):
    jobs.build_index_job(spark, tables, out_dir=scratch_dir)
    result = jobs.search_phrase_job(spark, tables, "AND", "good computer", f"{scratch_dir}/found", f"{scratch_dir}/index")
    text = "a good modem, a good computer!"
    assert sorted(map(tuple, result.collect())) == [("a.txt", 2, [6, 2], text), ("a.txt", 2, [6, 5], text)]


def test_exports_build_the_index_once(spark, tables, scratch_dir):
    lines = {r.term: r.line for r in jobs.export_index_tuple(spark, tables, out_dir=scratch_dir).collect()}
    assert lines["modem"] == "(modem,a.txt:1#2;2#3; e.txt:1#3;1#4;)"
    assert [r.doc for r in spark.read.parquet(f"{scratch_dir}/unwritable_docs").collect()] == ["my file.txt"]
    assert spark.read.parquet(f"{scratch_dir}/index").count() == 14


def test_logged_requests_are_answered_and_written(spark, tables, scratch_dir):
    """The requests and line records are made up for this test."""
    t = dt.datetime(2026, 1, 1)
    log = [
        (1, "spark", "searchWord", "modem"),
        (1, "spark", "searchWord", "modem"),
        (2, "spark", "searchWord", "MODEM"),
        (3, " Hadoop", "searchWord", "MODEM"),
        (4, None, "searchPhrase", "OR modem  device"),
        (5, "spark", "searchPhrase", "OR modem device"),
        (6, "hadoop", "searchPhrase", "AND good computer"),
        (7, "spark", "positivityRank", None),
        (8, "spark", "searchPhrase", "OR a[b"),
        (9, "spark", "searchWord", " Modem "),
    ]
    spark.createDataFrame(
        [(i, t, t, f, op, data) for i, f, op, data in log],
        "request_id long, sent_at timestamp, received_at timestamp, framework string, op string, data string",
    ).write.parquet(f"{scratch_dir}/in/search_requests.parquet")
    spark.createDataFrame(
        [("big/notes.txt", 0, "Modem modem"), ("big/notes.txt", 12, "other words"), ("big/notes.txt", 0, "Modem modem")],
        "path string, line_offset long, line string",
    ).write.parquet(f"{scratch_dir}/in/text_lines.parquet")
    for name in ("text_files", "lexicon_lines"):
        spark.read.parquet(f"{tables}/{name}.parquet").write.parquet(f"{scratch_dir}/in/{name}.parquet")

    out = f"{scratch_dir}/out"
    found = jobs.serve_search_requests(spark, f"{scratch_dir}/in", out_dir=out)
    sizes = {r.request_id: r.result_rows for r in found.collect()}
    assert sizes == {1: 5, 2: 0, 3: 2, 4: 5, 5: 5, 6: 2, 7: 4, 8: None, 9: 0}
    words = spark.read.parquet(f"{out}/word_results")
    assert {(r.request_id, r.doc) for r in words.collect()} == {(1, "a.txt"), (1, "e.txt"), (1, "my file.txt"), (3, "notes.txt")}
    phrases = spark.read.parquet(f"{out}/phrase_results")
    assert {r["query"]: r["count"] for r in phrases.groupBy("query").count().collect()} == {"OR modem device": 5, "AND good computer": 2}
    assert [r.request_id for r in spark.read.parquet(f"{out}/quarantine").collect()] == [8]

    top = service.top_requested_words(spark, f"{scratch_dir}/in")
    assert [tuple(r) for r in top.collect()] == [(1, "modem", 4)]
