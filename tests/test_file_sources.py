"""Reading text files and lexicon files straight from a folder."""

import os

from quill.sources.corpus import read_corpus_files
from quill.sources.lexicon import read_lexicon_csv


def test_whole_files_named_by_base_name(spark, scratch_dir):
    names = {"a b.txt": "alpha\nbeta", "c+d,e.txt": "gamma", "été.TXT": "delta\r\n", "sub/a b.txt": "epsilon"}
    for name, text in names.items():
        path = os.path.join(scratch_dir, "files", name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as f:
            f.write(text)
    got = sorted((r.doc, r.text) for r in read_corpus_files(spark, f"{scratch_dir}/files/**").collect())
    assert got == sorted([("a b.txt", "alpha\nbeta"), ("a b.txt", "epsilon"), ("c+d,e.txt", "gamma"), ("été.TXT", "delta\r\n")])
    full = {r.doc for r in read_corpus_files(spark, f"{scratch_dir}/files/**", full_path_names=True).collect()}
    assert all(d.startswith("/") for d in full) and len(full) == 4


def test_lexicon_file(spark, scratch_dir):
    path = os.path.join(scratch_dir, "positive words.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(',word\n0,good\n1,Device\n2,great,extra\n3, modem\n4,"computer"\n5\n6,\n')
    got = sorted(r.term for r in read_lexicon_csv(spark, path).collect())
    assert got == sorted(["word", "good", "Device", "great", " modem", '"computer"'])


def test_record_files_feed_the_compact_index(spark, scratch_dir):
    from quill.operators.index import build_index_compact
    from quill.sources.corpus import read_record_files

    path = os.path.join(scratch_dir, "logs", "big.log")
    os.makedirs(os.path.dirname(path))
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("Alpha beta\r\nbeta 9x alpha\n\ngamma")
    got = sorted((r.term, [tuple(h) for h in r.hits]) for r in build_index_compact(read_record_files(spark, path)).collect())
    assert got == [("alpha", [(0, 0), (0, 1)]), ("beta", [(0, 0), (0, 1)]), ("gamma", [(0, 0)])]
