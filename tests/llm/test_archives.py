"""WARC archives and token files: exact round trips. The pages are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import zlib

import pytest

from subledger.llm import token_files, warc
from subledger.llm.streams import open_reader


def test_archives_restore_chunks_and_refer_to_equal_payloads(spark, tmp_path):
    long = "ü<p>" * 500
    pages = [(3, "u 3", long), (1, "u1", long), (2, None, None), (4, "u4", "short"), (5, "u5", "short"), (None, "n", long)]
    chunks = warc.payload_chunks(spark.createDataFrame(pages, "page_id long, url string, html string"), chunk_bytes=700)
    files = warc.write_archives(chunks, str(tmp_path))
    rows = warc.read_archives(files).collect()
    last = {r.page_id: r for r in rows if r.is_last}
    payload = b"".join(r.chunk for r in sorted((r for r in rows if r.page_id == 1), key=lambda r: r.chunk_no))
    assert payload == long.encode()
    assert {k: (r.record_type, r.refers_to) for k, r in last.items()} == {
        1: ("response", None), 2: ("response", None), 3: ("revisit", 1), 4: ("response", None), 5: ("response", None), None: ("revisit", 1)}
    assert all(last[k].digest_so_far == hashlib.sha256((h or "").encode()).hexdigest() and last[k].bytes_so_far == len((h or "").encode())
               for k, _, h in pages)


def test_token_files_follow_document_order(spark, tmp_path):
    texts = {5: "Hello world", 1: "", 3: None, 2: "Hello  world's end\n"}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    found = token_files.read_token_files(token_files.write_token_files(rows, vocabulary, str(tmp_path))).orderBy("doc_id").collect()
    assert [r.doc_id for r in found] == [1, 2, 3, 5]
    assert [r.start for r in found] == [0, 1, 1 + found[1].n_tokens, 2 + found[1].n_tokens]
    assert found[0].n_tokens == 1 and found[0].ids_crc32 == zlib.crc32((2).to_bytes(4, "little"))


def test_damaged_archives_raise(tmp_path):
    path = tmp_path / "x.warc.gz"
    path.write_bytes(zlib.compress(b"WARC/1.1\r\nContent-Length: 99\r\n", wbits=31))
    with pytest.raises(ValueError, match="ends within"), open_reader(str(path)) as source:
        list(warc.record_chunks(source))
